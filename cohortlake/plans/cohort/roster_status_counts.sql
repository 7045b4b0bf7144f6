WITH lines AS (
    SELECT regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS status, nhc,
           line_no = min(line_no) OVER (PARTITION BY nhc) AS is_first
    FROM roster
)
SELECT status, count(*) AS n_lines, count(nhc) FILTER (is_first) AS patients,
       count(nhc) FILTER (NOT is_first) AS repeats, count(*) FILTER (nhc IS NULL) AS missing_id
FROM lines
GROUP BY status
