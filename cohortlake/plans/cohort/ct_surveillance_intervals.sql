WITH listed AS (
    SELECT nhc, regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS status
    FROM roster
    WHERE nhc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY line_no) = 1
),
ct AS (
    SELECT * FROM provisions
    WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039'
      AND prov_ref IN (SELECT code FROM code_sets WHERE set_name = 'ct_abdominal')
),
days AS (
    SELECT DISTINCT patient_ref, start_date::date AS day FROM ct WHERE year(start_date) BETWEEN 2020 AND 2024
),
gaps AS (SELECT *, (day - lag(day) OVER (PARTITION BY patient_ref ORDER BY day))::int AS gap FROM days)
SELECT nhc, count(day) AS ct_days, min(day) AS first_ct, max(day) AS last_ct,
       min(gap) AS shortest_gap_days, max(gap) AS longest_gap_days
FROM listed LEFT JOIN gaps ON patient_ref = nhc
WHERE status = 'LynchP'
GROUP BY nhc
