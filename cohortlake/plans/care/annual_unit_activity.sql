WITH parts AS (
    SELECT y::int AS report_year, ou_loc_ref, patient_ref, episode_ref, start_date,
           greatest(start_date, make_date(y, 1, 1)::timestamp) AS since,
           least(coalesce(end_date, TIMESTAMP '2026-07-01'), make_date(y + 1, 1, 1)::timestamp) AS till
    FROM movements, range(2005, 2027) AS years (y)
    WHERE patient_ref IS NOT NULL AND ou_loc_ref IS NOT NULL AND place_ref IS NOT NULL AND start_date IS NOT NULL
      AND since < till
),
steps AS (
    SELECT *, lead(moment) OVER (PARTITION BY report_year, ou_loc_ref ORDER BY moment) AS next_moment
    FROM (SELECT DISTINCT report_year, ou_loc_ref, unnest([since, till]) AS moment FROM parts)
),
levels AS (
    SELECT report_year, ou_loc_ref, moment, epoch(next_moment - moment) AS seconds,
           count(DISTINCT patient_ref) AS present
    FROM steps JOIN parts USING (report_year, ou_loc_ref) WHERE since <= moment AND moment < till GROUP BY ALL
)
FROM (SELECT report_year, ou_loc_ref, count(DISTINCT patient_ref) AS patients, count(DISTINCT episode_ref) AS episodes,
             count(DISTINCT patient_ref) FILTER (year(start_date) < report_year) AS carried_over
      FROM parts GROUP BY ALL)
JOIN (SELECT report_year, ou_loc_ref, sum(seconds * present) / 86400 AS patient_days, max(present) AS peak_patients
      FROM levels GROUP BY ALL) USING (report_year, ou_loc_ref)
