WITH stacked AS (
    SELECT 'episodes' AS name, patient_ref, start_date, end_date FROM episodes
    UNION ALL SELECT 'movements', patient_ref, start_date, end_date FROM movements
),
spans AS MATERIALIZED (
    SELECT *, coalesce(end_date, TIMESTAMP '2026-07-01') AS until, row_number() OVER () AS id FROM stacked
),
clashing AS (
    SELECT DISTINCT a.id AS clash
    FROM spans a JOIN spans b USING (name, patient_ref)
    WHERE a.id <> b.id AND a.start_date < least(a.until, b.until) AND b.start_date < least(a.until, b.until)
)
SELECT table_name, count(id) AS n_rows, count(id) - count(start_date) AS no_start,
       count(start_date) FILTER (end_date IS NULL) AS open_ended,
       count(*) FILTER (end_date < start_date) AS backward,
       count(*) FILTER (end_date = start_date) AS zero_length,
       count(*) FILTER (end_date > start_date) AS regular, count(clash) AS overlapping
FROM (VALUES ('episodes'), ('movements')) AS names(table_name)
LEFT JOIN spans ON name = table_name
LEFT JOIN clashing ON clash = id
GROUP BY table_name
