WITH notes AS (
    SELECT id AS report_id, version, type AS report_type, patient_ref, episode_ref, sections,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d') AND creation_date >= '0001'
                THEN TRY_CAST(creation_date AS date) END AS creation_date
    FROM clinical_reports
)
SELECT set_name AS report_group, count(DISTINCT report_id) AS reports,
       count(DISTINCT patient_ref) AS patients, count(DISTINCT episode_ref) AS episodes
FROM code_sets LEFT JOIN notes ON report_type = code AND year(creation_date) = 2025
WHERE kind = 'report_type'
GROUP BY set_name
