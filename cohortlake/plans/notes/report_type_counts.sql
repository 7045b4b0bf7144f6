SELECT type AS report_type, count(DISTINCT id) AS reports,
       count(DISTINCT patient_ref) AS patients, count(DISTINCT episode_ref) AS episodes
FROM clinical_reports
GROUP BY type
