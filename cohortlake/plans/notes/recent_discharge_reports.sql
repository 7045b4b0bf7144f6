WITH notes AS (
    SELECT id AS report_id, version, type AS report_type, patient_ref, episode_ref, sections,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d') AND creation_date >= '0001'
                THEN TRY_CAST(creation_date AS date) END AS creation_date
    FROM clinical_reports
)
SELECT DISTINCT report_id, creation_date, report_type, patient_ref, episode_ref
FROM notes
WHERE report_type IN ('IA_ALTA', 'IA_ALTA_EN', 'IA_ALTA_EC', 'IA_ALTA_TE', 'IA_UDT')
ORDER BY creation_date DESC NULLS LAST, report_id, report_type, patient_ref, episode_ref
LIMIT 100
