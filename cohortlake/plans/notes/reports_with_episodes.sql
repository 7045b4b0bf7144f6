WITH notes AS (
    SELECT id AS report_id, version, type AS report_type, patient_ref, episode_ref, sections,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d') AND creation_date >= '0001'
                THEN TRY_CAST(creation_date AS date) END AS creation_date
    FROM clinical_reports
),
keyed AS (
    SELECT DISTINCT report_id, version, report_type, creation_date,
           if(regexp_full_match(patient_ref, '\d+'), TRY_CAST(patient_ref AS bigint), NULL) AS patient_ref,
           if(regexp_full_match(episode_ref, '\d+'), TRY_CAST(episode_ref AS bigint), NULL) AS episode_ref
    FROM notes
)
SELECT report_id, version, report_type, patient_ref, episode_ref, episodes.episode_ref IS NOT NULL AS linked,
       episode_type_ref, (creation_date - start_date::date)::int AS days_from_start
FROM keyed LEFT JOIN episodes USING (patient_ref, episode_ref)
