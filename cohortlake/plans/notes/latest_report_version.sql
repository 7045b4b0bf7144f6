WITH notes AS (
    SELECT id AS report_id, version, type AS report_type, patient_ref, episode_ref, sections,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d') AND creation_date >= '0001'
                THEN TRY_CAST(creation_date AS date) END AS creation_date
    FROM clinical_reports
),
latest AS (
    SELECT * FROM notes
    QUALIFY 1 = row_number() OVER (
        PARTITION BY report_id
        ORDER BY if(regexp_full_match(version, '[+-]?\d+'), TRY_CAST(version AS int), NULL) DESC NULLS LAST,
                 version DESC
    )
)
SELECT report_id, version, creation_date, report_type, patient_ref, episode_ref,
       coalesce(len(sections), 0)::int AS n_sections,
       (SELECT count(DISTINCT r.version) FROM clinical_reports r WHERE r.id = report_id) AS n_versions
FROM latest
