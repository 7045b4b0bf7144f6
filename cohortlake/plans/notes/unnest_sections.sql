WITH notes AS (
    SELECT id AS report_id, version, type AS report_type, patient_ref, episode_ref, sections,
           CASE WHEN regexp_full_match(creation_date, '\d{4}-\d\d-\d\d') AND creation_date >= '0001'
                THEN TRY_CAST(creation_date AS date) END AS creation_date
    FROM clinical_reports
),
flat AS (
    SELECT * EXCLUDE (sections), generate_subscripts(sections, 1)::int AS section_pos,
           unnest(sections, recursive := true)
    FROM notes
)
SELECT report_id, version, creation_date, report_type, patient_ref, episode_ref, section_pos, section_id,
       section_text[:1000] AS section_snippet
FROM flat
