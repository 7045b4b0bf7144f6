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
),
flat AS (
    SELECT * EXCLUDE (sections), generate_subscripts(sections, 1)::int AS section_pos,
           unnest(sections, recursive := true)
    FROM latest
)
SELECT report_id, creation_date, report_type, patient_ref, episode_ref,
       section_id, section_text[:1000] AS section_snippet
FROM flat
WHERE regexp_matches(lower(section_text), 'filtrat glomerular|fg|ckd-epi|ml/min')
ORDER BY creation_date DESC NULLS LAST, report_id, section_id, section_snippet, report_type, patient_ref,
         episode_ref
LIMIT 100
