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
SELECT report_id, creation_date, patient_ref, episode_ref,
       string_agg(piece, chr(10) ORDER BY section_pos, piece) AS relevant_sections_text
FROM (SELECT *, format('[{}] {}', section_id, section_text) AS piece FROM flat)
WHERE section_id IN ('MOTIV_CONS', 'PROC_ACTL', 'PROC_ACTL2', 'TXT_DIAGN', 'ORI_DIAG', 'CONCL')
  AND regexp_matches(lower(section_text), 'infecci[oó]|febre|fiebre')
GROUP BY ALL
ORDER BY creation_date DESC NULLS LAST, report_id, patient_ref, episode_ref
LIMIT 100
