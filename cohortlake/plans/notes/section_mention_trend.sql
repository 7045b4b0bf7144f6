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
SELECT date_trunc('month', creation_date)::date AS month, count(DISTINCT patient_ref) AS patients,
       count(DISTINCT episode_ref) AS episodes, count(DISTINCT report_id) AS reports
FROM flat
WHERE section_id IN ('MOTIV_CONS', 'MOTIV_CON2', 'PROC_ACTL', 'PROC_ACTL2', 'TXT_DIAGN', 'ORI_DIAG')
  AND regexp_matches(lower(section_text), 'dolor tor[aà]cic|dolor tor[aá]cico|chest pain')
GROUP BY ALL
