WITH flat AS (
    SELECT * EXCLUDE (sections), generate_subscripts(sections, 1)::int AS section_pos,
           unnest(sections, recursive := true)
    FROM clinical_reports
)
SELECT DISTINCT id AS report_id, version, section_pos, patient_ref, episode_ref, section_id,
       section_text[:1000] AS section_snippet
FROM flat
WHERE contains(lower(section_text), 'diabet')
  AND NOT regexp_matches(lower(section_text), '(no|sense|sin) diabet')
