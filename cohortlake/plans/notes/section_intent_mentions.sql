WITH flat AS (SELECT *, unnest(sections, recursive := true) FROM clinical_reports)
SELECT set_name AS section_group, count(DISTINCT id) AS reports,
       count(DISTINCT patient_ref) AS patients, count(DISTINCT episode_ref) AS episodes
FROM code_sets
LEFT JOIN flat ON section_id = code AND regexp_matches(lower(section_text), 'infecci[oó]|febre|fiebre')
WHERE kind = 'section'
GROUP BY set_name
