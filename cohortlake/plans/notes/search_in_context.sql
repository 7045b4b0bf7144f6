WITH flat AS (
    SELECT id, version, generate_subscripts(sections, 1)::int AS section_pos, unnest(sections, recursive := true)
    FROM clinical_reports
),
found AS (
    SELECT *, regexp_extract_all(lower(section_text), 'endoftalmitis|endophthalmitis') AS matches,
           strpos(lower(section_text), matches[1])::int AS match_start
    FROM flat
)
SELECT DISTINCT id AS report_id, version, section_pos, section_id, len(matches)::int AS n_matches, match_start,
       section_text[greatest(match_start - 80, 1):match_start + length(matches[1]) + 79] AS context
FROM found
WHERE len(matches) > 0
