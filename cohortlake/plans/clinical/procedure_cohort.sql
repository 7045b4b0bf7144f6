SELECT match_mode, patient_ref, episode_ref, start_date, code, descr,
       count(*) AS occurrences,
       bool_or(class IS NOT DISTINCT FROM 'P') AS is_primary
FROM codings
JOIN (VALUES ('prefix', '^(50\.5|0FY0)'), ('substring', '50\.5|0FY0'), ('description', 'hígado|fetge'))
  AS modes (match_mode, pattern) ON regexp_matches(if(match_mode = 'description', descr, code), pattern)
WHERE source = 'procedures'
GROUP BY ALL
