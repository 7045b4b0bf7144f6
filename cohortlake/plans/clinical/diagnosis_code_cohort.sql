SELECT match_mode, patient_ref, episode_ref,
       string_agg(DISTINCT code, '|' ORDER BY code) AS codes,
       count(*) AS occurrences,
       min(diag_date) AS first_diag_date,
       bool_or(class IS NOT DISTINCT FROM 'P') AS is_primary
FROM codings
JOIN (VALUES ('prefix', '^(250|E10|E11)'), ('substring', '250|E10|E11')) AS modes (match_mode, pattern)
  ON regexp_matches(code, pattern)
WHERE source = 'diagnostics'
GROUP BY ALL
