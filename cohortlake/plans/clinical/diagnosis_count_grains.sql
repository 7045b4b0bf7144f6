SELECT match_mode, poa, count(*) AS occurrences, count(DISTINCT episode_ref) AS episodes,
       count(DISTINCT patient_ref) AS patients
FROM codings
JOIN (VALUES ('prefix', '^(250|E10|E11)'), ('substring', '250|E10|E11')) AS modes(match_mode, pattern)
  ON regexp_matches(code, pattern)
WHERE source = 'diagnostics'
GROUP BY ALL
