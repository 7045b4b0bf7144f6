SELECT DISTINCT patient_ref, episode_ref, diag_descr
FROM codings
WHERE source = 'diagnostics' AND contains(diag_descr, 'diabetes')
