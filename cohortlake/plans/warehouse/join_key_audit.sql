WITH stacked(table_name, patient, episode) AS (
    SELECT 'movements', patient_ref, episode_ref FROM movements
    UNION ALL SELECT 'provisions', patient_ref, episode_ref FROM provisions
    UNION ALL SELECT source, patient_ref, episode_ref FROM measurements
    UNION ALL SELECT source, patient_ref, episode_ref FROM codings
    UNION ALL SELECT source, patient_ref, episode_ref FROM medications
    UNION ALL SELECT source, patient_ref, episode_ref FROM microbiology
)
SELECT table_name, count(*) AS n_rows, count(*) - count(episode) AS no_episode,
       count(episode) - count(episode_ref) AS unknown_episode,
       count(episode_ref) FILTER ((patient = patient_ref) IS NOT TRUE) AS patient_mismatch,
       count(*) FILTER (patient = patient_ref) AS linked, linked = 0 AS joins_nothing
FROM stacked LEFT JOIN episodes ON episode_ref = episode
GROUP BY table_name
