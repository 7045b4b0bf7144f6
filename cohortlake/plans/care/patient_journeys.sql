WITH RECURSIVE used AS (
    SELECT * FROM episodes
    WHERE episode_type_ref IN ('EM', 'HOSP', 'HOSP_IQ', 'HOSP_RN', 'HAH')
      AND patient_ref IS NOT NULL AND start_date IS NOT NULL
),
links AS (
    SELECT a.episode_ref AS here, b.episode_ref AS there
    FROM used a JOIN used b USING (patient_ref)
    WHERE a.start_date BETWEEN b.end_date - INTERVAL 6 HOUR AND b.end_date + INTERVAL 6 HOUR
       OR b.start_date BETWEEN a.end_date - INTERVAL 6 HOUR AND a.end_date + INTERVAL 6 HOUR
),
reach(episode_ref, other) AS (
    SELECT episode_ref, episode_ref FROM used
    UNION
    SELECT episode_ref, there FROM reach JOIN links ON here = other
)
SELECT episode_ref, patient_ref, journey_id, count(*) OVER journey AS journey_episodes,
       min(start_date) OVER journey AS journey_start,
       if(bool_or(end_date IS NULL) OVER journey, NULL, max(end_date) OVER journey) AS journey_end
FROM used JOIN (SELECT episode_ref, min(other) AS journey_id FROM reach GROUP BY ALL) USING (episode_ref)
WINDOW journey AS (PARTITION BY journey_id)
