WITH readings AS (
    SELECT patient_ref, result_date, rc_sap_ref, result_num FROM measurements WHERE source = 'rc'
),
chosen AS (
    SELECT patient_ref, result_date, count(*) AS candidates,
           first(episode_ref ORDER BY start_date DESC, episode_ref DESC) AS episode_ref
    FROM (SELECT DISTINCT patient_ref, result_date FROM readings) JOIN episodes USING (patient_ref)
    WHERE episode_type_ref IN ('EM', 'HOSP', 'HOSP_IQ', 'HOSP_RN', 'HAH')
      AND start_date <= result_date AND result_date < coalesce(end_date, TIMESTAMP '2026-07-01')
    GROUP BY patient_ref, result_date
)
SELECT readings.*, episode_ref, coalesce(candidates, 0) AS n_candidates
FROM readings LEFT JOIN chosen USING (patient_ref, result_date)
