SELECT patient_ref, episodes.episode_ref, rc_sap_ref, rc_descr, result_num, units, result_date
FROM episodes JOIN measurements USING (patient_ref)
WHERE episode_type_ref = 'HOSP' AND year(start_date) = 2024
  AND source = 'rc' AND rc_sap_ref IN ('TAS', 'TAD', 'FC', 'TEMP')
  AND start_date <= result_date AND result_date < coalesce(end_date, TIMESTAMP '2026-07-01')
