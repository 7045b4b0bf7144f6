SELECT v.episode_ref AS emergency_ref, v.patient_ref, a.episode_ref AS admission_ref,
       a.episode_type_ref AS admission_type, date_sub('minute', v.end_date, a.start_date) AS gap_minutes
FROM episodes v
LEFT JOIN episodes a
  ON a.patient_ref = v.patient_ref AND a.episode_type_ref IN ('HOSP', 'HOSP_IQ', 'HOSP_RN', 'HAH')
 AND a.start_date BETWEEN v.end_date - INTERVAL 6 HOUR AND v.end_date + INTERVAL 6 HOUR
WHERE v.episode_type_ref = 'EM'
QUALIFY 1 = row_number() OVER (
    PARTITION BY v.episode_ref ORDER BY abs(epoch_us(a.start_date) - epoch_us(v.end_date)), a.episode_ref
)
