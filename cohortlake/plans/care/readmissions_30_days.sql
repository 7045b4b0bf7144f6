WITH admissions AS (
    SELECT * FROM episodes WHERE episode_type_ref IN ('HOSP', 'HOSP_IQ') AND patient_ref IS NOT NULL
)
SELECT d.episode_ref, d.patient_ref, d.end_date AS discharge_date, n.episode_ref AS next_episode_ref,
       (n.start_date::date - d.end_date::date)::int AS days_to_next,
       coalesce(days_to_next <= 30, false) AS readmitted,
       coalesce(exitus_date - d.end_date::date BETWEEN 0 AND 30, false) AS died_30_days
FROM admissions d
LEFT JOIN demographics USING (patient_ref)
LEFT JOIN admissions n ON n.patient_ref = d.patient_ref AND n.start_date > d.end_date
WHERE d.end_date >= d.start_date
QUALIFY row_number() OVER (PARTITION BY d.episode_ref ORDER BY n.start_date, n.episode_ref) = 1
