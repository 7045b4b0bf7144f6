WITH entries AS (
    SELECT patient_ref, episode_ref, min(start_date) AS icu_start
    FROM movements
    WHERE care_level_type_ref = 'ICU' AND episode_ref IS NOT NULL
    GROUP BY ALL
)
SELECT patient_ref, entries.episode_ref, rc_sap_ref, icu_start, count(*) AS n_readings,
       min(result_num) AS min_value, max(result_num) AS max_value, avg(result_num) AS mean_value,
       first(result_num ORDER BY result_date, result_num) AS first_reading
FROM entries JOIN measurements USING (patient_ref)
WHERE source = 'rc' AND rc_sap_ref IN ('TAS', 'TAD', 'FC', 'TEMP') AND isfinite(result_num)
  AND result_date >= icu_start AND result_date < icu_start + INTERVAL 24 HOUR
GROUP BY ALL
