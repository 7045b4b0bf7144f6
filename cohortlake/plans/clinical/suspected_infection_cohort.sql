WITH cultures AS (
    SELECT patient_ref, episode_ref, extrac_date AS culture_date,
           bool_or(positive IS NOT DISTINCT FROM 'X') AS culture_positive
    FROM microbiology WHERE source = 'micro' GROUP BY ALL
),
doses AS (
    SELECT DISTINCT patient_ref, episode_ref, administration_date AS dose_date, atc_ref
    FROM medications WHERE source = 'administrations' AND atc_ref LIKE 'J01%' AND given IS DISTINCT FROM 'X'
)
SELECT episode_ref, patient_ref, least(culture_date, dose_date) AS onset_date, culture_date, dose_date, atc_ref,
       culture_positive, coalesce(onset_date > start_date + INTERVAL 48 HOUR, false) AS hospital_onset
FROM episodes JOIN cultures USING (patient_ref, episode_ref) JOIN doses USING (patient_ref, episode_ref)
WHERE dose_date BETWEEN culture_date - INTERVAL 24 HOUR AND culture_date + INTERVAL 72 HOUR
QUALIFY row_number() OVER (PARTITION BY episode_ref ORDER BY onset_date, culture_date, dose_date, atc_ref) = 1
