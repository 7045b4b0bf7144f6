WITH days AS (
    SELECT patient_ref, atc_ref, administration_date::date AS day, count(*) AS n
    FROM medications
    WHERE source = 'administrations' AND patient_ref IS NOT NULL AND administration_date IS NOT NULL
      AND atc_ref LIKE 'J01%' AND given IS DISTINCT FROM 'X'
    GROUP BY ALL
),
starts AS (
    SELECT patient_ref, atc_ref, day AS first_day FROM days
    EXCEPT SELECT patient_ref, atc_ref, day + 1 FROM days
)
SELECT d.patient_ref, d.atc_ref, first_day, max(day) AS last_day, count(*)::int AS therapy_days,
       sum(n)::bigint AS doses
FROM days d ASOF JOIN starts s ON d.patient_ref = s.patient_ref AND d.atc_ref = s.atc_ref AND day >= first_day
GROUP BY ALL
