WITH in_bed AS (
    SELECT as_of, patient_ref, episode_ref, ou_loc_ref, place_ref
    FROM generate_series(TIMESTAMP '2024-01-01 08:00:00', TIMESTAMP '2026-08-01 08:00:00', INTERVAL 1 MONTH) AS t (as_of)
    JOIN movements ON start_date <= as_of AND (end_date IS NULL OR end_date > as_of)
    WHERE patient_ref IS NOT NULL AND place_ref IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY as_of, patient_ref ORDER BY start_date DESC, place_ref, episode_ref, ou_loc_ref) = 1
)
SELECT b.*,
       (SELECT count(DISTINCT atc_ref) FROM medications AS m
        WHERE m.patient_ref = b.patient_ref AND m.episode_ref = b.episode_ref AND source = 'prescriptions'
          AND atc_ref LIKE 'J01%' AND start_drug_date <= as_of
          AND (end_drug_date IS NULL OR end_drug_date > as_of)) AS antibacterials,
       EXISTS (SELECT 1 FROM microbiology AS c
               WHERE c.patient_ref = b.patient_ref AND c.episode_ref = b.episode_ref AND source = 'micro'
                 AND positive = 'X' AND extrac_date BETWEEN as_of - INTERVAL 168 HOUR AND as_of) AS positive_culture
FROM in_bed AS b
