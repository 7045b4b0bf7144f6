WITH has AS (
    SELECT DISTINCT patient_ref, code[:3] AS category
    FROM codings
    WHERE source = 'diagnostics' AND patient_ref IS NOT NULL AND code IS NOT NULL
),
counted AS (SELECT *, count(*) OVER (PARTITION BY category) AS patients FROM has)
SELECT a.category AS category_a, b.category AS category_b, count(*) AS patients_both,
       a.patients AS patients_a, b.patients AS patients_b,
       count(*) * (SELECT count(DISTINCT patient_ref) FROM has) / (a.patients * b.patients) AS lift
FROM counted a JOIN counted b ON a.patient_ref = b.patient_ref AND a.category < b.category
GROUP BY a.category, b.category, a.patients, b.patients
HAVING count(*) >= 5
