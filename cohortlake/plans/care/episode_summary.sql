WITH coded AS (
    SELECT patient_ref, episode_ref, min(code) FILTER (source = 'diagnostics' AND class = 'P') AS primary_code,
           count(DISTINCT code) FILTER (source = 'diagnostics') AS codes,
           count(*) FILTER (source = 'procedures') AS n
    FROM codings GROUP BY ALL
),
drugs AS (
    SELECT patient_ref, episode_ref, count(DISTINCT treatment_ref) AS n
    FROM medications WHERE source = 'prescriptions' GROUP BY ALL
),
labs AS (SELECT patient_ref, episode_ref, count(*) AS n FROM measurements WHERE source = 'labs' GROUP BY ALL),
imaging AS (SELECT patient_ref, episode_ref, count(*) AS n FROM provisions WHERE category = 6 GROUP BY ALL),
cultures AS (
    SELECT patient_ref, episode_ref, count(*) AS n
    FROM microbiology WHERE source = 'micro' AND positive = 'X' GROUP BY ALL
)
SELECT episode_ref, patient_ref, episode_type_ref, primary_code, coalesce(codes, 0) AS diagnosis_codes,
       coalesce(drugs.n, 0) AS treatments, coalesce(coded.n, 0) AS n_procedures, coalesce(labs.n, 0) AS lab_results,
       coalesce(imaging.n, 0) AS imaging_studies, coalesce(cultures.n, 0) AS positive_cultures
FROM episodes
LEFT JOIN coded USING (patient_ref, episode_ref)
LEFT JOIN drugs USING (patient_ref, episode_ref)
LEFT JOIN labs USING (patient_ref, episode_ref)
LEFT JOIN imaging USING (patient_ref, episode_ref)
LEFT JOIN cultures USING (patient_ref, episode_ref)
