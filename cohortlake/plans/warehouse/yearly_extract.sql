WITH ct AS (
    SELECT * FROM provisions
    WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039'
      AND prov_ref IN (SELECT code FROM code_sets WHERE set_name = 'ct_abdominal')
)
SELECT accession_number, year(start_date)::int AS extract_year, patient_ref, episode_ref, prov_ref, prov_descr,
       start_date
FROM ct
WHERE extract_year BETWEEN 2006 AND 2026
