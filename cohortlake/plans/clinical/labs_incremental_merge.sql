SELECT patient_ref, extrac_date, lab_sap_ref, episode_ref, result_num, result_txt, units, load_date
FROM measurements
WHERE source = 'labs' AND patient_ref IS NOT NULL AND extrac_date IS NOT NULL AND lab_sap_ref IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_ref, extrac_date, lab_sap_ref
    ORDER BY load_date DESC NULLS LAST, result_num DESC NULLS LAST, result_txt DESC NULLS LAST,
             units DESC NULLS LAST, episode_ref DESC NULLS LAST
)
