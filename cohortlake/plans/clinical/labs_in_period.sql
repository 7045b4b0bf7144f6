SELECT patient_ref, episode_ref, lab_sap_ref, lab_descr, result_num, units, extrac_date
FROM measurements
WHERE source = 'labs' AND lab_sap_ref = 'LAB110' AND year(extrac_date) = 2024
