SELECT patient_ref, episode_ref, extrac_date, lab_sap_ref, result_num, m.units, loinc_code,
       c.units AS canonical_units, m.units <> c.units AS units_differ
FROM measurements m LEFT JOIN code_sets c ON set_name = 'lab_loinc' AND code = lab_sap_ref
WHERE source = 'labs'
