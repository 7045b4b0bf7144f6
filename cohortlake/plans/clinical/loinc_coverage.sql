SELECT lab_sap_ref, loinc_code, c.units AS canonical_units, count(*) AS n_results,
       count(*) FILTER (m.units <> c.units) AS in_other_units, count(*) - count(m.units) AS without_units
FROM measurements m LEFT JOIN code_sets c ON set_name = 'lab_loinc' AND code = lab_sap_ref
WHERE source = 'labs'
GROUP BY ALL
