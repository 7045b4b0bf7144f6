WITH labs AS (SELECT * EXCLUDE (ou_loc_ref) FROM measurements WHERE source = 'labs'),
places AS (
    SELECT DISTINCT ON (patient_ref, episode_ref, extrac_date)
           patient_ref, episode_ref, extrac_date, ou_loc_ref, care_level_type_ref
    FROM labs JOIN movements USING (patient_ref, episode_ref)
    WHERE start_date <= extrac_date AND extrac_date < coalesce(end_date, TIMESTAMP '2026-07-01')
    ORDER BY start_date DESC, ou_loc_ref NULLS LAST, care_level_type_ref NULLS LAST
)
SELECT patient_ref, episode_ref, extrac_date, lab_sap_ref, result_num, episode_type_ref, ou_loc_ref,
       care_level_type_ref
FROM labs
LEFT JOIN episodes USING (patient_ref, episode_ref)
LEFT JOIN places USING (patient_ref, episode_ref, extrac_date)
