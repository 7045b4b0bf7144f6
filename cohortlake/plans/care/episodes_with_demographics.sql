SELECT patient_ref, episode_ref, episode_type_ref, start_date, end_date, birth_date, sex, natio_descr
FROM episodes JOIN demographics USING (patient_ref)
