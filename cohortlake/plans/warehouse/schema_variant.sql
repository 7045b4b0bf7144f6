SELECT episode_ref AS episode_sap, patient_ref AS nhc, episode_type_ref, episodes.start_date,
       count(accession_number) AS n_provisions, true AS used_fallback
FROM episodes LEFT JOIN provisions USING (patient_ref, episode_ref)
GROUP BY ALL
