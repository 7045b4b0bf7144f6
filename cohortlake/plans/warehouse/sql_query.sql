SELECT episode_type_ref, count(*) AS n_provisions, count(DISTINCT episode_ref) AS n_episodes,
       count(DISTINCT patient_ref) AS n_patients
FROM provisions JOIN episodes USING (patient_ref, episode_ref)
WHERE contains(prov_descr, 'd''alta') AND year(provisions.start_date) = 2024
GROUP BY episode_type_ref
