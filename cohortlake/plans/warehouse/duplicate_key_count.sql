WITH keyed(name, key) AS (
    SELECT 'roster', nhc::text FROM roster
    UNION ALL SELECT 'demographics', patient_ref::text FROM demographics
    UNION ALL SELECT 'episodes', episode_ref::text FROM episodes
    UNION ALL SELECT 'movements', episode_ref || '|' || start_date FROM movements
    UNION ALL SELECT 'provisions', accession_number FROM provisions
    UNION ALL SELECT source, patient_ref || '|' || extrac_date || '|' || lab_sap_ref FROM measurements
              WHERE source = 'labs'
    UNION ALL SELECT source, patient_ref || '|' || treatment_ref FROM medications WHERE source = 'prescriptions'
    UNION ALL SELECT 'clinical_reports', id || '|' || version FROM clinical_reports
),
sized AS (SELECT *, count(key) OVER (PARTITION BY name, key) AS size FROM keyed),
names(table_name) AS (
    VALUES ('roster'), ('demographics'), ('episodes'), ('movements'), ('provisions'), ('labs'), ('prescriptions'),
           ('clinical_reports')
)
SELECT table_name, count(name) AS n_rows, count(name) - count(key) AS incomplete_keys,
       count(key) - count(DISTINCT key) AS repeats, coalesce(max(size), 0) AS most_rows_per_key
FROM names LEFT JOIN sized ON name = table_name
GROUP BY table_name
