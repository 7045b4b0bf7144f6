WITH siblings(dataset, table_name) AS (
    VALUES ('measurements', 'labs'), ('measurements', 'rc'), ('codings', 'diagnostics'), ('codings', 'procedures'),
           ('medications', 'prescriptions'), ('medications', 'administrations'), ('medications', 'perfusions'),
           ('microbiology', 'micro'), ('microbiology', 'antibiograms')
),
shared(dataset, table_name, patient, loaded) AS (
    SELECT 'measurements', source, patient_ref, load_date FROM measurements
    UNION ALL SELECT 'codings', source, patient_ref, load_date FROM codings
    UNION ALL SELECT 'medications', source, patient_ref, load_date FROM medications
    UNION ALL SELECT 'microbiology', source, patient_ref, load_date FROM microbiology
),
stored(name, patient, loaded) AS (
    SELECT table_name, patient::text, loaded FROM shared JOIN siblings USING (dataset, table_name)
    UNION ALL SELECT 'demographics', patient_ref::text, load_date FROM demographics
    UNION ALL SELECT 'exitus', patient_ref::text, load_date FROM demographics WHERE exitus_date IS NOT NULL
    UNION ALL SELECT 'episodes', patient_ref::text, load_date FROM episodes
    UNION ALL SELECT 'movements', patient_ref::text, load_date FROM movements
    UNION ALL SELECT 'provisions', patient_ref::text, NULL FROM provisions
    UNION ALL SELECT 'clinical_reports', patient_ref, NULL FROM clinical_reports
),
names AS (
    SELECT table_name FROM siblings
    UNION ALL
    SELECT unnest(['demographics', 'exitus', 'episodes', 'movements', 'provisions', 'clinical_reports'])
)
SELECT table_name, count(name) AS n_rows, count(DISTINCT patient) AS patients,
       count(name) - count(patient) AS rows_without_patient, max(loaded) AS last_load
FROM names LEFT JOIN stored ON name = table_name
GROUP BY table_name
