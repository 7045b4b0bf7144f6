WITH lifted AS (SELECT id, patient_ref, demographic_data.* FROM clinical_reports),
parsed AS (
    SELECT *, try_strptime(birth_date, '%d.%m.%Y')::date AS born FROM lifted
    WHERE regexp_full_match(birth_date, '\d\d?\.\d\d?\.\d{4}')
)
SELECT id AS report_id, patient_ref, born AS birth_date,
       (20260701 - strftime(born, '%Y%m%d')::int) // 10000 AS age_years, sex, postal_code, nation
FROM parsed
WHERE year(born) > 0
