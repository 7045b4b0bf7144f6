WITH kinds(tipo_trasplante, pattern) AS (
    VALUES ('Trasplante cardiaco', '^(37\.51|02YA)'),
           ('Trasplante de cornea', '^11\.6'),
           ('Trasplante de medula osea/celulas madre', '^41\.0'),
           ('Trasplante de pancreas', '^(52\.8|0FYG)'),
           ('Trasplante hepatico', '^(50\.5|0FY0)'),
           ('Trasplante renal', '^(55\.6|0TY0|0TY1)')
),
transplants AS (
    SELECT DISTINCT tipo_trasplante, year(start_date) AS year, patient_ref
    FROM codings JOIN kinds ON regexp_matches(code, pattern)
    WHERE source = 'procedures' AND year BETWEEN 2015 AND 2024
)
PIVOT transplants
ON year IN (2015, 2016, 2017, 2018, 2019, 2020, 2021, 2022, 2023, 2024)
USING count(patient_ref)
