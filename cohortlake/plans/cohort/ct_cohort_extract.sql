WITH listed AS (
    SELECT nhc, regexp_replace(status, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS status
    FROM roster
    WHERE nhc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY line_no) = 1
),
group_years(status, first_year, last_year) AS (VALUES ('CRC', 2006, 2026), ('LynchP', 2020, 2024)),
ct AS (
    SELECT * FROM provisions
    WHERE category = 6 AND level_1_ref = 'DIM' AND level_2_ref = '039'
      AND prov_ref IN (SELECT code FROM code_sets WHERE set_name = 'ct_abdominal')
)
SELECT status AS estado, nhc, birth_date AS fecha_nacimiento,
       MAP {1: 'Hombre', 2: 'Mujer', 3: 'Otro'}[sex] AS sexo, episode_ref AS episodio_sap,
       start_date::date AS fecha_prueba, strftime(start_date, '%H:%M:%S') AS hora_prueba,
       prov_ref AS prestacion, prov_descr AS descripcion, accession_number
FROM listed
JOIN group_years USING (status)
LEFT JOIN ct ON ct.patient_ref = nhc AND year(start_date) BETWEEN first_year AND last_year
LEFT JOIN demographics ON demographics.patient_ref = nhc
