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
),
steps(step_no, step, remaining) AS (
    SELECT 1, 'listed', count(*) FROM roster
    UNION ALL SELECT 2, 'has_id', count(nhc) FROM roster
    UNION ALL SELECT 3, 'first_line_of_patient', count(*) FROM listed
    UNION ALL SELECT 4, 'in_a_group', count(*) FROM listed JOIN group_years USING (status)
    UNION ALL
    SELECT 5, 'has_ct', count(DISTINCT nhc)
    FROM listed JOIN group_years USING (status)
    JOIN ct ON patient_ref = nhc AND year(start_date) BETWEEN first_year AND last_year
)
SELECT *, coalesce(lag(remaining) OVER (ORDER BY step_no) - remaining, 0) AS removed FROM steps
