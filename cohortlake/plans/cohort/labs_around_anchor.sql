WITH anchored AS (
    SELECT *, CASE WHEN regexp_full_match(data_donacio, '\d{4}-\d\d-\d\d') AND data_donacio >= '0001'
                   THEN TRY_CAST(data_donacio AS date) END AS anchor
    FROM roster
),
cases AS (
    SELECT *, (anchor - INTERVAL 6 MONTH)::date AS first_day, (anchor + INTERVAL 6 MONTH)::date AS last_day
    FROM anchored
    WHERE nhc IS NOT NULL AND anchor IS NOT NULL
)
SELECT line_no, lab_sap_ref, nhc, count(*) OVER (PARTITION BY line_no, lab_sap_ref) AS n_results,
       extrac_date, result_num, units
FROM cases JOIN measurements ON patient_ref = nhc AND extrac_date::date BETWEEN first_day AND last_day
WHERE source = 'labs' AND lab_sap_ref IS NOT NULL AND isfinite(result_num)
QUALIFY 1 = row_number() OVER (
    PARTITION BY line_no, lab_sap_ref
    ORDER BY abs(epoch_us(extrac_date) - epoch_us(anchor)), extrac_date,
             load_date DESC NULLS LAST, result_num DESC, units DESC NULLS LAST
)
