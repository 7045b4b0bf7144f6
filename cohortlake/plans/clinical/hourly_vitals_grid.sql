WITH stays AS (
    SELECT episode_ref, patient_ref, start_date, coalesce(end_date, TIMESTAMP '2026-07-01') AS end_date
    FROM episodes WHERE episode_type_ref IN ('HOSP', 'HOSP_IQ', 'HOSP_RN')
),
measured AS (
    SELECT s.episode_ref, date_sub('hour', start_date, result_date) AS hour_no, count(*) AS readings,
           median(result_num) FILTER (rc_sap_ref = 'TAS') AS tas, median(result_num) FILTER (rc_sap_ref = 'TAD') AS tad,
           median(result_num) FILTER (rc_sap_ref = 'FC') AS fc, median(result_num) FILTER (rc_sap_ref = 'TEMP') AS temp
    FROM stays AS s
    JOIN measurements AS m ON m.patient_ref = s.patient_ref AND result_date >= start_date AND result_date < end_date
    WHERE source = 'rc' AND isfinite(result_num) AND rc_sap_ref IN ('TAS', 'TAD', 'FC', 'TEMP')
    GROUP BY ALL
),
hours AS (SELECT DISTINCT episode_ref, unnest(range(hour_no, hour_no + 7)) AS hour_no FROM measured)
SELECT episode_ref, hour_no, patient_ref, start_date + to_hours(hour_no) AS hour_start,
       last_value(m.tas IGNORE NULLS) OVER recent AS tas, last_value(m.tad IGNORE NULLS) OVER recent AS tad,
       last_value(m.fc IGNORE NULLS) OVER recent AS fc, last_value(m.temp IGNORE NULLS) OVER recent AS temp,
       coalesce(readings, 0) AS n_readings
FROM hours JOIN stays USING (episode_ref) LEFT JOIN measured AS m USING (episode_ref, hour_no)
WHERE hour_start < end_date
WINDOW recent AS (PARTITION BY episode_ref ORDER BY hour_no RANGE 6 PRECEDING)
