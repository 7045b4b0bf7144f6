WITH moves AS (
    SELECT *, coalesce(end_date, TIMESTAMP '2026-07-01') AS until, date_sub('minute', start_date, until) AS minutes
    FROM movements
    WHERE place_ref IS NOT NULL AND until > start_date
      AND ou_loc_ref IN ('E073', 'I073') AND 2024 BETWEEN year(start_date) AND year(until)
),
spaced AS (
    SELECT *, epoch(start_date - lag(until) OVER (PARTITION BY episode_ref ORDER BY start_date, until)) AS gap
    FROM moves
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR abs(gap) >= 360) OVER episode AS stay_id
    FROM spaced
    WINDOW episode AS (PARTITION BY episode_ref ORDER BY start_date)
),
weighed AS (
    SELECT *, sum(minutes) OVER (PARTITION BY patient_ref, episode_ref, stay_id, ou_loc_ref) AS in_unit FROM numbered
),
stays AS (
    SELECT patient_ref, episode_ref, stay_id,
           first(ou_loc_ref ORDER BY in_unit DESC, start_date, ou_loc_ref) AS unit,
           min(start_date) AS admitted, max(end_date) AS discharge_date, max(until) AS ended,
           count(*) AS num_movements, count(DISTINCT ou_loc_ref) AS num_units_visited,
           max(if(ou_loc_ref = 'E073', in_unit, 0))::bigint AS minutes_e073,
           max(if(ou_loc_ref = 'I073', in_unit, 0))::bigint AS minutes_i073
    FROM weighed
    GROUP BY patient_ref, episode_ref, stay_id
)
SELECT patient_ref, episode_ref, stay_id, unit AS ou_loc_ref, admitted AS admission_date, discharge_date,
       ended AS effective_discharge_date, date_sub('hour', admitted, ended) AS hours_stay,
       hours_stay // 24 AS days_stay, date_sub('minute', admitted, ended) AS minutes_stay,
       if(discharge_date IS NULL, 'Yes', 'No') AS still_admitted, num_movements, num_units_visited,
       minutes_e073, minutes_i073, if(num_units_visited = 2, 'Yes', 'No') AS had_transfer, 2024 AS year_admission,
       (strftime(admitted, '%Y%m%d')::int - strftime(birth_date, '%Y%m%d')::int) // 10000 AS age_at_admission,
       coalesce(MAP {1: 'Male', 2: 'Female', 3: 'Other'}[sex], 'Not reported') AS sex,
       if(exitus_date BETWEEN admitted::date AND ended::date, 'Yes', 'No') AS exitus_during_stay, exitus_date
FROM stays LEFT JOIN demographics USING (patient_ref)
WHERE year(admitted) = 2024 AND EXISTS (
    SELECT 1 FROM medications m
    WHERE source = 'prescriptions' AND m.patient_ref = stays.patient_ref AND m.episode_ref = stays.episode_ref
      AND start_drug_date BETWEEN admitted AND ended
)
