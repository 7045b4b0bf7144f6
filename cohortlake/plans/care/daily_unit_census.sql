SELECT ou_loc_ref, midnight::date AS census_date, count(DISTINCT patient_ref) AS patients,
       count(DISTINCT place_ref) AS beds
FROM movements
JOIN range(TIMESTAMP '2005-01-01', TIMESTAMP '2026-07-01', INTERVAL 1 DAY) AS calendar(midnight)
  ON start_date <= midnight AND midnight < coalesce(end_date, TIMESTAMP '2026-07-01')
WHERE patient_ref IS NOT NULL AND ou_loc_ref IS NOT NULL AND place_ref IS NOT NULL
GROUP BY ALL
