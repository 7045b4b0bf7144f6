WITH moves AS (
    SELECT *, coalesce(end_date, TIMESTAMP '2026-07-01') AS until, date_sub('minute', start_date, until) AS minutes
    FROM movements
    WHERE place_ref IS NOT NULL AND until > start_date
      AND episode_ref IS NOT NULL AND ou_loc_ref IS NOT NULL
),
spaced AS (
    SELECT *, epoch(start_date - lag(until) OVER (PARTITION BY episode_ref ORDER BY start_date, until)) AS gap
    FROM moves
),
numbered AS (
    SELECT *, count(*) FILTER (gap IS NULL OR abs(gap) >= 360) OVER episode AS stay_id
    FROM spaced
    WINDOW episode AS (PARTITION BY episode_ref ORDER BY start_date)
)
SELECT episode_ref, stay_id, ou_loc_ref, place_ref, start_date, end_date, count(*) AS copies
FROM numbered
GROUP BY ALL
