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
SELECT count(*) AS cases, min(first_day) AS start_min, max(last_day) AS start_max FROM cases
