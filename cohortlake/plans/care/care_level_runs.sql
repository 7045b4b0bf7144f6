WITH moves AS (
    SELECT *, row_number() OVER episode AS position,
           lag(care_level_type_ref) OVER episode IS DISTINCT FROM care_level_type_ref AS changes
    FROM movements
    WHERE episode_ref IS NOT NULL AND start_date IS NOT NULL
    WINDOW episode AS (
        PARTITION BY episode_ref ORDER BY start_date, end_date NULLS LAST, care_level_type_ref NULLS LAST
    )
),
numbered AS (
    SELECT *, count(*) FILTER (position = 1 OR changes) OVER (PARTITION BY episode_ref ORDER BY position) AS run_no
    FROM moves
)
SELECT episode_ref, run_no, care_level_type_ref, min(start_date) AS start_date,
       if(bool_or(end_date IS NULL), NULL, max(end_date)) AS end_date, count(*) AS n_movements
FROM numbered
GROUP BY ALL
