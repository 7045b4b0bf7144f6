WITH organs(organ, pattern) AS (
    VALUES ('heart', '^(37\.51|02YA)'), ('liver', '^(50\.5|0FY0)'), ('kidney', '^(55\.6|0TY0|0TY1)')
),
followed AS (
    SELECT organ, coalesce(exitus_date <= DATE '2026-07-01', false) AS died,
           (if(died, exitus_date, DATE '2026-07-01') - min(start_date)::date)::int AS days
    FROM codings JOIN organs ON regexp_matches(code, pattern) JOIN demographics USING (patient_ref)
    WHERE source = 'procedures' AND start_date IS NOT NULL
    GROUP BY organ, patient_ref, exitus_date
),
steps AS (
    SELECT organ, days,
           (SELECT count(*) FROM followed f WHERE f.organ = d.organ AND f.days >= d.days) AS at_risk,
           count(*) AS deaths
    FROM followed d
    WHERE died AND days >= 0
    GROUP BY organ, days
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY organ ORDER BY days) AS survival FROM steps
