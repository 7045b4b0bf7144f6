WITH listed AS (
    SELECT nhc, regexp_replace(status, '^[\pZ\x09-\x0D\x85]+|[\pZ\x09-\x0D\x85]+$', '', 'g') AS estado,
           TRY_CAST(regexp_extract(data_donacio, '^\d{4}-\d\d-\d\d$') AS date) AS anchor
    FROM roster WHERE nhc IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nhc ORDER BY line_no) = 1
),
measured AS (
    SELECT estado, (anchor - birth_date) / 365.25::double AS age,
           CASE WHEN sex = 2 THEN 1 WHEN sex IN (1, 3) THEN 0 END::double AS female,
           (EXISTS (SELECT 1 FROM codings AS c WHERE c.patient_ref = nhc AND source = 'diagnostics'
                    AND regexp_matches(code, '^(250|E10|E11)') AND diag_date < anchor))::int::double AS diabetes,
           (SELECT count(*) FROM episodes AS e WHERE e.patient_ref = nhc AND episode_type_ref IN ('HOSP', 'HOSP_IQ')
            AND start_date >= anchor - 365 AND start_date < anchor)::double AS admissions
    FROM listed LEFT JOIN demographics ON patient_ref = nhc
    WHERE estado IN ('CRC', 'LynchP') AND year(anchor) >= 1
),
described AS (
    SELECT estado, variable, count(value) AS n, count(*) - count(value) AS missing, avg(value) AS mean,
           stddev_samp(value) AS sd, quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3
    FROM measured UNPIVOT INCLUDE NULLS (value FOR variable IN (age, female, diabetes, admissions)) GROUP BY ALL
)
SELECT own.*, (own.mean - other.mean) / nullif(sqrt((own.sd * own.sd + other.sd * other.sd) / 2), 0) AS smd
FROM described AS own LEFT JOIN described AS other ON own.variable = other.variable AND own.estado <> other.estado
