WITH timed AS (
    SELECT *, (epoch_us(coalesce(end_date, TIMESTAMP '2026-07-01')) - epoch_us(start_date)) / 3600e6 AS hours
    FROM medications
    WHERE patient_ref IS NOT NULL AND treatment_ref IS NOT NULL
)
SELECT patient_ref, treatment_ref,
       count(DISTINCT drug_ref) FILTER (source = 'prescriptions') AS products,
       count(*) FILTER (source = 'administrations' AND given IS DISTINCT FROM 'X') AS doses_given,
       count(*) FILTER (source = 'administrations' AND given = 'X') AS doses_withheld,
       count(*) FILTER (source = 'perfusions') AS perfusion_segments,
       coalesce(
           sum(infusion_rate::double * hours)
               FILTER (source = 'perfusions' AND isfinite(infusion_rate) AND infusion_rate > 0 AND hours > 0),
           0
       ) AS infused_ml
FROM timed
GROUP BY patient_ref, treatment_ref
HAVING bool_or(source = 'prescriptions')
