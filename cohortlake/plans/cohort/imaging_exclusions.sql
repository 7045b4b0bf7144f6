WITH tidied AS (
    SELECT *, upper(regexp_replace(prov_ref, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g')) AS tidy FROM provisions
)
SELECT CASE WHEN prov_ref <> tidy THEN 'code_spelling'
            WHEN category IS DISTINCT FROM 6 THEN 'category'
            WHEN level_1_ref IS DISTINCT FROM 'DIM' THEN 'level_1'
            WHEN coalesce(level_2_ref, '') NOT IN ('039', '038') THEN 'level_2'
            WHEN start_date IS NULL THEN 'no_start'
            ELSE 'included' END AS reason,
       count(*) AS occurrences, count(DISTINCT patient_ref) AS patients
FROM tidied
WHERE tidy IN (SELECT code FROM code_sets WHERE set_name IN ('ct_abdominal', 'mri_abdominal'))
GROUP BY reason
