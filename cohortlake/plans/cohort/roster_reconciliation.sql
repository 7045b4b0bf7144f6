WITH anchored AS (
    SELECT *, CASE WHEN regexp_full_match(data_donacio, '\d{4}-\d\d-\d\d') AND data_donacio >= '0001'
                   THEN TRY_CAST(data_donacio AS date) END AS anchor
    FROM roster
)
SELECT line_no, nhc, anchor AS data_donacio,
       CASE WHEN nhc IS NULL THEN 'missing_id'
            WHEN nhc NOT IN (SELECT patient_ref FROM demographics) THEN 'unknown_patient'
            WHEN coalesce(anchored.data_donacio, '') = '' THEN 'missing_anchor'
            WHEN anchor IS NULL THEN 'bad_anchor'
            WHEN line_no > min(line_no) OVER (PARTITION BY nhc, anchor) THEN 'repeated_case'
            ELSE 'ok' END AS verdict
FROM anchored
