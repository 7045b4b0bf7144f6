WITH recorded AS (
    SELECT atc_ref, coalesce(prn = 'X', false) AS as_needed, coalesce(given = 'X', false) AS held,
           if(held, not_given_reason_ref, NULL) AS reason,
           count(reason) OVER (PARTITION BY atc_ref, as_needed, reason) AS uses
    FROM medications
    WHERE source = 'administrations'
)
SELECT atc_ref, as_needed, count(*) AS doses, count(*) FILTER (held) AS withheld,
       withheld / doses AS withheld_share, first(reason ORDER BY uses DESC, reason) AS top_reason
FROM recorded
GROUP BY atc_ref, as_needed
