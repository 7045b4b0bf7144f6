WITH kept AS (
    SELECT *, year(extrac_date)::int AS sample_year
    FROM microbiology
    WHERE source = 'antibiograms' AND sensitivity IN ('S', 'R')
      AND COLUMNS(['patient_ref', 'extrac_date', 'antibiogram_ref', 'micro_ref', 'antibiotic_ref']) IS NOT NULL
    QUALIFY antibiogram_ref = first_value(antibiogram_ref) OVER (
        PARTITION BY patient_ref, micro_ref, sample_year ORDER BY extrac_date, antibiogram_ref
    )
)
SELECT sample_year, micro_ref, antibiotic_ref, count(DISTINCT patient_ref) AS tested,
       count(DISTINCT patient_ref) FILTER (sensitivity = 'R') AS resistant, resistant / tested AS resistant_share
FROM kept
GROUP BY sample_year, micro_ref, antibiotic_ref
