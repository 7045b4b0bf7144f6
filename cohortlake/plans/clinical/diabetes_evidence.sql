WITH texts AS (SELECT patient_ref, lower(unnest(sections).section_text) AS text FROM clinical_reports),
evidence(patient_ref, kind) AS (
    SELECT patient_ref, 'code' FROM codings WHERE source = 'diagnostics' AND code[:3] IN ('250', 'E10', 'E11')
    UNION
    SELECT patient_ref, 'drug' FROM medications WHERE source = 'prescriptions' AND atc_ref LIKE 'A10%'
    UNION
    SELECT TRY_CAST(patient_ref AS bigint), 'note' FROM texts
    WHERE regexp_full_match(patient_ref, '\d+')
      AND contains(text, 'diabet') AND NOT regexp_matches(text, '(no|sense|sin) diabet')
)
SELECT patient_ref, bool_or(kind = 'code') AS coded, bool_or(kind = 'drug') AS treated,
       bool_or(kind = 'note') AS mentioned, count(*)::int AS n_sources
FROM evidence
WHERE patient_ref IS NOT NULL
GROUP BY patient_ref
