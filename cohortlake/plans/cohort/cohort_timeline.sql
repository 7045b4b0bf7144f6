WITH stacked(patient_ref, episode_ref, kind, event_time, code, result_num) AS (
    SELECT patient_ref, episode_ref, 'episodes', start_date, episode_type_ref, NULL::double FROM episodes
    UNION ALL
    SELECT patient_ref, episode_ref, 'provisions', start_date, prov_ref, NULL FROM provisions
    UNION ALL
    SELECT patient_ref, episode_ref, source, if(source = 'diagnostics', diag_date, start_date), code, NULL
    FROM codings WHERE source IN ('diagnostics', 'procedures')
    UNION ALL
    SELECT patient_ref, episode_ref, source, start_drug_date, atc_ref, NULL
    FROM medications WHERE source = 'prescriptions'
    UNION ALL
    SELECT patient_ref, episode_ref, source, extrac_date, lab_sap_ref, result_num
    FROM measurements WHERE source = 'labs'
    UNION ALL
    SELECT patient_ref, episode_ref, source, result_date, rc_sap_ref, result_num
    FROM measurements WHERE source = 'rc'
)
SELECT *,
       dense_rank() OVER timeline AS moment_no,
       date_sub(
           'second',
           max(event_time) OVER (timeline RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP),
           event_time
       ) AS seconds_since_previous
FROM stacked
WHERE event_time IS NOT NULL AND patient_ref IN (SELECT nhc FROM roster)
WINDOW timeline AS (PARTITION BY patient_ref ORDER BY event_time)
