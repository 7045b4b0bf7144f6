WITH described(dictionary, code, text) AS (
    SELECT 'lab', lab_sap_ref, lab_descr FROM measurements WHERE source = 'labs'
    UNION ALL SELECT 'rc', rc_sap_ref, rc_descr FROM measurements WHERE source = 'rc'
    UNION ALL SELECT 'service', ou_med_ref, ou_med_descr FROM movements
    UNION ALL SELECT 'unit', ou_loc_ref, ou_loc_descr FROM movements
    UNION ALL SELECT 'diagnosis', code, diag_descr FROM codings WHERE source = 'diagnostics'
    UNION ALL SELECT 'provision', prov_ref, prov_descr FROM provisions
),
uses AS (SELECT *, count(*) AS n FROM described WHERE code IS NOT NULL GROUP BY ALL)
SELECT dictionary, code, first(text ORDER BY text IS NULL, n DESC, text) AS descr,
       count(text) AS n_descriptions, sum(n)::bigint AS n_rows
FROM uses
GROUP BY ALL
