WITH described(lookup, code, descr, term) AS (
    SELECT 'lab', lab_sap_ref, lab_descr, 'urea' FROM measurements WHERE source = 'labs'
    UNION ALL
    SELECT 'rc', rc_sap_ref, rc_descr, 'presi' FROM measurements WHERE source = 'rc'
    UNION ALL
    SELECT 'service', ou_med_ref, ou_med_descr, 'cardiolog' FROM movements
    UNION ALL
    SELECT 'unit', ou_loc_ref, ou_loc_descr, 'uci' FROM movements
    UNION ALL
    SELECT 'diagnosis', code, diag_descr, 'diabet' FROM codings WHERE source = 'diagnostics'
    UNION ALL
    SELECT 'procedure', code, descr, 'trasplant' FROM codings WHERE source = 'procedures'
    UNION ALL
    SELECT 'drug', drug_ref, drug_descr, 'omeprazol' FROM medications WHERE source = 'prescriptions'
    UNION ALL
    SELECT 'provision', prov_ref, prov_descr, 'TC' FROM provisions
    UNION ALL
    SELECT 'organism', micro_ref, micro_descr, 'coli' FROM microbiology WHERE source = 'micro'
    UNION ALL
    SELECT 'antibiotic', antibiotic_ref, antibiotic_descr, 'vancomicin' FROM microbiology WHERE source = 'antibiograms'
)
SELECT DISTINCT lookup, code, descr FROM described WHERE contains(descr, term)
