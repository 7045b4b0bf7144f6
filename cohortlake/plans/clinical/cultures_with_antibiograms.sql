SELECT patient_ref, c.episode_ref, c.extrac_date, c.micro_ref, c.micro_descr, antibiogram_ref,
       t.antibiotic_descr, t.sensitivity
FROM microbiology c JOIN microbiology t USING (patient_ref, antibiogram_ref)
WHERE c.source = 'micro' AND c.positive = 'X' AND t.source = 'antibiograms'
