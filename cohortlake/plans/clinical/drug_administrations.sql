SELECT patient_ref, p.episode_ref, treatment_ref, p.drug_ref, p.drug_descr, p.atc_ref, p.dose, p.unit,
       a.administration_date, a.quantity
FROM medications p JOIN medications a USING (patient_ref, treatment_ref)
WHERE p.source = 'prescriptions' AND contains(p.atc_ref, 'J01') AND a.source = 'administrations'
