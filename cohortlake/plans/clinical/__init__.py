"""Jobs for clinical events: diagnoses, procedures, labs, vital signs, drugs, cultures and forms."""
