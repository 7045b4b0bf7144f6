"""Warehouse codes and defaults shared across jobs."""

# Composite join key: an event belongs to an episode only if both columns match.
EPISODE_KEYS = ("patient_ref", "episode_ref")

# Episode types.
EMERGENCY, NEWBORN = "EM", "HOSP_RN"
INPATIENT_TYPES = ("HOSP", "HOSP_IQ")
ADMISSION_TYPES = (*INPATIENT_TYPES, NEWBORN, "HAH")
BED_OCCUPYING_TYPES = (EMERGENCY, *ADMISSION_TYPES)

# Bedside measurement codes: systolic and diastolic pressure, heart rate and temperature.
VITAL_SIGNS = ("TAS", "TAD", "FC", "TEMP")

# The ATC class of antibacterials for systemic use.
ANTIBACTERIALS = ("J01",)

# Labels for the cancer group and the surveillance group.
STUDY_GROUPS = ("CRC", "LynchP")

# Susceptibility test results.
SENSITIVE, RESISTANT = "S", "R"

# Inpatient units whose stays are monitored by default.
MONITORED_UNITS = ("E073", "I073")

# Document types of discharge reports.
DISCHARGE_REPORT_TYPES = ("IA_ALTA", "IA_ALTA_EN", "IA_ALTA_EC", "IA_ALTA_TE", "IA_UDT")

# Regex patterns for lowercased notes, in Catalan, Spanish and English.
CHEST_PAIN_PATTERN = "dolor tor[aà]cic|dolor tor[aá]cico|chest pain"
DIABETES = "diabet"
DIABETES_NEGATION_PATTERN = "no diabet|sense diabet|sin diabet"
ENDOPHTHALMITIS_PATTERN = "endoftalmitis|endophthalmitis"
HEARING_LOSS_PATTERN = "hipoac[uú]sia|p[eé]rdua auditiva|p[eé]rdida auditiva"
INFECTION_PATTERN = "infecci[oó]|febre|fiebre"
KIDNEY_FILTRATION_PATTERN = "filtrat glomerular|fg|ckd-epi|ml/min"
PSYCHOSIS_PATTERN = "psicosi|psic[oó]tic|esquizofr[eè]nia"
