"""Jobs that clean and validate a patient roster and extract data for its patients."""
