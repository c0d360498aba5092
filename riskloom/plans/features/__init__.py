"""Feature engineering: transform the source tables into one feature row per applicant."""
