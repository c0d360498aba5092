"""Data quality checks to run before modelling: profiling, drift detection and audits."""
