"""Training, scoring and explaining models on packed feature tables."""
