"""Data ingestion and maintenance jobs: loads, merges, cleanup and vocabularies."""
