"""Pipelines that predict default probabilities from the source tables, and related experiments."""
