"""Evaluation of scores and features against ground-truth labels."""
