"""Deterministic cross-validation fold assignment."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, xxhash64

from riskloom.operators.ordering import Ordering, with_row_number

FOLD_COL = "fold"
N_FOLDS = 5
FOLDS = tuple(range(1, N_FOLDS + 1))
SEED = 42


def assign_round_robin_folds(
    df: DataFrame, by: Sequence[str], order_by: Ordering, n_folds: int = N_FOLDS
) -> DataFrame:
    """Assign each group's sorted rows to folds 1 to ``n_folds`` in round-robin order."""
    numbered_df = with_row_number(df, by, order_by, FOLD_COL)
    return numbered_df.withColumn(
        FOLD_COL, ((col(FOLD_COL) - 1) % n_folds + 1).cast("int")
    )


def assign_stratified_folds(
    df: DataFrame, key: str, label: str, n_folds: int = N_FOLDS, seed: int = SEED
) -> DataFrame:
    """Return ``key``, ``label`` and a pseudorandom ``fold``; keys must be unique within a label.

    Rows are sorted by label and a seeded hash of the key, then assigned round-robin without
    restarting between labels. Fold sizes therefore differ by at most one, per label and overall,
    and the assignment does not depend on input order or partitioning.
    """
    key_hash = xxhash64(lit(seed).cast("bigint"), col(key))
    return assign_round_robin_folds(
        df.select(key, label), [], [label, key_hash, key], n_folds
    )
