"""Pairwise Pearson correlations for columns with missing values."""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, sqrt, try_divide

from riskloom.functions.names import string_array
from riskloom.functions.scalar import as_column
from riskloom.operators.reshape import fill_missing_keys

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_MOMENTS_SCHEMA = (
    "pair bigint, n bigint, x double, y double, xx double, yy double, xy double"
)


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``n_rows`` and ``correlation`` for each column pair, using pairwise-complete rows.

    The correlation is null if either column is constant on those rows. Runs in a single pass: each
    task accumulates centred moments as matrices and emits one small row per column pair.
    """
    columns = sorted(columns)
    pairs = list(combinations(range(len(columns)), 2))
    numeric_df = df.select(*(as_column(name).cast("double") for name in columns))
    moments_df = numeric_df.mapInArrow(_compute_partition_moments, _MOMENTS_SCHEMA)

    # Subtract the minimum partition mean so that identical means contribute exactly zero variance.
    pair_window = Window.partitionBy("pair")
    moments_df = moments_df.withColumns(
        {mean: col(mean) - F.min(mean).over(pair_window) for mean in "xy"}
    )

    def merge_moment(a: str, b: str) -> Column:
        return expr(
            f"sum({a}{b}) + (sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n))"
        )

    denominator = sqrt(merge_moment("x", "x")) * sqrt(merge_moment("y", "y"))
    correlations_df = moments_df.groupBy("pair").agg(
        F.sum("n").alias("n_rows"),
        try_divide(merge_moment("x", "y"), denominator).alias("correlation"),
    )
    name_cols = (
        string_array(columns[pair[side]] for pair in pairs)[col("pair")].alias(name)
        for side, name in enumerate(("column_a", "column_b"))
    )
    all_pairs_df = fill_missing_keys(
        correlations_df, "pair", range(len(pairs)), zero=["n_rows"]
    )
    return all_pairs_df.select(*name_cols, "n_rows", "correlation")


def _compute_partition_moments(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Merge per-batch moments using the Chan-Golub-LeVeque update formula."""
    n = means = squares = products = np.zeros((1, 1))
    for batch in batches:
        batch_n, batch_means, batch_squares, batch_products = _compute_moments(
            batch.to_pandas().to_numpy()
        )
        weight = batch_n / np.maximum(n + batch_n, 1)
        delta = batch_means - means
        squares = squares + batch_squares + n * weight * delta * delta
        products = products + batch_products + n * weight * delta * delta.T
        n, means = n + batch_n, means + weight * delta
    upper_indices = np.triu_indices(len(n), 1)
    matrices = {
        "x": means,
        "y": means.T,
        "xx": squares,
        "yy": squares.T,
        "xy": products,
    }
    counts = {
        "pair": np.arange(len(upper_indices[0])),
        "n": n[upper_indices].astype(np.int64),
    }
    result = pa.record_batch(
        counts | {name: matrix[upper_indices] for name, matrix in matrices.items()}
    )
    yield result.filter(n[upper_indices] > 0)


def _compute_moments(values: np.ndarray) -> np.ndarray:
    """Return the count, mean, centred sum of squares and centred cross-product matrices.

    Entry [a, b] covers the rows where both columns are present. The mean and sum of squares
    are those of column a.
    """
    is_valid = ~np.isnan(values)
    moments = np.zeros((4, values.shape[1], values.shape[1]))
    for b in np.flatnonzero(is_valid.any(axis=0)):
        rows = values[is_valid[:, b]]
        both_valid = is_valid[is_valid[:, b]]
        n = both_valid.sum(axis=0)
        first_values = rows[both_valid.argmax(axis=0), np.arange(rows.shape[1])]
        means = first_values + np.nansum(rows - first_values, axis=0) / np.maximum(n, 1)
        centred = np.where(both_valid, rows - means, 0)
        squares = (centred**2).sum(axis=0)
        products = centred[:, b] @ centred
        moments[:, :, b] = n, np.where(n, means, 0), squares, products
    return moments
