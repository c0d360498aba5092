"""Helpers for comparing Spark results with DuckDB results over the same tables."""

from __future__ import annotations

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            # Parquet statistics exclude NaN, so DuckDB must be told that it can occur.
            source = f"read_parquet('{files}', can_have_nan = true)"
            connection.sql(f"CREATE VIEW {path.stem} AS FROM {source}")
        return connection.sql(sql).to_arrow_table()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows, ignoring order and floating-point rounding error."""
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert sorted(actual.column_names) == sorted(expected.column_names)
    assert actual.num_rows == expected.num_rows
    scalar_fields = [
        field for field in actual.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields = sorted(
        scalar_fields, key=lambda field: pa.types.is_floating(field.type)
    )
    sort_keys = [(field.name, "ascending") for field in sort_fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_nested(actual_col.type):
            assert actual_col.to_pylist() == expected_col.to_pylist(), name
            continue
        assert actual_col.type == expected_col.type, name
        assert actual_col.is_null().equals(expected_col.is_null()), name
        if pa.types.is_floating(actual_col.type):
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-8,
                err_msg=name,
            )
        else:
            assert actual_col.equals(expected_col), name


def collect_rows(df: DataFrame, *order_by: str) -> list[tuple]:
    """Collect rows as tuples, optionally sorted by the given columns."""
    return [tuple(row) for row in (df.orderBy(*order_by) if order_by else df).collect()]


def pairwise_auc(scores, labels) -> float | None:
    """Compute the AUC by brute force over all positive-negative pairs, ignoring missing scores."""
    scores = np.asarray(scores, float)
    labels = np.asarray(labels, bool)
    has_score = ~np.isnan(scores)
    positives = scores[has_score & labels, None]
    negatives = scores[has_score & ~labels]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))
