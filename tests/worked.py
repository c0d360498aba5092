"""Helpers for defining a job's input and expected output as literal rows."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame


def table(columns: str, *rows: tuple) -> list[dict]:
    """Build row dicts for the space-separated columns. Omitted columns are written as null."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def assert_result_rows(result: DataFrame, columns: str, *rows: tuple) -> None:
    """Assert that the result, selected and sorted by `columns`, approximately equals `rows`."""
    actual = result.select(*columns.split()).orderBy(*columns.split()).collect()
    assert [tuple(row) for row in actual] == [pytest.approx(row) for row in rows]
