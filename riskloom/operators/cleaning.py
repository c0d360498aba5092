"""Row-preserving cleanup of values, data types and column names."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import when
from pyspark.sql.types import BooleanType, DoubleType, FloatType

from riskloom.functions.csv_fields import parse_number
from riskloom.functions.names import quoted, sanitize_names
from riskloom.functions.scalar import as_column
from riskloom.operators.columns import column_names, string_columns


def nans_to_null(df: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Replace NaN with null, in all columns by default. A single NaN makes a mean or max NaN."""
    float_cols = set(column_names(df, (DoubleType, FloatType)))
    if columns is not None:
        float_cols &= set(columns)
    return df.selectExpr(
        *(
            (
                f"nanvl({quoted(name)}, NULL) AS {quoted(name)}"
                if name in float_cols
                else quoted(name)
            )
            for name in df.columns
        )
    )


def sentinels_to_null(df: DataFrame, sentinels: Mapping[str, object]) -> DataFrame:
    """Replace each given column's sentinel value, a number or an exact string, with null."""
    return df.withColumns(
        {
            name: when(as_column(name) != sentinel, as_column(name))
            for name, sentinel in sentinels.items()
        }
    )


def coerce_numeric(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast booleans to 0/1 and parse strings as numbers. Non-numeric strings become null."""
    boolean_cols = column_names(df, BooleanType, exclude=exclude)
    return df.withColumns(
        {name: as_column(name).cast("tinyint") for name in boolean_cols}
        | {name: parse_number(as_column(name)) for name in string_columns(df, exclude)}
    )


def normalize_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Cast the join keys present in ``df`` to bigint, so they hash consistently in joins."""
    dtypes = dict(df.dtypes)
    keys_to_cast = [key for key in keys if dtypes.get(key, "bigint") != "bigint"]
    casts = {key: as_column(key).cast("bigint") for key in keys_to_cast}
    return nans_to_null(df, keys_to_cast).withColumns(casts) if keys_to_cast else df


def sanitize_columns(df: DataFrame, max_length: int) -> DataFrame:
    """Rename all columns to sanitized, unique names of at most ``max_length`` characters."""
    return df.toDF(*sanitize_names(df.columns, max_length))
