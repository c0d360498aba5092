"""Helpers for unioning and unpivoting DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.names import quoted, string_array

SPLIT_COL = "split"
TRAIN = "train"
TEST = "test"


def create_local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from local rows (e.g. settings or tree nodes) without a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def fill_missing_keys(
    df: DataFrame, key: str, key_values: Iterable, zero: Sequence[str] = ()
) -> DataFrame:
    """Return one row per key value, filling missing keys with null, or 0 in the ``zero`` columns."""
    schema = f"{key} {dict(df.dtypes)[key]}"
    keys_df = create_local_frame(
        df.sparkSession, ([value] for value in key_values), schema
    )
    return keys_df.join(df, key, "left").fillna(0, list(zero))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_tag(dfs: Mapping[object, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames, adding each one's mapping key as a leading column named ``tag_col``."""
    return union_all(df.select(lit(key).alias(tag_col), "*") for key, df in dfs.items())


def union_splits(train_df: DataFrame, test_df: DataFrame) -> DataFrame:
    """Union the train and test sets with a ``split`` column so they are processed identically."""
    return union_with_tag({TRAIN: train_df, TEST: test_df}, SPLIT_COL)


def separate_splits(df: DataFrame, label: str) -> dict[str, DataFrame]:
    """Reverse ``union_splits``, dropping the label column from the test set."""
    return {
        TRAIN: df.where(col(SPLIT_COL) == TRAIN).drop(SPLIT_COL),
        TEST: df.where(col(SPLIT_COL) == TEST).drop(SPLIT_COL, label),
    }


def melt(
    df: DataFrame,
    id_columns: Sequence[str],
    columns: Sequence[str],
    name: str = "column_name",
    value: str = "value",
    value_type: str = "double",
) -> DataFrame:
    """Unpivot ``columns`` to one row per input row and column, keeping nulls and ``id_columns``."""
    values_sql = ", ".join(
        f"CAST({quoted(column)} AS {value_type})" for column in columns
    )
    exploded_df = df.selectExpr(
        *map(quoted, id_columns),
        f"posexplode(CAST(array({values_sql}) AS array<{value_type}>)) AS (_position, {quoted(value)})",
    )
    return exploded_df.select(
        *id_columns, string_array(columns)[col("_position")].alias(name), value
    )


def describe_columns(
    df: DataFrame, aggregations: Mapping[str, Mapping[str, str]], by: Sequence[str] = ()
) -> DataFrame:
    """Compute one row of statistics per column, overall or per group, in a single pass.

    ``aggregations`` maps each column to its named aggregate expressions, in which ``{x}`` is a
    placeholder for the column.
    """
    struct_exprs = []
    for column, expressions in aggregations.items():
        fields = (
            f"{sql.format(x=quoted(column))} AS {name}"
            for name, sql in expressions.items()
        )
        struct_exprs.append(f"struct({', '.join(fields)})")
    aggregated_df = df.groupBy(*by).agg(
        expr(f"array({', '.join(struct_exprs)}) AS records")
    )
    exploded_df = aggregated_df.select(
        *by, posexplode("records").alias("position", "record")
    )
    column_names = string_array(aggregations)
    return exploded_df.select(
        *by, column_names[col("position")].alias("column_name"), "record.*"
    )
