"""Rewrite the source tables to replace sentinel values or downcast numeric types."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from riskloom.concurrency import map_concurrently
from riskloom.operators.cleaning import nans_to_null, sentinels_to_null
from riskloom.operators.columns import numeric_columns
from riskloom.operators.compaction import (
    cast_columns,
    choose_types_by_range,
    choose_types_by_tolerance,
)
from riskloom.operators.reshape import create_local_frame, union_with_tag
from riskloom.sources.schemas import (
    APPLICATION_SENTINELS,
    PREVIOUS_SENTINELS,
    SOURCE_TABLES,
)
from riskloom.sources.tables import read_table, read_tables
from riskloom.sources.workspace import resolve_output_folder, write_tables

SENTINELS = {
    "application_train": APPLICATION_SENTINELS,
    "application_test": APPLICATION_SENTINELS,
    "previous_application": PREVIOUS_SENTINELS,
}


def sentinel_cleanup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables with sentinel values replaced by null, and report the impact.

    Columns without a sentinel are written unchanged.
    """
    tables = read_tables(spark, data_dir, SENTINELS)
    cleaned_tables = {
        name: sentinels_to_null(nans_to_null(df, SENTINELS[name]), SENTINELS[name])
        for name, df in tables.items()
    }
    write_tables(
        cleaned_tables, resolve_output_folder(spark, "sentinel_cleanup", output_dir)
    )
    reports = {
        name: measure_sentinel_impact(df, SENTINELS[name])
        for name, df in tables.items()
    }
    return union_with_tag(reports, "table_name")


def measure_sentinel_impact(
    df: DataFrame, sentinels: Mapping[str, object]
) -> DataFrame:
    """Return each column's sentinel count and its mean with and without the sentinels."""
    numeric_cols = numeric_columns(df)
    column_stats = []
    for name, sentinel in sentinels.items():
        is_valid = col(name) != sentinel
        numeric_value = col(name) if name in numeric_cols else lit(None).cast("double")
        column_stats.append(
            struct(
                lit(name).alias("column_name"),
                count("*").alias("n_rows"),
                count_if(~is_valid).alias("n_replaced"),
                (count("*") - count_if(is_valid)).alias("n_null"),
                avg(numeric_value).alias("mean_before"),
                avg(when(is_valid, numeric_value)).alias("mean_after"),
            )
        )
    return (
        nans_to_null(df)
        .agg(array(*column_stats).alias("records"))
        .select(inline("records"))
    )


def compact_schema_by_range(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Downcast every table to the narrowest integer types that fit and single-precision floats."""
    folder = resolve_output_folder(spark, "compact_schema_by_range", output_dir)
    return create_local_frame(
        spark,
        _compact_tables(spark, data_dir, SOURCE_TABLES, choose_types_by_range, folder),
        "table_name string, column_name string, min_value double, max_value double,"
        " new_type string",
    )


def compact_schema_by_tolerance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rewrite the light profile's tables, downcasting doubles only within the error tolerance."""
    folder = resolve_output_folder(spark, "compact_schema_by_tolerance", output_dir)
    tables = [name for name in SOURCE_TABLES if name != "bureau_balance"]
    return create_local_frame(
        spark,
        _compact_tables(spark, data_dir, tables, choose_types_by_tolerance, folder),
        "table_name string, column_name string, max_error double, n_over bigint, new_type string",
    )


def _compact_tables(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str],
    choose_types: Callable[[DataFrame], list],
    folder: str,
) -> list[tuple]:
    """Rewrite each table with the chosen types and return one report row per numeric column."""

    def rewrite_table(name: str) -> list[tuple]:
        df = read_table(spark, data_dir, name)
        choices = choose_types(df)
        target_types = {choice.column_name: choice.new_type for choice in choices}
        cast_columns(df, target_types).write.parquet(f"{folder}/{name}.parquet")
        return [(name, *choice) for choice in choices]

    return [
        row for rows in map_concurrently(spark, rewrite_table, tables) for row in rows
    ]
