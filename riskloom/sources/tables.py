"""Locate and read source tables stored as Parquet or as CSV with headers."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.operators.columns import require_columns
from riskloom.operators.reshape import union_splits
from riskloom.sources import files
from riskloom.sources.csv_files import read_csv_infer_schema
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION, LABEL_COL, SCHEMAS
from riskloom.sources.stored_table import VersionedTable


def find_csv(spark: SparkSession, folder: str, table_name: str) -> str:
    """Return the path of ``<table_name>.csv`` in ``folder``, ignoring the file name's case."""
    for file_name in files.list_names(spark, folder):
        if file_name.lower() == f"{table_name}.csv":
            return f"{folder}/{file_name}"
    raise FileNotFoundError(f"Table {table_name} was not found in {folder}")


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read ``<table_name>.parquet``, a ``VersionedTable`` of that name, or ``<table_name>.csv``.

    Column names are returned in lowercase. ``application`` is the union of both application tables.
    """
    if table_name == APPLICATION:
        return read_applications(spark, folder)
    parquet_path = f"{folder}/{table_name}.parquet"
    if files.exists(spark, parquet_path):
        df = spark.read.parquet(parquet_path)
        return df.toDF(*(name.lower() for name in df.columns))
    versioned_table = VersionedTable(spark, f"{folder}/{table_name}")
    if versioned_table.exists():
        return versioned_table.read()
    return read_csv_infer_schema(
        spark, find_csv(spark, folder, table_name), SCHEMAS.get(table_name)
    )


def read_tables(
    spark: SparkSession, folder: str, tables: Iterable[str]
) -> dict[str, DataFrame]:
    """Read multiple tables by name, listing their files concurrently."""
    tables = list(tables)
    dfs = map_concurrently(
        spark, lambda table_name: read_table(spark, folder, table_name), tables
    )
    return dict(zip(tables, dfs))


def read_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Read the union of train and test applications, distinguished by a ``split`` column."""
    declared_cols = SCHEMAS["application_test"]
    return read_splits(
        spark, folder, "application_train", "application_test", declared_cols
    )


def read_splits(
    spark: SparkSession,
    folder: str,
    train_table: str,
    test_table: str,
    declared_cols: Iterable[str] = (),
) -> DataFrame:
    """Read and union a labelled train table and an unlabelled test table.

    A column in ``declared_cols`` that only one table has is an error, since it means the column was
    dropped upstream. Any other column in only one table is kept and null-filled for the other.
    """
    train_df, test_df = read_tables(spark, folder, [train_table, test_table]).values()
    required_cols = set(declared_cols) & {*train_df.columns, *test_df.columns}
    require_columns(train_df, [APPLICANT_ID, LABEL_COL, *required_cols], train_table)
    require_columns(test_df, [APPLICANT_ID, *required_cols], test_table)
    return union_splits(train_df, test_df.drop(LABEL_COL))
