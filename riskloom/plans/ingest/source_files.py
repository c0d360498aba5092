"""Load the CSV source files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently
from riskloom.operators.reshape import describe_columns, union_with_tag
from riskloom.sources.csv_files import read_csv_with_schema
from riskloom.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import find_csv
from riskloom.sources.workspace import resolve_output_folder


def load_source_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the eight CSV sources with their declared schemas and report control totals.

    The load fails if a header does not match its schema. Each table overwrites any previous load
    in the same folder, which every other job can then use as its input.
    """
    folder = resolve_output_folder(spark, "source_tables", output_dir)

    def load_table(name: str) -> DataFrame:
        path = find_csv(spark, data_dir, name)
        table = VersionedTable(spark, f"{folder}/{name}")
        table.replace(read_csv_with_schema(spark, path, SOURCE_SCHEMAS[name]))
        return compute_control_totals(table.read())

    totals = map_concurrently(spark, load_table, SOURCE_TABLES)
    return union_with_tag(dict(zip(SOURCE_TABLES, totals)), "table_name")


def compute_control_totals(df: DataFrame) -> DataFrame:
    """Return each column's type, row and null counts, and sum of absolute values or lengths."""
    aggregates = {}
    for name, data_type in df.dtypes:
        value_expr = "length({x})" if data_type == "string" else "{x}"
        aggregates[name] = {
            "data_type": f"'{data_type}'",
            "n_rows": "count(1)",
            "n_null": "count(1) - count({x})",
            "total": f"coalesce(sum(abs(CAST({value_expr} AS double))), 0D)",
        }
    return describe_columns(df, aggregates)
