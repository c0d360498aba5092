"""Read and write CSV files with headers, preserving values exactly."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from itertools import starmap

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    concat,
    left,
    length,
    lit,
    octet_length,
    raise_error,
    replace,
    when,
)

from riskloom.functions.csv_fields import (
    field_type_flag,
    missing_to_null,
    infer_type_from_flags,
)
from riskloom.functions.names import quoted
from riskloom.functions.scalar import as_column
from riskloom.operators.columns import split_projection_codegen

# RFC 4180: header row, quotes escaped by doubling, and surrounding whitespace preserved.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_FILE_PATH_COL = "_metadata.file_path"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory as CSV with headers, one file per partition."""
    df.write.options(**_CSV_OPTIONS).csv(path)


def read_csv_with_schema(
    spark: SparkSession,
    path: str,
    schema: Mapping[str, str],
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory whose headers exactly match the columns of ``schema``.

    Missing-value tokens become null. The read fails on a header mismatch, a record with the wrong
    number of fields, or a value that cannot be cast to its column type.

    Files with line breaks inside values are not splittable across tasks. Set ``multi_line`` to
    declare whether the files may contain any, which skips the scan that detects this per file.
    """
    return _cast_columns(_read_as_strings(spark, path, schema, multi_line), schema)


def read_csv_infer_schema(
    spark: SparkSession,
    path: str,
    known_types: Mapping[str, str] | None = None,
    multi_line: bool | None = None,
) -> DataFrame:
    """Read a CSV file or directory, taking lowercased column names from the header.

    Columns not in ``known_types`` are inferred as the narrowest type that fits all their values.
    See ``read_csv_with_schema`` for ``multi_line``.
    """
    header_cols = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path).columns
    column_names = [name.lower() for name in header_cols]
    raw_df = _read_as_strings(spark, path, column_names, multi_line)
    column_types = {name: (known_types or {}).get(name) for name in column_names}
    untyped_cols = [name for name in column_names if column_types[name] is None]
    if untyped_cols:
        type_exprs = (
            infer_type_from_flags(bit_or(field_type_flag(as_column(name))))
            for name in untyped_cols
        )
        column_types.update(zip(untyped_cols, raw_df.agg(*type_exprs).first()))
    return _cast_columns(raw_df, column_types)


def _find_multi_line_files(spark: SparkSession, path: str) -> list[str]:
    """Return the paths of files that contain a line with an unclosed quote."""
    n_quotes = octet_length("value") - octet_length(replace("value", lit('"')))
    unclosed_quote_df = spark.read.text(path).where(n_quotes.bitwiseAND(1) == 1)
    return [
        file
        for (file,) in unclosed_quote_df.select(_FILE_PATH_COL).distinct().collect()
    ]


def _read_as_strings(
    spark: SparkSession, path: str, column_names: Iterable[str], multi_line: bool | None
) -> DataFrame:
    schema = ", ".join(f"{quoted(name)} string" for name in column_names)

    def read_csv(use_multi_line: bool) -> DataFrame:
        reader = spark.read.schema(schema).options(
            **_CSV_OPTIONS, enforceSchema=False, mode="FAILFAST"
        )
        return reader.csv(path, multiLine=use_multi_line)

    raw_df = read_csv(bool(multi_line))
    if multi_line is None and (multi_line_files := _find_multi_line_files(spark, path)):
        is_multi_line_file = col(_FILE_PATH_COL).isin(multi_line_files)
        raw_df = raw_df.where(~is_multi_line_file).union(
            read_csv(True).where(is_multi_line_file)
        )
    return raw_df.select(
        *(missing_to_null(as_column(name)).alias(name) for name in raw_df.columns)
    )


def _cast_columns(raw_df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    return split_projection_codegen(
        raw_df.select(*starmap(_cast_or_raise, column_types.items()))
    )


def _cast_or_raise(name: str, data_type: str) -> Column:
    raw_value = as_column(name)
    if data_type == "string":
        return raw_value
    cast_value = raw_value.try_cast(data_type)
    if data_type in ("int", "bigint"):
        # Tools without nullable integers write integer columns containing nulls as 1.0, 2.0, etc.
        int_string = when(
            raw_value.endswith(".0"), left(raw_value, length(raw_value) - 2)
        ).otherwise(raw_value)
        cast_value = int_string.try_cast(data_type)
    error_message = concat(
        lit(f"Column {name} holds a value that is no {data_type}: "), raw_value
    )
    return when(
        raw_value.isNotNull(), coalesce(cast_value, raise_error(error_message))
    ).alias(name)
