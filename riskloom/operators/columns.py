"""Column selection by type, prefix or exclusion, so that jobs do not need a fixed schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, transform
from pyspark.sql.types import DataType, NumericType, StringType

from riskloom.functions.scalar import as_column

_MAX_WHOLE_STAGE_COLUMNS = 100


class MissingColumnsError(ValueError):
    """Raised when a table is missing required columns."""


def column_names(
    df: DataFrame,
    data_type: type[DataType] | tuple[type[DataType], ...] = DataType,
    prefix: str = "",
    exclude: Collection[str] = (),
) -> list[str]:
    """Return the non-excluded columns matching ``data_type`` and ``prefix``, in schema order."""
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_type)
        and field.name.startswith(prefix)
        and field.name not in exclude
    ]


def numeric_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the numeric column names in schema order."""
    return column_names(df, NumericType, exclude=exclude)


def string_columns(df: DataFrame, exclude: Collection[str] = ()) -> list[str]:
    """Return the string column names in schema order."""
    return column_names(df, StringType, exclude=exclude)


def split_projection_codegen(df: DataFrame) -> DataFrame:
    """Make Spark compile the last ``select`` as many small methods, leaving the data unchanged.

    For up to 100 columns, Spark generates a projection as a single method. If that method is too
    long, the JVM interprets it instead of JIT-compiling it, which is several times slower. Any
    lambda in the projection makes Spark split the generated code.
    """
    if len(df.columns) > _MAX_WHOLE_STAGE_COLUMNS:
        return df
    last_col = df.columns[-1]
    return df.withColumn(
        last_col, transform(array(as_column(last_col)), lambda x: x)[0]
    )


def require_columns(df: DataFrame, required: Iterable[str], table_name: str) -> None:
    """Fail fast with a ``MissingColumnsError`` that lists every missing required column."""
    missing = sorted(set(required) - set(df.columns))
    if missing:
        raise MissingColumnsError(
            f"{table_name} lacks needed columns: {', '.join(missing)}"
        )
