"""Categorical vocabularies and one-hot encoding.

Strings are matched exactly and sorted by code point. Each column has one indicator per known
level and one for null; an out-of-vocabulary level encodes as all zeros.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    crc32,
    from_json,
    get,
    lit,
    posexplode,
    size,
    sort_array,
    when,
)

from riskloom.functions.names import quoted, string_array
from riskloom.functions.scalar import as_column
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.features import (
    FEATURES_COL,
    FLAG_TYPE,
    Feature,
    FeatureFrame,
    Measure,
    array_sql,
    column_measures,
)
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import nulls_last, with_row_number
from riskloom.operators.reshape import melt, union_with_tag, union_all

# Each level becomes a feature table column, which limits the practical vocabulary size.
MAX_LEVELS = 20_000
MAX_LEVELS_CONFIG_KEY = "spark.riskloom.maxLevels"

_LEVELS_PER_BUCKET = 8

Levels = dict[str, list[str]]


class TooManyLevelsError(ValueError):
    """Raised when string columns have too many distinct values to encode as columns."""


def count_levels(df: DataFrame) -> DataFrame:
    """Count rows per string column and level, always including a null level.

    Returns the columns ``column_index``, ``column_name``, ``level`` and ``n_rows``.
    """
    columns = string_columns(df)
    null_levels_df = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "CAST(id AS int) AS column_index", "CAST(NULL AS string) AS level"
    )
    weighted_df = union_with_tag(
        {1: _melt_levels(df, columns), 0: null_levels_df}, "weight"
    )
    counts_df = weighted_df.groupBy("column_index", "level").agg(
        F.sum("weight").alias("n_rows")
    )
    return counts_df.withColumn(
        "column_name", string_array(columns)[col("column_index")]
    )


def _melt_levels(
    df: DataFrame, columns: Sequence[str], start_index: int = 0
) -> DataFrame:
    """Unpivot string columns, keyed by column index, which is much cheaper to group by than name."""
    values = array(*map(as_column, columns)).cast("array<string>")
    exploded_df = df.select(posexplode(values).alias("position", "level"))
    return exploded_df.select(
        (col("position") + start_index).alias("column_index"), "level"
    )


def level_order() -> Column:
    """Return the sort key for a column's levels: by code point, nulls last."""
    return nulls_last("level")


def build_indicator_table(df: DataFrame) -> DataFrame:
    """Build a vocabulary table of ``column_name``, ``level`` and 0-based ``indicator`` index."""
    numbered_df = with_row_number(
        count_levels(df), [], ["column_index", level_order()], "position"
    )
    indicator = (col("position") - 1).cast("int").alias("indicator")
    return numbered_df.select("column_name", "level", indicator)


def encode_sparse(
    df: DataFrame,
    id_columns: Sequence[str],
    vocabulary_df: DataFrame,
    max_levels: int = MAX_LEVELS,
) -> DataFrame:
    """Encode each row as the vocabulary ``width``, sorted active indices and ``n_unseen``.

    A vocabulary of up to ``max_levels`` entries is inlined into the expressions to avoid a
    shuffle. A larger one is joined.
    """
    width = vocabulary_df.count()
    if width <= max_levels:
        entries_by_column: dict[str, list[Row]] = {}
        for row in sorted(vocabulary_df.collect(), key=lambda row: row.indicator):
            entries_by_column.setdefault(row.column_name, []).append(row)
        columns = list(entries_by_column)
        indices = array(
            *(
                _indicator_index(column, rows)
                for column, rows in entries_by_column.items()
            )
        )
        encoded_df = df.select(
            *id_columns, array_compact(indices).cast("array<int>").alias("ones")
        )
    else:
        columns = [
            row.column_name for row in vocabulary_df.where("level IS NULL").collect()
        ]
        melted_df = melt(df, id_columns, columns, value="level", value_type="string")
        joined_df = lookup_join(melted_df, vocabulary_df, ["column_name", "level"])
        encoded_df = joined_df.groupBy(*id_columns).agg(
            sort_array(collect_list("indicator")).alias("ones")
        )
    n_unseen = (len(columns) - size("ones")).alias("n_unseen")
    return encoded_df.select(*id_columns, lit(width).alias("width"), "ones", n_unseen)


def _indicator_index(column: str, entries: Sequence[Row]) -> Column:
    *non_null_entries, null_entry = entries
    position = _level_position(
        [row.level for row in non_null_entries], as_column(column)
    )
    return when(position.isNull(), null_entry.indicator).when(
        position > 0, position + (entries[0].indicator - 1)
    )


def _level_position(levels: Sequence[str], value: Column) -> Column:
    """Return the 1-based position of ``value`` in ``levels``: 0 if absent, null for null input.

    The levels are inlined as a constant hash table, so each lookup needs only a few comparisons.
    """
    n_buckets = len(levels) // _LEVELS_PER_BUCKET + 1
    if n_buckets == 1:
        return array_position(string_array(levels), value)
    bucket_levels = [[] for _ in range(n_buckets)]
    bucket_positions = [[0] for _ in range(n_buckets)]
    for position, level in enumerate(levels, 1):
        bucket_id = zlib.crc32(level.encode()) % n_buckets
        bucket_levels[bucket_id].append(level)
        bucket_positions[bucket_id].append(position)

    def get_bucket(buckets: list[list], element_type: str) -> Column:
        hash_table = from_json(
            lit(json.dumps(buckets)), f"array<array<{element_type}>>"
        )
        return get(hash_table, (crc32(value) % n_buckets).cast("int"))

    position_in_bucket = array_position(get_bucket(bucket_levels, "string"), value)
    return get(get_bucket(bucket_positions, "bigint"), position_in_bucket.cast("int"))


def fit_levels(
    dfs: Mapping[str, DataFrame], max_levels: int | None = None
) -> dict[str, Levels]:
    """Collect the sorted non-null levels of each DataFrame's string columns in a single job.

    Raises ``TooManyLevelsError`` rather than truncating if the vocabulary exceeds ``max_levels``.
    The limit defaults to the session's ``spark.riskloom.maxLevels``, or 20,000 if unset.
    """
    levels: dict[str, Levels] = {}
    levels_by_index: list[list[str]] = []
    melted_dfs = []
    for source, df in dfs.items():
        levels[source] = {column: [] for column in string_columns(df)}
        if levels[source]:
            melted_dfs.append(
                _melt_levels(df, list(levels[source]), len(levels_by_index))
            )
            levels_by_index += levels[source].values()
    if not melted_dfs:
        return levels
    distinct_df = union_all(melted_dfs).where("level IS NOT NULL").distinct()
    if max_levels is None:
        max_levels = int(
            distinct_df.sparkSession.conf.get(MAX_LEVELS_CONFIG_KEY, str(MAX_LEVELS))
        )
    level_rows = distinct_df.orderBy("level").limit(max_levels + 1).collect()
    if len(level_rows) > max_levels:
        raise TooManyLevelsError(
            f"The text columns of {', '.join(dfs)} hold more than {max_levels} distinct values;"
            f" drop free-text columns before encoding, or raise {MAX_LEVELS_CONFIG_KEY}"
        )
    for index, level in level_rows:
        levels_by_index[index].append(level)
    return levels


def code_column_name(column: str) -> str:
    """Return the quoted name of the code column that ``with_level_codes`` adds for ``column``."""
    return quoted(f"_code_{column}")


def with_level_codes(df: DataFrame, levels: Levels) -> DataFrame:
    """Add each category's 1-based vocabulary position: 0 if unseen, null for null input."""
    return df.withColumns(
        {
            f"_code_{column}": array_position(string_array(values), as_column(column))
            for column, values in levels.items()
        }
    )


def with_indicators(
    df: DataFrame, numeric_cols: Sequence[str], levels: Levels
) -> tuple[DataFrame, list[Measure]]:
    """Return ``df`` with level codes, plus measures for ``numeric_cols`` and then each indicator.

    A column's indicators are named ``<column>=<level>``, followed by ``<column>_nan`` for null.
    """
    measures = column_measures(df, numeric_cols)
    for column, values in levels.items():
        codes = {f"{column}={value}": code for code, value in enumerate(values, 1)}
        measures += [
            Measure(name, f"({code_column_name(column)} <=> {code})", FLAG_TYPE)
            for name, code in (codes | {f"{column}_nan": "NULL"}).items()
        ]
    return with_level_codes(df, levels), measures


def one_hot_encode(
    df: DataFrame, id_columns: Sequence[str], levels: Levels | None = None
) -> FeatureFrame:
    """Pack the non-ID numeric columns, followed by the one-hot indicators for ``levels``.

    If ``levels`` is omitted, it is fitted on all non-ID string columns.
    """
    if levels is None:
        levels = fit_levels({"table": df.drop(*id_columns)})["table"]
    numeric_cols = numeric_columns(df, exclude=id_columns)
    coded_df, measures = with_indicators(df, numeric_cols, levels)
    arrays = [array_sql(measures[: len(numeric_cols)])]
    arrays += [
        _indicator_array_sql(column, len(values) + 1)
        for column, values in levels.items()
    ]
    packed_df = coded_df.selectExpr(
        *map(quoted, id_columns), f"concat({', '.join(arrays)}) AS {FEATURES_COL}"
    )
    return FeatureFrame(packed_df, tuple(Feature(m.name, m.dtype) for m in measures))


def _indicator_array_sql(column: str, width: int) -> str:
    """Build SQL for a column's one-hot vector by slicing a zero-padded array with a single 1.

    Unlike one comparison per level, the expression does not grow with the vocabulary.
    """
    padded_array = (
        f"concat(array_repeat(0D, {width - 1}), array(1D), array_repeat(0D, {width}))"
    )
    position = f"CAST(coalesce({code_column_name(column)}, {width}) AS int)"
    return f"slice({padded_array}, {width + 1} - {position}, {width})"


def active_indicator_names(columns: Sequence[str]) -> Column:
    """Return an array of each row's active indicator names, one per column."""
    names = (
        coalesce(concat(lit(f"{column}="), as_column(column)), lit(f"{column}_nan"))
        for column in columns
    )
    return array(*names).cast("array<string>")
