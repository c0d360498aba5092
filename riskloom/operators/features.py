"""Feature tables packed into a single array column.

Feature tables have thousands of columns, with names derived from category values. Keeping them
as separate columns slows join planning and disables code generation. A packed array is a single
field to Spark, and feature names need no escaping. Features are unpacked into columns only for
storage.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from itertools import groupby, starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, lit, posexplode, sequence

from riskloom.functions.names import quoted, sanitize_names, string_array
from riskloom.operators.columns import split_projection_codegen

FEATURES_COL = "features"
FLAG_TYPE = "boolean"

# Slices are the fastest way to copy, but any more generate a method too large for the JVM to compile.
_MAX_SLICES = 12


@dataclass(frozen=True)
class Measure:
    """A named SQL expression over the rows of a DataFrame. The name may be any string."""

    name: str
    sql: str
    dtype: str = "double"


@dataclass(frozen=True)
class Feature:
    """Metadata for one slot of a packed array: its name, logical type and source block."""

    name: str
    dtype: str = "double"
    block: str = ""


@dataclass(frozen=True)
class FeatureFrame:
    """A DataFrame of ID columns and a ``features`` array of doubles, with per-slot metadata."""

    rows: DataFrame
    features: tuple[Feature, ...]

    @property
    def names(self) -> list[str]:
        """The feature names, in slot order."""
        return [feature.name for feature in self.features]

    @property
    def id_columns(self) -> list[str]:
        """The names of all columns except the feature array."""
        return [name for name in self.rows.columns if name != FEATURES_COL]

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> FeatureFrame:
        """Apply ``func`` to the rows (e.g. filter, join or materialize), keeping the metadata."""
        return replace(self, rows=func(self.rows))

    def with_prefix(self, prefix: str) -> FeatureFrame:
        """Return a copy with ``prefix`` prepended to every feature name."""
        renamed = (
            replace(feature, name=prefix + feature.name) for feature in self.features
        )
        return replace(self, features=tuple(renamed))

    def in_block(self, block: str) -> FeatureFrame:
        """Return a copy with every feature's source block set to ``block``."""
        return replace(
            self, features=tuple(replace(f, block=block) for f in self.features)
        )

    def slots(self, names: Sequence[str]) -> list[int]:
        """Return the array indices of the named features."""
        slot_by_name = {name: slot for slot, name in enumerate(self.names)}
        return [slot_by_name[name] for name in names]

    def columns(self, names: Sequence[str]) -> list[Column]:
        """Return the named features as columns with their own names and types."""
        return [expr(sql) for sql in map(self._column_sql, self.slots(names), names)]

    def values(self, names: Sequence[str]) -> Column:
        """Return the named features as a single array column."""
        return select_slots(self.slots(names))

    def with_clean_names(self, max_length: int) -> FeatureFrame:
        """Return a copy with feature names sanitized for use as column names."""
        id_columns = self.id_columns
        names = sanitize_names([*id_columns, *self.names], max_length)[
            len(id_columns) :
        ]
        renamed = (
            replace(feature, name=name) for feature, name in zip(self.features, names)
        )
        return replace(self, features=tuple(renamed))

    def wide(self, max_length: int) -> DataFrame:
        """Unpack to one column per feature, with sanitized names. Flags are stored as 0 and 1."""
        columns = starmap(
            self._column_sql, enumerate(self.with_clean_names(max_length).names)
        )
        return split_projection_codegen(
            self.rows.selectExpr(*map(quoted, self.id_columns), *columns)
        )

    def long(self) -> DataFrame:
        """Unpivot to one row per input row and non-null feature."""
        id_columns = self.id_columns
        exploded_df = self.rows.select(
            *id_columns, posexplode(FEATURES_COL).alias("slot", "value")
        )
        feature = string_array(self.names)[col("slot")].alias("feature")
        return exploded_df.where(col("value").isNotNull()).select(
            *id_columns, feature, "value"
        )

    def in_runs(self, index_col: str, names: Sequence[str]) -> DataFrame:
        """Explode to one row per chunk of ``len(names)`` consecutive features, indexed from 0."""
        chunk_size = len(names)
        chunk_index = explode(
            sequence(lit(0), lit(len(self.features) // chunk_size - 1))
        )
        values = (
            f"{FEATURES_COL}[{index_col} * {chunk_size} + {offset}] AS {name}"
            for offset, name in enumerate(names)
        )
        return self.rows.withColumn(index_col, chunk_index).selectExpr(
            *self.id_columns, index_col, *values
        )

    def _column_sql(self, slot: int, name: str) -> str:
        dtype = self.features[slot].dtype
        storage_type = "tinyint" if dtype == FLAG_TYPE else dtype
        return f"CAST(get({FEATURES_COL}, {slot}) AS {storage_type}) AS {quoted(name)}"


def select_slots(slots: Sequence[int]) -> Column:
    """Return an array of the values in the given slots of the ``features`` column."""
    groups = groupby(enumerate(slots), key=lambda entry: entry[1] - entry[0])
    contiguous_runs = [[slot for _, slot in group] for _, group in groups]
    if len(contiguous_runs) > _MAX_SLICES:
        return expr(
            f"transform(array({', '.join(map(str, slots))}), slot -> {FEATURES_COL}[slot])"
        )
    slices = (
        f"slice({FEATURES_COL}, {run[0] + 1}, {len(run)})" for run in contiguous_runs
    )
    return expr(f"concat({', '.join([array_sql([]), *slices])})")


def column_measures(df: DataFrame, columns: Sequence[str]) -> list[Measure]:
    """Wrap existing columns as measures, preserving their names and types."""
    dtypes = dict(df.dtypes)
    return [Measure(name, quoted(name), dtypes[name]) for name in columns]


def array_sql(measures: Sequence[Measure]) -> str:
    """Build SQL that evaluates the measures into an array of doubles."""
    values = ", ".join(f"CAST({measure.sql} AS double)" for measure in measures)
    return f"CAST(array({values}) AS array<double>)"


def pack_features(
    df: DataFrame, id_columns: Sequence[str], measures: Sequence[Measure]
) -> FeatureFrame:
    """Evaluate the measures into a single array column alongside ``id_columns``."""
    packed_df = df.selectExpr(
        *map(quoted, id_columns), f"{array_sql(measures)} AS {FEATURES_COL}"
    )
    return FeatureFrame(
        packed_df, tuple(Feature(measure.name, measure.dtype) for measure in measures)
    )


def concat_arrays_sql(widths: dict[str, int]) -> str:
    """Build SQL that concatenates arrays, replacing a null array with its width in nulls."""
    array_exprs = (
        f"coalesce({sql}, array_repeat(CAST(NULL AS double), {width}))"
        for sql, width in widths.items()
    )
    return f"concat({', '.join(array_exprs)})"


def join_feature_blocks(
    spine: FeatureFrame,
    blocks: Sequence[FeatureFrame],
    key: str,
    count_as: str | None = None,
) -> FeatureFrame:
    """Left-join blocks with one row per key onto the spine and append their features.

    Each spine row appears exactly once. A block's features are null where it has no match.
    If given, ``count_as`` names an extra column holding the number of matching blocks.
    """
    joined_df, features = spine.rows, spine.features
    widths = {FEATURES_COL: len(features)}
    n_matched = lit(0)
    for index, block in enumerate(blocks):
        block_col = f"_block_{index}"
        # Spark estimates an array's size as a single value and would broadcast blocks that are far
        # too large. Blocks are already partitioned by the key, so a sort-merge join adds no shuffle.
        block_df = block.rows.select(key, col(FEATURES_COL).alias(block_col)).hint(
            "merge"
        )
        joined_df = joined_df.join(block_df, key, "left")
        widths[block_col] = len(block.features)
        features += block.features
        n_matched += col(block_col).isNotNull().cast("int")
    count_cols = [n_matched.alias(count_as)] if count_as else []
    feature_array = expr(concat_arrays_sql(widths)).alias(FEATURES_COL)
    return FeatureFrame(
        joined_df.select(*spine.id_columns, *count_cols, feature_array), features
    )
