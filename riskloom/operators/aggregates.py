"""Aggregations that produce one row per key.

Every statistic is a plain hash aggregate with a small fixed-size buffer, so Spark applies partial
aggregation before the shuffle and a skewed key costs no more than any other.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit, when

from riskloom.functions.names import quoted
from riskloom.operators.columns import numeric_columns
from riskloom.operators.encoding import code_column_name, with_level_codes
from riskloom.operators.features import (
    FEATURES_COL,
    FLAG_TYPE,
    Feature,
    FeatureFrame,
    Measure,
    array_sql,
    column_measures,
    concat_arrays_sql,
)
from riskloom.operators.skew import apply_per_key

FULL_STATISTICS = ("mean", "max", "min", "sum", "var")
LIGHT_STATISTICS = ("mean", "max", "min", "sum")
SNAPSHOT_STATISTICS = ("min", "max", "mean", "size")

# Statistics ignore nulls. An all-null group sums to 0; ``size`` counts all rows, including nulls.
_STATISTIC_SQL = {
    "count": "count({x})",
    "size": "count(1)",
    "mean": "avg({x})",
    "max": "max({x})",
    "min": "min({x})",
    "sum": "coalesce(sum({x}), 0D)",
    "var": "var_samp({x})",
}

# Number of occurrences of a level, or null if the categorical column is null for the whole group.
_LEVEL_COUNT = "level_count"

# An aggregation with more results than this loses whole-stage code generation, or generates
# methods too long for the JVM to compile. Either makes it many times slower.
MAX_RESULTS_PER_PART = 80

_SEGMENT = "_segment"
_PART = "_part"


def sum_or_zero(column: str) -> Column:
    """Sum a group's values, returning 0 if they are all null."""
    return coalesce(F.sum(column), lit(0.0))


def statistic_columns(
    columns: Sequence[str], statistics: Sequence[str]
) -> list[Column]:
    """Build aggregate expressions named ``<column>_<statistic>`` for a custom ``groupBy``."""
    return [
        expr(
            f"{_statistic_sql(statistic, quoted(column))} AS {quoted(f'{column}_{statistic}')}"
        )
        for column in columns
        for statistic in statistics
    ]


def group_statistics(
    df: DataFrame,
    key: str,
    prefix: str,
    measures: Sequence[Measure] | None = None,
    statistics: Sequence[str] = FULL_STATISTICS,
    segments: Mapping[str, Column] | None = None,
    counts: Mapping[str, tuple[str, list[str]]] | None = None,
    heavy_keys: Sequence | None = None,
) -> FeatureFrame:
    """Aggregate to one row per non-null key, with features ``<prefix>_<measure>_<statistic>``.

    ``measures`` defaults to the numeric columns. ``counts`` maps a name to a categorical column and
    its levels, and adds ``<prefix>_<name>_count=<level>``; these are null for a key whose
    categories are all null. ``segments`` maps additional prefixes to filter conditions, and repeats
    every feature for the matching rows; these are null for a key with no matching rows.

    Features are ordered by segment, then measure, then statistic. Numeric measures come first, then
    flags, then counts.

    Aggregation buffers are many times wider than an input row, so partial aggregation inflates the
    shuffle for keys with few rows. If ``heavy_keys`` lists the skewed keys, only those are
    pre-aggregated, and all other rows are shuffled once, unaggregated. The result is the same.
    """
    if measures is None:
        measures = column_measures(df, numeric_columns(df, exclude=[key]))
    levels = []
    for name, (column, values) in (counts or {}).items():
        df = with_level_codes(df, {column: values})
        levels += [
            Measure(
                f"{name}_count={value}",
                f"({code_column_name(column)} = {code})",
                FLAG_TYPE,
            )
            for code, value in enumerate(values, 1)
        ]
    groups = [
        _MeasureGroup(
            "numbers",
            [measure for measure in measures if measure.dtype != FLAG_TYPE],
            statistics,
        ),
        _MeasureGroup(
            "flags",
            [measure for measure in measures if measure.dtype == FLAG_TYPE],
            statistics,
        ),
        _MeasureGroup("levels", levels, [_LEVEL_COUNT]),
    ]
    groups = [group for group in groups if group.measures]
    builder = _AggregateBuilder(prefix)
    results = [
        result
        for g in groups
        for result in builder.statistics(g.measures, g.statistics)
    ]
    conditions = {prefix: lit(True), **(segments or {})}

    def aggregate(input_df: DataFrame) -> DataFrame:
        if results and (segments or len(results) > MAX_RESULTS_PER_PART):
            return _aggregate_in_parts(input_df, key, groups, list(conditions.values()))
        features_sql = f"{array_sql(results)} AS {FEATURES_COL}"
        return builder.aggregate(input_df, [key]).selectExpr(quoted(key), features_sql)

    features = [
        Feature(f"{segment}_{r.name}", r.dtype)
        for segment in conditions
        for r in results
    ]
    if heavy_keys is None:
        aggregated_df = aggregate(df)
    else:
        aggregated_df = apply_per_key(
            df, key, aggregate, heavy_keys, width=len(features)
        )
    return FeatureFrame(aggregated_df, tuple(features))


def attach_child_rollup(
    parent_df: DataFrame,
    child_df: DataFrame,
    key: str,
    prefix: str,
    measures: Sequence[Measure],
) -> tuple[DataFrame, list[Measure]]:
    """Left-join each parent row to the min, max, mean and size of its child rows' measures.

    The statistics are returned as measures, so ``group_statistics`` can aggregate them again. The
    child rows are aggregated first, which makes the join one-to-one.
    """
    builder = _AggregateBuilder(prefix)
    statistics = builder.statistics(measures, SNAPSHOT_STATISTICS, f"{prefix}_")
    return parent_df.join(builder.aggregate(child_df, [key]), key, "left"), statistics


def _statistic_sql(statistic: str, value: str) -> str:
    if statistic not in _STATISTIC_SQL:
        raise ValueError(
            f"Unknown statistic {statistic!r}; use {', '.join(_STATISTIC_SQL)}"
        )
    return _STATISTIC_SQL[statistic].format(x=f"CAST({value} AS double)")


class _AggregateBuilder:
    """Collects the statistics for one ``groupBy`` and deduplicates their underlying aggregates.

    A mean reuses the sum, and all five statistics of a 0/1 flag are derived from two counts. This
    keeps the shuffled row several times narrower than one aggregate per statistic would.
    ``statistics`` returns measures to evaluate on the DataFrame returned by ``aggregate``.
    """

    def __init__(self, tag: str):
        self._tag = tag
        self._names: dict[str, str] = {}

    def statistics(
        self, measures: Sequence[Measure], statistics: Sequence[str], prefix: str = ""
    ) -> list[Measure]:
        return [
            (
                self._level_count(measure)
                if statistic == _LEVEL_COUNT
                else Measure(
                    f"{prefix}{measure.name}_{statistic}", *self._of(measure, statistic)
                )
            )
            for measure in measures
            for statistic in statistics
        ]

    def aggregate(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        keyed_df = df.where(" AND ".join(f"{quoted(key)} IS NOT NULL" for key in keys))
        agg_exprs = (expr(f"{sql} AS {name}") for sql, name in self._names.items())
        return keyed_df.groupBy(*keys).agg(*agg_exprs)

    def _total(self, sql: str) -> str:
        return self._names.setdefault(sql, quoted(f"_{self._tag}_{len(self._names)}"))

    def _level_count(self, level: Measure) -> Measure:
        n_non_null = self._total(f"count({level.sql})")
        n_matches = self._total(f"count_if({level.sql})")
        return Measure(level.name, f"IF({n_non_null} > 0, {n_matches}, NULL)", "bigint")

    def _of(self, measure: Measure, statistic: str) -> tuple[str, str]:
        """Return the SQL expression and data type of one statistic."""
        agg_sql = _statistic_sql(statistic, measure.sql)
        if statistic in ("count", "size"):
            return self._total(agg_sql), "bigint"
        if measure.dtype == FLAG_TYPE:
            return self._of_flag(measure.sql, statistic)
        if statistic == "mean":
            total, count = (
                self._of(measure, component)[0] for component in ("sum", "count")
            )
            return f"try_divide({total}, {count})", "double"
        return self._total(agg_sql), "double"

    def _of_flag(self, flag_sql: str, statistic: str) -> tuple[str, str]:
        n_true = self._total(f"CAST(count_if({flag_sql}) AS double)")
        n = self._total(f"CAST(count({flag_sql}) AS double)")
        return {
            "mean": (f"try_divide({n_true}, {n})", "double"),
            "max": (f"IF({n} > 0D, {n_true} > 0D, NULL)", FLAG_TYPE),
            "min": (f"IF({n} > 0D, {n_true} = {n}, NULL)", FLAG_TYPE),
            "sum": (n_true, "double"),
            "var": (
                f"try_divide({n_true} * ({n} - {n_true}), {n} * ({n} - 1D))",
                "double",
            ),
        }[statistic]


@dataclass(frozen=True)
class _MeasureGroup:
    """Measures that are aggregated the same way, so they can share aggregate expressions."""

    name: str
    measures: Sequence[Measure]
    statistics: Sequence[str]

    @property
    def n_results(self) -> int:
        return len(self.measures) * len(self.statistics)

    def lanes(self, n_parts: int) -> list[Measure]:
        """Build CASE expressions that select the first measures in part 0, the next in 1, etc."""
        n_lanes = ceil(len(self.measures) / n_parts)
        dtype = FLAG_TYPE if self.measures[0].dtype == FLAG_TYPE else "double"
        lanes = []
        for lane in range(n_lanes):
            branches = enumerate(self.measures[lane::n_lanes])
            cases = " ".join(
                f"WHEN {part} THEN CAST({m.sql} AS {dtype})" for part, m in branches
            )
            lanes.append(
                Measure(f"{self.name}_{lane}", f"CASE {_PART} {cases} END", dtype)
            )
        return lanes


def _aggregate_in_parts(
    df: DataFrame,
    key: str,
    groups: Sequence[_MeasureGroup],
    conditions: Sequence[Column],
) -> DataFrame:
    """Compute every segment's results with one narrow aggregation and concatenate them per key.

    Each row is exploded once per matching segment and per part (a chunk of the measures). This
    yields one aggregated row per key, segment and part, regardless of the key's row count. These
    rows are then concatenated in order into one feature array.
    """
    width = sum(group.n_results for group in groups)
    n_parts = ceil(
        width / (MAX_RESULTS_PER_PART - sum(len(g.statistics) for g in groups))
    )
    segment_ids = (when(condition, idx) for idx, condition in enumerate(conditions))
    exploded_df = (
        df.withColumn(_SEGMENT, explode(array(*segment_ids)))
        .where(col(_SEGMENT).isNotNull())
        .withColumn(_PART, explode(lit(list(range(n_parts)))))
    )
    builder, arrays = _AggregateBuilder("lane"), []
    for group in groups:
        results = builder.statistics(group.lanes(n_parts), group.statistics)
        arrays.append(f"{array_sql(results)} AS {group.name}")
    parts_df = builder.aggregate(exploded_df, [key, _SEGMENT, _PART]).selectExpr(
        quoted(key), _SEGMENT, f"struct({_PART}, {', '.join(arrays)}) AS piece"
    )

    def concat_parts_sql(segment: int) -> str:
        parts = f"sort_array(collect_list(IF({_SEGMENT} = {segment}, piece, NULL)))"
        unpadded = (
            f"slice(flatten({parts}.{g.name}), 1, {g.n_results})" for g in groups
        )
        return f"IF(size({parts}) > 0, concat({', '.join(unpadded)}), NULL)"

    features_sql = concat_arrays_sql(
        {concat_parts_sql(segment): width for segment in range(len(conditions))}
    )
    return parts_df.groupBy(key).agg(expr(features_sql).alias(FEATURES_COL))
