"""Exact running totals, row numbers and ranks for groups of any size.

An ordered window processes each group in a single task. This module instead splits the rows into
contiguous ranges of roughly equal size. Each range is summed independently, and an offset table
with at most two rows per range carries totals across range boundaries. A row's range ID is an
expression over the boundaries, so the rows are shuffled only once, by the window itself.

Sort order is ascending with nulls first; see ``nulls_last``.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    from_json,
    get,
    lit,
    sort_array,
    struct,
    to_json,
    when,
)

from riskloom.functions.scalar import ColumnOrName, as_column
from riskloom.operators.skew import apply_per_key
from riskloom.sources.workspace import materialize

RANGE_COL = "_range"

# Ranges are hash-partitioned across tasks, so the load is balanced only if each task gets several.
_RANGES_PER_TASK = 8
_MAX_RANGE_BITS = 16
_SAMPLED_ROWS_PER_RANGE = 16

Ordering = Sequence[ColumnOrName]


def nulls_last(value: ColumnOrName) -> Column:
    """Return a sort key that orders by ``value`` with nulls last."""
    return struct(
        as_column(value).isNull().alias("is_null"), as_column(value).alias("value")
    )


def assign_range_ids(df: DataFrame, order_by: Ordering) -> DataFrame:
    """Materialize ``df`` and add ``_range``, a balanced range ID non-decreasing in ``order_by``.

    The boundaries are quantiles of a sample whose size depends only on the number of shuffle
    partitions. Each row's range is found by binary search over them, without a shuffle.
    """
    materialized_df = materialize(df)
    spark = df.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_bits = min((_RANGES_PER_TASK * n_partitions - 1).bit_length(), _MAX_RANGE_BITS)
    sort_key = struct(
        *(
            as_column(column).alias(f"part_{index}")
            for index, column in enumerate(order_by)
        )
    )
    fraction = min(
        (_SAMPLED_ROWS_PER_RANGE << n_bits) / max(materialized_df.count(), 1), 1.0
    )
    sample_df = materialized_df.sample(fraction, seed=0).agg(
        sort_array(collect_list(sort_key)).alias("keys")
    )
    quantile = f"get(keys, int(shiftright(n * bigint(size(keys)), {n_bits})))"
    bounds = sample_df.selectExpr(
        f"transform(sequence(0, {2**n_bits - 1}), n -> {quantile}) AS cuts"
    )
    bounds = from_json(
        lit(bounds.select(to_json("cuts")).first()[0]), bounds.schema[0].dataType
    )

    def bisect_step(low: Column, step: Column) -> Column:
        return when(get(bounds, low + step) <= sort_key, low + step).otherwise(low)

    steps = lit([1 << bit for bit in reversed(range(n_bits))])
    return materialized_df.withColumn(RANGE_COL, aggregate(steps, lit(0), bisect_step))


def with_running_totals(
    df: DataFrame, by: Sequence[str], order_by: Ordering, weights: Sequence[str]
) -> DataFrame:
    """Add ``<weight>_before``, the sum over a group's preceding rows, and ``<weight>_total``.

    ``order_by`` must be unique within each group. Null is a valid grouping value in ``by``.
    """
    return _compute_running_totals(
        assign_range_ids(df, [*by, *order_by]), by, order_by, weights
    ).drop(RANGE_COL)


def aggregate_with_running_totals(
    df: DataFrame,
    key: str,
    order_by: Ordering,
    weights: Sequence[str],
    *aggregates: Column,
) -> DataFrame:
    """Aggregate by key, with ``<weight>_before`` available as in ``with_running_totals``.

    Regular keys share one shuffle for the window and the aggregation; hot keys are split into ranges.
    """
    running_window = (
        Window.partitionBy(key)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_sums = {
        f"{weight}_before": F.sum(weight).over(running_window) - col(weight)
        for weight in weights
    }
    return apply_per_key(
        df,
        key,
        lambda regular_df: regular_df.withColumns(preceding_sums)
        .groupBy(key)
        .agg(*aggregates),
        compute_heavy=lambda heavy_df: (
            with_running_totals(heavy_df, [key], order_by, weights)
            .groupBy(key)
            .agg(*aggregates)
        ),
    )


def with_row_number(
    df: DataFrame, by: Sequence[str], order_by: Ordering, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group."""
    counted_df = with_running_totals(
        df.withColumn("_row", lit(1)), by, order_by, ["_row"]
    )
    return counted_df.select(*df.columns, (col("_row_before") + 1).alias(output_col))


def with_rank_counts(
    df: DataFrame, by: Sequence[str], value_col: str, row_key: Sequence[str]
) -> DataFrame:
    """Add the number of lower-valued, tied and total rows in each row's group.

    The new columns are ``n_below``, ``n_equal`` (including the row itself) and ``n_ranked``.
    Ranges are also split by ``row_key``, so even a very frequent value is spread across tasks.
    """
    weighted_df = df.withColumns({"_row": lit(1), "_tie": lit(1)})
    ranged_df = assign_range_ids(weighted_df, [*by, value_col, *row_key])
    group_totals_df = _compute_running_totals(
        ranged_df, by, [value_col, *row_key], ["_row"]
    )
    tie_totals_df = _compute_running_totals(
        ranged_df, [*by, value_col], row_key, ["_tie"], onto=group_totals_df
    )
    return tie_totals_df.select(
        *df.columns,
        (col("_row_before") - col("_tie_before")).alias("n_below"),
        col("_tie_total").alias("n_equal"),
        col("_row_total").alias("n_ranked"),
    )


def _compute_running_totals(
    ranged_df: DataFrame,
    by: Sequence[str],
    order_by: Ordering,
    weights: Sequence[str],
    onto: DataFrame | None = None,
) -> DataFrame:
    """Compute running totals over materialized ranges.

    If given, ``onto`` receives the totals. It must hold the same rows but may have extra columns.
    """
    target_df = ranged_df if onto is None else onto
    partition_cols = [RANGE_COL, *by]
    offsets_df = _compute_range_offsets(ranged_df, by, weights)
    join_condition = reduce(
        operator.and_,
        (col(name).eqNullSafe(col(f"_carry_{name}")) for name in partition_cols),
    )
    window = Window.partitionBy(*partition_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    total_cols = []
    for weight in weights:
        range_offset = coalesce(f"_carry_{weight}_before", lit(0))
        preceding_sum = range_offset + F.sum(weight).over(running_window) - col(weight)
        total = coalesce(f"_carry_{weight}_total", F.sum(weight).over(full_window))
        total_cols += [
            preceding_sum.alias(f"{weight}_before"),
            total.alias(f"{weight}_total"),
        ]
    return target_df.join(broadcast(offsets_df), join_condition, "left").select(
        *target_df.columns, *total_cols
    )


def _compute_range_offsets(
    ranged_df: DataFrame, by: Sequence[str], weights: Sequence[str]
) -> DataFrame:
    """Compute per-range offsets and group totals for groups that span multiple ranges.

    Only a range's first and last groups can cross a boundary, so the result has at most two rows
    per range regardless of input size. Each window partition holds at most one row per range.
    """
    subtotals_df = ranged_df.groupBy(RANGE_COL, *by).agg(
        *(F.sum(weight).alias(weight) for weight in weights)
    )
    running_window = Window.partitionBy(*by).orderBy(RANGE_COL)
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = [col(name).alias(f"_carry_{name}") for name in (RANGE_COL, *by)]
    for weight in weights:
        columns += [
            (F.sum(weight).over(running_window) - col(weight)).alias(
                f"_carry_{weight}_before"
            ),
            F.sum(weight).over(full_window).alias(f"_carry_{weight}_total"),
        ]
    offsets_df = subtotals_df.select(
        *columns, count("*").over(full_window).alias("_pieces")
    )
    return offsets_df.where("_pieces > 1")
