"""ROC AUC: the probability that a positive outranks a negative, with ties counted as one half."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    explode,
    expr,
    try_divide,
    when,
)

from riskloom.functions.scalar import ColumnOrName, as_column, nan_to_null
from riskloom.operators.ordering import RANGE_COL, with_running_totals, assign_range_ids

CLASS_COUNTS = ("n_positive", "n_negative")


def exact_product(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Multiply two row counts as decimals, since 64 bits overflow at a few billion rows."""
    return as_column(left).cast("decimal(18, 0)") * as_column(right).cast(
        "decimal(18, 0)"
    )


def count_classes(
    frame: DataFrame, score: ColumnOrName, positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``n_positive`` and ``n_negative`` per group and distinct ``score``.

    NaN is treated as null. Rows with the same score are combined map-side before the shuffle.
    """
    return frame.groupBy(*by, nan_to_null(score).alias("score")).agg(
        count_if(positive).alias("n_positive"),
        (count("*") - count_if(positive)).alias("n_negative"),
    )


def exact_auc(
    frame: DataFrame, score: ColumnOrName, positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact ``auc`` per group, where higher scores indicate the positive class.

    Rows without a score count in ``n_unscored``, the others in ``n_positive`` and ``n_negative``.
    ``auc`` is null if either class is absent. Groups can be any size, because pairs are counted
    within score ranges first and then across ranges.
    """
    has_score = col("score").isNotNull()
    counts_df = count_classes(frame, score, positive, by).select(
        *by,
        "score",
        *(when(has_score, col(name)).otherwise(0).alias(name) for name in CLASS_COUNTS),
        when(has_score, 0)
        .otherwise(col("n_positive") + col("n_negative"))
        .alias("n_unscored"),
    )
    ties_df = assign_range_ids(counts_df, [*by, "score"]).withColumn(
        "half_wins", exact_product("n_positive", "n_negative")
    )
    return auc_from_ranges(
        _merge_partial_counts(ties_df, [RANGE_COL, *by], "score"), by
    )


def auc_from_ranges(ranges_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC from the class counts and ``half_wins`` of consecutive score ranges.

    ``half_wins`` is twice the Mann-Whitney U statistic: a concordant pair adds 2 and a tie adds 1.
    """
    n_pairs = exact_product("n_positive", "n_negative").cast("double")
    auc = try_divide(col("half_wins").cast("double"), 2 * n_pairs)
    return _merge_partial_counts(ranges_df, by, RANGE_COL).select(
        *by, *CLASS_COUNTS, "n_unscored", auc.alias("auc")
    )


def _merge_partial_counts(
    partials_df: DataFrame, by: Sequence[str], order_col: str
) -> DataFrame:
    """Merge ordered partial counts. Each row's positives outrank all negatives in earlier rows."""
    window = (
        Window.partitionBy(*by)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    negatives_below = F.sum("n_negative").over(window) - col("n_negative")
    half_wins = col("half_wins") + exact_product("n_positive", 2 * negatives_below)
    totals = (
        F.sum(name).alias(name) for name in (*CLASS_COUNTS, "n_unscored", "half_wins")
    )
    return partials_df.withColumn("half_wins", half_wins).groupBy(*by).agg(*totals)


def cumulative_class_counts(
    frame: DataFrame, score: ColumnOrName, positive: Column, by: Sequence[str] = ()
) -> DataFrame:
    """Count each class's rows at or below each distinct non-null ``score``, per group.

    The cumulative counts are ``n_positive`` and ``n_negative``; group totals end in ``_total``.
    """
    counts_df = count_classes(frame, score, positive, by).where("score IS NOT NULL")
    return with_running_totals(counts_df, by, ["score"], CLASS_COUNTS).select(
        *by,
        "score",
        *((col(f"{name}_before") + col(name)).alias(name) for name in CLASS_COUNTS),
        *(f"{name}_total" for name in CLASS_COUNTS),
    )


def approximate_auc(
    frame: DataFrame,
    score: ColumnOrName,
    positive: Column,
    by: Sequence[str],
    n_quantiles: int = 1000,
) -> DataFrame:
    """Estimate ``auc`` per group within ``2 / n_quantiles``, in one pass that shuffles no raw rows.

    Each class is summarized by evenly spaced quantiles, and the AUC is computed between the two
    sets of quantiles. The error bound is rank-based, so outliers and ties do not increase it.
    """
    scores_df = frame.select(
        *by, nan_to_null(score).alias("score"), positive.alias("positive")
    )
    probabilities = ", ".join(f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles))
    sketches_df = scores_df.groupBy(*by, "positive").agg(
        count("score").alias("n_rows"),
        expr(
            f"percentile_approx(score, array({probabilities}), {4 * n_quantiles})"
        ).alias("quantiles"),
    )
    quantiles_df = sketches_df.select(
        *by, "positive", "n_rows", explode("quantiles").alias("score")
    )
    window = Window.partitionBy(*by).orderBy("score")
    n_negatives = count_if(~col("positive"))
    n_outranked = (
        n_negatives.over(window) - n_negatives.over(window.rangeBetween(0, 0)) / 2
    )
    class_sizes = (
        F.max(when(col("positive") == label, col("n_rows")).otherwise(0)).alias(name)
        for label, name in zip((True, False), CLASS_COUNTS)
    )
    auc = avg(when(col("positive"), col("beaten"))) / n_quantiles
    auc_df = (
        quantiles_df.withColumn("beaten", n_outranked)
        .groupBy(*by)
        .agg(*class_sizes, auc.alias("auc"))
    )
    return auc_df.withColumn("auc", when(col("n_negative") > 0, col("auc")))
