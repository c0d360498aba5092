"""Per-column distribution drift between the training and test sets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    posexplode,
    try_divide,
    when,
)

from riskloom.functions.names import string_array
from riskloom.operators.features import FEATURES_COL
from riskloom.operators.ordering import with_running_totals
from riskloom.operators.reshape import SPLIT_COL, TEST, TRAIN, fill_missing_keys
from riskloom.plans.common import (
    melt_categorical_columns,
    melt_numeric_columns,
    numeric_input_columns,
)
from riskloom.plans.features.profiles import LIGHT_PROFILE
from riskloom.plans.features.tables import build_features
from riskloom.sources.tables import read_applications
from riskloom.sources.workspace import materialize

SPLITS = (TRAIN, TEST)


def _split_counts() -> list[Column]:
    return [count_if(col(SPLIT_COL) == split).alias(f"n_{split}") for split in SPLITS]


def compute_numeric_drift(melted_df: DataFrame, group_col: str) -> DataFrame:
    """Compute each split's null rate and mean of ``value``, and ``ks``, per ``group_col``.

    ``ks`` is the exact Kolmogorov-Smirnov statistic: the largest gap between the empirical CDFs.
    """
    is_not_null = col("value").isNotNull()
    counts_df = melted_df.groupBy(group_col, "value").agg(*_split_counts())
    counts_df = counts_df.withColumns(
        {s: when(is_not_null, col(f"n_{s}")).otherwise(0) for s in SPLITS}
    )
    train_cdf, test_cdf = (
        try_divide(col(f"{split}_before") + col(split), f"{split}_total")
        for split in SPLITS
    )
    null_shares = (
        try_divide(F.sum(f"n_{s}") - F.sum(s), F.sum(f"n_{s}")).alias(f"{s}_null_share")
        for s in SPLITS
    )
    means = (
        expr(f"try_divide(sum(IF({s} > 0, value * {s}, 0D)), sum({s})) AS {s}_mean")
        for s in SPLITS
    )
    return (
        with_running_totals(counts_df, [group_col], ["value"], SPLITS)
        .groupBy(group_col)
        .agg(*null_shares, *means, F.max(F.abs(train_cdf - test_cdf)).alias("ks"))
    )


def train_test_numeric_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each numeric application column between the training and test sets."""
    applications = read_applications(spark, data_dir)
    drift_df = compute_numeric_drift(
        melt_numeric_columns(applications, [SPLIT_COL]), "column_name"
    )
    return fill_missing_keys(
        drift_df, "column_name", numeric_input_columns(applications)
    )


def feature_drift_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare every light profile feature between the training and test sets.

    Unlike the raw column checks, this also detects drift in the history tables and drift
    introduced by feature engineering.
    """
    features, _ = build_features(spark, data_dir, LIGHT_PROFILE)
    exploded_df = features.rows.select(
        SPLIT_COL, posexplode(FEATURES_COL).alias("slot", "value")
    )
    drift_df = compute_numeric_drift(exploded_df, "slot")
    return drift_df.select(
        string_array(features.names)[col("slot")].alias("feature"),
        string_array(feature.block for feature in features.features)[col("slot")].alias(
            "source"
        ),
        *drift_df.columns[1:],
    )


def train_test_category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare category shares between training and test sets, and flag levels seen in only one.

    ``column_distance`` is the total variation distance between a column's two distributions.
    """
    melted_df = melt_categorical_columns(
        read_applications(spark, data_dir), [SPLIT_COL]
    )
    counts_df = materialize(
        melted_df.groupBy("column_name", "level").agg(*_split_counts())
    )
    # Both broadcast tables are small: one row per input column.
    totals_df = counts_df.groupBy("column_name").agg(
        *(F.sum(f"n_{s}").alias(s) for s in SPLITS)
    )
    seen_in = when(col("n_test") == 0, TRAIN).when(col("n_train") == 0, TEST)
    shares_df = counts_df.join(broadcast(totals_df), "column_name").select(
        *counts_df.columns,
        *(try_divide(f"n_{split}", split).alias(f"{split}_share") for split in SPLITS),
        seen_in.otherwise("both").alias("seen_in"),
    )
    distance = F.sum(F.abs(col("train_share") - col("test_share"))) / 2
    distances_df = shares_df.groupBy("column_name").agg(
        distance.alias("column_distance")
    )
    return shares_df.join(broadcast(distances_df), "column_name")
