"""Ranking metrics (ROC and AUC) for ratings and features as predictors of default.

Higher ratings mean lower risk, so ratings are negated when used as risk scores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    explode,
    lit,
    max_by,
    posexplode,
    rint,
    struct,
    try_divide,
)

from riskloom.functions.names import string_array
from riskloom.operators.auc import (
    CLASS_COUNTS,
    approximate_auc,
    cumulative_class_counts,
    exact_auc,
    exact_product,
)
from riskloom.operators.bootstrap import bootstrap_auc
from riskloom.operators.features import FLAG_TYPE
from riskloom.operators.folds import (
    FOLD_COL,
    FOLDS,
    SEED,
    assign_stratified_folds,
    assign_round_robin_folds,
)
from riskloom.operators.reshape import SPLIT_COL, TRAIN, melt, fill_missing_keys
from riskloom.plans.common import (
    melt_categorical_columns,
    is_defaulted,
    melt_numeric_columns,
    numeric_input_columns,
)
from riskloom.plans.features.blocks import count_feature_names
from riskloom.plans.features.profiles import LIGHT_PROFILE
from riskloom.plans.features.tables import build_features
from riskloom.sources.schemas import APPLICANT_ID, LABEL_COL, RATING_COLUMNS
from riskloom.sources.tables import read_table

# This rating is populated for nearly every applicant.
PRIMARY_RATING_COL = "ext_source_2"
POOLED = 0


def _read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = read_table(spark, data_dir, "application_train")
    return melt(
        train_df, [LABEL_COL], RATING_COLUMNS, name="score_name", value="rating"
    )


def stratified_folds(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Assign training applicants to five shuffled, reproducible folds, stratified by label."""
    train_df = read_table(spark, data_dir, "application_train")
    return assign_stratified_folds(train_df, APPLICANT_ID, LABEL_COL, seed=seed)


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC of each external rating."""
    auc_df = exact_auc(
        _read_ratings(spark, data_dir), -col("rating"), is_defaulted(), ["score_name"]
    )
    return fill_missing_keys(
        auc_df, "score_name", RATING_COLUMNS, zero=[*CLASS_COUNTS, "n_unscored"]
    )


def fold_metrics(
    spark: SparkSession, data_dir: str, rating: str = PRIMARY_RATING_COL
) -> DataFrame:
    """Compute a rating's exact AUC for each of five folds and for the pooled data.

    Folds are assigned round-robin by ID within each class. Fold 0 is the pooled result, which
    includes cross-fold pairs and is therefore not the mean of the five folds.
    """
    train_df = read_table(spark, data_dir, "application_train")
    labelled_df = train_df.select(
        APPLICANT_ID, rating, is_defaulted().alias("positive")
    )
    folds_df = assign_round_robin_folds(labelled_df, ["positive"], [APPLICANT_ID])
    with_pooled_df = folds_df.withColumn(
        FOLD_COL, explode(array(FOLD_COL, lit(POOLED)))
    )
    auc_df = exact_auc(with_pooled_df, -col(rating), col("positive"), [FOLD_COL]).drop(
        "n_unscored"
    )
    return fill_missing_keys(auc_df, FOLD_COL, [POOLED, *FOLDS], zero=CLASS_COUNTS)


def auc_by_segment(
    spark: SparkSession, data_dir: str, rating: str = PRIMARY_RATING_COL
) -> DataFrame:
    """Compute a rating's exact AUC per categorical level to find segments where it ranks poorly."""
    rated_df = read_table(spark, data_dir, "application_train").dropna(subset=[rating])
    long_df = melt_categorical_columns(rated_df, [LABEL_COL, rating])
    auc_df = exact_auc(long_df, -col(rating), is_defaulted(), ["column_name", "level"])
    return auc_df.drop("n_unscored")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true and false positive rates at every cut-off of each rating.

    ``is_best`` marks the lowest cut-off that maximises Youden's J statistic (TPR - FPR).
    """
    roc_points = cumulative_class_counts(
        _read_ratings(spark, data_dir), "rating", is_defaulted(), ["score_name"]
    )
    # Compare TPR - FPR over a common denominator so that rounding error cannot break a tie.
    youden_numerator = exact_product("n_positive", "n_negative_total") - exact_product(
        "n_negative", "n_positive_total"
    )
    best_cutoffs = (
        roc_points.where("n_positive_total > 0 AND n_negative_total > 0")
        .groupBy("score_name")
        .agg(max_by("score", struct(youden_numerator, -col("score"))).alias("best"))
    )
    return roc_points.join(broadcast(best_cutoffs), "score_name", "left").select(
        "score_name",
        col("score").alias("cutoff"),
        *CLASS_COUNTS,
        try_divide("n_positive", "n_positive_total").alias("tpr"),
        try_divide("n_negative", "n_negative_total").alias("fpr"),
        col("score").eqNullSafe(col("best")).alias("is_best"),
    )


def feature_auc_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen numeric light-profile features by univariate AUC for predictive power and leakage.

    Values are rounded to six decimals so that floating-point summation order cannot break a tie.
    Features that decrease as risk increases have an AUC below 0.5.
    """
    features, layout = build_features(spark, data_dir, LIGHT_PROFILE)
    level_count_features = {
        feature
        for block in LIGHT_PROFILE.history
        for name in block.counted
        for feature in count_feature_names(block, name, layout)
    }
    feature_names = [
        f.name
        for f in features.features
        if f.dtype != FLAG_TYPE and f.name not in level_count_features
    ]
    long_df = features.rows.where(col(SPLIT_COL) == TRAIN).select(
        LABEL_COL, posexplode(features.values(feature_names)).alias("position", "value")
    )
    auc_df = exact_auc(long_df, rint(col("value") * 1e6), is_defaulted(), ["position"])
    filled_df = fill_missing_keys(
        auc_df,
        "position",
        range(len(feature_names)),
        zero=[*CLASS_COUNTS, "n_unscored"],
    )
    return filled_df.select(
        string_array(feature_names)[col("position")].alias("feature"),
        *CLASS_COUNTS,
        col("n_unscored").alias("n_null"),
        "auc",
    )


def approx_roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric application column's AUC to within 0.002, for low-cost monitoring."""
    train_df = read_table(spark, data_dir, "application_train")
    auc_df = approximate_auc(
        melt_numeric_columns(train_df, [LABEL_COL]),
        "value",
        is_defaulted(),
        ["column_name"],
    )
    return fill_missing_keys(
        auc_df, "column_name", numeric_input_columns(train_df), zero=CLASS_COUNTS
    )


def auc_confidence_interval(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Bootstrap a 95% confidence interval for each rating's AUC, to distinguish gains from noise."""
    ratings = _read_ratings(spark, data_dir)
    intervals = bootstrap_auc(
        ratings, -col("rating"), is_defaulted(), "score_name", seed=seed
    )
    return fill_missing_keys(intervals, "score_name", RATING_COLUMNS, zero=["n_rows"])
