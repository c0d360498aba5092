"""Adversarial validation: detect multivariate drift between training and test applications."""

from __future__ import annotations

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
)
from pyspark.sql.types import BooleanType, NumericType

from riskloom.concurrency import map_concurrently
from riskloom.functions.scalar import nan_to_null
from riskloom.models.binning import FLOAT32_MAX, FLOAT32_MIN
from riskloom.models.boosting import repartition_for_training
from riskloom.operators.auc import exact_auc
from riskloom.operators.columns import column_names, string_columns
from riskloom.operators.folds import FOLD_COL, FOLDS, SEED, assign_stratified_folds
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import SPLIT_COL, TEST, melt, union_all, union_splits
from riskloom.sources.schemas import APPLICANT_ID, LABEL_COL
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize

# Pseudo-count used to smooth a level's share of test rows towards the overall share.
SMOOTHING_ROWS = 10


def train_test_separability(
    spark: SparkSession, data_dir: str, n_trees: int = 10, seed: int = SEED
) -> DataFrame:
    """Predict each application's out-of-fold probability of belonging to the test set.

    An ``auc`` near 0.5 means the two tables are similarly distributed. The number of trees is
    fixed, because tuning it on the held-out rows would report spurious drift. All shared columns
    are used; categoricals of any cardinality are target-encoded by each level's share of test rows.
    """
    key_cols = [SPLIT_COL, APPLICANT_ID]
    train, test = read_tables(
        spark, data_dir, ["application_train", "application_test"]
    ).values()
    excluded_cols = [LABEL_COL, *(set(train.columns) ^ set(test.columns))]
    applications = union_splits(train, test).drop(*excluded_cols)
    numeric_cols = column_names(
        applications, (NumericType, BooleanType), exclude=key_cols
    )
    categorical_cols = string_columns(applications, exclude=key_cols)
    folds = materialize(
        assign_stratified_folds(applications, APPLICANT_ID, SPLIT_COL, seed=seed)
    )
    fold_sizes = dict(folds.groupBy(FOLD_COL).count().collect())
    is_test = col(SPLIT_COL) == TEST
    if len(fold_sizes) < 2:
        return folds.select(
            *key_cols,
            FOLD_COL,
            lit(0.5).alias("score"),
            _double_literal(None).alias("auc"),
        )

    df = _with_level_counts(
        materialize(applications.join(folds, key_cols)), categorical_cols, is_test
    )
    df = repartition_for_training(
        df, key_cols, sum(fold_sizes.values()), len(df.columns)
    )
    prior = folds.agg(avg(is_test.cast("double"))).first()[0]
    classifier = GBTClassifier(maxIter=n_trees, maxDepth=3, stepSize=0.3, seed=seed)

    def score_fold(fold: int) -> DataFrame:
        # MLlib requires finite values, so impute missing ones with the float32 minimum.
        floored = (
            greatest(nan_to_null(name), lit(FLOAT32_MIN)) for name in numeric_cols
        )
        feature_exprs = [least(value, lit(FLOAT32_MAX)) for value in floored]
        feature_exprs += [
            _out_of_fold_new_rate(index, fold, prior)
            for index in range(len(categorical_cols))
        ]
        vector = array_to_vector(array(*feature_exprs)).alias("features")
        encoded_df = df.select(
            *key_cols, FOLD_COL, is_test.cast("double").alias("label"), vector
        )
        model = classifier.copy().fit(encoded_df.where(col(FOLD_COL) != fold))
        predictions_df = model.transform(encoded_df.where(col(FOLD_COL) == fold))
        return predictions_df.select(
            *key_cols, FOLD_COL, vector_to_array("probability")[1].alias("score")
        )

    try:
        df.persist().count()
        scores_df = materialize(
            union_all(map_concurrently(spark, score_fold, fold_sizes))
        )
    finally:
        df.unpersist()
    return scores_df.withColumn(
        "auc", _double_literal(exact_auc(scores_df, "score", is_test).first().auc)
    )


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")


def _with_level_counts(
    df: DataFrame, categorical_cols: list[str], is_test: Column
) -> DataFrame:
    """Add ``_counts_<n>``: per-fold total and test row counts for the row's level in column n."""
    fold_counts = (
        struct(count_if(in_fold).alias("n"), count_if(in_fold & is_test).alias("n_new"))
        for in_fold in (col(FOLD_COL) == fold for fold in FOLDS)
    )
    melted_df = melt(
        df, [SPLIT_COL, FOLD_COL], categorical_cols, value="level", value_type="string"
    )
    counts_df = materialize(
        melted_df.groupBy("column_name", "level").agg(array(*fold_counts))
    )
    for index, name in enumerate(categorical_cols):
        lookup_df = counts_df.where(col("column_name") == name).drop("column_name")
        keyed_df = df.withColumnRenamed(name, "_level")
        lookup_df = lookup_df.toDF("_level", f"_counts_{index}")
        df = lookup_join(keyed_df, lookup_df, ["_level"]).drop("_level")
    return df


def _out_of_fold_new_rate(
    column_index: int, held_out_fold: int, prior: float
) -> Column:
    """Return a level's smoothed share of test rows, excluding the held-out and row's own folds."""

    def sum_other_folds(field: str) -> Column:
        counts = col(f"_counts_{column_index}")[field]
        train_folds = (fold for fold in FOLDS if fold != held_out_fold)
        return sum(
            when(col(FOLD_COL) != fold, counts[fold - 1]).otherwise(0)
            for fold in train_folds
        )

    return (sum_other_folds("n_new") + SMOOTHING_ROWS * prior) / (
        sum_other_folds("n") + SMOOTHING_ROWS
    )
