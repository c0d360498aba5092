"""Tests for training cost: shuffles, disk usage and redundant computation."""

import time
from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col, spark_partition_id

from riskloom.models import boosting
from riskloom.models.boosting import TrainingTask, fit_models
from riskloom.models.similar_rows import LeafPartitioner
from riskloom.operators.features import Feature, FeatureFrame
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from riskloom.sources import workspace

SETTINGS = replace(LIGHT_SETTINGS, max_rounds=2, max_depth=2, min_leaf_rows=20)


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(3000).selectExpr(
        "id",
        "int(id % 5 + 1) AS fold",
        "pmod(hash(id), 30) < id % 7 + id % 11 AS y",
        "array(double(id % 7), double(id % 11), double(id % 13)) AS features",
    )
    return FeatureFrame(df, tuple(map(Feature, "abc")))


@pytest.fixture
def tasks_per_tree(monkeypatch):
    """Record the input partition count of each tree fitted during a test."""
    partition_counts = []
    original_fit = RandomForestRegressor.fit

    def record_partition_count(estimator, df):
        partition_counts.append(df.rdd.getNumPartitions())
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_partition_count)
    return partition_counts


def assert_same_trees(actual, expected):
    for actual_tree, expected_tree in zip(
        actual.grown.trees, expected.grown.trees, strict=True
    ):
        assert actual_tree.splits == expected_tree.splits
        assert actual_tree.leaves == pytest.approx(expected_tree.leaves, abs=1e-12)


def test_partitions_are_not_coalesced_if_cores_would_idle(
    data, tasks_per_tree, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 750)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    fit_models(data, col("y"), [TrainingTask(SETTINGS)])
    assert tasks_per_tree == [4, 4]


def test_one_partition_per_core_produces_same_trees(data, tasks_per_tree, monkeypatch):
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 250)
    fits = []
    for n_cores in (12, 3):
        monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
        fits += fit_models(data, col("y"), [TrainingTask(SETTINGS)])
    assert tasks_per_tree == [12, 12, 3, 3]
    assert_same_trees(*fits)


def test_first_tree_is_shared_across_learning_rates(data, tasks_per_tree):
    tasks = [
        TrainingTask(replace(SETTINGS, learning_rate=rate), 1) for rate in (0.015, 0.02)
    ]
    joint_fits = fit_models(data, col("y"), tasks)
    assert len(tasks_per_tree) == 3
    for task, joint_fit in zip(tasks, joint_fits):
        (standalone_fit,) = fit_models(data, col("y"), [task])
        assert_same_trees(joint_fit, standalone_fit)
        assert joint_fit.curve == pytest.approx(standalone_fit.curve, abs=1e-12)


def test_shuffles_of_fitted_trees_are_cleaned_up_during_training(
    spark, data, monkeypatch
):
    def get_shuffle_ids():
        statuses = (
            spark.sparkContext._jsc.sc().env().mapOutputTracker().shuffleStatuses()
        )
        return set(statuses.keys().mkString(" ").split())

    created_ids = set()
    original_fit = RandomForestRegressor.fit

    def record_shuffle_ids(estimator, df):
        ids_before = get_shuffle_ids()
        forest = original_fit(estimator, df)
        created_ids.update(get_shuffle_ids() - ids_before)
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", record_shuffle_ids)
    monkeypatch.setattr(workspace, "_SECONDS_BETWEEN_RELEASES", 0)
    fit_models(data, col("y"), [TrainingTask(SETTINGS)])
    deadline = time.monotonic() + 20
    while created_ids & get_shuffle_ids() and time.monotonic() < deadline:
        time.sleep(0.1)
    assert created_ids and not created_ids & get_shuffle_ids()


def test_vector_is_unpacked_once_regardless_of_previous_tree_count(
    data, monkeypatch, capsys
):
    udf_counts = []
    original_fit = RandomForestRegressor.fit

    def record_udf_count(estimator, df):
        df.explain()
        udf_counts.append(capsys.readouterr().out.count("UDF(vector"))
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_udf_count)
    fit_models(data, col("y"), [TrainingTask(replace(SETTINGS, max_rounds=4))])
    assert udf_counts == [0, 1, 1, 1]


def test_rows_in_same_leaf_are_colocated(spark, monkeypatch):
    train_df = spark.range(3000).selectExpr(
        "id", "id % 3 = 1 AS y", "array(double(id % 3), double(id % 7)) AS features"
    )
    group_sizes = []
    original_fit = RandomForestRegressor.fit

    def record_group_sizes(estimator, df):
        forest = original_fit(estimator, df)
        leaf_df = forest.transform(df).withColumn("task", spark_partition_id())
        group_sizes.extend(
            n for *_, n in leaf_df.groupBy("leaves", "task").count().collect()
        )
        return forest

    monkeypatch.setattr(RandomForestRegressor, "fit", record_group_sizes)
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 250)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 3)
    settings = replace(
        SETTINGS, max_rounds=1, min_leaf_rows=600, row_share=1, feature_share=1
    )
    fit_models(
        FeatureFrame(train_df, tuple(map(Feature, "ab"))),
        col("y"),
        [TrainingTask(settings)],
    )
    assert group_sizes == [1000] * 3


@pytest.fixture
def dealers(data, monkeypatch):
    """Return a runner that checks that repartitioning by leaf does not change any model.

    The runner returns the LeafPartitioner used for each repartition.
    """
    partitioners = []
    original_deal = LeafPartitioner.deal

    def record_partitioner(partitioner, df, n_tasks):
        partitioners.append(partitioner)
        return original_deal(partitioner, df, n_tasks)

    def train(tasks):
        runs = []
        for n_cores in (18, 6):
            monkeypatch.setattr(SparkContext, "defaultParallelism", n_cores)
            runs.append(fit_models(data, col("y"), tasks))
        for baseline_fit, repartitioned_fit in zip(*runs, strict=True):
            assert_same_trees(repartitioned_fit, baseline_fit)
            assert repartitioned_fit.curve == pytest.approx(
                baseline_fit.curve, abs=1e-12
            )
        return partitioners

    monkeypatch.setattr(LeafPartitioner, "deal", record_partitioner)
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 500)
    return train


def test_later_stages_sample_same_rows_and_reuse_partitioner(dealers, monkeypatch):
    monkeypatch.setattr(boosting, "_STEPS_PER_STAGE", 2)
    first, second = dealers([TrainingTask(replace(SETTINGS, max_rounds=3), 1)])
    assert first is second


def test_folds_and_feature_subsets_share_one_repartitioned_copy(dealers):
    assert (
        len(
            dealers(
                [TrainingTask(SETTINGS, 1), TrainingTask(SETTINGS, 2, slots=(1, 2))]
            )
        )
        == 1
    )


def test_learning_rates_share_one_repartitioned_copy(dealers):
    tasks = [
        TrainingTask(replace(SETTINGS, learning_rate=rate), 1) for rate in (0.015, 0.02)
    ]
    # One repartition per stage; the shared first tree is fitted in a separate stage.
    assert len(dealers(tasks)) == 2
