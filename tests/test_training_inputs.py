"""Tests for how training rows are stored and passed to MLlib, which rescans them for each tree."""

from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql.functions import col

from riskloom.models import boosting, similar_rows, training_rows
from riskloom.models.boosting import TrainingTask, fit_models
from riskloom.models.similar_rows import LeafPartitioner
from riskloom.operators.features import Feature, FeatureFrame
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from riskloom.sources.workspace import materialize

SETTINGS = replace(LIGHT_SETTINGS, max_rounds=2, max_depth=2, min_leaf_rows=20)
N_ROWS = 1200
WIDTH = 40


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(N_ROWS, numPartitions=2).selectExpr(
        "id",
        "int(id % 5 + 1) AS fold",
        "sin(id * sqrt(20)) + sin(id * sqrt(40)) > 0.8 AS y",
        f"transform(sequence(1, {WIDTH}), n -> sin(id * sqrt(n))) AS features",
    )
    return FeatureFrame(materialize(df), tuple(Feature(f"x{n}") for n in range(WIDTH)))


@pytest.fixture
def inputs(monkeypatch):
    """Record the input DataFrame of each tree fitted during a test."""
    input_dfs = []
    original_fit = RandomForestRegressor.fit

    def record_input(estimator, df):
        input_dfs.append(df)
        return original_fit(estimator, df)

    monkeypatch.setattr(RandomForestRegressor, "fit", record_input)
    return input_dfs


def test_rows_materialized_between_stages_use_about_one_byte_per_feature(
    data, monkeypatch
):
    sizes = []

    def record_size(df):
        materialized_df = materialize(df)
        sizes.append(materialized_df.toArrow().nbytes)
        return materialized_df

    monkeypatch.setattr(training_rows, "materialize", record_size)
    monkeypatch.setattr(boosting, "_STEPS_PER_STAGE", 1)
    fit_models(data, col("y"), [TrainingTask(SETTINGS, 1)])
    assert len(sizes) == 2 and max(sizes) < 2 * N_ROWS * WIDTH


def test_feature_subset_is_not_recomputed_for_each_tree(data, inputs, capsys):
    settings = replace(SETTINGS, max_rounds=1)
    tasks = [TrainingTask(settings, 1), TrainingTask(settings, 1, slots=(3, 19, 39))]
    _, joint_fit = fit_models(data, col("y"), tasks)
    for df in inputs:
        df.explain()
    assert len(inputs) == 2 and "UDF(" not in capsys.readouterr().out
    (standalone_fit,) = fit_models(data, col("y"), tasks[1:])
    assert (joint_fit.grown, joint_fit.curve) == (
        standalone_fit.grown,
        standalone_fit.curve,
    )


@pytest.mark.parametrize("max_bins", [255, 600])
def test_scoring_previous_trees_does_not_unpack_long_vectors(
    data, inputs, max_bins, monkeypatch, capsys
):
    settings = replace(SETTINGS, max_bins=max_bins)
    tasks = [
        TrainingTask(settings),
        TrainingTask(settings, slots=tuple(range(5, WIDTH))),
    ]
    fits_from_bytes = fit_models(data, col("y"), tasks)
    for df in inputs:
        df.explain()
    assert len(inputs) == 4 and "UDF(" not in capsys.readouterr().out
    monkeypatch.setattr(boosting, "_LONG_VECTOR", WIDTH + 1)
    fits_from_vectors = fit_models(data, col("y"), tasks)
    assert [fit.grown for fit in fits_from_bytes] == [
        fit.grown for fit in fits_from_vectors
    ]


def test_leaf_partitioner_shuffles_its_sample_as_packed_bytes(spark, data, monkeypatch):
    context = spark.sparkContext._jsc.sc()
    shuffle_bytes = []
    original_fit = LeafPartitioner.fit

    def get_total_shuffle_write():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def record_shuffle_bytes(df, bins):
        bytes_before = get_total_shuffle_write()
        partitioner = original_fit(df, bins)
        shuffle_bytes[-1] -= bytes_before
        return partitioner

    class RecordingRegressor(similar_rows.DecisionTreeRegressor):
        def fit(self, df):
            df.collect()
            shuffle_bytes.append(get_total_shuffle_write())
            return super().fit(df)

    monkeypatch.setattr(LeafPartitioner, "fit", record_shuffle_bytes)
    monkeypatch.setattr(similar_rows, "DecisionTreeRegressor", RecordingRegressor)
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 200)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    fit_models(data, col("y"), [TrainingTask(replace(SETTINGS, max_rounds=1))])
    assert 0 < shuffle_bytes[0] < 2 * N_ROWS * WIDTH
