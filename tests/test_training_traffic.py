"""Tests for the shuffle and read cost of preparing a feature table for training."""

from dataclasses import replace

import pytest
from pyspark import SparkContext
from pyspark.sql.functions import col

from riskloom.models import boosting, training_rows
from riskloom.models.boosting import TrainingTask, fit_models
from riskloom.operators.features import Feature, FeatureFrame
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from riskloom.sources.workspace import materialize

SETTINGS = replace(LIGHT_SETTINGS, max_rounds=1, max_depth=2, min_leaf_rows=20)
N_ROWS = 1200
WIDTH = 100


@pytest.fixture(scope="module")
def data(spark):
    df = spark.range(N_ROWS).selectExpr(
        "id",
        "sin(id) > 0.5 AS y",
        f"transform(sequence(1, {WIDTH}), n -> sin(id * sqrt(n))) AS features",
    )
    return FeatureFrame(materialize(df), tuple(Feature(f"x{n}") for n in range(WIDTH)))


@pytest.fixture
def shuffled_bytes(spark, monkeypatch):
    """Record the shuffle bytes written each time the training rows are materialized in a test."""
    context = spark.sparkContext._jsc.sc()
    byte_counts = []

    def get_total_shuffle_write():
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    def record_shuffle_bytes(df):
        bytes_before = get_total_shuffle_write()
        materialized_df = materialize(df)
        byte_counts.append(get_total_shuffle_write() - bytes_before)
        return materialized_df

    monkeypatch.setattr(training_rows, "materialize", record_shuffle_bytes)
    return byte_counts


def test_sorting_shuffles_about_one_byte_per_feature(data, shuffled_bytes):
    fit_models(data, col("y"), [TrainingTask(SETTINGS)])
    (sort_bytes,) = shuffled_bytes
    assert 0 < sort_bytes < 1.5 * N_ROWS * WIDTH


def test_repartitioning_shuffles_about_one_byte_per_feature(
    data, shuffled_bytes, monkeypatch
):
    monkeypatch.setattr(boosting, "_ROWS_PER_PARTITION", 200)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 2)
    fit_models(data, col("y"), [TrainingTask(SETTINGS)])
    _, repartition_bytes = shuffled_bytes
    assert 0 < repartition_bytes < 2 * N_ROWS * WIDTH
