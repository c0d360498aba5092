"""Test that results are unchanged when an executor's shuffle output and cache are lost mid-job."""

from dataclasses import replace
from itertools import count

import pytest

from riskloom.jobs import JOBS
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from tests.compare import assert_same_rows

FAST_SETTINGS = replace(LIGHT_SETTINGS, max_rounds=4, min_leaf_rows=40, max_depth=3)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing the only executor."""
    sc = spark.sparkContext._jsc.sc()
    block_manager = sc.env().blockManager()
    sc.env().mapOutputTracker().removeOutputsOnExecutor(sc.env().executorId())
    for rdd_id in spark.sparkContext._jsc.getPersistentRDDs():
        block_manager.removeRdd(rdd_id)


@pytest.mark.parametrize(
    "job", ["stratified_folds", "peer_rank_features", "auc_by_segment"]
)
def test_order_dependent_results_are_unchanged_after_executor_loss(
    spark, many_partitions, small_dir, job
):
    result_df = JOBS[job](spark, small_dir)
    expected = result_df.toArrow()
    simulate_executor_loss(spark)
    assert_same_rows(result_df.toArrow(), expected)
