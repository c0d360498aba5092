"""Test the physical plan properties that determine job performance on large, skewed tables."""

import re

import pytest
from pyspark.sql.functions import col, spark_partition_id

from riskloom.jobs import JOBS
from riskloom.operators.auc import exact_auc
from riskloom.operators.columns import split_projection_codegen
from riskloom.operators.ordering import RANGE_COL, assign_range_ids
from riskloom.plans.features import blocks
from riskloom.plans.features.profiles import FULL_PROFILE, LIGHT_PROFILE
from riskloom.plans.features.tables import build_features
from riskloom.sources.workspace import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("profile", "n_shuffles"),
    [(LIGHT_PROFILE, 6), (FULL_PROFILE, 8)],
    ids=["light", "full"],
)
def test_feature_table_scans_sources_once_and_shuffles_only_for_aggregation(
    spark, many_partitions, tiny_dir, plan_of, profile, n_shuffles
):
    plan = plan_of(build_features(spark, tiny_dir, profile)[0].rows)
    assert plan.count("FileScan") == 2 + len(profile.history_tables)
    assert plan.count("Exchange") == n_shuffles
    assert not re.search("Python|Arrow|SinglePartition|Window", plan)


def test_snapshots_are_aggregated_once_even_with_hot_key(
    spark, small_keys_are_heavy, tiny_dir, plan_of, monkeypatch
):
    plans = []

    def materialize_spy(df):
        plans.append(plan_of(df))
        return materialize(df)

    monkeypatch.setattr(blocks, "materialize", materialize_spy)
    plans.append(plan_of(build_features(spark, tiny_dir, FULL_PROFILE)[0].rows))
    assert len(plans) == 2
    assert len(re.findall(r"FileScan .*\bstatus#", "".join(plans))) == 1


def test_wide_projection_is_excluded_from_whole_stage_codegen(spark, plan_of):
    projection = spark.range(1).selectExpr(*(f"id + {n} AS c{n}" for n in range(50)))
    assert re.search(r"\*\(\d\) Project", plan_of(projection))
    assert not re.search(
        r"\*\(\d\) Project", plan_of(split_projection_codegen(projection))
    )


def test_correlations_do_not_explode_rows_per_column_pair(spark, tiny_dir, plan_of):
    assert "Generate" not in plan_of(JOBS["feature_correlations"](spark, tiny_dir))


def test_rows_are_shuffled_once_into_balanced_ranges(spark, many_partitions, plan_of):
    scores_df = spark.range(50_000).selectExpr(
        "sin(id) AS score", "id % 2 = 0 AS positive"
    )
    plan = plan_of(exact_auc(scores_df, "score", col("positive")))
    assert re.findall(r"Exchange (\w+)", plan) == [
        "SinglePartition",
        "hashpartitioning",
    ]
    by_partition = (
        assign_range_ids(scores_df, ["score"])
        .repartition(RANGE_COL)
        .groupBy(spark_partition_id())
    )
    sizes = [size for _, size in by_partition.count().collect()]
    assert len(sizes) == 8 and max(sizes) < 2 * 50_000 / 8


def test_feature_blocks_are_not_broadcast_regardless_of_estimated_size(
    spark, tiny_dir, plan_of
):
    assert "Broadcast" not in plan_of(
        build_features(spark, tiny_dir, LIGHT_PROFILE)[0].rows
    )


def test_payment_burden_uses_column_pruning_pushdown_and_partial_aggregation(
    spark, tiny_dir, plan_of
):
    plan = plan_of(JOBS["payment_burden"](spark, tiny_dir))
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan
    assert "partial_count" in plan
    assert "num_instalment_version" not in plan and "organization_type" not in plan


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        ("recent_payment_stats", 1),
        ("loan_repayment_rollup", 2),
        ("recent_application_outcomes", 1),
        ("open_account_peaks", 1),
    ],
)
def test_operations_on_same_key_share_one_shuffle(
    spark, many_partitions, tiny_dir, plan_of, job, n_shuffles
):
    assert plan_of(JOBS[job](spark, tiny_dir)).count("Exchange") == n_shuffles


def test_arrears_streaks_scan_each_table_once_without_joins(spark, tiny_dir, plan_of):
    plan = plan_of(JOBS["arrears_streaks"](spark, tiny_dir))
    assert (plan.count("FileScan"), plan.count("Exchange"), plan.count("Join")) == (
        2,
        2,
        0,
    )


def test_recent_payment_stats_use_partial_window_group_limit_for_hot_keys(
    spark, small_keys_are_heavy, tiny_dir, plan_of
):
    plan = plan_of(JOBS["recent_payment_stats"](spark, tiny_dir))
    assert re.search(r"WindowGroupLimit .*, 30, Partial", plan)


@pytest.mark.parametrize("job", ["roc_auc", "roc_curve", "auc_by_segment"])
def test_score_windows_are_partitioned_by_range(spark, tiny_dir, plan_of, job):
    windows = re.findall(
        r"windowspecdefinition\(([^(]*)", plan_of(JOBS[job](spark, tiny_dir))
    )
    score_windows = [
        window for window in windows if re.search(r"\bscore#\d+ ASC", window)
    ]
    assert score_windows and all("_range" in window for window in score_windows)
