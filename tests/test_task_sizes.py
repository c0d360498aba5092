"""Tests that larger tables get more partitions, not larger ones, and produce the same results."""

import re

import pytest

from riskloom.jobs import JOBS
from riskloom.operators import skew
from riskloom.plans.equivalent_sql import load_equivalent_sql
from riskloom.plans.features.profiles import FULL_PROFILE
from riskloom.plans.features.tables import build_features
from tests.compare import assert_same_rows, run_sql
from tests.tables import write_sources

# At 10 rows per task, this needs more than the session's 8 shuffle partitions.
N_ROWS = 150


@pytest.fixture
def fixed_task_counts(spark, tmp_path, monkeypatch, capsys):
    """Return a runner that checks a job against its equivalent SQL.

    The runner returns the partition counts of the shuffles that AQE cannot coalesce.
    """
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 10)

    def run(job, **tables):
        folder = write_sources(tmp_path, **tables)
        result = JOBS[job](spark, folder)
        result.explain()
        plan = capsys.readouterr().out
        assert_same_rows(result, run_sql(load_equivalent_sql(job), folder))
        return [int(n) for n in re.findall(r"(\d+)\), REPARTITION_BY_NUM", plan)]

    return run


def make_payment_rows():
    return [
        {
            "sk_id_prev": n // 3,
            "sk_id_curr": n // 6,
            "days_instalment": -n,
            "amt_payment": n,
        }
        for n in range(N_ROWS)
    ]


def test_account_rollup_partitions_scale_with_aggregate_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "VALUES_PER_TASK", 4_000)
    accounts = [
        {"sk_id_bureau": n, "sk_id_curr": n // 2, "days_credit": -n}
        for n in range(N_ROWS)
    ]
    folder = write_sources(tmp_path, bureau=accounts)
    result = JOBS["bureau_full"](spark, folder)
    assert result.rdd.getNumPartitions() > 8
    assert_same_rows(result, run_sql(load_equivalent_sql("bureau_full"), folder))


def test_duplicate_audit_bounds_partition_size(fixed_task_counts):
    snapshots = [
        {"sk_id_bureau": n // 4, "months_balance": -(n % 3)} for n in range(N_ROWS)
    ]
    assert fixed_task_counts("repeated_history_audit", bureau_balance=snapshots) == [16]


def test_loan_rollup_bounds_partition_size(fixed_task_counts):
    assert fixed_task_counts(
        "loan_repayment_rollup", installments_payments=make_payment_rows()
    ) == [16]


def test_recent_payment_ranking_bounds_partition_size(fixed_task_counts):
    assert fixed_task_counts(
        "recent_payment_stats", installments_payments=make_payment_rows()
    ) == [16]


def test_feature_block_join_partitions_scale_with_table_width(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "VALUES_PER_TASK", 10_000)
    train = [{"sk_id_curr": n, "target": n % 2} for n in range(N_ROWS)]
    features, _ = build_features(
        spark, write_sources(tmp_path, application_train=train), FULL_PROFILE
    )
    partition_sizes = features.rows.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == N_ROWS
    assert (
        len(partition_sizes) >= N_ROWS * len(features.names) / skew.VALUES_PER_TASK > 8
    )
