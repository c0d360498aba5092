"""Tests that streaming results are independent of arrival order and job restarts."""

import random
from dataclasses import replace
from datetime import date, datetime
from functools import partial

import pytest

from riskloom.jobs import JOBS
from riskloom.sources.stored_table import VersionedTable
from riskloom.streaming.feeds import TriggerOptions
from tests.compare import assert_same_rows, collect_rows
from tests.tables import NAN, read_rows, write_rows, write_sources


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a runner that writes each batch to the landing folder and runs the job on it.

    The second run fails at the worst-case point: after its rows are written but before Spark
    commits the batch to the checkpoint. The next run must therefore replay that batch.
    """
    original_publish = VersionedTable._publish

    def publish_then_fail(table, manifest):
        original_publish(table, manifest)
        raise RuntimeError("stopped for the test")

    def run_batches(job, table, batches, **options):
        landing = tmp_path / "landing"
        output = tmp_path / "output"
        run = partial(
            JOBS[job],
            spark,
            landing,
            output_dir=output,
            pace=TriggerOptions(1),
            **options,
        )
        for batch_id, rows in enumerate(batches):
            write_rows(landing / f"{batch_id}.parquet", table, rows)
            if batch_id == 1:
                with monkeypatch.context() as patch, pytest.raises(
                    Exception, match="for the test"
                ):
                    patch.setattr(VersionedTable, "_publish", publish_then_fail)
                    run()
            else:
                result = run()
        return result

    return run_batches


def split_into_three_batches(rows):
    rows = random.Random(2).sample(rows, len(rows))
    return [rows[0::3], rows[1::3], rows[2::3]]


def test_streaming_payment_statistics_match_batch_job(spark, rough_dir, deliver):
    batches = split_into_three_batches(read_rows(rough_dir, "installments_payments"))
    result = deliver("stream_installment_features", "installments_payments", batches)
    batch_result = JOBS["installments_full"](spark, rough_dir)
    names = result.columns[2:]
    expected = batch_result.selectExpr(
        "sk_id_curr", *(f"ins_ins_{name} AS {name}" for name in names)
    )
    assert_same_rows(result.drop("n_payments"), expected)
    n_non_null_keys = sum(
        row["sk_id_curr"] is not None for batch in batches for row in batch
    )
    assert sum(row.n_payments for row in result.collect()) == n_non_null_keys


def test_older_card_snapshot_does_not_overwrite_newer_one(deliver):
    def make_snapshot(card_id, month, balance, limit=99.0):
        names = [
            "sk_id_prev",
            "months_balance",
            "amt_balance",
            "amt_credit_limit_actual",
        ]
        return dict(zip(names, (card_id, month, balance, limit)), sk_id_curr=7)

    batches = [
        [
            make_snapshot(1, -1, 10.0),
            make_snapshot(2, None, 5.0),
            make_snapshot(3, -2, NAN),
        ],
        [
            make_snapshot(1, -2, 90.0),
            make_snapshot(2, -9, 1.0, -1.0),
            make_snapshot(1, -1, 20.0),
        ],
        [make_snapshot(1, -1, NAN), make_snapshot(1, -1, 10.0)],
    ]
    result = deliver("stream_latest_card_state", "credit_card_balance", batches)
    assert collect_rows(result, "sk_id_prev") == [
        (1, 7, -1, 20, 99, None, 0.2),
        (2, 7, -9, 1, -1, None, None),
        (3, 7, -2, None, 99, None, None),
    ]


def test_applicant_max_delinquency_rate_can_decrease(deliver, tmp_path):
    account_holders = {1: 10, 2: 10, 3: 20, 4: None}
    accounts = [
        {"sk_id_bureau": key, "sk_id_curr": holder}
        for key, holder in account_holders.items()
    ]
    reports = [
        [(1, -3, "1"), (3, None, None), (4, -1, "1"), (99, -1, "5")],
        [(1, -2, "0"), (2, -9, "C")],
        [(1, -2, "0"), (1, -7, "X")],
    ]
    names = ["sk_id_bureau", "months_balance", "status"]
    batches = [[dict(zip(names, row)) for row in rows] for rows in reports]
    data_dir = write_sources(tmp_path / "sources", bureau=accounts)
    result = deliver(
        "stream_bureau_rollup", "bureau_balance", batches, data_dir=data_dir
    )
    assert collect_rows(result, "sk_id_curr") == [
        (10, 2, 5, 0.125, 0.25, -2),
        (20, 1, 1, 0, 0, None),
    ]


def test_intake_deduplicates_lines_and_applies_late_data_to_its_event_day(
    deliver, configure
):
    configure("spark.sql.session.timeZone", "Pacific/Auckland")
    earlier = datetime(2026, 1, 1, 23, 59)
    later = datetime(2026, 9, 9)
    # Synthetic lines: one complete, one without a rating and one truncated.
    rated = "1,F,x,1,2,100,4,5,0.5,1"
    unrated = "2,F,x,1,2,50,4,5,NA,1"
    truncated = "3,F"
    events = [
        [
            (earlier, rated),
            (earlier, rated),
            (None, rated),
            (earlier, "SK_ID_CURR,REST"),
        ],
        [(later, truncated), (earlier, "")],
        [(earlier, rated), (earlier, unrated), (later, truncated)],
    ]
    batches = [
        [{"sent_at": sent_at, "line": line} for sent_at, line in lines]
        for lines in events
    ]
    result = deliver("stream_application_intake", "application_lines", batches)
    assert collect_rows(result, "sent_day") == [
        (date(2026, 1, 1), 2, 0, 150, 1),
        (date(2026, 9, 9), 0, 1, 0, 0),
    ]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    result = JOBS["stream_latest_card_state"](spark, tmp_path)
    assert result.isEmpty() and "utilization" in result.columns
