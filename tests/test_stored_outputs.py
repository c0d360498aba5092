"""Tests for the tables that jobs write, rather than the DataFrames they return."""

from datetime import datetime
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.jobs import JOBS
from riskloom.operators.columns import MissingColumnsError
from riskloom.operators.encoding import TooManyLevelsError
from riskloom.operators.reshape import create_local_frame
from riskloom.plans.features import refresh
from riskloom.plans.ingest.application_lines import (
    upsert_application_lines,
    initialize_applicant_table,
)
from riskloom.sources.schemas import SOURCE_TABLES, schema_ddl
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_table
from tests.compare import assert_same_rows, collect_rows
from tests.tables import read_pandas, read_rows, write_sources


@pytest.fixture(scope="module")
def csv_dir(tiny_dir, tmp_path_factory):
    folder = tmp_path_factory.mktemp("csv")
    for table in SOURCE_TABLES:
        pdf = read_pandas(tiny_dir, table).rename(columns=str.upper)
        pdf.to_csv(folder / f"{table.replace('pos_cash', 'POS_CASH')}.csv", index=False)
    return str(folder)


def test_source_load_is_idempotent_and_lossless(spark, csv_dir, tiny_dir, tmp_path):
    first_run = JOBS["load_source_files"](spark, csv_dir, tmp_path).toArrow()
    assert_same_rows(JOBS["load_source_files"](spark, csv_dir, tmp_path), first_run)
    for table in SOURCE_TABLES:
        loaded = read_table(spark, str(tmp_path), table).toArrow().to_pandas()
        pd.testing.assert_frame_equal(
            loaded, read_pandas(tiny_dir, table), check_exact=True
        )


def test_features_are_the_same_from_csv_and_parquet(spark, csv_dir, tiny_dir):
    assert_same_rows(
        *(JOBS["feature_table_light"](spark, d) for d in (csv_dir, tiny_dir))
    )


@pytest.mark.parametrize(
    ("table", "column"),
    [
        ("bureau", "credit_active"),
        ("bureau_balance", "sk_id_bureau"),
        ("application_test", "amt_credit"),
        ("application_train", "target"),
    ],
)
def test_missing_column_error_names_the_column(spark, tmp_path, table, column):
    path = f"{write_sources(tmp_path)}/{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(column), path)
    with pytest.raises(MissingColumnsError, match=f"lacks needed columns: {column}"):
        JOBS["feature_table_full"](spark, str(tmp_path))


def test_full_tables_store_all_features_with_downcast_types(spark, rough_dir, tmp_path):
    long_pdf = (
        JOBS["feature_table_full"](spark, rough_dir, tmp_path).toArrow().to_pandas()
    )
    train, test = (
        pq.read_table(tmp_path / f"{split}.parquet") for split in ("train", "test")
    )
    assert train.drop_columns("target").schema.equals(test.schema)
    assert len({name.lower() for name in train.column_names}) == train.num_columns
    assert all(
        n.isascii() and n.isidentifier() and len(n) <= 180 for n in train.column_names
    )
    types = {field.name: str(field.type) for field in test.schema}
    assert [types[n] for n in ("app_missing_count", "code_gender_F", "amt_credit")] == [
        "int8",
        "int8",
        "float",
    ]
    assert "double" not in types.values()
    stored = test.to_pandas().set_index("sk_id_curr").astype(float)
    assert len(stored) == len(read_pandas(rough_dir, "application_test"))
    for applicant_id, rows in long_pdf[long_pdf.split == "test"].groupby("sk_id_curr"):
        np.testing.assert_allclose(
            sorted(stored.loc[applicant_id].dropna()), sorted(rows.value), 1e-6
        )


def test_stored_one_hot_columns_sum_to_one_per_categorical_column(
    spark, rough_dir, tmp_path
):
    JOBS["application_full"](spark, rough_dir, tmp_path)
    train = read_pandas(tmp_path, "train")
    test = read_pandas(tmp_path, "test")
    assert list(train.drop(columns="target")) == list(test)
    assert "code_gender_XNA" not in train
    assert set(
        pd.concat([train, test]).filter(like="organization_type_").sum(axis=1)
    ) == {1}


def test_light_block_is_stored_with_one_column_per_level(spark, tiny_dir, tmp_path):
    JOBS["pos_light"](spark, tiny_dir, tmp_path)
    snapshots = read_pandas(tiny_dir, "pos_cash_balance").dropna(subset="sk_id_curr")
    paid_off_counts = read_pandas(tmp_path, "pos_light").pos_status_count_Paid_off
    assert paid_off_counts.sum() == (snapshots.name_contract_status == "Paid off").sum()


def test_every_line_is_either_parsed_or_quarantined(spark, rough_dir, tmp_path):
    outcomes = JOBS["application_csv_ingest"](spark, rough_dir, tmp_path).toPandas()
    parsed = read_pandas(tmp_path, "applications")
    quarantined = read_pandas(tmp_path, "quarantine")
    assert sorted(parsed.line_id) == sorted(outcomes.line_id[outcomes.outcome == "ok"])
    assert set(quarantined.outcome) == {"malformed", "bad_id"}
    raw_lines = read_pandas(rough_dir, "application_lines")
    assert len(quarantined.merge(raw_lines)) == len(outcomes) - len(parsed)


def test_sentinel_cleanup_is_idempotent(spark, rough_dir, tmp_path):
    first_run = JOBS["sentinel_cleanup"](spark, rough_dir, tmp_path).toPandas()
    second_run = JOBS["sentinel_cleanup"](spark, str(tmp_path)).toPandas()
    assert first_run.n_replaced.sum() > 0 == second_run.n_replaced.sum()
    assert first_run.n_null.sum() == second_run.n_null.sum()
    before, after = (
        read_table(spark, folder, "application_train").drop(
            "days_employed", "code_gender"
        )
        for folder in (rough_dir, str(tmp_path))
    )
    assert_same_rows(after, before)


@pytest.mark.parametrize(
    "job", ["compact_schema_by_range", "compact_schema_by_tolerance"]
)
def test_downcast_tables_match_reported_types_and_preserve_values(
    spark, rough_dir, tmp_path, job
):
    report = JOBS[job](spark, rough_dir, tmp_path).where("table_name = 'bureau'")
    types = dict(read_table(spark, str(tmp_path), "bureau").dtypes)
    assert all(types[row.column_name] == row.new_type for row in report.collect())
    actual = read_pandas(tmp_path, "bureau")
    expected = read_pandas(rough_dir, "bureau").astype(actual.dtypes)
    pd.testing.assert_frame_equal(actual, expected, check_exact=True)


def test_foreign_key_violations_are_quarantined(spark, rough_dir, tmp_path):
    for audit_row in JOBS["key_integrity_audit"](spark, rough_dir, tmp_path).collect():
        violations = read_pandas(
            tmp_path, f"quarantine/{audit_row.table_name}"
        ).broken_links
        foreign_key = f"{audit_row.table_name}.{audit_row.key_name}"
        assert (
            violations.str.contains(f"{foreign_key} is null").sum()
            == audit_row.n_null_key
        )
        assert (
            violations.str.contains(f"{foreign_key} is not in").sum()
            == audit_row.n_orphan_rows
        )
        assert violations.str.startswith(audit_row.table_name).all()
    quarantined = read_pandas(tmp_path, "quarantine/bureau")
    assert (
        len(quarantined.merge(read_pandas(rough_dir, "bureau"))) == len(quarantined) > 0
    )


def test_future_dated_rows_are_quarantined_without_data_loss(
    spark, rough_dir, tmp_path
):
    JOBS["future_dated_history"](spark, rough_dir, tmp_path)
    assert {
        row.n_future for row in JOBS["future_dated_history"](spark, tmp_path).collect()
    } == {0}
    valid_df, future_df = (
        read_table(spark, f"{tmp_path}/{subdir}", "bureau")
        for subdir in ("", "quarantine")
    )
    assert_same_rows(valid_df.union(future_df), read_table(spark, rough_dir, "bureau"))


def test_application_upsert_is_order_independent(spark, empty_dir, tmp_path):
    def make_line(line_id, day, gender):
        sent_at = day and datetime(2026, 3, day)
        return (line_id, "a.csv", sent_at, f"1,{gender},x,1,2,3,4,5,6,7")

    lines = [
        make_line(5, 2, "tie"),
        make_line(6, 2, "winner"),
        make_line(7, None, "undated"),
    ]
    for i, order in enumerate(list(permutations(lines))[::2]):
        table = VersionedTable(spark, tmp_path / str(i))
        initialize_applicant_table(
            table, read_table(spark, empty_dir, "application_test")
        )
        for batch_id, row in enumerate([*order, order[0]]):
            batch_df = create_local_frame(spark, [row], schema_ddl("application_lines"))
            upsert_application_lines(table, batch_df, f"batch {batch_id}")
        result = table.read().select("code_gender", "line_id", "origin")
        assert collect_rows(result) == [("winner", 6, "inserted")]


@pytest.mark.parametrize("job", ["application_upsert", "pos_features_refresh"])
def test_rerun_skips_committed_batches(spark, tiny_dir, tmp_path, job):
    first_run = JOBS[job](spark, tiny_dir, tmp_path)
    paths_before = sorted(tmp_path.rglob("*"))
    assert_same_rows(JOBS[job](spark, tiny_dir, tmp_path), first_run)
    assert sorted(tmp_path.rglob("*")) == paths_before


def test_rerun_merges_newly_arrived_month(spark, tiny_dir, tmp_path, small_buckets):
    state_dir = tmp_path / "state"
    rows = read_rows(tiny_dir, "pos_cash_balance")
    JOBS["pos_features_refresh"](spark, tiny_dir, state_dir)
    new_month = [row | {"months_balance": 0} for row in rows[::1500]]
    folder = write_sources(tmp_path / "later", pos_cash_balance=rows + new_month)
    refreshed = JOBS["pos_features_refresh"](spark, folder, state_dir)
    assert list(state_dir.rglob("bucket_=*"))
    assert_same_rows(
        refreshed.drop("n_rows", "n_new"), JOBS["pos_light"](spark, folder)
    )
    paths_before = sorted(state_dir.rglob("*"))
    JOBS["pos_features_refresh"](spark, folder, state_dir)
    assert sorted(state_dir.rglob("*")) == paths_before


def test_max_levels_applies_only_to_jobs_storing_one_column_per_level(
    spark, tiny_dir, configure
):
    configure("spark.riskloom.maxLevels", "2")
    with pytest.raises(TooManyLevelsError, match="spark.riskloom.maxLevels"):
        JOBS["pos_light"](spark, tiny_dir)
    for job in ("account_snapshot_rollup", "pos_features_refresh"):
        assert JOBS[job](spark, tiny_dir).count() > 0


def test_refresh_handles_new_applicant_and_new_status(spark, tmp_path):
    def make_snapshot(applicant_id, status):
        row = (1, applicant_id, -1, 1.0, 1.0, status, 0, 0)
        return create_local_frame(spark, [row], schema_ddl("pos_cash_balance"))

    table = VersionedTable(spark, tmp_path)
    refresh.initialize_snapshot_totals(table, make_snapshot(1, "Active"))
    refresh.merge_snapshots(table, make_snapshot(2, "New"), "next month")
    result = refresh.read_current_features(table).select("n_new", "pos_status_counts")
    assert collect_rows(result, "n_new") == [
        (0, [("Active", 1), ("New", 0)]),
        (1, [("Active", 0), ("New", 1)]),
    ]
