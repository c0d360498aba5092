"""Bucket pruning tests: for a small batch of scattered ids, each job scans only their buckets."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql.functions import input_file_name

from riskloom.jobs import JOBS
from riskloom.sources.stored_table import VersionedTable
from tests.tables import read_rows, write_rows, write_sources


@pytest.fixture
def lookups(monkeypatch, small_buckets):
    """Record (table name, buckets scanned, total buckets) for each lookup on a bucketed table."""
    calls, original_rows = [], VersionedTable._rows

    def count_buckets(table, manifest, folders, touched=None):
        if touched is not None:
            folder = max(manifest.n_buckets, key=manifest.n_buckets.get)
            files_df = original_rows(table, manifest, [folder], touched).select(
                input_file_name()
            )
            calls.append(
                (
                    Path(table.path).name,
                    files_df.distinct().count(),
                    manifest.n_buckets[folder],
                )
            )
        return original_rows(table, manifest, folders, touched)

    monkeypatch.setattr(VersionedTable, "_rows", count_buckets)
    return calls


def min_max_key_rows(data_dir, table, key):
    """Return the rows with the minimum and maximum key, so a range filter cannot prune the scan."""
    rows = [row for row in read_rows(data_dir, table) if row[key] is not None]
    return [agg_fn(rows, key=lambda row: row[key]) for agg_fn in (min, max)]


def assert_bucket_pruning(lookups, n_tables):
    assert len({table for table, _, _ in lookups}) == n_tables
    assert all(n_scanned <= 2 < n_buckets for _, n_scanned, n_buckets in lookups)


def test_pos_refresh_prunes_buckets_for_two_applicants(
    spark, tiny_dir, tmp_path, lookups
):
    JOBS["pos_features_refresh"](spark, tiny_dir, tmp_path / "state")
    lookups.clear()
    boundary_rows = min_max_key_rows(tiny_dir, "pos_cash_balance", "sk_id_curr")
    rows = read_rows(tiny_dir, "pos_cash_balance") + [
        row | {"months_balance": 0} for row in boundary_rows
    ]
    updated_dir = write_sources(tmp_path / "later", pos_cash_balance=rows)
    JOBS["pos_features_refresh"](spark, updated_dir, tmp_path / "state")
    assert_bucket_pruning(lookups, n_tables=1)


def test_bureau_rollup_prunes_buckets_for_two_accounts(
    spark, tiny_dir, tmp_path, lookups
):
    landing_dir = tmp_path / "landing"
    table = "bureau_balance"
    batches = [
        read_rows(tiny_dir, table),
        min_max_key_rows(tiny_dir, table, "sk_id_bureau"),
    ]
    for batch_id, rows in enumerate(batches):
        lookups.clear()
        write_rows(landing_dir / f"{batch_id}.parquet", table, rows)
        JOBS["stream_bureau_rollup"](spark, landing_dir, tiny_dir, tmp_path / "output")
    assert_bucket_pruning(lookups, n_tables=2)
