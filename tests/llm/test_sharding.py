"""Tests that shards are contiguous, never split a group and minimise the maximum shard size."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from riskloom.llm import jobs
from riskloom.llm.sharding import assign_shards, write_shards
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    edge_case_rows,
    with_clashing_columns,
)


def optimal_shard_capacity(sizes, n_shards: int) -> int:
    """Compute the smallest possible maximum shard size by dynamic programming over split points."""
    prefix_sums = np.cumsum([0, *sizes])
    best = prefix_sums
    for _ in range(n_shards - 1):
        best = np.maximum(best, prefix_sums[:, None] - prefix_sums).min(axis=1)
    return best[-1]


def run_sharding(spark, sizes, n_shards: int, **options):
    df = spark.createDataFrame(list(enumerate(sizes)), "id long, size long")
    return assign_shards(df, n_shards, col("id"), col("size"), lit(0), **options)


def validated_shard_sizes(rows) -> list[int]:
    """Assert that shard and slot numbers have no gaps, then return the size of each shard."""
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert sorted(shards) == list(range(len(shards)))
    for shard_rows in shards.values():
        assert sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
    return [sum(row.size for row in shards[shard]) for shard in sorted(shards)]


def test_job_balances_bytes_and_colocates_duplicates(spark, small_dir):
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    rows = jobs.document_shards(spark, small_dir).join(documents, "doc_id").collect()
    assert len(rows) == documents.count()
    group_sizes = Counter()
    for row in rows:
        text_bytes = row.text.encode()
        assert (row.size, row.text_crc32) == (
            len(text_bytes) + 1,
            zlib.crc32(text_bytes),
        )
        group_sizes[row.text] += row.size
    assert len({(row.text, row.shard) for row in rows}) == len(group_sizes)
    sizes = validated_shard_sizes(rows)
    assert len(sizes) == 16 and max(sizes) <= sum(sizes) / 16 + max(
        group_sizes.values()
    )


@pytest.mark.parametrize(
    ("n_shards", "stretches_per_pass"), [(1, 4096), (7, 4), (16, 4096)]
)
def test_max_shard_size_is_optimal(
    spark, many_partitions, n_shards, stretches_per_pass
):
    rng = random.Random(n_shards)
    sizes = [int(rng.lognormvariate(5, 1.2)) + 1 for _ in range(900)]
    rows = run_sharding(
        spark, sizes, n_shards, stretches_per_pass=stretches_per_pass
    ).collect()
    assert max(validated_shard_sizes(rows)) == optimal_shard_capacity(sizes, n_shards)
    assert sorted(rows) == sorted(rows, key=lambda row: (row.shard, row.slot))


def test_rows_around_oversized_group_are_spread_over_remaining_shards(spark):
    rows = run_sharding(spark, [1] * 60 + [100] + [1] * 120, 7).collect()
    assert validated_shard_sizes(rows) == [30, 30, 100, 34, 34, 32, 20]


def test_fewer_groups_than_shards(spark):
    assert validated_shard_sizes(run_sharding(spark, [5, 1, 1], 16).collect()) == [
        5,
        1,
        1,
    ]


def test_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    sharded = assign_shards(documents, 4, col("text"), length("text"), col("doc_id"))
    assert row_multiset(sharded, "doc_id", "text") == row_multiset(
        documents, "doc_id", "text"
    )
    assert len(row_multiset(sharded, "text", "shard")) == len(
        row_multiset(documents, "text")
    )
    assert len(validated_shard_sizes(sharded.withColumn("size", lit(1)).collect())) == 4
    assert_clashing_columns_intact(sharded)


def test_written_shards_are_in_slot_order(spark, tmp_path):
    write_shards(run_sharding(spark, [1] * 40, 2), str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    ids = [row.id for file in files for row in spark.read.parquet(str(file)).collect()]
    assert ids == list(range(40))


def test_empty_input(spark):
    assert run_sharding(spark, [], 16).collect() == []
