"""Tests for the shared DataFrame helpers and their jobs: cleanup, skew, query plans and recovery."""

import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import raise_error, spark_partition_id

from riskloom.llm import frames, jobs
from riskloom.llm.frames import (
    cogroup_in_tiles,
    join_skewed,
    store,
    materialize_with_cleanup,
)
from riskloom.llm.simhash import drop_near_duplicates
from tests.compare import assert_same_rows
from tests.test_recovery import simulate_executor_loss


def test_materialize_with_cleanup_deletes_only_intermediate_tables(
    spark, monkeypatch, tmp_path
):
    existing_df = store(spark.range(10))
    monkeypatch.setattr(frames, "shared_folder", lambda spark: str(tmp_path))
    (tmp_path / "corpus-of-another-run").mkdir()

    def build():
        inner_df = materialize_with_cleanup(
            lambda: store(existing_df.where("id < 8")).where("id > 1")
        )
        return store(inner_df.where("id % 2 = 0")).selectExpr("-id AS id")

    assert sorted(row.id for row in materialize_with_cleanup(build).collect()) == [
        -6,
        -4,
        -2,
    ]
    assert len(list(tmp_path.glob("corpus-*"))) == 2 and existing_df.count() == 10

    with pytest.raises(Exception, match="for the test"):
        materialize_with_cleanup(
            lambda: store(existing_df).where(
                raise_error("stopped for the test").isNull()
            )
        )
    assert len(list(tmp_path.glob("corpus-*/_SUCCESS"))) == 1
    assert (tmp_path / "corpus-of-another-run").is_dir()


def test_skewed_join_spreads_hot_key_across_partitions(
    spark, many_partitions, configure
):
    configure("spark.sql.shuffle.partitions", "32")
    skewed_df = store(
        spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    )
    lookup_df = store(spark.range(20_000).selectExpr("id AS key", "-id AS value"))
    joined = join_skewed(skewed_df, lookup_df, ["key"], "id")
    assert_same_rows(joined, skewed_df.join(lookup_df, "key", "left"))
    assert (
        max(n for _, n in joined.groupBy(spark_partition_id()).count().collect()) < 3000
    )


def test_tiles_are_bounded_and_cover_each_pair_once(spark):
    df = store(spark.range(400).selectExpr("id", "IF(id < 300, 0, id % 20 + 1) AS key"))

    def count_tile_rows(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return pa.table(
            {"key": entries["key"][:1], "a": [len(entries)], "b": [len(probes)]}
        )

    tiles = cogroup_in_tiles(df, df, "key", 50, 100)
    pair_counts = Counter()
    for key, n_entries, n_probes in tiles.applyInArrow(
        count_tile_rows, "key long, a long, b long"
    ).collect():
        assert n_entries <= 75 and n_probes <= 150
        pair_counts[key] += n_entries * n_probes
    assert pair_counts == {0: 300 * 300} | dict.fromkeys(range(1, 21), 5 * 5)


def test_drop_near_duplicates_shuffles_texts_once(
    spark, tiny_dir, many_partitions, capsys
):
    drop_near_duplicates(spark.read.parquet(f"{tiny_dir}/documents.parquet")).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


@pytest.mark.parametrize("job", [jobs.source_mix, jobs.document_shards])
def test_mixing_and_sharding_use_no_python_udfs(
    spark, tiny_dir, monkeypatch, capsys, job
):
    original_write = DataFrameWriter.parquet

    def explain_and_write(writer, *args, **kwargs):
        writer._df.explain()
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", explain_and_write)
    store(job(spark, tiny_dir))
    plans = capsys.readouterr().out
    assert "documents" in plans and not re.search("Python|Pandas|Arrow", plans)


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicates, jobs.repeated_passages, jobs.source_mix]
)
def test_executor_loss_before_each_write_does_not_change_result(
    spark, tiny_dir, monkeypatch, job
):
    expected = job(spark, tiny_dir).toArrow()
    original_write = DataFrameWriter.parquet

    def write_after_executor_loss(writer, *args, **kwargs):
        simulate_executor_loss(spark)
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_after_executor_loss)
    assert_same_rows(store(job(spark, tiny_dir)), expected)
