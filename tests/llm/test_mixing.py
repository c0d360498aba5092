"""Tests for source mixing: weighted targets, epoch caps and sampling."""

from collections import Counter

import pytest
from pyspark.sql.functions import array, col, lit, when

from riskloom.llm import jobs
from riskloom.llm.mixing import cycling_weights, mix_documents, mix_report
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def reference_targets(sizes: dict) -> dict:
    sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        remaining = sum(sizes.values()) - sum(capped.values())
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        newly_capped = {
            source: 3 * sizes[source]
            for source in uncapped
            if targets[source] > 3 * sizes[source]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


def assert_targets(report, texts) -> None:
    sizes = Counter()
    for source, text in texts:
        sizes[source] += len(split_words(text))
    assert len(report) == len(texts)
    assert {row.source: row.source_size for row in report} == dict(sizes)
    assert {row.source: row.target for row in report} == pytest.approx(
        reference_targets(sizes)
    )


def test_job_meets_targets_using_full_epochs_first(spark, small_dir):
    report = jobs.source_mix(spark, small_dir).collect()
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert_targets(report, documents.select("source", "text").collect())
    for source, size, target in {
        (row.source, row.source_size, row.target) for row in report
    }:
        source_rows = [row for row in report if row.source == source]
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2
        )
        assert {row.copies for row in source_rows} <= {
            target // size,
            min(target // size + 1, 3),
        }


def test_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(
        make_corpus(spark, [*edge_case_rows(), (20, "", "en", "wordless")])
    )
    report = mix_report(documents, cycling_weights([5, 2, 1])).collect()
    assert_targets(report, documents.select("source", "text").collect())
    assert all(row.copies <= (3 if row.size else 0) for row in report)

    mixed = mix_documents(documents.repartition(3), cycling_weights([5, 2, 1]))
    assert mixed.dtypes == documents.dtypes
    expected = Counter(
        (row.doc_id, row.source) for row in report for _ in range(row.copies)
    )
    assert row_multiset(mixed, "doc_id", "source") == expected
    assert_clashing_columns_intact(mixed)


def test_documents_are_sampled_in_proportion_to_quality(spark, many_partitions):
    rows = [
        (n, generate_text(n, 10), None, "hot" if n < 6000 else "unwanted")
        for n in range(6100)
    ]
    quality = array(lit(4.0), lit(1.0), lit(None))[(col("doc_id") % 3).cast("int")]
    weight = when(col("source") == "hot", 1)
    sampled = mix_report(make_corpus(spark, rows), weight, 0.1, quality=quality).where(
        "copies > 0"
    )
    counts = row_multiset(
        sampled.selectExpr("source", "doc_id % 3 AS kind"), "source", "kind"
    )
    assert set(counts) == {("hot", 0), ("hot", 1)} and counts.total() == 610
    assert 2.8 < counts["hot", 0] / counts["hot", 1] < 4.8


def test_empty_input(spark):
    assert mix_documents(make_corpus(spark, []), cycling_weights([1])).collect() == []
