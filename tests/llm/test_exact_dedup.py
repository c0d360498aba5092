"""Tests for exact deduplication by radix partitioning."""

from collections import Counter, defaultdict

from riskloom.llm import jobs
from riskloom.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    lower,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def reference_exact_dedup(rows) -> Counter:
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[lower(text)].append(doc_id)
    expected = Counter()
    for ids in groups.values():
        ids.sort(key=lambda doc_id: (doc_id is not None, doc_id or 0), reverse=True)
        expected.update(
            (doc_id, ids[0], len(ids), i == 0) for i, doc_id in enumerate(ids)
        )
    return expected


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(jobs.EXACT_DUPLICATES_SQL, small_dir)
    assert_same_rows(jobs.exact_duplicates(spark, small_dir), expected)


def test_edge_case_rows_and_clashing_columns(spark):
    groups = group_exact_duplicates(
        with_clashing_columns(make_corpus(spark, edge_case_rows()))
    )
    assert row_multiset(groups, *RESULT_COLUMNS) == reference_exact_dedup(
        edge_case_rows()
    )
    assert_clashing_columns_intact(groups)


def test_texts_ending_or_differing_at_radix_digit_boundary(spark):
    texts = [
        ("é" * 20)[:n] + suffix
        for n in (0, 1, 8, 9, 10)
        for suffix in ("", "a", "A", "\x00")
    ]
    rows = list(enumerate(texts + texts))
    groups = group_exact_duplicates(make_corpus(spark, rows), first_digit_bytes=2)
    assert row_multiset(groups, *RESULT_COLUMNS) == reference_exact_dedup(rows)


def test_skewed_duplicate_group_and_shared_prefix(spark, many_partitions):
    prefix = generate_text(0, 100)
    rows = [
        (n, [prefix, f"{prefix} {n}", generate_text(n, 5)][n % 3]) for n in range(1800)
    ]
    assert row_multiset(
        group_exact_duplicates(make_corpus(spark, rows)), *RESULT_COLUMNS
    ) == reference_exact_dedup(rows)


def test_drop_duplicates_keeps_one_row_per_text_and_preserves_columns(spark):
    documents = make_corpus(spark, [(1, "a"), (2, "A"), (2, "A"), (3, "b")]).selectExpr(
        "*", "0 AS kept"
    )
    deduped = drop_exact_duplicates(documents, ignore_case=False)
    assert deduped.dtypes == documents.dtypes
    assert row_multiset(deduped, "doc_id", "text", "kept") == Counter(
        [(1, "a", 0), (2, "A", 0), (3, "b", 0)]
    )


def test_empty_input(spark):
    assert group_exact_duplicates(make_corpus(spark, [])).collect() == []
