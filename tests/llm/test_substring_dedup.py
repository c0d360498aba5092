"""Tests that super-k-mer substring deduplication matches a brute-force window comparison."""

import random
from collections import Counter

import pytest

from riskloom.llm import jobs
from riskloom.llm.substring_dedup import remove_repeated_passages
from tests.compare import assert_same_rows, run_sql
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)

RESULT_COLUMNS = ("doc_id", "n_words", "n_removed", "kept_text")


def reference_substring_dedup(rows, window: int) -> Counter:
    documents = [
        (row[0], float("inf") if row[0] is None else row[0], split_words(row[1]))
        for row in rows
    ]

    def enumerate_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window))))

    first_seen = {}
    for _, sort_key, words in documents:
        for _, passage in enumerate_windows(words):
            first_seen[passage] = min(sort_key, first_seen.get(passage, sort_key))
    expected = Counter()
    for doc_id, sort_key, words in documents:
        starts = [
            start
            for start, passage in enumerate_windows(words)
            if first_seen[passage] < sort_key
        ]
        removed = {start + offset for start in starts for offset in range(window)}
        kept_words = [word for i, word in enumerate(words) if i not in removed]
        expected[doc_id, len(words), len(removed), " ".join(kept_words)] += 1
    return expected


def test_job_matches_reference_sql(spark, small_dir):
    expected = run_sql(jobs.REPEATED_PASSAGES_SQL, small_dir)
    assert_same_rows(jobs.repeated_passages(spark, small_dir), expected)


def test_removes_only_full_window_matches(spark):
    rows = [
        (1, "a b c d e"),
        (2, "x\na  b\tc d y c d e z"),
        (3, "A b c d"),
        (4, "q r s t q r s t"),
    ]
    result = (
        remove_repeated_passages(make_corpus(spark, rows), window=4)
        .orderBy("doc_id")
        .collect()
    )
    assert [[tuple(span) for span in row.removed_spans] for row in result] == [
        [],
        [(1, 5)],
        [],
        [],
    ]
    assert result[1].kept_text == "x y c d e z"


def test_edge_case_rows_and_clashing_columns(spark):
    result = remove_repeated_passages(
        with_clashing_columns(make_corpus(spark, edge_case_rows()))
    )
    assert row_multiset(result, *RESULT_COLUMNS) == reference_substring_dedup(
        edge_case_rows(), 50
    )
    assert_clashing_columns_intact(result)


@pytest.mark.parametrize("bucket_rows", [7, 4096])
def test_skewed_and_oversized_buckets_match_brute_force(
    spark, many_partitions, bucket_rows
):
    line = generate_text(-1, 12)
    passage = generate_text(-2, 23)
    templates = [
        "{passage}",
        "{own} {line} {own}",
        "{own} {passage} {own}",
        "{own} " + "ha " * 90,
    ]
    rows = [
        (
            n,
            templates[n % 4].format(
                own=generate_text(n // 8 + 5, 7), line=line, passage=passage
            ),
        )
        for n in range(1600)
    ]
    result = remove_repeated_passages(make_corpus(spark, rows), 20, bucket_rows)
    assert row_multiset(result, *RESULT_COLUMNS) == reference_substring_dedup(rows, 20)


@pytest.mark.parametrize("window", [1, 14])
def test_random_texts_with_two_word_vocabulary_match_brute_force(spark, window):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 200)))) for n in range(60)]
    result = remove_repeated_passages(make_corpus(spark, rows), window, bucket_rows=50)
    assert row_multiset(result, *RESULT_COLUMNS) == reference_substring_dedup(
        rows, window
    )


def test_empty_input(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []
