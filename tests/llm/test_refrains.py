"""Tests that periodic text stays packed in every substring dedup round and gives exact results."""

import pyarrow as pa
import pytest

from riskloom.llm.arrays import TokenizedTexts
from riskloom.llm.substring_dedup import (
    _compute_minimisers,
    _RoundConfig,
    remove_repeated_passages,
)
from tests.llm.corpora import make_corpus


def make_periodic_text(period: int, n_words: int, start: int = 0) -> str:
    return " ".join(f"w{(start + n) % period}" for n in range(n_words))


@pytest.mark.parametrize(
    ("period", "n_buckets"), [(1, 1), (2, 1), (7, 1), (25, 1), (26, 26)]
)
def test_short_period_windows_share_a_bucket_in_final_round(period, n_buckets):
    words = TokenizedTexts.split(pa.array([make_periodic_text(period, 400)]))
    assert len(set(_compute_minimisers(words, _RoundConfig(50, 50, 4096)))) == n_buckets


def test_periodic_text_in_oversized_buckets_matches_brute_force(spark):
    texts = [
        f"start{n} {make_periodic_text((2, 3, 25, 26)[n % 4], 45 + 6 * n, n)} end{n % 5}"
        for n in range(48)
    ]
    seen, expected = set(), []
    for words in map(str.split, texts):
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        removed = {
            i + n
            for i, window in enumerate(windows)
            if window in seen
            for n in range(50)
        }
        expected.append(
            " ".join(word for i, word in enumerate(words) if i not in removed)
        )
        seen.update(windows)
    result = remove_repeated_passages(
        make_corpus(spark, list(enumerate(texts))), 50, bucket_rows=2
    )
    assert [row.kept_text for row in result.orderBy("doc_id").collect()] == expected
