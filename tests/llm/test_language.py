"""Tests for compression-based language identification, including undetermined results."""

import pytest

from riskloom.llm import jobs
from riskloom.llm.language import MAX_LANGUAGES, fit_dictionaries, identify_languages
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
)

# Two synthetic languages with disjoint alphabets.
LETTERS = {"aa": "abcé", "zz": "wxyß"}


@pytest.fixture(scope="module")
def labelled(spark):
    languages = ["aa"] * 9 + ["zz"]
    rows = [
        (n, generate_text(n, 90, LETTERS[languages[n % 10]]), languages[n % 10])
        for n in range(400)
    ]
    return make_corpus(spark, rows)


@pytest.fixture(scope="module")
def dictionaries(labelled):
    return fit_dictionaries(labelled)


def run_language_detection(spark, texts, dictionaries):
    result = identify_languages(make_corpus(spark, enumerate(texts)), dictionaries)
    return [row[-3:] for row in result.orderBy("doc_id").collect()]


def test_held_out_accuracy(spark, small_dir):
    ground_truth = spark.read.parquet(f"{small_dir}/documents.parquet")
    result = (
        jobs.document_languages(spark, small_dir)
        .join(ground_truth, "doc_id")
        .toPandas()
    )
    held_out = result[result.held_out]
    assert (
        len(result) == ground_truth.count() and 0.2 < len(held_out) / len(result) < 0.3
    )
    assert (held_out.lang_pred == held_out.lang).mean() > 0.97
    assert result.score.between(0, 1).all()


def test_detection_uses_full_text_and_ignores_case(spark, dictionaries):
    text = f"{generate_text(-1, 2000, LETTERS['zz'])} {generate_text(-2, 6000, LETTERS['aa']).upper()}"
    assert run_language_detection(spark, [text], dictionaries)[0][-1] == "aa"


def test_low_margin_is_rejected_and_tie_picks_first_language(spark, dictionaries):
    assert run_language_detection(spark, ["日本語"], dictionaries) == [
        ("aa", 0.0, "und")
    ]


def test_texts_without_letters_are_undetermined(spark, dictionaries):
    assert set(
        run_language_detection(spark, [None, "", " 12 !? 🙂"], dictionaries)
    ) == {("und", 0.0, "und")}


def test_fewer_than_two_languages(spark, dictionaries):
    texts = [generate_text(-1, 50, LETTERS["zz"])]
    assert (
        run_language_detection(spark, texts, {"zz": dictionaries["zz"]})[0][-1] == "zz"
    )
    assert run_language_detection(spark, texts, {}) == [("und", 0.0, "und")]


def test_training_sample_is_bounded_balanced_and_deterministic(labelled):
    small_dictionaries = fit_dictionaries(labelled, excerpts_per_language=20)
    assert (
        sum(len(text.decode()) for text in small_dictionaries.values()) <= 2 * 20 * 257
    )
    assert min(map(len, small_dictionaries.values())) > 10 * 256
    assert small_dictionaries == fit_dictionaries(
        labelled.union(labelled).repartition(5), 20
    )


def test_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    result = identify_languages(documents, fit_dictionaries(documents))
    assert row_multiset(result, "doc_id") == row_multiset(documents, "doc_id")
    for text, prediction in result.select("text", "best_language").collect():
        assert prediction in (("de", "en") if text and text.strip() else ("und",))
    assert_clashing_columns_intact(result)


def test_too_many_languages_raises(spark):
    with pytest.raises(ValueError, match="lang"):
        fit_dictionaries(
            make_corpus(spark, [(n, "a", str(n)) for n in range(MAX_LANGUAGES + 1)])
        )


def test_empty_input(spark):
    empty_df = make_corpus(spark, [])
    assert identify_languages(empty_df, fit_dictionaries(empty_df)).collect() == []
