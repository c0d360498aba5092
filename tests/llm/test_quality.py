"""Tests for fitting the ordinal quality model and filtering held-out documents with it."""

import numpy as np
import pytest

from riskloom.llm import jobs
from riskloom.llm.ordinal import SparseRows, fit_cumulative_logit, tail_probabilities
from riskloom.llm.quality import fit_quality_model, score_quality, select_by_quality
from tests.llm.corpora import (
    assert_clashing_columns_intact,
    row_multiset,
    make_corpus,
    edge_case_rows,
    generate_text,
    with_clashing_columns,
    split_words,
)


def make_ratings(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, grade int")


def generate_graded_text(seed: int, grade: int) -> str:
    """Generate text for a grade: all caps (1), prose with a fake toxic word (3) or plain prose (5)."""
    text = generate_text(seed, 60)
    return {1: text.upper().replace(" ", "!! "), 3: f"{text} zorgling.", 5: text}[grade]


@pytest.fixture(scope="module")
def model(spark):
    grades = [(n, (1, 3, 5, 5)[n % 4]) for n in range(400)]
    documents = make_corpus(
        spark, [(n, generate_graded_text(n, grade)) for n, grade in grades]
    )
    return fit_quality_model(documents, make_ratings(spark, grades))


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(20_000, 3))
    weights = [1.5, -1, 0]
    thresholds = [-1, 0.2, 2]
    levels = np.searchsorted(thresholds, x @ weights + rng.logistic(size=len(x)))
    features = SparseRows(np.full(len(x), 3), np.tile([0, 1, 2], len(x)), x.ravel(), 3)
    fitted = fit_cumulative_logit(features, levels, l1=1.0)
    np.testing.assert_allclose(fitted, [weights, thresholds], atol=0.07)
    assert (np.diff(tail_probabilities(x @ fitted[0], fitted[1])) <= 0).all()


def test_held_out_selection_matches_labels(spark, medium_dir, tmp_path):
    labels = spark.read.parquet(f"{medium_dir}/labels.parquet")
    labels.where("doc_id % 4 != 0").write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    scored = jobs.document_quality(spark, str(tmp_path))
    held_out = scored.join(labels.where("doc_id % 4 = 0"), "doc_id").toPandas()
    assert held_out.query("quality == 1 and toxic == 0").selected.mean() > 0.98
    assert held_out.query("quality == 0").selected.mean() < 0.03
    # The roughly 300 toxic training examples do not cover every toxic term in the held-out set.
    assert held_out.query("toxic == 1").selected.mean() < 0.2


def test_expected_grades_match_rating_scale(spark, model):
    documents = make_corpus(
        spark, [(grade, generate_graded_text(1000, grade)) for grade in (1, 3, 5)]
    )
    for row in score_quality(documents, model, min_grade=2).collect():
        assert row.expected_grade == pytest.approx(row.doc_id, abs=0.3)
        assert row.selected == (row.doc_id >= 2)


def test_long_text_is_scored_without_truncation(spark, model):
    text = generate_text(7, 50_000)
    selected = select_by_quality(
        make_corpus(spark, [(1, text), (2, f"{text} Zorgling!")]), model, 5
    )
    assert [row.doc_id for row in selected.collect()] == [1]


def test_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(make_corpus(spark, edge_case_rows()))
    ratings = make_ratings(
        spark, [(1, 0), (7, 1), (11, 1), (12, 1), (12, 9), (None, 7), (8, None)]
    )
    model = fit_quality_model(documents, ratings)
    assert model.grades.tolist() == [0, 1]
    scored = score_quality(documents, model, min_grade=1)
    assert row_multiset(scored, "doc_id") == row_multiset(documents, "doc_id")
    for row in scored.collect():
        assert 0 <= row.tail_probability <= 1
        assert split_words(row.text) or (row.expected_grade, row.selected) == (0, False)
    assert_clashing_columns_intact(scored)


@pytest.mark.parametrize(("rated", "n_kept"), [([], 1), ([(1, 1)], 1), ([(1, 0)], 0)])
def test_fewer_than_two_grades(spark, rated, n_kept):
    documents = make_corpus(spark, [(1, "some words")])
    model = fit_quality_model(documents, make_ratings(spark, rated))
    assert select_by_quality(documents, model, min_grade=1).count() == n_kept


def test_empty_input(spark, model):
    assert score_quality(make_corpus(spark, []), model, min_grade=5).collect() == []
