"""Test that scoring cost scales with the number of features a model uses, not with table width."""

import pytest

from riskloom.models import scoring
from riskloom.models.trees import BoostedTrees, Tree

MODEL = BoostedTrees(0.5, (Tree({1: (70, 71.0)}, {2: -1.0, 3: 1.0}),))


@pytest.fixture
def rows(spark):
    return spark.range(4).selectExpr(
        "transform(sequence(0, 99), n -> double(n + id)) AS features"
    )


def test_only_used_features_are_sent_to_python_workers(rows, monkeypatch):
    def to_single_column_matrix(arrays):
        return arrays.flatten().to_numpy().reshape(len(arrays), 1)

    monkeypatch.setattr(scoring, "to_matrix", to_single_column_matrix)
    node_rows = scoring.count_node_rows(rows, MODEL)
    columns = scoring.log_odds_array([MODEL]), scoring.contributions_array(
        MODEL, node_rows
    )
    assert node_rows == [{1: 4, 2: 2, 3: 2}]
    assert (
        rows.select(*columns).collect() == [([-0.5], [-1.0])] * 2 + [([1.5], [1.0])] * 2
    )


def test_model_without_splits_requires_no_features(rows):
    model = BoostedTrees(0.5, (Tree({}, {1: 0.25}),))
    node_rows = scoring.count_node_rows(rows, model)
    columns = scoring.log_odds_array([model]), scoring.contributions_array(
        model, node_rows
    )
    assert rows.select(*columns).collect() == [([0.75], [])] * 4
