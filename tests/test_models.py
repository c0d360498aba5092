import json
import math
from dataclasses import replace
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, concat

from riskloom.models import boosting
from riskloom.models.boosting import FitResult, TrainingTask, fit_models
from riskloom.models.logistic import fit_logistic
from riskloom.models.scoring import count_node_rows
from riskloom.models.settings import BoostingSettings
from riskloom.models.trees import Batch, BoostedTrees, Tree
from riskloom.operators.features import Feature, FeatureFrame
from riskloom.operators.reshape import create_local_frame

SETTINGS = BoostingSettings(
    max_rounds=6,
    patience=100,
    learning_rate=0.1,
    max_depth=8,
    max_leaves=7,
    min_leaf_rows=20,
    row_share=0.8,
    feature_share=0.8,
)

# One root-to-leaf path splits on feature 0 twice.
TREE = Tree(
    splits={1: (0, 0.0), 2: (1, 0.5), 3: (2, 0.0), 7: (0, 1.0)},
    leaves={4: -1.0, 5: 0.5, 6: 2.0, 14: 3.0, 15: -4.0},
)
NODE_ROWS = {1: 100, 2: 60, 3: 40, 4: 45, 5: 15, 6: 10, 7: 30, 14: 29, 15: 1}


def make_batch(matrix):
    return Batch(len(matrix), dict(enumerate(np.asarray(matrix, float).T)))


def sigmoid(log_odds):
    return 1 / (1 + np.exp(-log_odds))


class SyntheticDataset:
    """Synthetic data whose label depends on the first feature and whether the second is missing."""

    def __init__(self, spark, signal=1.0):
        rng = np.random.default_rng(5)
        self.matrix = rng.normal(size=(1200, 4))
        self.matrix[rng.random(1200) < 0.3, 1] = np.nan
        self.matrix[:5, 3] = [np.inf, -np.inf, np.nan, 1e308, -1e308]
        log_odds = (
            signal * (2 * self.matrix[:, 0] + 2 * np.isnan(self.matrix[:, 1])) - 1
        )
        self.labels = rng.random(1200) < sigmoid(log_odds)
        self.folds = np.arange(1200) % 6
        rows = zip(
            range(1200), self.labels.tolist(), self.folds.tolist(), self.matrix.tolist()
        )
        df = create_local_frame(
            spark, rows, "id int, y boolean, fold int, features array<double>"
        )
        self.data = FeatureFrame(
            df.replace(0, None, ["fold"]), tuple(map(Feature, "abcd"))
        )


@pytest.fixture(scope="module")
def sample(spark):
    return SyntheticDataset(spark)


def test_missing_values_and_values_at_or_below_threshold_go_left():
    rows = [[0, 0.5, 9], [np.nan, 1, 9], [1, 9, np.nan], [1, 9, 1], [np.inf, 9, 1]]
    assert TREE.predict(make_batch(rows)).tolist() == [-1, 0.5, 2, 3, -4]


def test_shapley_values_match_average_over_all_permutations():
    def coalition_value(row, coalition, node=1):
        if node in TREE.leaves:
            return TREE.leaves[node]
        feature_idx, threshold = TREE.splits[node]
        if feature_idx in coalition:
            return coalition_value(
                row, coalition, 2 * node + int(row[feature_idx] > threshold)
            )
        children = (2 * node, 2 * node + 1)
        return (
            sum(NODE_ROWS[n] * coalition_value(row, coalition, n) for n in children)
            / NODE_ROWS[node]
        )

    rows = np.random.default_rng(1).choice([-1, 0.7, 2, np.nan], size=(40, 3))
    actual = TREE.shapley_values(make_batch(rows), NODE_ROWS)
    assert TREE.expected_value(NODE_ROWS) == pytest.approx(coalition_value(None, ()))
    for feature_idx in range(3):
        coalitions = [
            order[: order.index(feature_idx)] for order in permutations(range(3))
        ]
        expected = [
            np.mean(
                [
                    coalition_value(r, (*c, feature_idx)) - coalition_value(r, c)
                    for c in coalitions
                ]
            )
            for r in rows
        ]
        assert actual[feature_idx] == pytest.approx(expected, abs=1e-12)


def test_model_round_trips_through_json():
    model = BoostedTrees(math.pi, (TREE, Tree({}, {1: 0.1 + 0.2})))
    assert BoostedTrees.from_json(json.loads(json.dumps(model.to_json()))) == model


@pytest.mark.parametrize(
    ("aucs", "kept", "best"),
    [
        ([0.6, 0.7, 0.7, 0.65, 0.9], 4, 2),
        ([0.6, 0.5, 0.7, 0.5, 0.8, 0.5, 0.9], 6, 5),
        ([None] * 5, 3, 1),
    ],
)
def test_early_stopping_truncates_validation_curve(aucs, kept, best):
    fit = FitResult(
        TrainingTask(replace(SETTINGS, patience=2), held_out=1), BoostedTrees(0.0)
    )
    fit.record(aucs)
    assert (fit.curve, fit.best_iteration) == (aucs[:kept], best)


@pytest.mark.parametrize(
    "change", [{"max_rounds": 0}, {"row_share": 1.5}, {"max_leaves": 1}]
)
def test_invalid_settings_raise_value_error(change):
    with pytest.raises(ValueError, match=next(iter(change))):
        replace(SETTINGS, **change)


def test_leaf_values_are_newton_steps_from_previous_trees(sample, monkeypatch):
    monkeypatch.setattr(boosting, "_STEPS_PER_STAGE", 2)
    settings = replace(SETTINGS, max_rounds=5, row_share=1, feature_share=1)
    (fit,) = fit_models(sample.data, col("y"), [TrainingTask(settings, slots=(0, 1))])
    assert len(fit.model.trees) == 5
    assert set(fit.model.split_counts()) == {0, 1}
    batch = make_batch(sample.matrix)
    node_rows = count_node_rows(sample.data.rows, fit.model)
    for tree_idx, tree in enumerate(fit.model.trees):
        p = sigmoid(fit.model.first(tree_idx).log_odds(batch))
        assert len(tree.leaves) <= settings.max_leaves
        for leaf, value in tree.leaves.items():
            rows = tree.reached(batch)[leaf]
            assert node_rows[tree_idx][leaf] == len(rows) >= settings.min_leaf_rows
            step = (sample.labels - p)[rows].sum() / (p * (1 - p))[rows].sum()
            assert value == pytest.approx(settings.learning_rate * step)


def test_trees_keep_highest_gain_splits_within_depth_and_leaf_limits(sample):
    settings = replace(
        SETTINGS, max_rounds=1, min_leaf_rows=5, row_share=1, feature_share=1
    )
    limits = [{"max_depth": 2}, {"max_leaves": 34}, {"max_leaves": 48}]
    tasks = [TrainingTask(replace(settings, **limit)) for limit in limits]
    fits = fit_models(sample.data, col("y"), tasks)
    shallow, small, large = (fit.model.trees[0] for fit in fits)
    assert [len(tree.leaves) for tree in (shallow, small, large)] == [4, 34, 48]
    assert 5 < max(small.leaves).bit_length() - 1 <= 8

    rows_by_node = large.reached(make_batch(sample.matrix))
    sse = {
        node: sample.labels[rows].var() * len(rows)
        for node, rows in rows_by_node.items()
    }
    gains = {n: sse[n] - sse[2 * n] - sse[2 * n + 1] for n in large.splits}
    selected = {1}
    while len(selected) < 33:
        selected.add(
            max(
                (n for n in gains if n not in selected and n // 2 in selected),
                key=gains.get,
            )
        )
    assert small.splits == {node: large.splits[node] for node in selected}


def test_boosting_step_can_fit_multiple_trees(sample):
    settings = replace(
        SETTINGS, max_rounds=4, trees_per_step=3, row_share=1, feature_share=1
    )
    (fit,) = fit_models(sample.data, col("y"), [TrainingTask(settings)])
    assert [tree == fit.model.trees[0] for tree in fit.model.trees] == [
        True,
        True,
        True,
        False,
    ]


def test_duplicate_feature_is_used_only_when_original_is_excluded(sample):
    df = sample.data.rows.withColumn("features", concat("features", "features"))
    duplicated = FeatureFrame(df, tuple(map(Feature, "abcdABCD")))
    tasks = [TrainingTask(SETTINGS), TrainingTask(SETTINGS, slots=(1, 4, 5))]
    tasks.append(TrainingTask(replace(SETTINGS, max_rounds=1, skip_copies=False)))
    unrestricted, restricted, with_duplicates = fit_models(duplicated, col("y"), tasks)
    assert (len(unrestricted.inputs), len(with_duplicates.inputs)) == (4, 8)
    assert max(unrestricted.model.split_counts()) < 4
    assert set(restricted.model.split_counts()) == {1, 4}


def test_logistic_regression_converges_on_separable_classes(spark):
    x = np.append(np.linspace(-1, 0, 99), 40.0)
    df = create_local_frame(spark, zip(x, (x > 0) * 1.0), "x double, y double")
    intercept, weight = fit_logistic(df, ["x"], "y", penalty=0.0005, tolerance=1e-8)
    errors = sigmoid(intercept + weight * x) - (x > 0)
    assert [errors.mean(), (errors * x).mean() + 0.001 * weight] == pytest.approx(
        [0, 0], abs=1e-8
    )
    assert fit_logistic(df.where("y = 0"), ["x"], "y", 0.0005, 1e-8) is None
