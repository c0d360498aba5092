import numpy as np
import pytest
from pyspark.sql.functions import cbrt, col

from riskloom.operators.auc import approximate_auc, auc_from_ranges, exact_auc
from riskloom.operators.bootstrap import bootstrap_auc, poisson_draws
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.ordering import RANGE_COL
from riskloom.operators.reshape import create_local_frame
from riskloom.plans.evaluation.combining import score_calibration
from riskloom.plans.evaluation.ranking import auc_confidence_interval, stratified_folds
from riskloom.plans.features.profiles import LIGHT_PROFILE
from riskloom.plans.features.tables import build_features
from riskloom.plans.features.target_rates import category_default_rates
from riskloom.plans.modelling.baseline import logistic_baseline
from riskloom.plans.quality.drift import feature_drift_screen
from tests.compare import pairwise_auc, collect_rows
from tests.tables import NAN, read_pandas, write_sources

pytestmark = pytest.mark.usefixtures("many_partitions")


def make_scored_frame(spark, groups):
    rows = [(name, *pair) for name, columns in groups.items() for pair in zip(*columns)]
    return create_local_frame(spark, rows, "name string, x double, y int")


def compute_aucs(auc_fn, df, score="x"):
    return {
        row.name: row.auc
        for row in auc_fn(df, score, col("y") == 1, ["name"]).collect()
    }


@pytest.fixture(scope="module")
def groups():
    rng = np.random.default_rng(3)
    labels = (rng.random(3000) < 0.2).astype(int)
    scores = rng.normal(labels, 1.0)
    return {
        "smooth": (scores, labels),
        "tied": (np.round(scores / 2), labels),
        "outliers": (np.where(rng.random(3000) < 0.02, 1e200, scores * 1e-9), labels),
        "gaps": ([0.1, 0.5, 0.5, np.inf, None, NAN], [0, 0, 1, 1, 1, 0]),
        "zeros": ([0.0, -0.0], [0, 1]),
        "only positives": ([1, 2], [1, 1]),
        "only negatives": ([1, 2], [0, 0]),
    }


def test_exact_auc_matches_pairwise_auc(spark, groups):
    expected = {name: pairwise_auc(*columns) for name, columns in groups.items()}
    assert (expected["gaps"], expected["zeros"]) == (0.875, 0.5)
    assert compute_aucs(exact_auc, make_scored_frame(spark, groups)) == pytest.approx(
        expected, abs=1e-12
    )
    assert compute_aucs(
        exact_auc, make_scored_frame(spark, groups), cbrt("x")
    ) == pytest.approx(expected, abs=1e-12)


def test_pair_counts_do_not_overflow_with_billions_of_rows(spark):
    n = 50_000_000_000
    schema = f"{RANGE_COL} int, n_positive long, n_negative long, n_unscored long, half_wins long"
    ranges_df = create_local_frame(
        spark, [(0, n, 0, 0, 0), (1, 0, n, 0, 0), (2, 3 * n, 0, 0, 0)], schema
    )
    assert auc_from_ranges(ranges_df, []).first().auc == 0.75


def test_approximate_auc_is_within_error_bound_with_ties_and_outliers(spark, groups):
    expected = {name: pairwise_auc(*columns) for name, columns in groups.items()}
    assert compute_aucs(
        approximate_auc, make_scored_frame(spark, groups)
    ) == pytest.approx(expected, abs=0.002)


@pytest.mark.parametrize("mean", [0, 1, 7, 1_000_000])
def test_poisson_draws_have_expected_mean_and_variance(mean):
    draws = poisson_draws(np.full(200, mean), np.arange(-100, 100), 500)[:, 1:]
    assert (draws.mean(), draws.var()) == pytest.approx((mean, mean), rel=0.03)


def test_bootstrap_does_not_depend_on_partitioning(spark, groups, configure):
    def collect_intervals():
        return collect_rows(
            bootstrap_auc(make_scored_frame(spark, groups), "x", col("y") == 1, "name"),
            "name",
        )

    multi_partition_intervals = collect_intervals()
    configure("spark.sql.shuffle.partitions", "1")
    assert collect_intervals() == multi_partition_intervals
    assert ("only positives", 2, None, None, None) in multi_partition_intervals


def test_confidence_interval_matches_classical_bootstrap(spark, small_dir):
    train = read_pandas(small_dir, "application_train")
    rng = np.random.default_rng(0)
    for row in auc_confidence_interval(spark, small_dir).collect():
        scored = train.dropna(subset=row.score_name)
        risk, is_positive = (
            -scored[row.score_name].to_numpy(),
            scored.target.to_numpy() == 1,
        )
        resamples = rng.integers(len(scored), size=(2000, len(scored)))
        low, high = np.percentile(
            [pairwise_auc(risk[idx], is_positive[idx]) for idx in resamples],
            [2.5, 97.5],
        )
        assert (row.n_rows, row.auc) == pytest.approx(
            (len(scored), pairwise_auc(risk, is_positive))
        )
        assert (row.auc_low, row.auc_high) == pytest.approx(
            (low, high), abs=(high - low) / 8
        )


def test_correlation_uses_pairwise_complete_rows_and_is_shift_invariant(spark):
    rows = [(1e9 + n, 3.0 * n, 0.1, None) for n in range(7)] + [(None, 5.0, 9.0, 1.0)]
    df = create_local_frame(spark, rows, "a double, b double, c double, d double")
    actual = {
        (a, b): (n, r) for a, b, n, r in pairwise_correlations(df, df.columns).collect()
    }
    assert actual["a", "b"] == pytest.approx((7, 1))
    assert [actual["a", "c"], actual["a", "d"], actual["b", "d"]] == [
        (7, None),
        (0, None),
        (1, None),
    ]


@pytest.mark.parametrize("data", ["rough_dir", "small_dir"])
def test_calibration_matches_isotonic_regression(spark, request, data):
    data_dir = request.getfixturevalue(data)
    train = read_pandas(data_dir, "application_train")
    counts = (train.target == 1).groupby(train.ext_source_2).agg(["size", "sum"])
    cum_rows, cum_positives = (
        np.append(0, counts[name].cumsum()) for name in ("size", "sum")
    )
    # Apply the min-max formula for decreasing isotonic regression to the default rates of all score intervals.
    rates = (cum_positives - cum_positives[:, None]) / np.maximum(
        cum_rows - cum_rows[:, None], 1
    )
    expected = [rates[: n + 1, n + 1 :].max(axis=1).min() for n in range(len(counts))]
    actual = score_calibration(spark, data_dir).orderBy("score").toPandas()
    assert actual.score.tolist() == counts.index.tolist()
    assert (
        actual[["n_rows", "n_positive"]].to_numpy().tolist()
        == counts.to_numpy().tolist()
    )
    assert actual.probability.tolist() == pytest.approx(expected, abs=1e-12)


def test_calibration_and_baseline_handle_infinite_scores(spark, tmp_path):
    target_by_score = {-np.inf: 1, 0.2: 0, 0.4: 1, np.inf: 0}
    rows = [
        {"sk_id_curr": applicant_id, "ext_source_2": score, "target": target}
        for applicant_id, (score, target) in enumerate(target_by_score.items())
    ]
    data_dir = write_sources(tmp_path, application_train=rows)
    actual = score_calibration(spark, data_dir).select("score", "probability")
    assert collect_rows(actual, "score") == list(zip(target_by_score, [1, 0.5, 0.5, 0]))
    assert {row.weight for row in logistic_baseline(spark, data_dir).collect()} == {0}


def test_every_training_row_is_assigned_to_one_fold(spark, rough_dir):
    folds = stratified_folds(spark, rough_dir).toPandas()
    assert sorted(folds.sk_id_curr) == sorted(
        read_pandas(rough_dir, "application_train").sk_id_curr
    )
    assert np.ptp(folds.fold.value_counts().loc[[1, 2, 3, 4, 5]]) <= 1


def test_category_default_rates_are_computed_out_of_fold(spark, rough_dir):
    folds = stratified_folds(spark, rough_dir).toPandas()
    train = read_pandas(rough_dir, "application_train").merge(
        folds[["sk_id_curr", "fold"]]
    )
    tables = {
        "train": train,
        "test": read_pandas(rough_dir, "application_test").assign(fold=None),
    }
    tables = {split: table.set_index("sk_id_curr") for split, table in tables.items()}
    actual = category_default_rates(spark, rough_dir, prior_rows=5.0).collect()
    assert len(actual) == 7 * sum(map(len, tables.values()))
    for row in actual:
        source_row = tables[row.split].loc[row.sk_id_curr]
        assert (row.fold, row.level) == (source_row.fold, source_row[row.column_name])
        other_folds = train[train.fold != row.fold]
        level_labels = (
            other_folds.target[other_folds[row.column_name].isin([row.level])] == 1
        )
        expected = (level_labels.sum() + 5 * (other_folds.target == 1).mean()) / (
            len(level_labels) + 5
        )
        assert (row.n_rows, row.default_rate) == pytest.approx(
            (len(level_labels), expected)
        )


def test_feature_drift_matches_ks_statistic(spark, rough_dir):
    features, _ = build_features(spark, rough_dir, LIGHT_PROFILE)
    values = (
        features.long()
        .toArrow()
        .to_pandas()
        .groupby(["feature", "split"])
        .value.agg(list)
    )
    actual = feature_drift_screen(spark, rough_dir).collect()
    assert sorted(row.feature for row in actual) == sorted(features.names)
    for row in actual:
        train, test = (
            np.array(values[row.feature, split]) for split in ("train", "test")
        )
        cdf_diffs = [
            abs(np.mean(train <= x) - np.mean(test <= x)) for x in {*train, *test}
        ]
        assert (row.ks, row.test_mean) == pytest.approx((max(cdf_diffs), test.mean()))
