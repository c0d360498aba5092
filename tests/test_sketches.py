"""Test that approximate jobs stay within their documented error bounds relative to exact results."""

import numpy as np
import pytest

from riskloom.plans.behaviour.payments import approx_payment_quantiles
from riskloom.plans.evaluation.ranking import approx_roc_auc
from riskloom.plans.quality import profiling
from riskloom.sources.schemas import (
    APPLICANT_HISTORY_TABLES,
    DATE_SENTINEL,
    SOURCE_TABLES,
)
from tests.compare import pairwise_auc
from tests.tables import read_pandas


@pytest.fixture(params=["rough_dir", "medium_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_numeric_training_data(data_dir):
    train = read_pandas(data_dir, "application_train").select_dtypes("number")
    train["days_employed"] = train.days_employed.where(
        train.days_employed != DATE_SENTINEL
    )
    return train.drop(columns=["sk_id_curr", "target"]), train.target == 1


def assert_quantile(values, actual, probability, rank_error):
    assert actual in values
    assert np.mean(values < actual) <= probability + rank_error
    assert np.mean(values <= actual) >= probability - rank_error


def test_distinct_counts(spark, folder):
    actual = {
        row[:2]: row[2:]
        for row in profiling.approx_distinct_profile(spark, folder).collect()
    }
    for table in SOURCE_TABLES:
        for name, column in read_pandas(folder, table).items():
            n_values, n_distinct = actual.pop((table, name))
            assert n_distinct <= n_values == column.count()
            assert n_distinct == pytest.approx(column.nunique(), rel=0.04, abs=1)
    assert not actual


def test_bin_boundaries(spark, folder):
    features, _ = read_numeric_training_data(folder)
    bins = (
        profiling.approx_feature_bins(spark, folder).toPandas().sort_values("boundary")
    )
    assert set(bins.column_name) == set(features)
    for name, rows in bins.groupby("column_name"):
        values = features[name].dropna().to_numpy()
        assert rows.boundary.tolist() == list(range(1, 255))
        assert set(rows.n_values) == {len(values)}
        assert rows.upper_value.is_monotonic_increasing
        for row in rows.itertuples():
            assert_quantile(values, row.upper_value, row.boundary / 255, 0.0005)


def test_column_aucs(spark, folder):
    features, is_positive = read_numeric_training_data(folder)
    actual = {row[0]: row[1:] for row in approx_roc_auc(spark, folder).collect()}
    assert set(actual) == set(features)
    for name, column in features.items():
        class_counts = (column[is_positive].count(), column[~is_positive].count())
        assert actual[name] == pytest.approx(
            (*class_counts, pairwise_auc(column, is_positive)), abs=0.002
        )


def test_payment_delay_quantiles(spark, folder):
    payments = read_pandas(folder, "installments_payments")
    delays = (payments.days_entry_payment - payments.days_instalment).dropna()
    actual = {
        row[0]: row[1:] for row in approx_payment_quantiles(spark, folder).collect()
    }
    for applicant_id, applicant_delays in delays.groupby(payments.sk_id_curr):
        n_delays, *quantiles = actual.pop(applicant_id)
        assert n_delays == len(applicant_delays)
        assert quantiles == sorted(quantiles)
        for probability, value in zip((0.1, 0.5, 0.9), quantiles):
            assert_quantile(applicant_delays.to_numpy(), value, probability, 0.005)
    assert not actual


def test_heavy_hitters(spark, folder):
    heavy_hitters = profiling.heavy_history_keys(spark, folder).toPandas()
    for table in APPLICANT_HISTORY_TABLES:
        counts = read_pandas(folder, table).sk_id_curr.value_counts()
        actual = heavy_hitters[heavy_hitters.table_name == table].set_index(
            "sk_id_curr"
        )
        total = counts.sum()
        assert set(counts.index[counts >= 0.01 * total]) <= set(actual.index)
        assert (counts[actual.index] >= 0.005 * total).all()
        assert (actual.table_rows == total).all()
        assert (
            (actual.estimated_rows - counts[actual.index]).abs() <= 0.0002 * total
        ).all()
