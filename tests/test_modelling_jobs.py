import json
from dataclasses import replace
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

from riskloom.jobs import JOBS
from riskloom.plans.features.profiles import LIGHT_PROFILE
from riskloom.plans.modelling.training import LIGHT_SETTINGS
from tests.compare import pairwise_auc
from tests.tables import read_pandas, read_rows, write_sources

FAST_SETTINGS = replace(LIGHT_SETTINGS, max_rounds=4, min_leaf_rows=40, max_depth=2)


def run_job(job, spark, data_dir, **options):
    return JOBS[job](spark, data_dir, **options).toArrow().to_pandas()


def read_scores(scores_dir: Path) -> pd.Series:
    parts = [
        pd.read_csv(part, float_precision="round_trip")
        for part in scores_dir.glob("part-*")
    ]
    assert all(list(part) == ["SK_ID_CURR", "TARGET"] for part in parts)
    return pd.concat(part for part in parts if len(part)).set_index("SK_ID_CURR").TARGET


def test_external_feature_tables_are_cast_to_numeric_with_sanitized_names(
    spark, tmp_path
):
    table = pd.DataFrame(
        {"SK_ID_CURR": range(400), "TARGET": [0, 1] * 200, "is new?": True}
    )
    table["rate (%)"] = table.TARGET.map({0: "unknown", 1: "7.5"})
    table.assign(only_here=1).to_csv(tmp_path / "train.csv", index=False)
    table.drop(columns="TARGET").to_csv(tmp_path / "test.csv", index=False)
    run_job(
        "score_feature_tables",
        spark,
        tmp_path,
        output_dir=tmp_path,
        settings=FAST_SETTINGS,
    )
    importance = pd.read_csv(tmp_path / "feature_importance_top200.csv")
    assert importance.feature.tolist() == ["rate_", "is_new_", "only_here"]
    assert json.loads((tmp_path / "summary.json").read_text())["oof_auc"] == 1


def test_logistic_baseline_converges_to_optimum(spark, rough_dir):
    actual = run_job("logistic_baseline", spark, rough_dir).set_index("term")
    train = read_pandas(rough_dir, "application_train").set_index("sk_id_curr")
    payments = read_pandas(rough_dir, "installments_payments")
    days_late = (payments.days_entry_payment - payments.days_instalment).clip(lower=0)
    credit_to_income = train.amt_credit / (train.amt_income_total + 1).replace(
        0, np.nan
    )
    terms = train.assign(
        days_employed=train.days_employed.replace(365243, np.nan),
        log_burden=np.log(credit_to_income.where(credit_to_income > 0)),
        days_late=days_late.groupby(payments.sk_id_curr).mean(),
    )[actual.index.drop("intercept")]
    weights = actual.weight[terms.columns]
    assert actual.std_value[terms.columns].tolist() == pytest.approx(
        terms.std().tolist()
    )
    x = ((terms - terms.mean()) / terms.std()).fillna(0)
    errors = 1 / (1 + np.exp(-(x @ weights + actual.weight["intercept"]))) - (
        train.target == 1
    )
    gradient = [errors.mean(), *(x.T @ errors / len(x) + 0.001 * weights)]
    assert np.abs(gradient).max() <= 1e-8


@pytest.mark.parametrize(("mark", "low", "high"), [("", 0.4, 0.6), ("new ", 0.97, 1.0)])
def test_separability_detects_drift_only_when_present(
    spark, small_dir, tmp_path, mark, low, high
):
    rows = read_rows(small_dir, "application_train")
    for row in rows:
        row["organization_type"] = str(row["organization_type"])
    test_rows = [
        row | {"organization_type": mark + row["organization_type"]}
        for row in rows[1::2]
    ]
    data_dir = write_sources(
        tmp_path, application_train=rows[::2], application_test=test_rows
    )
    actual = run_job("train_test_separability", spark, data_dir)
    (auc,) = set(actual.auc)
    assert len(actual) == len(rows) and low <= auc <= high
    assert auc == pytest.approx(pairwise_auc(actual.score, actual.split == "test"))
    assert np.ptp(actual[actual.split == "test"].fold.value_counts()) <= 1


def test_separability_handles_high_cardinality_and_uses_only_shared_columns(
    spark, tmp_path, configure
):
    configure("spark.riskloom.maxLevels", "5")
    rows = [
        {"sk_id_curr": n, "target": 0, "organization_type": f"firm {n}"}
        for n in range(100)
    ]
    data_dir = write_sources(
        tmp_path, application_train=rows[:70], application_test=rows[70:]
    )
    path = tmp_path / "application_train.parquet"
    pq.write_table(pq.read_table(path).append_column("only_here", [[1] * 70]), path)
    actual = run_job("train_test_separability", spark, data_dir)
    assert sorted(actual.sk_id_curr) == list(range(100)) and set(actual.auc) == {0.5}
