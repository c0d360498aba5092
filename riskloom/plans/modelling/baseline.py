"""An interpretable linear baseline for benchmarking the tree models."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, lit, log

from riskloom.models.logistic import fit_logistic
from riskloom.operators.reshape import describe_columns, create_local_frame
from riskloom.plans.common import (
    prepare_payments,
    clean_numeric_columns,
    is_defaulted,
    with_income_ratios,
)
from riskloom.sources.schemas import APPLICANT_ID, RATING_COLUMNS
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize

MODEL_TERMS = (
    *RATING_COLUMNS,
    "days_birth",
    "days_employed",
    "log_burden",
    "days_late",
)

# Force a constant column's standard deviation to exactly 0, despite floating-point error.
_SCALING_AGGREGATES = {
    "mean_value": "avg({x})",
    "std_value": "stddev_samp({x}) * IF(min({x}) < max({x}), 1, 0)",
}


def logistic_baseline(
    spark: SparkSession, data_dir: str, penalty: float = 0.0005, tolerance: float = 1e-8
) -> DataFrame:
    """Fit a ridge logistic regression on ratings, age, employment, debt burden and payment delay.

    Terms are standardised so their weights are comparable. Missing values are mean-imputed.
    """
    table_names = ["application_train", "installments_payments"]
    train, payments = read_tables(spark, data_dir, table_names).values()
    mean_delay = avg("days_late").alias("days_late")
    delays_df = prepare_payments(payments).groupBy(APPLICANT_ID).agg(mean_delay)
    features_df = materialize(
        with_income_ratios(clean_numeric_columns(train))
        .withColumn("log_burden", log("credit_income_ratio"))
        .join(delays_df, APPLICANT_ID, "left")
        .select(is_defaulted().cast("double").alias("outcome"), *MODEL_TERMS)
    )
    scaling_stats = describe_columns(
        features_df, dict.fromkeys(MODEL_TERMS, _SCALING_AGGREGATES)
    ).collect()
    scaled_df = features_df.withColumns(
        {stats.column_name: _standardise(*stats) for stats in scaling_stats}
    )
    terms = [term for term, _, _ in scaling_stats]
    weights = fit_logistic(scaled_df, terms, "outcome", penalty, tolerance)
    term_stats = [("intercept", None, None), *scaling_stats]
    return create_local_frame(
        spark,
        (
            (*stats, weight)
            for stats, weight in zip(term_stats, weights or [None] * len(term_stats))
        ),
        "term string, mean_value double, std_value double, weight double",
    )


def _standardise(term: str, mean: float | None, std: float | None) -> Column:
    """Return the term's z-score, or a constant 0 if ``std`` is missing, zero or non-finite."""
    if not std or not math.isfinite(std):
        return lit(0.0)
    return coalesce((col(term) - mean) / std, lit(0.0))
