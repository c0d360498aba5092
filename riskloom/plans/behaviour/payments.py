"""Repayment behaviour features derived from instalment payments."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    lit,
    percentile_approx,
    row_number,
    struct,
    try_divide,
    when,
)

from riskloom.functions.scalar import column_difference, smoothed_ratio
from riskloom.operators.aggregates import (
    FULL_STATISTICS,
    statistic_columns,
    sum_or_zero,
)
from riskloom.operators.cleaning import nans_to_null
from riskloom.operators.reshape import SPLIT_COL
from riskloom.operators.skew import apply_per_key
from riskloom.plans.common import prepare_payments, with_income_ratios
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.tables import read_applications, read_table

# An instalment is underpaid if its shortfall exceeds this; anything smaller is rounding error.
UNDERPAYMENT_TOLERANCE = 0.005


def _read_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return prepare_payments(read_table(spark, data_dir, "installments_payments"))


def _is_late() -> Column:
    return (col("days_late") > 0).cast("double")


def payment_burden(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's income ratios and historical payment lateness and shortfall."""
    payment_stats = (
        _read_payments(spark, data_dir)
        .groupBy(APPLICANT_ID)
        .agg(
            count("*").alias("n_payments"),
            *statistic_columns(["days_late"], ["mean", "max"]),
            avg(_is_late()).alias("late_share"),
            sum_or_zero("shortfall").alias("shortfall_sum"),
        )
    )
    application_cols = [
        SPLIT_COL,
        APPLICANT_ID,
        "credit_income_ratio",
        "annuity_income_ratio",
    ]
    applications = with_income_ratios(read_applications(spark, data_dir))
    return applications.join(payment_stats, APPLICANT_ID, "left").select(
        *application_cols, *payment_stats.columns[1:]
    )


def recent_payment_stats(
    spark: SparkSession, data_dir: str, last_n: Sequence[int] = (3, 10, 30)
) -> DataFrame:
    """Aggregate each applicant's latest payments to separate recent from older behaviour.

    Ties on the due date are all included, so a row may cover more than ``last_n`` payments.
    """
    dated_payments = _read_payments(spark, data_dir).where(
        "days_instalment IS NOT NULL"
    )
    return apply_per_key(
        dated_payments,
        APPLICANT_ID,
        lambda payments: _aggregate_recent_payments(payments, last_n),
    )


def _aggregate_recent_payments(payments: DataFrame, last_n: Sequence[int]) -> DataFrame:
    daily_stats = payments.groupBy(APPLICANT_ID, "days_instalment").agg(
        count("*").alias("n_payments"),
        *statistic_columns(["days_late"], ["count", "sum", "max"]),
        *statistic_columns(["shortfall"], ["sum"]),
        *statistic_columns(["payment_ratio"], ["count", "sum", "min"]),
    )
    # The last n payments fall within the last n due dates. Spark also applies this limit before
    # the shuffle, so the window receives only a few rows per task, even for a hot key.
    recency_window = Window.partitionBy(APPLICANT_ID).orderBy(desc("days_instalment"))
    ranked_df = daily_stats.withColumn("age", row_number().over(recency_window))
    n_newer = F.sum("n_payments").over(recency_window) - col("n_payments")
    return (
        ranked_df.where(col("age") <= max(last_n))
        .withColumn("n_newer", n_newer)
        .withColumn("last_n", explode(lit(list(last_n))))
        .where("n_newer < last_n")
        .groupBy(APPLICANT_ID, "last_n")
        .agg(
            F.sum("n_payments").alias("n_payments"),
            _pooled_mean("days_late"),
            F.max("days_late_max").alias("days_late_max"),
            F.sum("shortfall_sum").alias("shortfall_sum"),
            _pooled_mean("payment_ratio"),
            F.min("payment_ratio_min").alias("payment_ratio_min"),
        )
    )


def _pooled_mean(name: str) -> Column:
    return try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(
        f"{name}_mean"
    )


def time_decayed_payments(
    spark: SparkSession, data_dir: str, half_lives: Sequence[int] = (90, 365)
) -> DataFrame:
    """Aggregate each applicant's payments with exponential time decay, per half-life in days."""
    age_days = greatest(-col("days_instalment"), lit(0.0))
    metrics = {
        "days_late_mean": col("days_late"),
        "late_share": _is_late(),
        "shortfall_mean": col("shortfall"),
    }

    def build_decayed_stats(half_life: int) -> Column:
        weight = col(f"weight_{half_life}")
        means = (
            _weighted_mean(value, weight).alias(name) for name, value in metrics.items()
        )
        weight_sum = F.sum(weight).alias("weight_sum")
        return struct(lit(half_life).alias("half_life"), weight_sum, *means)

    return (
        _read_payments(spark, data_dir)
        .where("days_instalment IS NOT NULL")
        .withColumns(
            {f"weight_{days}": F.pow(lit(0.5), age_days / days) for days in half_lives}
        )
        .groupBy(APPLICANT_ID)
        .agg(array(*map(build_decayed_stats, half_lives)).alias("decayed"))
        .select(APPLICANT_ID, inline("decayed"))
    )


def _weighted_mean(value: Column, weight: Column) -> Column:
    return try_divide(F.sum(weight * value), F.sum(when(value.isNotNull(), weight)))


def payment_timing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each applicant's late, early, on-time and undated payments separately."""
    paid_day = col("days_entry_payment")
    due_day = col("days_instalment")
    segment = (
        when(paid_day > due_day, "late")
        .when(paid_day < due_day, "early")
        .when(paid_day == due_day, "on_time")
    )
    segment_stats = (
        _read_payments(spark, data_dir)
        .withColumn("gap", F.abs(column_difference(paid_day, due_day)))
        .groupBy(APPLICANT_ID, segment.otherwise("undated").alias("segment"))
        .agg(
            count("*").alias("n_payments"),
            *statistic_columns(["gap", "amt_payment", "shortfall"], FULL_STATISTICS),
        )
    )
    share = col("n_payments") / F.sum("n_payments").over(
        Window.partitionBy(APPLICANT_ID)
    )
    return segment_stats.select(
        *segment_stats.columns[:3], share.alias("share"), *segment_stats.columns[3:]
    )


def approx_payment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each applicant's median and tail payment delays, which are robust to outliers.

    Early payments have a negative delay. Each quantile is an observed delay with a rank error of at
    most 0.5%, from a mergeable sketch that stays small regardless of the number of payments.
    """
    percentiles = (10, 50, 90)
    delay = column_difference("days_entry_payment", "days_instalment")
    delays = (
        _read_payments(spark, data_dir)
        .select(APPLICANT_ID, delay.alias("delay"))
        .dropna()
    )
    quantiles = percentile_approx(
        "delay", [percentile / 100 for percentile in percentiles], 400
    )
    return delays.groupBy(APPLICANT_ID).agg(
        count("*").alias("n_delays"),
        *(
            quantiles[index].alias(f"delay_p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )


def loan_repayment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up payments by instalment, then by loan: amounts owed and paid, underpayment and delay.

    Each partial payment repeats the full instalment amount, and some rows are duplicated, so
    summing the raw payments would overstate both the amount owed and the amount paid.
    """
    payments = nans_to_null(read_table(spark, data_dir, "installments_payments"))
    loans = apply_per_key(payments, LOAN_ID, _aggregate_repayments)
    previous_applications = read_table(spark, data_dir, "previous_application")
    previous_applications = nans_to_null(
        previous_applications.select(LOAN_ID, APPLICANT_ID, "amt_credit")
    )
    return loans.join(previous_applications, LOAN_ID, "left").select(
        LOAN_ID,
        APPLICANT_ID,
        *loans.columns[1:],
        "amt_credit",
        smoothed_ratio("paid", "amt_credit").alias("paid_credit_ratio"),
    )


def _aggregate_repayments(payments: DataFrame) -> DataFrame:
    instalment_keys = [LOAN_ID, "num_instalment_version", "num_instalment_number"]
    instalments = (
        payments.distinct()
        .groupBy(*instalment_keys)
        .agg(
            coalesce(F.max("amt_instalment"), lit(0.0)).alias("owed"),
            sum_or_zero("amt_payment").alias("paid"),
            column_difference(
                F.max("days_entry_payment"), F.min("days_instalment")
            ).alias("delay"),
        )
    )
    return instalments.groupBy(LOAN_ID).agg(
        count("*").alias("n_instalments"),
        count_if(column_difference("owed", "paid") > UNDERPAYMENT_TOLERANCE).alias(
            "n_short"
        ),
        count_if(col("delay") > 0).alias("n_late"),
        F.sum("owed").alias("owed"),
        F.sum("paid").alias("paid"),
        F.max("delay").alias("max_delay"),
    )
