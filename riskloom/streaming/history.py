"""Streaming applicant and card features, updated incrementally from credit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct

from riskloom.functions.scalar import smoothed_ratio
from riskloom.operators.aggregates import FULL_STATISTICS, statistic_columns
from riskloom.operators.cleaning import nans_to_null
from riskloom.plans.features.profiles import PAYMENT_FORMULAS
from riskloom.sources.schemas import ACCOUNT_ID, APPLICANT_ID, ARREARS_STATUSES, LOAN_ID
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, resolve_output_folder
from riskloom.streaming.feeds import (
    TriggerOptions,
    upsert_stream_to_table,
    read_parquet_stream,
    run_micro_batches,
)

# Sort key for choosing a card's latest snapshot: the greatest wins, and nulls sort lowest.
CARD_STATE_ORDER = (
    "months_balance",
    "amt_balance",
    "amt_credit_limit_actual",
    "sk_dpd",
    APPLICANT_ID,
)


def stream_installment_features(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally update each applicant's payment statistics as payment rows arrive.

    The state is one row of running totals per applicant, regardless of the number of payments.
    """
    measures = {
        name.removeprefix("ins_"): formula.column()
        for name, formula in PAYMENT_FORMULAS.items()
    }
    statistics = (
        read_parquet_stream(spark, landing_dir, "installments_payments", pace)
        .where(col(APPLICANT_ID).isNotNull())
        .withColumns(measures)
        .groupBy(APPLICANT_ID)
        .agg(
            count("*").alias("n_payments"),
            *statistic_columns(list(measures), FULL_STATISTICS),
        )
    )
    folder = resolve_output_folder(spark, "stream_installment_features", output_dir)
    return upsert_stream_to_table(statistics, [APPLICANT_ID], folder, pace)


def stream_latest_card_state(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Upsert each card's latest balance and utilisation, handling late and restated snapshots.

    The state is a max aggregate, so duplicates and out-of-order arrival do not affect the result.
    """
    snapshots = nans_to_null(
        read_parquet_stream(spark, landing_dir, "credit_card_balance", pace)
    )
    latest = snapshots.groupBy(LOAN_ID).agg(
        F.max(struct(*CARD_STATE_ORDER)).alias("latest")
    )
    cards = latest.select(LOAN_ID, "latest.*").select(
        LOAN_ID,
        APPLICANT_ID,
        *CARD_STATE_ORDER[:-1],
        smoothed_ratio("amt_balance", "amt_credit_limit_actual").alias("utilization"),
    )
    folder = resolve_output_folder(spark, "stream_latest_card_state", output_dir)
    return upsert_stream_to_table(cards, [LOAN_ID], folder, pace)


def stream_bureau_rollup(
    spark: SparkSession,
    landing_dir: str,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Incrementally roll up monthly bureau snapshots by account and then by applicant.

    ``data_dir`` contains the ``bureau`` table. An account's share of months in arrears can
    decrease, which can lower the applicant's maximum. Account aggregates are therefore stored too,
    and each micro-batch recomputes the affected applicants from them, reading only their buckets.
    """
    folder = resolve_output_folder(spark, "stream_bureau_rollup", output_dir)
    accounts = VersionedTable(spark, f"{folder}/accounts", APPLICANT_ID)
    applicants = VersionedTable(spark, f"{folder}/table")
    account_holders = VersionedTable(spark, f"{folder}/holders", ACCOUNT_ID)
    account_holders.replace(
        read_table(spark, data_dir, "bureau").select(ACCOUNT_ID, APPLICANT_ID).dropna()
    )
    account_stats = (
        read_parquet_stream(spark, landing_dir, "bureau_balance", pace)
        .groupBy(ACCOUNT_ID)
        .agg(
            count("*").alias("n_snapshots"),
            count_if(col("status").isin(*ARREARS_STATUSES)).alias("n_in_arrears"),
            F.max("months_balance").alias("latest_month"),
        )
    )

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = materialize(batch_df)
        account_updates = materialize(
            batch_df.join(account_holders.read(batch_df.select(ACCOUNT_ID)), ACCOUNT_ID)
        )
        accounts.upsert(account_updates, [ACCOUNT_ID], batch_id)
        affected_ids = account_updates.select(APPLICANT_ID).distinct()
        rollup = _aggregate_arrears_by_applicant(accounts.read(affected_ids)).join(
            affected_ids, APPLICANT_ID
        )
        applicants.upsert(rollup, [APPLICANT_ID], batch_id)

    run_micro_batches(account_stats, folder, pace, upsert_batch)
    schema = _aggregate_arrears_by_applicant(
        account_stats.join(account_holders.read(), ACCOUNT_ID)
    ).schema
    return applicants.read_or_empty(schema)


def _aggregate_arrears_by_applicant(accounts: DataFrame) -> DataFrame:
    arrears_share = col("n_in_arrears") / col("n_snapshots")
    return accounts.groupBy(APPLICANT_ID).agg(
        count("*").alias("n_accounts"),
        F.sum("n_snapshots").alias("n_snapshots"),
        avg(arrears_share).alias("arrears_share_mean"),
        F.max(arrears_share).alias("arrears_share_max"),
        F.max("latest_month").alias("latest_month"),
    )
