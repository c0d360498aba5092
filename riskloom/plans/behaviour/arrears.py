"""Arrears history derived from the monthly snapshots.

Snapshots are aggregated to one row per month before any window function. This resolves duplicates
and conflicts, and bounds each window by the number of months rather than the input rows per key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    lead,
    lit,
    max_by,
    product,
    row_number,
    sequence,
    shiftright,
    when,
)

from riskloom.operators.reshape import union_with_tag, union_all
from riskloom.operators.skew import apply_per_key
from riskloom.sources.schemas import ACCOUNT_ID, APPLICANT_ID, ARREARS_STATUSES, LOAN_ID
from riskloom.sources.tables import read_table, read_tables

MONTH_COL = "months_balance"
INTERNAL_SNAPSHOT_TABLES = {"pos": "pos_cash_balance", "card": "credit_card_balance"}


def _read_internal_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read internal loan and card snapshots with a non-null month, tagged by ``source``."""
    tables = read_tables(spark, data_dir, INTERNAL_SNAPSHOT_TABLES.values())
    snapshots_by_source = {
        source: tables[table].select(LOAN_ID, APPLICANT_ID, MONTH_COL, "sk_dpd")
        for source, table in INTERNAL_SNAPSHOT_TABLES.items()
    }
    return union_with_tag(snapshots_by_source, "source").where(
        col(MONTH_COL).isNotNull()
    )


def _read_bureau_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read bureau accounts (held at other lenders) and their snapshots with a non-null month."""
    accounts, snapshots = read_tables(
        spark, data_dir, ["bureau", "bureau_balance"]
    ).values()
    return accounts, snapshots.where(col(MONTH_COL).isNotNull())


def _build_month_bitsets(
    snapshots: DataFrame, account_cols: Sequence[str], is_overdue: Column
) -> DataFrame:
    """Encode each account's ``reported`` and ``overdue`` months as bitsets, 64 months per ``word``.

    This deduplicates months and shuffles two bits per month instead of a full row.
    """
    mask = _bit_mask(col(MONTH_COL))
    return snapshots.groupBy(*account_cols, _word_index(col(MONTH_COL))).agg(
        bit_or(mask).alias("reported"),
        bit_or(when(is_overdue, mask)).alias("overdue"),
        F.min(MONTH_COL).alias("first_month"),
        F.max(MONTH_COL).alias("last_month"),
    )


def _word_index(month: Column) -> Column:
    return shiftright(month.cast("bigint"), 6).alias("word")


def _bit_mask(month: Column) -> Column:
    return call_function(
        "shiftleft", lit(1).cast("bigint"), month.bitwiseAND(63).cast("int")
    )


def _contains_month(bitset_col: str, month: Column) -> Column:
    return col(bitset_col).bitwiseAND(_bit_mask(month)).eqNullSafe(_bit_mask(month))


def bureau_arrears_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity and recency of each applicant's arrears on bureau accounts.

    Severity is the number of months past due, 0 to 5. Closed and unknown statuses are excluded.
    """
    accounts, snapshots = _read_bureau_history(spark, data_dir)
    rated_snapshots = snapshots.where(col("status").isin("0", *ARREARS_STATUSES))
    severity = col("status").try_cast("int")
    metrics = {
        "worst_6": when(col(MONTH_COL) >= -6, severity),
        "worst_24": when(col(MONTH_COL) >= -24, severity),
        "worst_ever": severity,
        "last_arrears_month": when(severity > 0, col(MONTH_COL)),
    }
    account_metrics = rated_snapshots.groupBy(ACCOUNT_ID).agg(
        *(F.max(expr).alias(name) for name, expr in metrics.items())
    )
    return (
        accounts.where(col(APPLICANT_ID).isNotNull())
        .join(account_metrics, ACCOUNT_ID, "left")
        .groupBy(APPLICANT_ID)
        .agg(
            count("*").alias("n_accounts"),
            count("worst_ever").alias("n_rated"),
            count("last_arrears_month").alias("n_in_arrears"),
            *(F.max(name).alias(name) for name in metrics),
        )
    )


def arrears_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of consecutive overdue months on loans and cards, and whether it was cured.

    A month with no snapshot ends a streak but does not count as a cure.
    """
    snapshots = _read_internal_snapshots(spark, data_dir).where("sk_dpd IS NOT NULL")
    account_cols = ["source", LOAN_ID]
    is_overdue = col("sk_dpd") > 0
    month = col(MONTH_COL).cast("bigint")
    # Keep one row per overdue month, keyed by the next month's bitset word for the cure check.
    monthly_status = snapshots.groupBy(
        *account_cols,
        _word_index(month + is_overdue.cast("int")),
        when(is_overdue, col(MONTH_COL)).alias(MONTH_COL),
    ).agg(
        F.max("sk_dpd").alias("dpd"),
        bit_or(when(~is_overdue, _bit_mask(month))).alias("paid_up"),
    )
    account_window = Window.partitionBy(*account_cols).orderBy(MONTH_COL)
    return (
        monthly_status.repartition(*account_cols)
        .withColumn(
            "paid_up", bit_or("paid_up").over(Window.partitionBy(*account_cols, "word"))
        )
        .where(month.isNotNull())
        # Gaps and islands: month minus row number is constant only across consecutive months.
        .withColumn("streak", month - row_number().over(account_window))
        .groupBy(*account_cols, "streak")
        .agg(
            F.min(MONTH_COL).alias("first_month"),
            F.max(MONTH_COL).alias("last_month"),
            count("*").cast("int").alias("n_months"),
            F.max("dpd").alias("max_dpd"),
            max_by(_contains_month("paid_up", month + 1), MONTH_COL).alias("cured"),
        )
        .drop("streak")
    )


def status_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month status transition rates for bureau accounts, by credit type.

    If a month has conflicting statuses, the highest in code point order is used.
    """
    accounts, snapshots = _read_bureau_history(spark, data_dir)
    transitions_by_type = (
        apply_per_key(
            snapshots.where("status IS NOT NULL"), ACCOUNT_ID, _count_status_transitions
        )
        .join(accounts.select(ACCOUNT_ID, "credit_type"), ACCOUNT_ID, "left")
        .groupBy("credit_type", "from_status", "to_status")
        .agg(F.sum("count").alias("n_moves"))
    )
    from_status_total = F.sum("n_moves").over(
        Window.partitionBy("credit_type", "from_status")
    )
    return transitions_by_type.withColumn("rate", col("n_moves") / from_status_total)


def _count_status_transitions(snapshots: DataFrame) -> DataFrame:
    monthly_status = snapshots.groupBy(ACCOUNT_ID, MONTH_COL).agg(
        F.max("status").alias("from_status")
    )
    account_window = Window.partitionBy(ACCOUNT_ID).orderBy(MONTH_COL)
    is_consecutive = (
        lead(MONTH_COL).over(account_window) == col(MONTH_COL).cast("bigint") + 1
    )
    to_status = when(is_consecutive, lead("from_status").over(account_window))
    transitions = monthly_status.withColumn("to_status", to_status).where(
        "to_status IS NOT NULL"
    )
    return transitions.groupBy(ACCOUNT_ID, "from_status", "to_status").count()


def monthly_arrears_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine bureau accounts, loans and cards into one monthly arrears timeline per applicant.

    Trailing metrics never use later months, so each row is point-in-time correct.
    """
    accounts, snapshots = _read_bureau_history(spark, data_dir)
    bureau_bitsets = _build_month_bitsets(
        snapshots, [ACCOUNT_ID], col("status").isin(*ARREARS_STATUSES)
    )
    bureau_bitsets = bureau_bitsets.join(
        accounts.select(ACCOUNT_ID, APPLICANT_ID), ACCOUNT_ID
    )
    internal_keys = [APPLICANT_ID, "source", LOAN_ID]
    internal_bitsets = _build_month_bitsets(
        _read_internal_snapshots(spark, data_dir), internal_keys, col("sk_dpd") > 0
    )
    month = col(MONTH_COL)
    monthly_counts = (
        union_all([bureau_bitsets, internal_bitsets])
        .withColumn(MONTH_COL, explode(sequence("first_month", "last_month")))
        .where(_contains_month("reported", month))
        .withColumn("overdue", _contains_month("overdue", month))
        .where(col(APPLICANT_ID).isNotNull())
        .groupBy(APPLICANT_ID, MONTH_COL)
        .agg(count("*").alias("n_accounts"), count_if("overdue").alias("n_overdue"))
        .withColumn("month", col(MONTH_COL).cast("bigint"))
    )
    applicant_window = Window.partitionBy(APPLICANT_ID).orderBy("month")
    last_overdue_month = F.max(when(col("n_overdue") > 0, col("month"))).over(
        applicant_window
    )
    return monthly_counts.withColumns(
        {
            "overdue_6": F.sum("n_overdue").over(applicant_window.rangeBetween(-5, 0)),
            "months_since_overdue": (col("month") - last_overdue_month).try_cast("int"),
        }
    ).drop("month")


def vintage_curves(
    spark: SparkSession, data_dir: str, bad_after_days: int = 30
) -> DataFrame:
    """Compute the cumulative bad rate of loans and cards by months on book and product.

    An account is observed from its first snapshot until it is more than ``bad_after_days`` past due
    or its snapshots end. ``bad_rate`` is the Kaplan-Meier estimate, so recent and repaid accounts
    are right-censored at their last snapshot. The result has one row for each age at which an
    account went bad or was censored.
    """
    first_bad_month = F.min(when(col("sk_dpd") > bad_after_days, col(MONTH_COL)))
    durations = (
        _read_internal_snapshots(spark, data_dir)
        .groupBy("source", LOAN_ID)
        .agg(
            (
                coalesce(first_bad_month, F.max(MONTH_COL)).cast("bigint")
                - F.min(MONTH_COL)
            ).alias("months_on_book"),
            first_bad_month.isNotNull().alias("went_bad"),
        )
    )
    products = read_table(spark, data_dir, "previous_application").select(
        LOAN_ID, col("name_contract_type").alias("product")
    )
    group_cols = ["source", "product"]
    exit_counts = (
        durations.join(products, LOAN_ID, "left")
        .groupBy(*group_cols, "months_on_book")
        .agg(count("*").alias("n_left"), count_if("went_bad").alias("n_went_bad"))
    )
    age_window = Window.partitionBy(*group_cols).orderBy("months_on_book")
    n_at_risk = F.sum("n_left").over(
        Window.partitionBy(*group_cols).orderBy(desc("months_on_book"))
    )
    survival_rate = product(1 - col("n_went_bad") / col("n_at_risk")).over(age_window)
    risk_table = exit_counts.select(
        *group_cols, "months_on_book", n_at_risk.alias("n_at_risk"), "n_went_bad"
    )
    return risk_table.withColumn("bad_rate", 1 - survival_rate)
