"""Borrowing features: debt exposure, card utilisation, recent applications and peer ranks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    lower,
    min_by,
    regr_slope,
    stack,
    struct,
    trim,
    when,
)

from riskloom.functions.scalar import nan_to_null, smoothed_ratio
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import (
    nulls_last,
    with_rank_counts,
    aggregate_with_running_totals,
)
from riskloom.operators.reshape import SPLIT_COL, melt, union_all
from riskloom.plans.common import with_income_ratios
from riskloom.plans.features.profiles import PREVIOUS_FORMULAS
from riskloom.sources.schemas import APPLICANT_ID, LOAN_ID
from riskloom.sources.tables import read_applications, read_table, read_tables
from riskloom.sources.workspace import materialize

# A loan or card is considered inactive if its latest snapshot is older than this month.
OLDEST_CURRENT_MONTH = -3

PEER_GROUP_COLUMNS = ("name_income_type", "name_education_type")


def debt_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each applicant's debt across active bureau accounts, cards and loans.

    ``debt_income_ratio`` is the ratio of that debt plus the new loan to income.
    """
    table_names = [
        "bureau",
        "credit_card_balance",
        "pos_cash_balance",
        "previous_application",
    ]
    accounts, cards, loans, previous_applications = read_tables(
        spark, data_dir, table_names
    ).values()
    active_accounts = accounts.where(col("credit_active") == "Active")
    annuities = previous_applications.select(LOAN_ID, "amt_annuity")
    active_loans = _get_latest_active_snapshots(loans, "cnt_instalment_future").join(
        annuities, LOAN_ID
    )
    debt_sources = {
        "bureau_debt": (active_accounts, col("amt_credit_sum_debt")),
        "card_debt": (
            _get_latest_active_snapshots(cards, "amt_balance"),
            col("amt_balance"),
        ),
        "loan_debt": (active_loans, col("cnt_instalment_future") * col("amt_annuity")),
    }
    debts = union_all(
        df.select(APPLICANT_ID, nan_to_null(debt).alias(name))
        for name, (df, debt) in debt_sources.items()
    )
    totals = debts.groupBy(APPLICANT_ID).agg(
        *(F.sum(name).alias(name) for name in debt_sources)
    )
    total_debt = col("bureau_debt") + col("card_debt") + col("loan_debt")
    debt_income_ratio = smoothed_ratio(
        total_debt + col("amt_credit"), "amt_income_total"
    )
    return (
        read_applications(spark, data_dir)
        .join(totals, APPLICANT_ID, "left")
        .fillna(0.0, list(debt_sources))
        .select(
            SPLIT_COL,
            APPLICANT_ID,
            *debt_sources,
            total_debt.alias("total_debt"),
            debt_income_ratio.alias("debt_income_ratio"),
        )
    )


def _get_latest_active_snapshots(snapshots: DataFrame, value_col: str) -> DataFrame:
    """Return ``value_col`` for each active loan's latest month, breaking ties by largest value."""
    recent_snapshots = snapshots.where(col("months_balance") >= OLDEST_CURRENT_MONTH)
    latest = F.max(struct("months_balance", nan_to_null(value_col).alias(value_col)))
    return recent_snapshots.groupBy(APPLICANT_ID, LOAN_ID).agg(
        latest[value_col].alias(value_col)
    )


def open_account_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each applicant's peak number of concurrent bureau accounts and when it was last reached.

    This reveals loan stacking, which a total account count does not. An account is open from its
    start day (inclusive) to its actual end day (exclusive). Days after the application are ignored.

    Any status other than active (closed, sold, written off, etc.) means the account has ended. A
    missing end date then falls back to the last update, capped at the application date.
    """
    open_day = col("days_credit").cast("double")
    has_ended = lower(trim("credit_active")) != "active"
    fallback_end_day = when(has_ended, least("days_credit_update", lit(0)))
    end_day = coalesce(nan_to_null("days_enddate_fact"), fallback_end_day)
    close_day = when(end_day <= 0, end_day)
    accounts = read_table(spark, data_dir, "bureau").where(
        col(APPLICANT_ID).isNotNull()
        & (open_day <= 0)
        & (close_day.isNull() | (close_day > open_day))
    )
    event_cols = stack(lit(2), open_day, lit(1), close_day, lit(-1)).alias(
        "day", "change"
    )
    events = accounts.select(APPLICANT_ID, event_cols).where("day IS NOT NULL")
    peak = F.max(struct((col("change_before") + col("change")).alias("n_open"), "day"))
    return aggregate_with_running_totals(
        events,
        APPLICANT_ID,
        ["day", "change"],
        ["change"],
        F.sum("change").alias("n_open_now"),
        peak["n_open"].alias("peak_open"),
        peak["day"].alias("peak_day"),
    )


def card_utilization_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the level and trend of each applicant's credit card utilisation.

    Utilisation is computed per month across all cards, then aggregated over the last 3 months, the
    last 12 months and the full history. ``slope`` is the least-squares change per month.
    """
    month = col("months_balance")
    snapshots = read_table(spark, data_dir, "credit_card_balance").select(
        APPLICANT_ID, month, "amt_balance", "amt_credit_limit_actual"
    )
    utilization = smoothed_ratio(F.sum("amt_balance"), F.sum("amt_credit_limit_actual"))
    monthly_utilization = (
        snapshots.dropna()
        .groupBy(APPLICANT_ID, month)
        .agg(utilization.alias("utilization"))
    )
    periods = array(
        when(month >= -3, "last_3"), when(month >= -12, "last_12"), lit("all")
    )
    return (
        monthly_utilization.withColumn("period", explode(periods))
        .dropna()
        .groupBy(APPLICANT_ID, "period")
        .agg(
            count("*").alias("n_months"),
            avg("utilization").alias("utilization_mean"),
            F.max("utilization").alias("utilization_max"),
            count_if(col("utilization") > 1).alias("n_over_limit"),
            regr_slope("utilization", month).alias("slope"),
        )
    )


def recent_application_outcomes(
    spark: SparkSession, data_dir: str, n_latest: int = 5
) -> DataFrame:
    """Summarise each applicant's most recent previous applications and current refusal streak.

    The streak can be longer than ``n_latest``, so each applicant's full history is sorted. For hot
    keys, the sort is distributed across as many tasks as needed.
    """
    status = col("name_contract_status")
    is_approved = status.eqNullSafe("Approved")
    is_refused = status.eqNullSafe("Refused")
    applications = read_table(spark, data_dir, "previous_application").select(
        APPLICANT_ID,
        LOAN_ID,
        "days_decision",
        status,
        PREVIOUS_FORMULAS["prev_credit_application_ratio"]
        .column()
        .alias("granted_ratio"),
        lit(1).alias("applications"),
        (~is_refused).cast("int").alias("unrefused"),
    )
    n_newer = col("applications_before")
    is_recent = n_newer < n_latest
    return aggregate_with_running_totals(
        applications.where(col(APPLICANT_ID).isNotNull()),
        APPLICANT_ID,
        [nulls_last(-col("days_decision")), nulls_last(-col(LOAN_ID))],
        ["applications", "unrefused"],
        min_by(LOAN_ID, n_newer).alias("last_sk_id_prev"),
        min_by(status, n_newer).alias("last_status"),
        count_if(is_recent).alias("n_recent"),
        count_if(is_recent & is_approved).alias("n_approved"),
        count_if(is_recent & is_refused).alias("n_refused"),
        avg(when(is_recent, col("granted_ratio"))).alias("granted_ratio_mean"),
        count_if(is_refused & (col("unrefused_before") == 0)).alias("refusal_run"),
        F.max(when(is_approved, col("days_decision"))).alias("days_last_approved"),
    )


def peer_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each applicant's income and loan burden within their income type and education group.

    The percentile rank is the fraction of peers with a lower value, with ties counting as half.
    Ranks and the median are exact, even though the peer groups are heavily skewed.
    """
    id_cols = [SPLIT_COL, APPLICANT_ID]
    applications = with_income_ratios(read_applications(spark, data_dir)).withColumns(
        {
            "income": nan_to_null("amt_income_total"),
            "burden": col("credit_income_ratio"),
        }
    )
    long_df = melt(
        applications,
        [*id_cols, *PEER_GROUP_COLUMNS],
        ["income", "burden"],
        name="measure",
    )
    long_df = long_df.withColumn("is_known", col("value").isNotNull())
    ranked_df = with_rank_counts(
        long_df, [*PEER_GROUP_COLUMNS, "measure", "is_known"], "value", id_cols
    )

    def percentile_rank(measure: str) -> Column:
        percentile = (col("n_below") + col("n_equal") / 2) / col("n_ranked")
        return F.max(when((col("measure") == measure) & col("is_known"), percentile))

    def income_at_rank(rank_expr: str) -> Column:
        matches_rank = expr(
            f"measure = 'income' AND {rank_expr} - n_below BETWEEN 1 AND n_equal"
        )
        return F.max(when(matches_rank, col("value")))

    applicant_ranks = materialize(
        ranked_df.groupBy(*id_cols, *PEER_GROUP_COLUMNS).agg(
            percentile_rank("income").alias("income_rank"),
            percentile_rank("burden").alias("burden_rank"),
            income_at_rank("(n_ranked + 1) DIV 2").alias("lower_middle"),
            income_at_rank("n_ranked DIV 2 + 1").alias("upper_middle"),
        )
    )
    peer_stats = applicant_ranks.groupBy(*PEER_GROUP_COLUMNS).agg(
        count("*").alias("n_peers"),
        (F.max("lower_middle") / 2 + F.max("upper_middle") / 2).alias(
            "peer_income_median"
        ),
    )
    return lookup_join(applicant_ranks, peer_stats, PEER_GROUP_COLUMNS).select(
        *id_cols, "n_peers", "income_rank", "burden_rank", "peer_income_median"
    )
