"""Audit history for issues that silently distort features: orphan rows, duplicates and leakage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    when,
)

from riskloom.concurrency import map_concurrently
from riskloom.functions.scalar import nan_to_null
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import union_with_tag
from riskloom.operators.skew import apply_per_key
from riskloom.sources.schemas import (
    ACCOUNT_ID,
    APPLICANT_ID,
    APPLICATION,
    LOAN_ID,
    DATE_SENTINEL,
)
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize, resolve_output_folder, write_tables

# The key column that identifies the account, loan or card in each history table.
ACCOUNT_KEYS = {
    "bureau": ACCOUNT_ID,
    "bureau_balance": ACCOUNT_ID,
    "previous_application": LOAN_ID,
    "pos_cash_balance": LOAN_ID,
    "installments_payments": LOAN_ID,
    "credit_card_balance": LOAN_ID,
}

# For each history table, the parent table that each foreign key references.
_LOAN_FOREIGN_KEYS = {APPLICANT_ID: APPLICATION, LOAN_ID: "previous_application"}
FOREIGN_KEYS = {
    "bureau": {APPLICANT_ID: APPLICATION},
    "bureau_balance": {ACCOUNT_ID: "bureau"},
    "previous_application": {APPLICANT_ID: APPLICATION},
    "pos_cash_balance": _LOAN_FOREIGN_KEYS,
    "installments_payments": _LOAN_FOREIGN_KEYS,
    "credit_card_balance": _LOAN_FOREIGN_KEYS,
}

SNAPSHOT_TABLES = ("bureau_balance", "pos_cash_balance", "credit_card_balance")

# Event time columns. Scheduled dates are excluded because they can validly be in the future.
EVENT_COLUMNS = {
    "bureau": ("days_credit", "days_enddate_fact", "days_credit_update"),
    "previous_application": ("days_decision",),
    "installments_payments": ("days_entry_payment",),
} | dict.fromkeys(SNAPSHOT_TABLES, ("months_balance",))


def key_integrity_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check referential integrity between each history table and its parent tables.

    Rows with a null or unmatched foreign key, which joins would silently drop, are written to one
    quarantine table per source. Each row appears once, with its violations in ``broken_links``.
    """
    tables = read_tables(spark, data_dir, [APPLICATION, *FOREIGN_KEYS])
    folder = resolve_output_folder(spark, "key_integrity_audit", output_dir)

    def audit_table(child: str) -> DataFrame:
        df, summaries = tables[child], {}
        for key, parent in FOREIGN_KEYS[child].items():
            summaries[key], invalid_keys_df = audit_foreign_key(
                tables[child], tables[parent], key
            )
            reason = when(col(key).isNull(), "is null").otherwise(f"is not in {parent}")
            violation = concat(lit(f"{child}.{key} "), reason).alias(
                f"_{key}_complaint"
            )
            df = lookup_join(df, invalid_keys_df.select(key, violation), [key])
        violations = concat_ws(
            "; ", *(f"_{key}_complaint" for key in FOREIGN_KEYS[child])
        )
        annotated_df = df.select(tables[child]["*"], violations.alias("broken_links"))
        annotated_df.where("broken_links <> ''").write.parquet(
            f"{folder}/quarantine/{child}.parquet"
        )
        return union_with_tag(summaries, "key_name")

    return union_with_tag(
        dict(zip(FOREIGN_KEYS, map_concurrently(spark, audit_table, FOREIGN_KEYS))),
        "table_name",
    )


def audit_foreign_key(
    child_df: DataFrame, parent_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Return a one-row foreign key summary and the child's distinct null or orphan keys."""
    all_keys_df = union_with_tag(
        {True: child_df.select(key), False: parent_df.select(key)}, "is_child"
    )
    key_stats_df = materialize(
        all_keys_df.groupBy(key).agg(
            count_if("is_child").alias("n"),
            bool_or(~col("is_child")).alias("in_parent"),
        )
    )
    is_null = col(key).isNull()
    is_orphan = ~is_null & ~col("in_parent")
    summary_df = key_stats_df.agg(
        F.sum("n").alias("n_rows"),
        F.sum(when(is_null, col("n"))).alias("n_null_key"),
        F.sum(when(is_orphan, col("n"))).alias("n_orphan_rows"),
        count_if(is_orphan).alias("n_orphan_keys"),
        count_if(~is_null & (col("n") == 0)).alias("n_childless"),
        F.max(when(~is_null, col("n"))).alias("max_rows_per_key"),
    ).fillna(0)
    return summary_df, key_stats_df.where(is_null | is_orphan).select(key)


def repeated_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate rows and conflicting versions of an account-month, which inflate features.

    ``n_slots`` counts distinct account-months, ``n_copies`` counts exact duplicate rows, and
    ``n_conflicts`` counts account-months with more than one distinct row.
    """
    tables = read_tables(spark, data_dir, SNAPSHOT_TABLES)
    audits = {
        name: _count_duplicates(df, ACCOUNT_KEYS[name]) for name, df in tables.items()
    }
    return union_with_tag(audits, "table_name")


def _count_duplicates(snapshots: DataFrame, account_key: str) -> DataFrame:
    def count_by_account_month(df: DataFrame) -> DataFrame:
        versions_df = df.groupBy(*df.columns).agg(count("*").alias("_rows"))
        return versions_df.groupBy(account_key, "months_balance").agg(
            F.sum("_rows").alias("_rows"), count("*").alias("n_versions")
        )

    n_rows = col("_rows")
    n_versions = col("n_versions")
    totals_df = apply_per_key(snapshots, account_key, count_by_account_month).agg(
        F.sum(n_rows).alias("n_rows"),
        count("*").alias("n_slots"),
        F.sum(n_rows - n_versions).alias("n_copies"),
        count_if(n_versions > 1).alias("n_conflicts"),
        count_distinct(when(n_rows > 1, col(account_key))).alias("n_accounts_affected"),
    )
    return totals_df.fillna(0)


def future_dated_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine history dated after the application, which would cause data leakage.

    Each table is written without those rows, which are written unchanged to ``quarantine``.
    """
    offsets, outputs = {}, {}
    for name, df in read_tables(spark, data_dir, EVENT_COLUMNS).items():
        event_times = [nan_to_null(column) for column in EVENT_COLUMNS[name]]
        offsets[name] = greatest(
            lit(0.0), *(when(time != DATE_SENTINEL, time) for time in event_times)
        )
        outputs[name] = df.where(offsets[name] <= 0)
        # Simple predicates push down to Parquet, skipping most of a table with no future rows.
        candidates_df = df.where(
            " OR ".join(f"{column} > 0" for column in EVENT_COLUMNS[name])
        )
        outputs[f"quarantine/{name}"] = candidates_df.where(offsets[name] > 0)
    written_tables = write_tables(
        outputs, resolve_output_folder(spark, "future_dated_history", output_dir)
    )

    def summarize_table(name: str) -> DataFrame:
        future_df = written_tables[f"quarantine/{name}"]
        subsets = {False: written_tables[name].select(), True: future_df}
        return union_with_tag(subsets, "is_future").agg(
            count_if(~col("is_future")).alias("n_kept"),
            count_if("is_future").alias("n_future"),
            count_distinct(ACCOUNT_KEYS[name]).alias("n_accounts"),
            F.max(when(col("is_future"), offsets[name])).alias("max_offset"),
        )

    return union_with_tag(
        {name: summarize_table(name) for name in EVENT_COLUMNS}, "table_name"
    )
