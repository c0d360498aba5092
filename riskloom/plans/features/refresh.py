"""Incrementally refresh a light history block without reprocessing old history.

Each stored row holds mergeable aggregates: counts, sums, minima, maxima and per-level counts.
Each batch is aggregated separately and merged into the rows of the affected applicants.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    lit,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    try_element_at,
    when,
)

from riskloom.operators.aggregates import statistic_columns
from riskloom.operators.cleaning import nans_to_null
from riskloom.plans.features.profiles import LIGHT_POS_COLUMNS, POS_FORMULAS
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_table
from riskloom.sources.workspace import materialize, resolve_output_folder

MEASURES = (*LIGHT_POS_COLUMNS, *POS_FORMULAS)
STATUS_COL = "name_contract_status"

# Earlier months are part of the initial load.
FIRST_MERGED_MONTH = -3

# Maps each stored total to the aggregate function that merges its partial results.
_TOTAL_AGGREGATIONS = {"n_rows": "sum", "n_new": "sum"} | {
    f"{measure}_{statistic}": merge_func
    for measure in MEASURES
    for statistic, merge_func in {
        "count": "sum",
        "sum": "sum",
        "max": "max",
        "min": "min",
    }.items()
}
_MERGE_SQL_TEMPLATES = {
    "sum": "{new} + coalesce({old}, 0)",
    "max": "greatest({new}, {old})",
    "min": "least({new}, {old})",
}


def initialize_snapshot_totals(table: VersionedTable, snapshots: DataFrame) -> None:
    """Overwrite the table with the totals of an initial load of loan snapshots."""
    table.replace(_aggregate_snapshots(snapshots, is_new=False))


def merge_snapshots(
    table: VersionedTable, snapshots: DataFrame, batch_name: str
) -> None:
    """Merge a batch of snapshots into the stored totals, skipping it if already applied."""
    if table.has_batch(batch_name):
        return
    batch_df = materialize(_aggregate_snapshots(snapshots, is_new=True))
    old_totals = struct(*_TOTAL_AGGREGATIONS, "statuses").alias("old")
    stored_df = table.read(batch_df.select(APPLICANT_ID)).select(
        APPLICANT_ID, old_totals
    )
    merge_exprs = (
        f"{_MERGE_SQL_TEMPLATES[merge_func].format(new=name, old=f'old.{name}')} AS {name}"
        for name, merge_func in _TOTAL_AGGREGATIONS.items()
    )
    statuses_expr = """coalesce(
        map_zip_with(statuses, old.statuses, (level, a, b) -> coalesce(a, 0) + coalesce(b, 0)),
        statuses) AS statuses"""
    joined_df = batch_df.join(stored_df, APPLICANT_ID, "left")
    table.upsert(
        joined_df.selectExpr(APPLICANT_ID, *merge_exprs, statuses_expr),
        [APPLICANT_ID],
        batch_name,
    )


def read_current_features(table: VersionedTable) -> DataFrame:
    """Derive the light profile's loan features and row counts from the stored totals."""
    totals_df = table.read()
    statuses_df = totals_df.select(explode(map_keys("statuses")).alias(STATUS_COL))
    levels = statuses_df.agg(sort_array(collect_set(STATUS_COL))).scalar()

    def build_level_count(level: Column) -> Column:
        count = coalesce(try_element_at("statuses", level), lit(0))
        return struct(level.alias("level"), count.alias("n"))

    feature_cols = []
    for measure in MEASURES:
        mean = try_divide(f"{measure}_sum", f"{measure}_count")
        feature_cols.append(mean.alias(f"pos_{measure}_mean"))
        total_names = (f"{measure}_{statistic}" for statistic in ("max", "min", "sum"))
        feature_cols += [col(name).alias(f"pos_{name}") for name in total_names]
    has_status = size("statuses") > 0
    status_counts = when(has_status, transform("levels", build_level_count))
    return totals_df.withColumn("levels", levels).select(
        APPLICANT_ID,
        "n_rows",
        "n_new",
        *feature_cols,
        status_counts.alias("pos_status_counts"),
    )


def pos_features_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the initial load of older loan snapshots, then merge any later months not yet applied.

    The result matches a full rebuild; ``n_new`` counts the incrementally merged rows. The table
    tracks applied months, so a rerun on the same folder merges only newly delivered months and
    writes nothing if there are none. Each month must be complete when it is delivered.
    """
    snapshots = read_table(spark, data_dir, "pos_cash_balance")
    month = col("months_balance")
    folder = resolve_output_folder(spark, "pos_features_refresh", output_dir)
    table = VersionedTable(spark, f"{folder}/pos_features", APPLICANT_ID)
    if not table.exists():
        initialize_snapshot_totals(
            table, snapshots.where(month.isNull() | (month < FIRST_MERGED_MONTH))
        )
    applied_months = [
        int(token)
        for batch_name in table.batch_names()
        for token in batch_name.split()[1:]
    ]
    pending_df = snapshots.where(
        (month >= FIRST_MERGED_MONTH) & ~month.isin(applied_months)
    )
    pending_months = pending_df.agg(sort_array(collect_set(month))).first()[0]
    # The first two months get a batch each; any remaining backlog is merged as one batch.
    for batch_months in filter(
        None, (pending_months[:1], pending_months[1:2], pending_months[2:])
    ):
        batch_name = f"months {' '.join(map(str, batch_months))}"
        merge_snapshots(table, snapshots.where(month.isin(batch_months)), batch_name)
    return read_current_features(table)


def _aggregate_snapshots(snapshots: DataFrame, is_new: bool) -> DataFrame:
    """Compute totals per applicant. Status counts use a map, as later months may add statuses."""
    df = nans_to_null(snapshots.where(col(APPLICANT_ID).isNotNull()))
    df = df.withColumns(
        {name: formula.column() for name, formula in POS_FORMULAS.items()}
    )
    status_totals_df = df.groupBy(APPLICANT_ID, STATUS_COL).agg(
        F.count("*").alias("n_rows"),
        count_if(lit(is_new)).alias("n_new"),
        *statistic_columns(MEASURES, ("count", "sum", "max", "min")),
    )
    status_counts = collect_list(
        when(col(STATUS_COL).isNotNull(), struct(STATUS_COL, "n_rows"))
    )
    return status_totals_df.groupBy(APPLICANT_ID).agg(
        *(
            expr(f"{merge_func}({name}) AS {name}")
            for name, merge_func in _TOTAL_AGGREGATIONS.items()
        ),
        map_from_entries(status_counts).alias("statuses"),
    )
