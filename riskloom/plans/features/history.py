"""Jobs that aggregate a history table by applicant and write the resulting feature block.

Each block is written in wide format, with one row per applicant and one column per feature. When
those columns depend on the data, the returned DataFrame uses a fixed schema instead: long format
(one row per feature) for the full profile, and arrays of level counts for the light profile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, get, struct, when, zip_with

from riskloom.functions.names import string_array
from riskloom.operators.columns import require_columns
from riskloom.operators.features import FeatureFrame
from riskloom.operators.long_rollup import long_child_rollup
from riskloom.plans.features.blocks import count_feature_names, history_features
from riskloom.plans.features.layout import Layout, fit_layout
from riskloom.plans.features.profiles import (
    FULL_PROFILE,
    LIGHT_PROFILE,
    HistoryBlock,
    Profile,
)
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import materialize, resolve_output_folder, write_table


def bureau_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Aggregate monthly snapshots by bureau account, then accounts by applicant.

    Computes five statistics for all, active and closed accounts. Accounts are weighted equally,
    regardless of their snapshot count.
    """
    return _build_long_statistics(
        spark, data_dir, FULL_PROFILE.block("bureau"), output_dir
    )


def previous_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five statistics per column for all, approved and refused previous applications."""
    return _build_long_statistics(
        spark, data_dir, FULL_PROFILE.block("previous"), output_dir
    )


def pos_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five statistics per numeric column and status indicator of monthly loan snapshots."""
    return _build_long_statistics(
        spark, data_dir, FULL_PROFILE.block("pos"), output_dir
    )


def installments_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five statistics for each payment column, the shortfall, and days late and early."""
    return _build_block_report(
        spark, data_dir, FULL_PROFILE, "installments", output_dir
    )


def credit_card_full(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute five statistics for card balances, utilisation ratios and status indicators."""
    return _build_long_statistics(
        spark, data_dir, FULL_PROFILE.block("credit_card"), output_dir
    )


def bureau_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four statistics for 15 bureau account columns, plus counts by status and type."""
    return _build_block_report(spark, data_dir, LIGHT_PROFILE, "bureau", output_dir)


def previous_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four statistics for 13 previous application columns, plus counts by decision."""
    return _build_block_report(spark, data_dir, LIGHT_PROFILE, "previous", output_dir)


def pos_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four statistics for six monthly loan snapshot columns, plus counts by status."""
    return _build_block_report(spark, data_dir, LIGHT_PROFILE, "pos", output_dir)


def installments_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four statistics for payment amounts, the shortfall, and days late and early."""
    return _build_block_report(
        spark, data_dir, LIGHT_PROFILE, "installments", output_dir
    )


def credit_card_light(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute four statistics per numeric card column and utilisation ratio, plus status counts."""
    return _build_block_report(
        spark, data_dir, LIGHT_PROFILE, "credit_card", output_dir
    )


def account_snapshot_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly snapshot statistics to each bureau account, with one row per feature.

    This is the intermediate aggregation of ``bureau_full``. Accounts without snapshots get nulls.
    """
    rollup = FULL_PROFILE.block("bureau").snapshots
    accounts, snapshots = read_tables(
        spark, data_dir, ["bureau", rollup.table]
    ).values()
    require_columns(accounts, [rollup.key, APPLICANT_ID], "bureau")
    require_columns(snapshots, [rollup.key], rollup.table)
    return long_child_rollup(
        accounts.select(rollup.key, APPLICANT_ID), snapshots, rollup.key
    )


def unpack_block_columns(
    features: FeatureFrame, block: HistoryBlock, layout: Layout
) -> list[Column]:
    """Return a block's statistic columns, plus an array of ``(level, n)`` per counted category."""
    count_arrays, all_count_names = [], set()
    for name, category_col in block.counted.items():
        count_names = count_feature_names(block, name, layout)
        all_count_names.update(count_names)
        count_values = features.values(count_names)
        level_counts = zip_with(
            string_array(layout[block.table].levels[category_col]),
            count_values,
            lambda level, n: struct(level.alias("level"), n.cast("bigint").alias("n")),
        )
        has_counts = get(count_values, 0).isNotNull()
        count_arrays.append(
            when(has_counts, level_counts).alias(f"{block.prefix}_{name}_counts")
        )
    block_feature_names = (
        feature.name for feature in features.features if feature.block == block.name
    )
    return (
        features.columns(
            [name for name in block_feature_names if name not in all_count_names]
        )
        + count_arrays
    )


def _write_block(
    spark: SparkSession,
    data_dir: str,
    profile: Profile,
    block: HistoryBlock,
    output_dir: str | None,
) -> tuple[FeatureFrame, Layout]:
    tables = read_tables(spark, data_dir, block.tables)
    layout = fit_layout([block], tables)
    features = history_features(block, tables, layout).transform(materialize)
    table_name = f"{block.name}_{profile.name}"
    path = (
        f"{resolve_output_folder(spark, table_name, output_dir)}/{table_name}.parquet"
    )
    write_table(features.wide(profile.max_name_length), path)
    return features, layout


def _build_block_report(
    spark: SparkSession,
    data_dir: str,
    profile: Profile,
    block_name: str,
    output_dir: str | None,
) -> DataFrame:
    block = profile.block(block_name)
    features, layout = _write_block(spark, data_dir, profile, block, output_dir)
    return features.rows.select(
        APPLICANT_ID, *unpack_block_columns(features, block, layout)
    )


def _build_long_statistics(
    spark: SparkSession, data_dir: str, block: HistoryBlock, output_dir: str | None
) -> DataFrame:
    features, _ = _write_block(spark, data_dir, FULL_PROFILE, block, output_dir)
    features_per_segment = len(features.features) // len(block.prefixes)
    measure_names = _measure_names(
        features.names[:features_per_segment], block.prefix, block.statistics
    )
    value_cols = [f"{statistic}_value" for statistic in block.statistics]
    segment = string_array(block.prefixes)[
        expr(f"CAST(run DIV {len(measure_names)} AS int)")
    ]
    # The sum is null only when the applicant has no rows in the segment.
    long_df = features.in_runs("run", value_cols).where("sum_value IS NOT NULL")
    return long_df.select(
        APPLICANT_ID,
        *([segment.alias("segment")] if block.segments else []),
        string_array(measure_names)[col("run") % len(measure_names)].alias("feature"),
        *value_cols,
    )


def _measure_names(
    feature_names: list[str], prefix: str, statistics: tuple[str, ...]
) -> list[str]:
    """Extract the measure names from features named ``<prefix>_<measure>_<statistic>``."""
    return [
        name.removeprefix(f"{prefix}_").removesuffix(f"_{statistics[0]}")
        for name in feature_names[:: len(statistics)]
    ]
