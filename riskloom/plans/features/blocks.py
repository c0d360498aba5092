"""Build lazily evaluated feature frames from a profile and a layout."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.concurrency import map_concurrently
from riskloom.functions.names import quoted
from riskloom.functions.rowwise import row_null_count, row_sum
from riskloom.operators.aggregates import attach_child_rollup, group_statistics
from riskloom.operators.cleaning import (
    coerce_numeric,
    nans_to_null,
    normalize_keys,
    sentinels_to_null,
)
from riskloom.operators.columns import split_projection_codegen, require_columns
from riskloom.operators.encoding import one_hot_encode, with_indicators
from riskloom.operators.features import FeatureFrame, Measure, join_feature_blocks
from riskloom.operators.reshape import SPLIT_COL
from riskloom.operators.skew import find_hot_keys, partition_by_key
from riskloom.plans.features.layout import Layout, TableLayout, required_input_columns
from riskloom.plans.features.profiles import (
    ApplicationBlock,
    HistoryBlock,
    Profile,
    SnapshotRollup,
)
from riskloom.sources.schemas import APPLICANT_ID, APPLICATION, ID_COLUMNS, LABEL_COL
from riskloom.sources.workspace import materialize

APPLICATION_ID_COLUMNS = (SPLIT_COL, APPLICANT_ID, LABEL_COL)


def derive_application_columns(
    block: ApplicationBlock, applications: DataFrame, layout: Layout
) -> DataFrame:
    """Clean applications and add derived columns, leaving categorical columns unencoded.

    ``applications`` must have a ``split`` column. A missing label column is added as null.
    """
    table_layout = layout[APPLICATION]
    require_columns(
        applications,
        {SPLIT_COL, *required_input_columns(block), *table_layout.columns},
        APPLICATION,
    )
    if LABEL_COL not in applications.columns:
        applications = applications.withColumn(LABEL_COL, lit(None).cast("int"))
    df = applications.selectExpr(
        *APPLICATION_ID_COLUMNS, *map(quoted, table_layout.columns)
    )
    df = sentinels_to_null(_clean_table(df, table_layout), block.sentinels)
    null_count_cols = (
        [*table_layout.columns, LABEL_COL]
        if block.count_missing_label
        else table_layout.columns
    )
    document_cols = [
        name for name in table_layout.numbers if name.startswith(block.document_prefix)
    ]
    derived_cols = (
        {"app_missing_count": row_null_count(*null_count_cols)}
        | {name: formula.column() for name, formula in block.derived.items()}
        | {"app_doc_sum": row_sum(*document_cols).cast("bigint")}
    )
    return split_projection_codegen(df.withColumns(derived_cols))


def build_application_features(
    block: ApplicationBlock, applications: DataFrame, layout: Layout
) -> FeatureFrame:
    """Build each application's numeric, derived and one-hot features, in that order."""
    df = derive_application_columns(block, applications, layout)
    return one_hot_encode(
        df, APPLICATION_ID_COLUMNS, layout[APPLICATION].levels
    ).in_block(APPLICATION)


def join_snapshot_statistics(
    parent_df: DataFrame,
    snapshots: SnapshotRollup,
    tables: Mapping[str, DataFrame],
    layout: Layout,
) -> tuple[DataFrame, list[Measure]]:
    """Left-join snapshot aggregates to each parent row; return the result and the new measures."""
    source_df = tables[snapshots.table]
    table_layout = layout[snapshots.table]
    require_columns(source_df, [snapshots.key, *table_layout.columns], snapshots.table)
    child_df, measures = with_indicators(
        _clean_table(source_df, table_layout), table_layout.numbers, table_layout.levels
    )
    return attach_child_rollup(
        parent_df, child_df, snapshots.key, snapshots.prefix, measures
    )


def count_feature_names(block: HistoryBlock, name: str, layout: Layout) -> list[str]:
    """Return the count feature name for each level of the ``block.counted[name]`` column."""
    levels = layout[block.table].levels[block.counted[name]]
    return [f"{block.prefix}_{name}_count={level}" for level in levels]


def history_features(
    block: HistoryBlock, tables: Mapping[str, DataFrame], layout: Layout
) -> FeatureFrame:
    """Aggregate a history table to one row per applicant ID, including IDs with no application."""
    source_df = tables[block.table]
    table_layout = layout[block.table]
    require_columns(
        source_df, {*required_input_columns(block), *table_layout.columns}, block.table
    )
    keyed_df = _clean_table(source_df, table_layout).where(
        col(APPLICANT_ID).isNotNull()
    )
    df = sentinels_to_null(keyed_df, block.sentinels)
    hot_keys = find_hot_keys(keyed_df, APPLICANT_ID) if block.has_few_rows else None
    df = df.withColumns(
        {name: formula.column() for name, formula in block.derived.items()}
    )
    levels_to_encode = table_layout.levels if block.encodes_text else {}
    df, measures = with_indicators(
        df, [*table_layout.numbers, *block.derived], levels_to_encode
    )
    if block.snapshots:
        df, snapshot_measures = join_snapshot_statistics(
            df, block.snapshots, tables, layout
        )
        measures += snapshot_measures
        if hot_keys:
            # Hot and regular keys are read separately; avoid computing the snapshot rollup twice.
            df = materialize(df)
    return group_statistics(
        df,
        APPLICANT_ID,
        block.prefix,
        measures,
        block.statistics,
        segments={
            prefix: col(name) == value
            for prefix, (name, value) in block.segments.items()
        },
        counts={
            name: (column, table_layout.levels[column])
            for name, column in block.counted.items()
        },
        heavy_keys=hot_keys,
    ).in_block(block.name)


def build_feature_table(
    profile: Profile, tables: Mapping[str, DataFrame], layout: Layout
) -> FeatureFrame:
    """Join application features with all history blocks, returning one row per application."""
    require_columns(tables[APPLICATION], [APPLICANT_ID], APPLICATION)
    applications = normalize_keys(tables[APPLICATION], [APPLICANT_ID])
    table_layout = layout[APPLICATION]
    build_block = partial(history_features, tables=tables, layout=layout)
    blocks = map_concurrently(applications.sparkSession, build_block, profile.history)
    column_groups = (
        table_layout.columns,
        *table_layout.levels.values(),
        *(block.features for block in blocks),
    )
    # Repartition before encoding: Spark replaces a shuffle directly below a join in the plan.
    applications = partition_by_key(
        applications, APPLICANT_ID, width=sum(map(len, column_groups))
    )
    application_features = build_application_features(
        profile.application, applications, layout
    )
    return join_feature_blocks(application_features, blocks, APPLICANT_ID)


def _clean_table(table: DataFrame, table_layout: TableLayout) -> DataFrame:
    excluded_cols = set(table.columns) - set(table_layout.numbers)
    return nans_to_null(
        coerce_numeric(normalize_keys(table, ID_COLUMNS), exclude=excluded_cols)
    )
