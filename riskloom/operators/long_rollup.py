"""Long-format child table rollup that supports categorical columns of any cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    floor,
    lit,
    map_from_entries,
    sequence,
    struct,
    try_element_at,
    when,
)

from riskloom.operators.cleaning import nans_to_null
from riskloom.operators.columns import numeric_columns, string_columns
from riskloom.operators.encoding import build_indicator_table
from riskloom.operators.joins import lookup_join
from riskloom.operators.reshape import melt, create_local_frame
from riskloom.sources.workspace import materialize


def long_child_rollup(parent_df: DataFrame, child_df: DataFrame, key: str) -> DataFrame:
    """Compute the min, max and mean over child rows for each parent row and ``feature``.

    The features are the child's numeric columns plus one indicator per level of its string columns,
    named as in ``with_indicators``. ``n_snapshots`` counts the child rows; all four statistics are
    null for a parent with none. Only observed levels are aggregated, and the vocabulary is never
    collected to the driver.
    """
    child_df = nans_to_null(child_df)
    numeric_cols = numeric_columns(child_df, [key])
    categorical_cols = string_columns(child_df, [key])
    indicator_name = concat(
        "column_name", coalesce(concat(lit("="), "level"), lit("_nan"))
    )
    indicators_df = build_indicator_table(child_df.drop(key)).select(
        col("indicator") + len(numeric_cols), indicator_name
    )
    numeric_features_df = create_local_frame(
        child_df.sparkSession, enumerate(numeric_cols), "number int, feature string"
    )
    features_df = materialize(numeric_features_df.union(indicators_df))

    levels_df = melt(
        child_df, [key], categorical_cols, value="level", value_type="string"
    )
    melted_df = melt(child_df, [key], numeric_cols, "feature").union(
        levels_df.select(key, indicator_name, lit(1.0))
    )
    stats = expr("struct(min(value) low, max(value) high, avg(value) mean, count(*) n)")
    stats_df = (
        melted_df.groupBy(key, "feature")
        .agg(stats.alias("figures"))
        .groupBy(key)
        .agg(
            map_from_entries(collect_list(struct("feature", "figures"))).alias("found"),
            expr(
                f"sum(figures.n) DIV {len(numeric_cols) + len(categorical_cols)}"
            ).alias("n_snapshots"),
        )
    )
    feature_index = explode(sequence(lit(0), lit(features_df.count() - 1)))
    exploded_df = parent_df.join(stats_df, key, "left").withColumn(
        "number", feature_index
    )
    feature_stats = try_element_at("found", "feature")
    level_frequency = coalesce(feature_stats["n"], lit(0)) / col("n_snapshots")
    stat_exprs = {
        "min_value": (feature_stats["low"], floor(level_frequency)),
        "max_value": (feature_stats["high"], ceil(level_frequency)),
        "mean_value": (feature_stats["mean"], level_frequency),
    }
    stat_cols = (
        when(col("number") < len(numeric_cols), numeric_stat)
        .otherwise(indicator_stat)
        .alias(column)
        for column, (numeric_stat, indicator_stat) in stat_exprs.items()
    )
    joined_df = lookup_join(exploded_df, features_df, ["number"])
    return joined_df.select(*parent_df.columns, "feature", *stat_cols, "n_snapshots")
