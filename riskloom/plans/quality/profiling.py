"""Column-level data profiling of the source tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat_ws,
    count,
    count_if,
    isnull,
    posexplode,
    stddev_samp,
    when,
)

from riskloom.functions.rowwise import row_null_count
from riskloom.functions.scalar import as_column, nan_to_null
from riskloom.operators.cleaning import nans_to_null, sentinels_to_null
from riskloom.operators.columns import numeric_columns
from riskloom.operators.correlation import pairwise_correlations
from riskloom.operators.reshape import (
    SPLIT_COL,
    TEST,
    TRAIN,
    create_local_frame,
    union_with_tag,
    union_all,
)
from riskloom.operators.sketches import approx_distinct_counts, approx_frequent_values
from riskloom.plans.common import (
    clean_numeric_columns,
    melt_numeric_columns,
    training_default_rate,
)
from riskloom.sources.schemas import (
    APPLICANT_ID,
    APPLICANT_HISTORY_TABLES,
    APPLICATION_SENTINELS,
    LABEL_COL,
    SOURCE_TABLES,
)
from riskloom.sources.tables import read_applications, read_table, read_tables


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every source column in one pass: type, null count, range, mean and stddev.

    Sentinel values are left unchanged so that they show up in the statistics.
    """
    column_metadata, value_dfs = [], []
    for table_name, df in read_tables(spark, data_dir, SOURCE_TABLES).items():
        numeric_cols = numeric_columns(df)
        value_exprs = (
            (
                nan_to_null(name)
                if name in numeric_cols
                else when(as_column(name).isNotNull(), 0.0)
            )
            for name in df.columns
        )
        exploded_df = df.select(
            posexplode(array(*value_exprs)).alias("position", "value")
        )
        value_dfs.append(
            exploded_df.withColumn("position", col("position") + len(column_metadata))
        )
        column_metadata += [
            (table_name, name, dtype, name in numeric_cols) for name, dtype in df.dtypes
        ]
    stat_exprs = {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "mean_value": avg("value"),
        "std_value": stddev_samp("value"),
    }
    stats_df = (
        union_all(value_dfs)
        .groupBy("position")
        .agg(
            count("*").alias("n_rows"),
            count_if(isnull("value")).alias("n_null"),
            count_if(col("value") == 0).alias("n_zero"),
            *(expr.alias(name) for name, expr in stat_exprs.items()),
        )
    )
    metadata_df = create_local_frame(
        spark,
        ((position, *metadata) for position, metadata in enumerate(column_metadata)),
        "position int, table_name string, column_name string, data_type string, is_number boolean",
    )
    profile_df = metadata_df.join(stats_df, "position", "left").fillna(
        0, ["n_rows", "n_null", "n_zero"]
    )
    numeric_stats = (
        when(col("is_number"), col(n)).alias(n) for n in ("n_zero", *stat_exprs)
    )
    return profile_df.select(
        "table_name", "column_name", "data_type", "n_rows", "n_null", *numeric_stats
    )


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every source column, to predict table widths and group counts."""
    tables = read_tables(spark, data_dir, SOURCE_TABLES)
    count_dfs = {
        name: approx_distinct_counts(nans_to_null(df)) for name, df in tables.items()
    }
    return union_with_tag(count_dfs, "table_name")


def approx_feature_bins(
    spark: SparkSession, data_dir: str, n_bins: int = 255
) -> DataFrame:
    """Compute quantile bin boundaries for each numeric application column, as used by tree models.

    Each boundary is an actual column value, with a rank error of at most 0.025% of the rows.
    """
    melted_df = melt_numeric_columns(
        read_table(spark, data_dir, "application_train"), []
    )
    quantiles_sql = ", ".join(f"{boundary / n_bins}D" for boundary in range(1, n_bins))
    quantiles_df = melted_df.groupBy("column_name").agg(
        count("value").alias("n_values"),
        F.expr(f"percentile_approx(value, array({quantiles_sql}), 4000)").alias(
            "boundaries"
        ),
    )
    bins_df = quantiles_df.select(
        "*", posexplode("boundaries").alias("index", "upper_value")
    )
    boundary = (col("index") + 1).alias("boundary")
    return bins_df.select("column_name", boundary, "n_values", "upper_value")


def heavy_history_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Detect skewed applicant IDs (heavy hitters) in each history table.

    Every ID with at least ``share`` of the rows is reported. The actual threshold is 25% lower,
    a margin well above the sketch's approximation error.
    """
    heavy_hitter_dfs = {
        name: approx_frequent_values(df, col(APPLICANT_ID), 0.75 * share)
        for name, df in read_tables(spark, data_dir, APPLICANT_HISTORY_TABLES).items()
    }
    return union_with_tag(heavy_hitter_dfs, "table_name").select(
        "table_name", col("value").alias(APPLICANT_ID), "table_rows", "estimated_rows"
    )


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row counts and default rate for each combination of null application columns."""
    applications_df = nans_to_null(read_applications(spark, data_dir))
    input_cols = [
        name for name in applications_df.columns if name not in (SPLIT_COL, LABEL_COL)
    ]
    null_col_names = (when(as_column(name).isNull(), name) for name in input_cols)
    patterns_df = sentinels_to_null(applications_df, APPLICATION_SENTINELS).select(
        SPLIT_COL,
        LABEL_COL,
        concat_ws(",", *null_col_names).alias("pattern"),
        row_null_count(*input_cols).alias("n_columns"),
    )
    return patterns_df.groupBy("pattern", "n_columns").agg(
        count_if(col(SPLIT_COL) == TRAIN).alias("n_train"),
        count_if(col(SPLIT_COL) == TEST).alias("n_test"),
        training_default_rate().alias("default_rate"),
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate all numeric application columns and the label to detect redundancy and leakage."""
    train_df = clean_numeric_columns(read_table(spark, data_dir, "application_train"))
    return pairwise_correlations(
        train_df, numeric_columns(train_df, exclude=[APPLICANT_ID])
    )
