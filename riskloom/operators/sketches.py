"""Fixed-size column sketches, computed in a single pass without shuffling the input rows.

Sketches are merged in two stages, because a very large table has enough partitions for their
sketches to overload a single merge task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    lit,
    spark_partition_id,
)

from riskloom.operators.reshape import describe_columns, fill_missing_keys

_MERGE_GROUP_COL = "_merge_group"
_N_MERGE_GROUPS = 512

# A frequent-items sketch has an error of at most 3.5 / _N_COUNTERS of the total row count.
_N_COUNTERS = 20_000

# A HyperLogLog sketch of 2 ** 14 registers has a standard error of 0.8%.
_REGISTER_BITS = 14


def approx_frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Return the non-null values whose estimated share of non-null rows is at least ``min_share``.

    The result has ``value``, the exact non-null count ``table_rows``, and ``estimated_rows``,
    which is accurate to within 0.02% of ``table_rows``.
    """
    values_df = _with_merge_group(
        df.select(value.alias("value")).where("value IS NOT NULL")
    )
    sketches_df = values_df.groupBy(_MERGE_GROUP_COL).agg(
        count("*").alias("n_rows"),
        expr(f"approx_top_k_accumulate(value, {_N_COUNTERS})").alias("sketch"),
    )
    # Spark cannot combine zero sketches, so group by a constant to get no rows for empty input.
    merged_df = sketches_df.groupBy(lit(True).alias("has_rows")).agg(
        F.sum("n_rows").alias("table_rows"),
        expr(f"approx_top_k_combine(sketch, {_N_COUNTERS})").alias("sketch"),
    )
    top_k_sql = f"approx_top_k_estimate(sketch, {int(1 / min_share) + 1})"
    top_k_df = merged_df.selectExpr(
        "table_rows", f"inline({top_k_sql}) AS (value, estimated_rows)"
    )
    return top_k_df.where(col("estimated_rows") >= min_share * col("table_rows"))


def approx_distinct_counts(df: DataFrame) -> DataFrame:
    """Return each column's exact non-null count ``n_values`` and approximate ``n_distinct``."""
    aggregations = {
        "n_values": "count({x})",
        "sketch": f"hll_sketch_agg(IF({{x}} IS NULL, NULL, xxhash64({{x}})), {_REGISTER_BITS})",
    }
    sketches_df = describe_columns(
        _with_merge_group(df),
        dict.fromkeys(df.columns, aggregations),
        by=[_MERGE_GROUP_COL],
    )
    estimate = least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_values"))
    counts_df = sketches_df.groupBy("column_name").agg(
        F.sum("n_values").alias("n_values"), estimate.alias("n_distinct")
    )
    return fill_missing_keys(
        counts_df, "column_name", df.columns, zero=["n_values", "n_distinct"]
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    return df.withColumn(_MERGE_GROUP_COL, spark_partition_id() % _N_MERGE_GROUPS)
