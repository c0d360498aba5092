"""Join helpers for tables with skewed keys."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    concat_ws,
    count,
    explode,
    lit,
    octet_length,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.functions.scalar import as_column
from riskloom.operators.columns import string_columns
from riskloom.operators.sketches import approx_frequent_values

MAX_BROADCAST_ROWS = 200_000
MAX_BROADCAST_TEXT_BYTES = 16_000_000
HOT_KEY_SHARE = 0.001


def prefilter_by_keys(dfs: Sequence[DataFrame], keys_df: DataFrame) -> list[DataFrame]:
    """Drop rows whose key is not in the single-column ``keys_df`` before a join or aggregation.

    A min/max range filter is pushed down to the scan. The remaining non-matching rows are removed
    by a semi join only if ``keys_df`` is small enough to broadcast.
    """
    (key,) = keys_df.columns
    n_keys, min_key, max_key = keys_df.agg(count("*"), F.min(key), F.max(key)).first()
    in_range_dfs = [df.where(col(key).between(min_key, max_key)) for df in dfs]
    if n_keys > MAX_BROADCAST_ROWS:
        return in_range_dfs
    return [df.join(broadcast(keys_df), key, "left_semi") for df in in_range_dfs]


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Join skewed rows to a materialized lookup table with unique keys, using null-safe equality.

    The lookup table is broadcast if its measured size is small. Otherwise hot keys are salted to
    spread their rows across tasks, and only those keys' lookup rows are replicated for each salt.
    """
    right_df = lookup_df.withColumnsRenamed({key: f"_lookup_{key}" for key in keys})
    keys_match = reduce(
        operator.and_, (col(k).eqNullSafe(col(f"_lookup_{k}")) for k in keys)
    )
    lookup_keys = [f"_lookup_{key}" for key in keys]
    if _is_broadcastable(lookup_df, max_broadcast_rows):
        return rows.join(broadcast(right_df), keys_match, how).drop(*lookup_keys)

    hot_key_hashes = [
        row.value
        for row in approx_frequent_values(
            rows, xxhash64(*keys), HOT_KEY_SHARE
        ).collect()
    ]
    n_salts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt = when(
        xxhash64(*keys).isin(hot_key_hashes), spark_partition_id() % n_salts
    ).otherwise(0)
    max_salt = when(xxhash64(*lookup_keys).isin(hot_key_hashes), n_salts - 1).otherwise(
        0
    )
    replicated_df = right_df.withColumn(
        "_lookup_salt", explode(sequence(lit(0), max_salt))
    )
    salts_match = col("_salt") == col("_lookup_salt")
    joined_df = rows.withColumn("_salt", salt).join(
        replicated_df, keys_match & salts_match, how
    )
    return joined_df.drop(*lookup_keys, "_salt", "_lookup_salt")


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table if its measured size is small.

    Without the hint, Spark may choose to broadcast only after shuffling the other side of the join.
    """
    return broadcast(table) if _is_broadcastable(table, MAX_BROADCAST_ROWS) else table


def _is_broadcastable(table: DataFrame, max_rows: int) -> bool:
    text = concat_ws("", *map(as_column, string_columns(table)))
    n_rows, n_bytes = table.agg(count("*"), F.sum(octet_length(text))).first()
    return n_rows <= max_rows and (n_bytes or 0) <= MAX_BROADCAST_TEXT_BYTES
