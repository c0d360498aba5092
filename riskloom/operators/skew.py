"""Skew handling: shuffle regular keys once and process hot keys separately.

Multiple aggregations and windows on the same key need only one shuffle if the data is partitioned
by that key first. That would send all rows of a hot key to one task, so hot keys are split out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

# Approximate row count at which a key is considered hot.
HEAVY_ROWS = 8_000

# Expected number of sampled rows for a key at the hot key threshold.
_SAMPLED_ROWS_PER_HOT_KEY = 80

# Hot keys are inlined in the query plan, so their number is capped. Keys beyond the cap hold too
# small a fraction of the rows to cause skew and are treated as regular keys.
_MAX_HOT_KEYS = 10_000

# Per-task limits for aggregating or sorting. Wide rows reach the value limit first.
ROWS_PER_TASK = 500_000
VALUES_PER_TASK = 30_000_000


def partition_by_key(df: DataFrame, key: str, width: int = 1) -> DataFrame:
    """Repartition by key into bounded partitions, assuming each row expands to ``width`` values.

    AQE coalesces partitions down to one per core based on compressed size, a poor estimate of the
    memory needed to aggregate them. Coalescing is therefore allowed only if the rows per core fit
    in one task. Otherwise the configured shuffle partition count is doubled as needed, so that
    similarly sized tables are co-partitioned and join without another shuffle.
    """
    spark = df.sparkSession
    required_partitions = ceil(
        df.count() / min(ROWS_PER_TASK, VALUES_PER_TASK / max(width, 1))
    )
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        num_partitions, spark.sparkContext.defaultParallelism
    ):
        return df.repartition(key)
    while num_partitions < required_partitions:
        num_partitions *= 2
    return df.repartition(num_partitions, key)


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the hot values of a key column, including null, in descending order of frequency.

    Hot keys affect only the shuffle strategy, never the result, so sampling is sufficient.
    """
    fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / HEAVY_ROWS, 1.0)
    key_counts = df.select(key).sample(fraction, seed=0).groupBy(key).count()
    hot_keys = key_counts.where(col("count") >= fraction * HEAVY_ROWS).orderBy(
        desc("count"), key
    )
    return [value for value, _ in hot_keys.take(_MAX_HOT_KEYS)]


def apply_per_key(
    df: DataFrame,
    key: str,
    compute: Callable[[DataFrame], DataFrame],
    heavy_keys: Sequence | None = None,
    compute_heavy: Callable[[DataFrame], DataFrame] | None = None,
    width: int = 1,
) -> DataFrame:
    """Return ``compute(df)`` with skew handling. ``compute`` must process each key independently.

    Rows with regular keys are partitioned by key first. Rows with ``heavy_keys`` (detected if not
    given) are not repartitioned, so ``compute`` should start with an aggregation. If it cannot,
    pass ``compute_heavy`` as an equivalent implementation for those rows. See ``partition_by_key``
    for ``width``.
    """
    if heavy_keys is None:
        heavy_keys = find_hot_keys(df, key)
    if not heavy_keys:
        return compute(partition_by_key(df, key, width))
    is_listed = col(key).isin([value for value in heavy_keys if value is not None])
    is_null = col(key).isNull()
    is_hot = (is_null | is_listed) if None in heavy_keys else (~is_null & is_listed)
    regular_df = partition_by_key(df.where(~is_hot), key, width)
    return compute(regular_df).unionByName((compute_heavy or compute)(df.where(is_hot)))
