"""Poisson bootstrap confidence intervals for the AUC.

Each resample gives every row a Poisson(1) weight, which needs no coordination between tasks. The
distinct scores are shuffled once, and all resamples are then drawn together within each partition.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    percentile,
    spark_partition_id,
    when,
    xxhash64,
)

from riskloom.functions.scalar import ColumnOrName
from riskloom.operators.auc import CLASS_COUNTS, auc_from_ranges, count_classes
from riskloom.operators.folds import SEED
from riskloom.operators.ordering import RANGE_COL

# Pickle this module's functions by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_SCORES_PER_BATCH = 4096


def bootstrap_auc(
    df: DataFrame,
    score: ColumnOrName,
    positive: Column,
    by: str,
    n_resamples: int = 400,
    confidence: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Compute ``n_rows``, the exact ``auc`` and its percentile interval per group.

    ``by`` must name a string column.
    """
    counts_df = count_classes(df, score, positive, [by]).where("score IS NOT NULL")
    sorted_df = counts_df.repartitionByRange(by, "score").sortWithinPartitions(
        by, "score"
    )
    seeded_df = sorted_df.select(
        col(by).alias("group"),
        spark_partition_id().alias(RANGE_COL),
        *CLASS_COUNTS,
        *(
            xxhash64(lit(f"{seed} {name}"), by, "score").alias(f"{name}_seed")
            for name in CLASS_COUNTS
        ),
    )
    ranges_df = seeded_df.mapInArrow(
        lambda batches: _resample_range(batches, n_resamples),
        f"group string, {RANGE_COL} bigint, resample bigint,"
        " n_positive bigint, n_negative bigint, half_wins double",
    )
    auc_df = auc_from_ranges(
        ranges_df.withColumn("n_unscored", lit(0)), ["group", "resample"]
    )
    is_observed = col("resample") == 0
    resampled_auc = when(~is_observed, col("auc"))
    tail_prob = (1 - confidence) / 2
    return auc_df.groupBy(col("group").alias(by)).agg(
        F.max(when(is_observed, col("n_positive") + col("n_negative"))).alias("n_rows"),
        F.max(when(is_observed, col("auc"))).alias("auc"),
        percentile(resampled_auc, tail_prob).alias("auc_low"),
        percentile(resampled_auc, 1 - tail_prob).alias("auc_high"),
    )


def _resample_range(batches: Iterator[pa.RecordBatch], n_resamples: int):
    """Yield class counts and ``half_wins`` per resample for one sorted score range.

    Resample 0 is the observed data.
    """
    totals: dict[tuple[str, int], np.ndarray] = {}
    for batch in batches:
        for group in pc.unique(batch["group"]):
            rows = batch.filter(pc.equal(batch["group"], group))
            key = (group.as_py(), rows[RANGE_COL][0].as_py())
            n_positive, n_negative, half_wins = totals.setdefault(
                key, np.zeros((3, n_resamples + 1))
            )
            for start in range(0, len(rows), _SCORES_PER_BATCH):
                chunk = rows.slice(start, _SCORES_PER_BATCH)
                positives, negatives = (
                    poisson_draws(
                        chunk[name].to_numpy(),
                        chunk[f"{name}_seed"].to_numpy(),
                        n_resamples,
                    )
                    for name in CLASS_COUNTS
                )
                cumulative_negatives = n_negative + negatives.cumsum(axis=0)
                half_wins += (positives * (2 * cumulative_negatives - negatives)).sum(
                    axis=0
                )
                n_positive += positives.sum(axis=0)
                n_negative += negatives.sum(axis=0)
    for (group, range_id), (n_positive, n_negative, half_wins) in totals.items():
        yield pa.record_batch(
            {
                "group": [group] * len(half_wins),
                RANGE_COL: [range_id] * len(half_wins),
                "resample": np.arange(len(half_wins)),
                "n_positive": n_positive.astype(np.int64),
                "n_negative": n_negative.astype(np.int64),
                "half_wins": half_wins,
            }
        )


def poisson_draws(counts: np.ndarray, seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Return each row's count followed by ``n_draws`` Poisson samples with that mean.

    The samples are deterministic given the row's seed.
    """
    draws = np.zeros((len(counts), n_draws + 1))
    draws[:, 0] = counts
    for mean in np.unique(counts[counts > 0]):
        half_width = int(10 * np.sqrt(mean)) + 10
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        log_weights = np.cumsum(np.log(mean / np.maximum(support, 1)))
        cumulative = np.cumsum(np.exp(log_weights - log_weights.max()))
        mask = counts == mean
        uniform = _uniform_draws(seeds[mask], n_draws)
        draws[mask, 1:] = support[np.searchsorted(cumulative / cumulative[-1], uniform)]
    return draws


def _uniform_draws(seeds: np.ndarray, n_draws: int) -> np.ndarray:
    """Generate each seed's SplitMix64 sequence (Steele, Lea and Flood, 2014), scaled to [0, 1)."""
    increments = np.arange(1, n_draws + 1, dtype=np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    state = seeds.astype(np.uint64)[:, None] + increments
    state = (state ^ (state >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    state = (state ^ (state >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return ((state ^ (state >> np.uint64(31))) >> np.uint64(11)) * 2.0**-53
