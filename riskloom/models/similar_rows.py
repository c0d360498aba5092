"""Partitioning of training rows that co-locates rows with similar decision paths.

Every task shuffles one histogram per node and feature. If its rows reach only some of the nodes,
the other histograms are empty and compress to almost nothing, and those in use stay in the CPU
cache. A shallow tree groups similar rows. It is used only for partitioning, never in a model.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate, count

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from riskloom.models.binning import Bins, goes_left_sql, with_vectors
from riskloom.sources.workspace import materialize

_SAMPLED_ROWS = 200_000
_MAX_DEPTH = 6
_MAX_BINS = 100
_MIN_LEAF_SHARE = 0.005

# Number of hash buckets used to split a leaf that spans a partition boundary.
_PARTS_PER_LEAF = 1 << 16


@dataclass(frozen=True)
class LeafPartitioner:
    """Partitions rows by shallow-tree leaf, using a leaf ID expression and sampled leaf sizes."""

    leaf_sql: str
    leaf_sizes: list[int]

    @classmethod
    def fit(cls, rows: DataFrame, bins: Mapping[int, Bins]) -> LeafPartitioner:
        """Fit on a bounded sample of materialized rows with ``BINNED`` and ``outcome`` columns."""
        sample_df = _with_position(rows).sample(
            min(_SAMPLED_ROWS / rows.count(), 1.0), seed=0
        )
        n_cores = rows.sparkSession.sparkContext.defaultParallelism
        sorted_df = sample_df.repartition(n_cores, "position").sortWithinPartitions(
            "position"
        )
        tree = DecisionTreeRegressor(
            featuresCol="vector",
            labelCol="outcome",
            maxDepth=_MAX_DEPTH,
            maxBins=_MAX_BINS,
            minWeightFractionPerNode=_MIN_LEAF_SHARE,
            seed=0,
        ).fit(materialize(with_vectors(sorted_df, bins).select("vector", "outcome")))
        leaf_sql = _leaf_sql(tree, bins)
        leaf_counts = sorted(
            sample_df.groupBy(expr(leaf_sql).alias("leaf")).count().collect()
        )
        return cls(leaf_sql, [size for _, size in leaf_counts])

    def deal(self, rows: DataFrame, n_partitions: int) -> DataFrame:
        """Range-partition rows by leaf into balanced partitions, sorted deterministically."""
        leaf = col("leaf")
        leaf_offsets = [0, *accumulate(self.leaf_sizes)]
        leaf_fraction = pmod(xxhash64("position"), _PARTS_PER_LEAF) / _PARTS_PER_LEAF
        rank = lit(leaf_offsets)[leaf] + leaf_fraction * lit(self.leaf_sizes)[leaf]
        partition_id = (rank * n_partitions / leaf_offsets[-1]).cast("int")
        with_leaf_df = _with_position(rows).withColumn("leaf", expr(self.leaf_sql))
        partitioned_df = with_leaf_df.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("leaf", "position")
        return partitioned_df.select(*rows.columns)


def _leaf_sql(tree: DecisionTreeRegressionModel, bins: Mapping[int, Bins]) -> str:
    """Build SQL that maps a row's ``BINNED`` bytes to its leaf ID (0-based, left to right)."""
    slots = list(bins)
    byte_predicate = goes_left_sql(bins)
    leaf_ids = count()

    def node_to_sql(node) -> str:
        if node.getClass().getSimpleName() == "LeafNode":
            return str(next(leaf_ids))
        goes_left = byte_predicate(
            slots[node.split().featureIndex()], node.split().threshold()
        )
        return f"IF({goes_left}, {node_to_sql(node.leftChild())}, {node_to_sql(node.rightChild())})"

    return node_to_sql(tree._java_obj.rootNode())


def _with_position(rows: DataFrame) -> DataFrame:
    return rows.withColumn("position", monotonically_increasing_id())
