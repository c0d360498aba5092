"""Distributed connected components using iterative local contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    xxhash64,
)

from riskloom.llm.frames import join_skewed, store


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return each ``node`` of a materialized edge list (a, b) with an arbitrary ``component`` id.

    Each iteration assigns every node to the minimum of itself and its neighbours, then contracts
    the graph to the edges between the resulting groups. Nodes are ordered by a bijective hash of
    their 64-bit id, because a path with sorted ids would shrink by only one node per iteration.
    """
    mappings, sort_key = [], xxhash64
    while not mappings or not edges_df.isEmpty():
        endpoints_df = edges_df.select(
            explode(array("a", "b")).alias("node"),
            least(sort_key("a"), sort_key("b")).alias("first"),
        )
        groups_df = endpoints_df.groupBy("node").agg(
            F.min("first").alias("group"), count("*").alias("size")
        )
        groups_df = store(groups_df)
        mappings.append(groups_df.drop("size"))
        edges_df = store(_contract_edges(edges_df, groups_df))
        sort_key = col

    labels_df = mappings.pop().toDF("node", "component")
    for groups_df in reversed(mappings):
        joined_df = join_skewed(
            groups_df, labels_df.toDF("group", "component"), ["group"], "node"
        )
        labels_df = store(
            joined_df.select("node", coalesce("component", "group").alias("component"))
        )
    return labels_df


def _contract_edges(edges_df: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Map each endpoint to its group, then drop self-loops and duplicate edges."""
    for join_key, salt_col in ("ab", "ba"):
        lookup_df = groups_df.toDF(join_key, f"group_{join_key}", "size")
        edges_df = join_skewed(edges_df, lookup_df, [join_key], salt_col, "size").drop(
            "size"
        )
    group_cols = ["group_a", "group_b"]
    cross_edges_df = edges_df.where("group_a != group_b")
    return cross_edges_df.select(
        least(*group_cols).alias("a"), greatest(*group_cols).alias("b")
    ).distinct()
