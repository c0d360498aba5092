import random
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, desc, expr, least, lit, spark_partition_id

from riskloom.operators import joins
from riskloom.operators.folds import assign_stratified_folds
from riskloom.operators.joins import lookup_join, prefilter_by_keys
from riskloom.operators.ordering import (
    RANGE_COL,
    with_rank_counts,
    with_running_totals,
    assign_range_ids,
)
from riskloom.operators.reshape import create_local_frame
from tests.compare import collect_rows

pytestmark = pytest.mark.usefixtures("many_partitions")

SCHEMA = "id int, part string, x int"


@pytest.fixture(scope="module")
def skewed_rows():
    """Return skewed rows where about half share one group key and about half share one value."""
    rng = random.Random(1)
    groups = ["hot"] * 6 + [None, None, "a", "b", "y", "z"]
    values = [5] * 10 + list(range(12))
    return [(row_id, rng.choice(groups), rng.choice(values)) for row_id in range(600)]


@pytest.mark.parametrize("by", [["part"], []])
def test_running_totals_match_python_reference(spark, skewed_rows, by):
    actual = with_running_totals(
        create_local_frame(spark, skewed_rows, SCHEMA), by, [-col("id")], ["x"]
    )
    expected = []
    for row in skewed_rows:
        group = [other for other in skewed_rows if not by or other[1] == row[1]]
        preceding_sum = sum(x for row_id, _, x in group if row_id > row[0])
        expected.append((*row, preceding_sum, sum(x for _, _, x in group)))
    assert collect_rows(actual, "id") == expected


def test_ranks_are_exact_when_ties_span_partitions(spark, skewed_rows):
    actual = with_rank_counts(
        create_local_frame(spark, skewed_rows, SCHEMA), ["part"], "x", ["id"]
    )
    expected = []
    for row in skewed_rows:
        values = [x for _, part, x in skewed_rows if part == row[1]]
        expected.append(
            (*row, sum(x < row[2] for x in values), values.count(row[2]), len(values))
        )
    assert collect_rows(actual, "id") == expected


def test_hot_key_is_split_across_ranges(spark, skewed_rows):
    ranged_df = assign_range_ids(
        create_local_frame(spark, skewed_rows, SCHEMA), ["part", "x", "id"]
    )
    assert (
        max(Counter(row[RANGE_COL] for row in ranged_df.collect()).values())
        < len(skewed_rows) / 5
    )


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("max_broadcast_rows", [100, 0])
def test_broadcast_and_salted_lookup_joins_match(
    spark, skewed_rows, how, max_broadcast_rows
):
    names = {"hot": "H", None: "N", "a": "A", "unused": "U"}
    lookup_df = create_local_frame(spark, names.items(), "part string, name string")
    df = create_local_frame(spark, skewed_rows, SCHEMA)
    joined_df = lookup_join(df, lookup_df, ["part"], how, max_broadcast_rows)
    expected_rows = [row for row in skewed_rows if how == "left" or row[1] in names]
    assert collect_rows(joined_df, "id") == [
        (*row, names.get(row[1])) for row in expected_rows
    ]


def test_salted_join_spreads_hot_key_across_partitions(spark):
    df = spark.range(0, 8000, numPartitions=8).select(least("id", lit(1)).alias("key"))
    joined_df = lookup_join(
        df, spark.range(3).toDF("key"), ["key"], max_broadcast_rows=0
    )
    partition_sizes = Counter(
        row[0] for row in joined_df.select(spark_partition_id()).collect()
    )
    assert max(partition_sizes.values()) <= 4000


def test_lookup_exceeding_text_size_limit_is_not_broadcast(spark, monkeypatch, capsys):
    monkeypatch.setattr(joins, "MAX_BROADCAST_TEXT_BYTES", 100)
    lookup_df = spark.range(2).selectExpr("id", "repeat('x', 60) AS text")
    lookup_join(spark.range(9), lookup_df, ["id"]).explain()
    assert "Broadcast" not in capsys.readouterr().out


@pytest.mark.parametrize(("limit", "kept"), [(2, [3, 6]), (1, [3, 4, 5, 6])])
def test_prefilter_keeps_all_requested_keys(spark, monkeypatch, limit, kept):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", limit)
    (filtered_df,) = prefilter_by_keys([spark.range(10)], spark.range(3, 7, 3))
    assert sorted(row.id for row in filtered_df.collect()) == kept
    assert prefilter_by_keys([spark.range(10)], spark.range(0))[0].isEmpty()


def collect_folds(df, **options):
    return collect_rows(assign_stratified_folds(df, "id", "label", **options), "id")


def test_folds_are_balanced_shuffled_and_deterministic(spark):
    df = spark.range(2003).select(
        "id", expr("IF(id < 3, 2, INT(id % 11 = 0)) AS label")
    )
    folds = collect_folds(df)
    for labels in ([0], [1], [2], [0, 1, 2]):
        sizes = Counter(fold for _, label, fold in folds if label in labels)
        assert max(sizes.values()) - min(sizes[fold] for fold in range(1, 6)) <= 1
    assert 0.16 < sum(a[2] == b[2] for a, b in pairwise(folds)) / len(folds) < 0.24
    assert collect_folds(df.orderBy(desc("id")).repartition(3)) == folds
    assert sum(a == b for a, b in zip(collect_folds(df, seed=7), folds)) < 0.3 * len(
        folds
    )
