from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id
from riskloom.operators.skew import find_hot_keys, apply_per_key
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame where a third of the rows share one key and a sixth have a null key."""
    key_expr = "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 6 <> 1 THEN id % 500 END AS key"
    return spark.range(0, 90_000, numPartitions=8).selectExpr(key_expr)


def test_hot_keys_are_detected_by_row_count(skewed):
    assert find_hot_keys(skewed, "key") == [-1, None]


@pytest.mark.parametrize("heavy_keys", [None, [], [None], [-1, 12345]])
def test_apply_per_key_matches_plain_group_by(skewed, heavy_keys):
    actual = apply_per_key(
        skewed, "key", lambda df: df.groupBy("key").count(), heavy_keys
    )
    assert_same_rows(actual, skewed.groupBy("key").count())


def test_hot_keys_are_spread_across_partitions(skewed, many_partitions):
    partition_ids = apply_per_key(skewed, "key", lambda df: df).select(
        spark_partition_id()
    )
    assert max(Counter(partition_ids.toArrow()[0].to_pylist()).values()) < 90_000 / 10
