"""Compare adaptive nearest-neighbour search with a brute-force baseline."""

import numpy as np
import pyarrow as pa

from riskloom.llm import jobs, vector_search
from riskloom.llm.vector_index import build_index
from riskloom.llm.vector_search import probes_for_recall, search
from tests.llm.corpora import with_clashing_columns


def table(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))) or [[], []], schema=schema)
    )


def brute_force_search(rows, query_ids, k: int) -> list[tuple]:
    ids, vectors = (np.array(column) for column in zip(*rows))
    expected = []
    for query_id in sorted(query_ids):
        scores = np.cumsum(vectors * vectors[ids == query_id], axis=1)[:, -1]
        top_k = [idx for idx in np.lexsort((ids, -scores)) if ids[idx] != query_id][:k]
        expected += [
            (query_id, rank, ids[idx], scores[idx]) for rank, idx in enumerate(top_k, 1)
        ]
    return expected


def recall(actual, expected) -> float:
    """Compute recall, counting a neighbour only if its score also matches exactly."""
    actual, expected = (
        {(row[0], *row[2:]) for row in rows} for rows in (actual, expected)
    )
    return len(actual & expected) / len(expected)


def test_job_meets_recall_target(spark, medium_dir):
    rows = (
        spark.read.parquet(f"{medium_dir}/embeddings.parquet").drop("label").collect()
    )
    expected = brute_force_search(
        rows, [row.vec_id for row in rows if row.vec_id % 20 == 0], 20
    )
    actual = jobs.nearest_neighbours(spark, medium_dir)
    assert [dtype for _, dtype in actual.dtypes] == [
        "bigint",
        "int",
        "bigint",
        "double",
    ]
    actual = sorted(actual.collect())
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert recall(actual, expected) >= 0.93


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(40, 96))[rng.integers(40, size=4000)]
    vectors += rng.normal(0, 0.4, vectors.shape)
    vectors *= rng.uniform(1, 2, (4000, 1))
    rows = list(enumerate(vectors))
    index = build_index(table(spark, rows), segment_rows=700)
    queries_df = table(spark, rows[:300])
    n_probes = probes_for_recall(index, queries_df, 10, 0.97, max_queries=60)
    assert n_probes <= len(index.layout.centroids) / 8
    actual = search(index, queries_df, 10, n_probes).collect()
    assert recall(actual, brute_force_search(rows, range(300), 10)) >= 0.93


def test_skewed_vectors_span_segments_and_ties_break_by_lowest_id(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "QUERIES_PER_TILE", 16)
    vectors = np.random.default_rng(1).normal(size=(900, 20))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors))
    index = build_index(table(spark, rows), segment_rows=100)
    blocks_df = index.blocks.selectExpr("segment", "size(ids) AS n")
    segment_sizes = blocks_df.groupBy("segment").sum("n").collect()
    assert (
        sum(n for _, n in segment_sizes) == 900
        and max(n for _, n in segment_sizes) < 150
    )
    actual = search(
        index, table(spark, rows[:60]), 5, n_probes=900, significance=0
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_search(rows, range(60), 5)


def test_edge_case_rows_and_column_name_collisions(spark):
    valid_rows = [
        (1, [1.0, 2.0]),
        (2, [-1e30, 1.0]),
        (3, [1e-30, 0.0]),
        (-4, [0.5, -3.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [np.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        *enumerate(invalid_vectors, 10),
        valid_rows[0],
        (1, [0.0, 9.0]),
        (None, [5.0, 5.0]),
    ]
    vectors_df = with_clashing_columns(table(spark, rows)).selectExpr(
        "*", "0 AS id", "0 AS vector"
    )
    index = build_index(vectors_df)
    actual = search(
        index, vectors_df, 20, probes_for_recall(index, vectors_df, 20, 0.97)
    ).collect()
    assert sorted(map(tuple, actual)) == brute_force_search(
        valid_rows, dict(valid_rows), 20
    )


def test_search_probes_until_k_candidates_are_found(spark):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(100, 4))))
    assert (
        search(build_index(table(spark, rows)), table(spark, rows), 30, 1).count()
        == 100 * 30
    )


def test_empty_input(spark):
    empty_df = table(spark, [])
    index = build_index(empty_df)
    assert (
        search(index, empty_df, 3, probes_for_recall(index, empty_df, 3, 0.9)).collect()
        == []
    )
