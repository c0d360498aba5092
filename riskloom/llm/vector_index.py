"""An inverted file (IVF) index of randomly rotated vectors, stored in column-major blocks."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, desc, lit, pmod, xxhash64

from riskloom.llm.arrays import find_equal_runs, concat_ranges, mix64
from riskloom.llm.frames import store

BLOCK_ROWS = 256

_KMEANS_ITERATIONS = 10
_MIN_ROWS_PER_LIST = 8
_SIMILARITIES_PER_BATCH = 1 << 22

_BLOCK_SCHEMA = (
    "segment long, list long, id long, ids array<long>, copy_numbers array<long>, "
    "columns array<float>, originals {vector_type}"
)


@dataclass(frozen=True)
class IndexLayout:
    """Partitioning of vectors into inverted lists and segments.

    Each vector belongs to the list of its nearest centroid. The lists are concatenated and split
    into segments of about ``segment_rows`` rows, the unit of work for a task. Small lists share a
    segment, while a skewed list spans as many as it needs.
    """

    rotation: np.ndarray
    centroids: np.ndarray
    list_sizes: np.ndarray
    segment_rows: int

    def segments(self, list_ids: np.ndarray, positions: np.ndarray | int) -> np.ndarray:
        """Return the segment containing the given position in each list, modulo the list size."""
        starts = np.cumsum(self.list_sizes) - self.list_sizes
        return (
            starts[list_ids] + positions % np.maximum(self.list_sizes[list_ids], 1)
        ) // self.segment_rows

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        """Return the L2-normalized, rotated vectors as float32."""
        return (l2_normalize(vectors) @ self.rotation).astype(np.float32)


@dataclass(frozen=True)
class VectorIndex:
    """An index layout and a materialized table with one row per block of vectors from one list.

    Each block holds the vector ``ids``, the normalized and rotated vectors in column-major order
    (``columns``), the raw vectors (``originals``), and ``copy_numbers``: for each vector, the
    number of duplicates with a smaller id in the same segment.
    """

    layout: IndexLayout
    blocks: DataFrame


def filter_valid_vectors(vectors_df: DataFrame) -> DataFrame:
    """Return the valid ``vec_id`` and ``embedding`` rows as ``id`` and ``vector``.

    Drops rows with a null id and vectors that are null, empty, all zero or contain a null or
    non-finite component. Deduplicates by id, keeping the lexicographically largest valid vector.
    """
    element_type = (
        "float" if dict(vectors_df.dtypes)["embedding"] == "array<float>" else "double"
    )
    renamed_df = vectors_df.selectExpr(
        "CAST(vec_id AS bigint) AS id",
        f"CAST(embedding AS array<{element_type}>) AS vector",
    )
    valid_df = renamed_df.where(
        "id IS NOT NULL AND forall(vector, x -> abs(x) < double('inf')) "
        "AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.max("vector").alias("vector"))


def build_index(
    vectors_df: DataFrame,
    max_training_rows: int = 32_768,
    segment_rows: int = 8192,
    seed: int = 42,
) -> VectorIndex:
    """Build an index over the valid vectors with the most common dimension.

    Vectors of other dimensions are not comparable and are dropped. About sqrt(row count) centroids
    are trained on a hash-based sample of at most ``max_training_rows`` vectors.
    """
    valid_df = store(filter_valid_vectors(vectors_df))
    dimension_counts_df = valid_df.groupBy(F.size("vector").alias("length")).count()
    dimension, n_rows = dimension_counts_df.orderBy(
        desc("count"), "length"
    ).first() or (1, 0)
    valid_df = valid_df.where(F.size("vector") == dimension)
    hash_bucket = pmod(xxhash64("id", lit(seed)), lit(max(n_rows, 1)))
    sample = valid_df.where(hash_bucket < max_training_rows).orderBy(hash_bucket, "id")
    sample = sample.limit(max_training_rows).toArrow()
    n_lists = max(min(math.isqrt(n_rows), len(sample) // _MIN_ROWS_PER_LIST), 1)
    centroids = _spherical_kmeans(
        l2_normalize(as_matrix(sample["vector"], dimension)), n_lists
    )

    @arrow_udf("long")
    def assign_list(column: pa.Array) -> pa.Array:
        return pa.array(
            _nearest_centroids(l2_normalize(as_matrix(column, dimension)), centroids)
        )

    assigned_df = store(valid_df.withColumn("list", assign_list("vector")))
    list_sizes = np.zeros(len(centroids), np.int64)
    for list_id, size in assigned_df.groupBy("list").count().collect():
        list_sizes[list_id] = size
    rotation, _ = np.linalg.qr(
        np.random.default_rng(seed).normal(size=(dimension, dimension))
    )
    n_segments = n_rows // segment_rows + 1
    layout = IndexLayout(rotation, centroids, list_sizes, n_rows // n_segments + 1)

    @arrow_udf("long")
    def assign_segment(list_ids: pa.Array, ids: pa.Array) -> pa.Array:
        id_hashes = mix64(ids.to_numpy().astype(np.uint64)).view(np.int64)
        return pa.array(layout.segments(list_ids.to_numpy(), id_hashes))

    def pack_segment(segment: pa.Table) -> pa.Table:
        return _pack_blocks(layout, segment)

    segments = assigned_df.withColumn("segment", assign_segment("list", "id")).groupBy(
        "segment"
    )
    schema = _BLOCK_SCHEMA.format(vector_type=dict(valid_df.dtypes)["vector"])
    return VectorIndex(layout, store(segments.applyInArrow(pack_segment, schema)))


def as_matrix(column: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    """Convert an Arrow list column to a float64 matrix with ``dimension`` columns."""
    return np.asarray(pc.list_flatten(column), np.float64).reshape(-1, dimension)


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    """Return the L2 norm of each row, rescaling first to avoid overflow and underflow."""
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm."""
    return vectors / l2_norms(vectors)[:, None]


def centroid_similarities(
    points: np.ndarray, centroids: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield (start offset, inner products with all centroids) for size-limited batches of points."""
    batch_size = max(_SIMILARITIES_PER_BATCH // len(centroids), 1)
    for start in range(0, len(points), batch_size):
        yield start, points[start : start + batch_size] @ centroids.T


def _nearest_centroids(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [
            scores.argmax(axis=1)
            for _, scores in centroid_similarities(points, centroids)
        ]
    )


def _spherical_kmeans(points: np.ndarray, n_lists: int) -> np.ndarray:
    """Fit unit-norm centroids, initialized from the first ``n_lists`` pre-shuffled points."""
    if len(points) == 0:
        return np.eye(1, points.shape[1])
    centroids = np.unique(points[:n_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = centroids * 1e-6
        np.add.at(sums, _nearest_centroids(points, centroids), points)
        centroids = l2_normalize(sums)
    return centroids


def _pack_blocks(layout: IndexLayout, segment: pa.Table) -> pa.Table:
    segment = segment.sort_by([("list", "ascending"), ("id", "ascending")])
    list_ids = segment["list"].to_numpy()
    ids = segment["id"].to_numpy()
    originals = as_matrix(segment["vector"], len(layout.rotation))
    rotated = layout.rotated(originals)

    row_bytes = originals.view(f"V{originals[0].nbytes}").ravel()
    _, group_ids, n_copies = np.unique(
        row_bytes, return_inverse=True, return_counts=True
    )
    copy_numbers = np.empty_like(ids)
    copy_numbers[np.argsort(group_ids, kind="stable")] = concat_ranges(
        np.zeros_like(n_copies), n_copies
    )

    starts, lengths = find_equal_runs(list_ids)
    starts, lengths = find_equal_runs(
        list_ids, concat_ranges(np.zeros_like(starts), lengths) // BLOCK_ROWS
    )
    blocks = [slice(start, start + length) for start, length in zip(starts, lengths)]
    vector_type = segment["vector"].type
    return pa.table(
        {
            "segment": segment["segment"].take(starts),
            "list": list_ids[starts],
            "id": ids[starts],
            "ids": [ids[block] for block in blocks],
            "copy_numbers": [copy_numbers[block] for block in blocks],
            "columns": [rotated[block].T.ravel() for block in blocks],
            "originals": pa.array([originals[block].ravel() for block in blocks]).cast(
                vector_type
            ),
        }
    )
