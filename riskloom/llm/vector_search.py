"""Approximate nearest neighbour search by inner product, with adaptive dimension sampling.

A candidate can only beat a query's current k-th best score if their unit vectors lie within a
radius determined by that score and their norms. After a random rotation, the fraction of a squared
distance that falls in the first d of D dimensions follows Beta(d/2, (D-d)/2). After each block of
columns, the scan therefore tests the hypothesis "within the radius" on the partial distance and
prunes the candidates for which it is rejected (Gao and Long, "ADSampling", 2023).
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lit, row_number, xxhash64

from riskloom.llm.arrays import find_equal_runs, lengths_to_run_ids, concat_ranges
from riskloom.llm.frames import cogroup_in_tiles, store
from riskloom.llm.vector_index import (
    BLOCK_ROWS,
    IndexLayout,
    VectorIndex,
    as_matrix,
    l2_normalize,
    l2_norms,
    centroid_similarities,
    filter_valid_vectors,
)

QUERIES_PER_TILE = 4096

_COLUMNS_PER_TEST = 16

# A dense matrix product is cheaper while more than this fraction of a block's pairs is unpruned.
_DENSE_FRACTION = 0.1

# Upper bound on the float32 rounding error of a cosine; candidates within it are rescored exactly.
_ROUNDING_TOLERANCE = 1e-5

_PROBE_SCHEMA = (
    "segment long, id long, vector {vector_type}, bar double, lists array<long>"
)
_RESULT_SCHEMA = "query_id long, vec_id long, score double, list long"


def search(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    n_probes: int,
    significance: float = 0.001,
) -> DataFrame:
    """Return the top ``k`` neighbours of each query, probing ``n_probes`` inverted lists.

    ``queries`` has ``vec_id`` and ``embedding``; the result has ``query_id``, ``rank``, ``vec_id``
    and ``score``. Queries that are invalid or do not match the index dimension produce no rows, and
    self-matches are excluded. Scores are exact float64 inner products of the original vectors, with
    ties broken by the smaller id. ``significance`` is the probability that a single test wrongly
    prunes a borderline top-k candidate.

    The nearest eighth of the probed lists is scanned first. The resulting k-th score is sent with
    the query to the remaining tasks as a threshold, so they can prune early and return few rows.
    """
    queries = _prepare_queries(index, queries)
    scan = _ScanConfig(
        index.layout, k, _pruning_thresholds(len(index.layout.rotation), significance)
    )
    n_initial_probes = math.ceil(n_probes / 8)
    initial_df = store(
        _top_k(_probe_segments(index, scan, queries, range(n_initial_probes)), k)
    )
    thresholds_df = initial_df.where(F.col("rank") == k).selectExpr(
        "query_id AS id", "score AS bar"
    )
    queries = queries.drop("bar").join(thresholds_df, "id", "left")
    remaining_df = _probe_segments(
        index, scan, queries, range(n_initial_probes, n_probes)
    )
    return _top_k(initial_df.drop("rank").union(remaining_df), k).select(
        "query_id", "rank", "vec_id", "score"
    )


def probes_for_recall(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float,
    max_queries: int = 256,
) -> int:
    """Estimate the minimum number of lists to probe to reach the target ``recall``.

    Ground truth comes from a brute-force scan of all rows for a hash-based sample of at most
    ``max_queries`` queries. Clustered data needs only a few lists; unclustered data needs most.
    """
    layout = index.layout
    sample_df = (
        _prepare_queries(index, queries).orderBy(xxhash64("id")).limit(max_queries)
    )
    sample = sample_df.toArrow().sort_by("id")
    if len(sample) == 0 or layout.list_sizes.sum() < 2:
        return 1
    candidates_df = index.blocks.mapInArrow(
        partial(_brute_force_scan, layout, sample, k), _RESULT_SCHEMA
    )
    ground_truth = _top_k(candidates_df, k).toArrow()
    similarities = (
        l2_normalize(as_matrix(sample["vector"], len(layout.rotation)))
        @ layout.centroids.T
    )
    probe_rounds = _assign_probe_rounds(layout, similarities, k)
    hit_rounds = probe_rounds[
        np.searchsorted(sample["id"], ground_truth["query_id"]),
        ground_truth["list"].to_numpy(),
    ]
    return int(np.quantile(hit_rounds, recall, method="higher")) + 1


@dataclass(frozen=True)
class _ScanConfig:
    """Parameters of a block scan.

    ``critical_shares`` maps the number of dimensions read to the pruning threshold, expressed as a
    fraction of the squared radius.
    """

    layout: IndexLayout
    k: int
    critical_shares: dict[int, float]


def _pruning_thresholds(dimension: int, significance: float) -> dict[int, float]:
    """Return the upper Beta quantile for each test, keyed by the number of dimensions read.

    The density is integrated numerically using the substitution x = sin(angle)^2.
    """
    angles = np.linspace(0, np.pi / 2, 4097)[1:-1]
    thresholds = {}
    for n_read in range(_COLUMNS_PER_TEST, dimension, _COLUMNS_PER_TEST):
        log_pdf = (n_read - 1) * np.log(np.sin(angles)) + (
            dimension - n_read - 1
        ) * np.log(np.cos(angles))
        cdf = np.cumsum(np.exp(log_pdf - log_pdf.max()))
        thresholds[n_read] = (
            math.sin(angles[np.searchsorted(cdf, (1 - significance) * cdf[-1])]) ** 2
        )
    return thresholds | {dimension: 1.0}


def _prepare_queries(index: VectorIndex, queries: DataFrame) -> DataFrame:
    valid_df = filter_valid_vectors(queries).where(
        F.size("vector") == len(index.layout.rotation)
    )
    return valid_df.withColumn("bar", lit(None).cast("double"))


def _top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.withColumn("rank", rank).where(F.col("rank") <= k)


def _probe_segments(
    index: VectorIndex, scan: _ScanConfig, queries: DataFrame, turns: range
) -> DataFrame:
    """Return the top k per query and segment, from the lists probed in the rounds ``turns``."""

    def scan_tile(blocks: pa.Table, probes: pa.Table) -> pa.Table:
        return _scan_tile(scan, blocks, probes)

    schema = _PROBE_SCHEMA.format(vector_type=dict(queries.dtypes)["vector"])
    probes_df = store(queries.mapInArrow(partial(_route_queries, scan, turns), schema))
    tiles = cogroup_in_tiles(
        index.blocks, probes_df, "segment", scan.layout.segment_rows, QUERIES_PER_TILE
    )
    return tiles.applyInArrow(scan_tile, _RESULT_SCHEMA)


def _route_queries(
    scan: _ScanConfig, turns: range, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one row per query for each segment that overlaps any of the lists it probes."""
    layout = scan.layout
    for batch in batches:
        points = l2_normalize(as_matrix(batch["vector"], len(layout.rotation)))
        for start, similarities in centroid_similarities(points, layout.centroids):
            probe_rounds = _assign_probe_rounds(layout, similarities, scan.k)
            should_probe = (
                (turns.start <= probe_rounds)
                & (probe_rounds < turns.stop)
                & (layout.list_sizes > 0)
            )
            query_idx, list_ids = np.nonzero(should_probe)
            first_segments = layout.segments(list_ids, 0)
            n_segments = layout.segments(list_ids, -1) - first_segments + 1
            probe_idx = lengths_to_run_ids(n_segments)
            segments = concat_ranges(first_segments, n_segments)
            rows = start + query_idx[probe_idx]
            run_starts, _ = find_equal_runs(rows, segments)
            probed_lists = pa.ListArray.from_arrays(
                np.append(run_starts, len(probe_idx)), list_ids[probe_idx]
            )
            for offset in range(0, len(run_starts), QUERIES_PER_TILE):
                chunk = slice(offset, offset + QUERIES_PER_TILE)
                routed = batch.take(rows[run_starts[chunk]]).add_column(
                    0, "segment", segments[run_starts[chunk]]
                )
                yield routed.append_column("lists", probed_lists[chunk])


def _brute_force_scan(
    layout: IndexLayout, queries: pa.Table, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Score a small query set against every block, without a shuffle or early pruning."""
    exhaustive_scan = _ScanConfig(layout, k, {len(layout.rotation): 1.0})
    n_blocks = math.ceil(layout.segment_rows / BLOCK_ROWS)
    for batch in batches:
        for start in range(0, len(batch), n_blocks):
            blocks = pa.table(batch[start : start + n_blocks])
            probes = queries.append_column(
                "lists", [[np.unique(blocks["list"])] * len(queries)]
            )
            yield from _scan_tile(exhaustive_scan, blocks, probes).to_batches()


def _assign_probe_rounds(
    layout: IndexLayout, similarities: np.ndarray, k: int
) -> np.ndarray:
    """Return the round in which each query probes each list, nearest centroid first.

    All lists needed to produce k results are assigned to round 0.
    """
    order = np.argsort(-similarities, axis=1, kind="stable")
    sizes = layout.list_sizes[order]
    sorted_rounds = np.arange(order.shape[1]) * (np.cumsum(sizes, axis=1) - sizes > k)
    probe_rounds = np.empty_like(order)
    np.put_along_axis(probe_rounds, order, sorted_rounds, axis=1)
    return probe_rounds


def _scan_tile(scan: _ScanConfig, blocks: pa.Table, probes: pa.Table) -> pa.Table:
    """Return the top ``k`` matches in one segment for each query in a size-limited batch."""
    dimension = len(scan.layout.rotation)
    blocks = blocks.sort_by([("list", "ascending"), ("id", "ascending")])
    queries = as_matrix(probes["vector"], dimension)
    vectors = as_matrix(blocks["originals"], dimension)
    query_idx, vector_idx = _find_top_k_candidates(
        scan, blocks, probes, queries, l2_norms(vectors)
    )

    # Sum in dimension order so that identical vectors get identical scores and tie exactly.
    scores = np.zeros(len(query_idx))
    for component in range(dimension):
        scores += queries[query_idx, component] * vectors[vector_idx, component]
    ids, block_idx = _flatten_lists(blocks["ids"])
    order = np.lexsort((ids[vector_idx], -scores, query_idx))
    starts, lengths = find_equal_runs(query_idx[order])
    top_idx = order[concat_ranges(starts, np.minimum(lengths, scan.k))]
    return pa.table(
        {
            "query_id": probes["id"].to_numpy()[query_idx[top_idx]],
            "vec_id": ids[vector_idx[top_idx]],
            "score": scores[top_idx],
            "list": blocks["list"].to_numpy()[block_idx[vector_idx[top_idx]]],
        }
    )


def _flatten_lists(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a list column and the parent row index of each."""
    return pc.list_flatten(column).to_numpy(), lengths_to_run_ids(
        pc.list_value_length(column).to_numpy()
    )


def _find_top_k_candidates(
    scan: _ScanConfig,
    blocks: pa.Table,
    probes: pa.Table,
    queries: np.ndarray,
    vector_norms: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the tile-local query and vector indices of the pairs that may be in the top k."""
    rotated = scan.layout.rotated(queries)
    query_norms = l2_norms(queries)
    query_ids = probes["id"].to_numpy()
    probed_lists, probe_query_idx = _flatten_lists(probes["lists"])
    (ids, block_idx), (copy_numbers, _) = _flatten_lists(blocks["ids"]), _flatten_lists(
        blocks["copy_numbers"]
    )

    # Top k score lower bounds per query. Column 0 holds the smallest: the pruning threshold.
    lower_bounds = np.repeat(
        probes["bar"].fill_null(-np.inf).to_numpy()[:, None], scan.k, axis=1
    )
    candidates = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    block_iter = zip(blocks["list"], blocks["columns"], *find_equal_runs(block_idx))
    for list_id, columns, start, size in block_iter:
        block_queries = probe_query_idx[probed_lists == list_id.as_py()]
        block = slice(start, start + size)
        norm_products = np.outer(query_norms[block_queries], vector_norms[block])
        squared_radii = 2 - 2 * (
            lower_bounds[block_queries, :1] / norm_products - _ROUNDING_TOLERANCE
        )
        # A vector with k + 1 lower-id duplicates cannot make the top k, even if one is the query.
        is_candidate = (query_ids[block_queries, None] != ids[block]) & (
            copy_numbers[block] <= scan.k
        )
        columns = columns.values.to_numpy().reshape(-1, size)
        row, col, distances = _prune_block(
            scan, rotated[block_queries], columns, squared_radii, is_candidate
        )

        cosines = 1 - distances / 2
        norm_products = norm_products[row, col]
        candidates.append(
            (
                block_queries[row],
                start + col,
                (cosines + _ROUNDING_TOLERANCE) * norm_products,
            )
        )
        updated_queries, row = np.unique(block_queries[row], return_inverse=True)
        merged_bounds = np.hstack(
            [
                np.full((len(updated_queries), size), -np.inf),
                lower_bounds[updated_queries],
            ]
        )
        merged_bounds[row, col] = (cosines - _ROUNDING_TOLERANCE) * norm_products
        lower_bounds[updated_queries] = np.partition(merged_bounds, size, axis=1)[
            :, size:
        ]
    query_idx, vector_idx, upper_bounds = map(np.concatenate, zip(*candidates))
    meets_threshold = upper_bounds >= lower_bounds[query_idx, 0]
    return query_idx[meets_threshold], vector_idx[meets_threshold]


def _prune_block(
    scan: _ScanConfig,
    queries: np.ndarray,
    columns: np.ndarray,
    squared_radii: np.ndarray,
    is_candidate: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices and full squared distances of a block's pairs that pass every test."""
    distances, start = np.zeros(is_candidate.shape), 0
    for stop, fraction in scan.critical_shares.items():
        left = queries[:, start:stop]
        right = columns[start:stop]
        if np.count_nonzero(is_candidate) > _DENSE_FRACTION * is_candidate.size:
            distances += (
                (left**2).sum(axis=1)[:, None]
                + (right**2).sum(axis=0)
                - 2 * left @ right
            )
        else:
            row, col = np.nonzero(is_candidate)
            distances[row, col] += ((left[row] - right.T[col]) ** 2).sum(axis=1)
        is_candidate = is_candidate & (distances <= fraction * squared_radii)
        start = stop
        if not is_candidate.any():
            break
    return *np.nonzero(is_candidate), distances[is_candidate]
