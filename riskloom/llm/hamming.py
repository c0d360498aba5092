"""Hamming-distance similarity search on 64-bit fingerprints (generalised pigeonhole principle).

The bits are split into m partitions, each with a threshold of at least -1, such that the thresholds
sum to ``distance - m + 1``. Two fingerprints within the distance are then within the threshold in
at least one partition (Qin et al., "GPH: Similarity Search in Hamming Space", 2018). Any such
allocation finds every match, so each fingerprint uses the one with the fewest estimated candidates.
Grouping correlated bits makes the estimates vary more, which makes this optimization worthwhile.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.arrays import bounded_slices, concat_ranges
from riskloom.llm.frames import cogroup_in_tiles, store

CELL_ROWS = 16_384

_MIN_CELL_BITS = 4
_HISTOGRAM_BITS = 11
_CANDIDATE_BATCH_SIZE = 1 << 20

# Cost of one key lookup, relative to verifying one candidate.
_LOOKUP_COST = 4


def find_hamming_edges(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> DataFrame:
    """Return edges (a, b) with the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` must be a materialized table of distinct ``id`` values. Each partition's index
    is bucketed on a subset of its bits into cells of about ``cell_rows`` rows, and a probe is sent
    only to cells within its threshold. Each task verifies its candidates and returns a spanning
    forest, so the number of edges for a dense cluster of near duplicates is linear in its size.
    """
    search = plan_search(fingerprints, max_distance, cell_rows)
    entries = store(
        fingerprints.mapInArrow(
            partial(_generate_index_entries, search), "cell long, id long"
        )
    )
    probes = fingerprints.mapInArrow(
        partial(_generate_probes, search), "cell long, id long, slack long"
    )
    tiles = cogroup_in_tiles(
        entries, store(probes), "cell", 2 * cell_rows, 16 * cell_rows
    )

    def verify_tile(entries: pa.Table, probes: pa.Table) -> pa.Table:
        return _verify_candidates(search, entries, probes)

    return store(tiles.applyInArrow(verify_tile, "a long, b long").distinct())


@dataclass(frozen=True)
class SearchPlan:
    """Bit positions of each partition, with per-block histograms for estimating candidate counts.

    A partition's last ``cell_bits`` bits select the cell, and the rest form the key within it.
    ``nearby[p][b][d, v]`` is the fraction of fingerprints at distance d from value v in block b
    of partition p.
    """

    n_rows: int
    max_distance: int
    cell_bits: int
    partitions: list[np.ndarray]
    nearby: list[list[np.ndarray]]

    def cells(self, bits: np.ndarray, partition: int) -> np.ndarray:
        """Return each fingerprint's cell id in a partition's index."""
        local_cells = _bits_to_int(bits, self.partitions[partition][-self.cell_bits :])
        return (partition << self.cell_bits) | local_cells

    def costs(self, bits: np.ndarray) -> np.ndarray:
        """Estimate candidate and lookup costs, indexed by [partition, threshold + 1, row]."""
        n_distances = self.max_distance + 1
        costs = np.zeros((len(self.partitions), n_distances + 1, len(bits)))
        for cost, positions, histograms in zip(costs, self.partitions, self.nearby):
            pmf = np.eye(n_distances, 1)
            for block, histogram in zip(_blocks(positions), histograms):
                block_pmf = histogram[:, _bits_to_int(bits, block)]
                pmf = np.array(
                    [
                        (pmf[: d + 1] * block_pmf[d::-1]).sum(axis=0)
                        for d in range(n_distances)
                    ]
                )
            n_lookups = np.array(
                [[math.comb(len(positions), d)] for d in range(n_distances)]
            )
            cost[1:] = np.cumsum(self.n_rows * pmf + _LOOKUP_COST * n_lookups, axis=0)
        return costs


def plan_search(
    fingerprints: DataFrame, max_distance: int, cell_rows: int = CELL_ROWS
) -> SearchPlan:
    """Partition the bits and build the histograms from counts over all fingerprints."""
    n_rows = fingerprints.count()
    cooccurrence = _total(fingerprints, _bit_cooccurrence, 64 * 64).reshape(64, 64)
    partitions = group_correlated_bits(
        cooccurrence, n_rows, _n_partitions(n_rows, max_distance)
    )
    blocks = [block for positions in partitions for block in _blocks(positions)]
    n_bins = 1 << _HISTOGRAM_BITS

    def count_block_values(bits: np.ndarray) -> np.ndarray:
        return np.ravel(
            [
                np.bincount(_bits_to_int(bits, block), minlength=n_bins)
                for block in blocks
            ]
        )

    counts = _total(fingerprints, count_block_values, len(blocks) * n_bins)
    freqs = iter(counts.reshape(len(blocks), n_bins) / max(n_rows, 1))
    histograms = [
        [
            _histogram_by_distance(next(freqs), len(block), max_distance)
            for block in _blocks(positions)
        ]
        for positions in partitions
    ]
    cell_bits = max(_MIN_CELL_BITS, (n_rows // cell_rows).bit_length())
    return SearchPlan(
        n_rows,
        max_distance,
        min(cell_bits, len(partitions[-1])),
        partitions,
        histograms,
    )


def group_correlated_bits(
    cooccurrence: np.ndarray, n_rows: int, n_groups: int
) -> list[np.ndarray]:
    """Split bit positions into balanced groups by greedily adding the most correlated free bit.

    ``cooccurrence[i, j]`` is the number of fingerprints with both bits i and j set.
    """
    freqs = cooccurrence / max(n_rows, 1)
    covariance = freqs - np.outer(np.diag(freqs), np.diag(freqs))
    std = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_corr = np.abs(covariance) / np.outer(std, std)
    np.fill_diagonal(abs_corr, 0)
    free_bits, groups = list(range(64)), []
    for group_slots in np.array_split(np.arange(64), n_groups):
        group = [
            free_bits.pop(abs_corr[np.ix_(free_bits, free_bits)].max(axis=1).argmax())
        ]
        while len(group) < len(group_slots):
            group.append(
                free_bits.pop(abs_corr[np.ix_(free_bits, group)].sum(axis=1).argmax())
            )
        groups.append(np.array(group))
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the cheapest valid thresholds by partition and fingerprint for ``SearchPlan.costs``.

    A threshold t consumes t + 1 units of a budget of ``distance + 1``. Dynamic programming tracks
    the minimum cost of spending each number of units on the partitions processed so far.
    """
    _, n_choices, n_rows = costs.shape
    min_cost = np.full((n_choices, n_rows), np.inf)
    min_cost[0] = 0
    backpointers = []
    for cost in costs:
        options = [cost[: used + 1] + min_cost[used::-1] for used in range(n_choices)]
        backpointers.append(np.array([option.argmin(axis=0) for option in options]))
        min_cost = np.array([option.min(axis=0) for option in options])
    remaining = np.full(n_rows, n_choices - 1)
    units = []
    for backpointer in reversed(backpointers):
        units.append(backpointer[remaining, np.arange(n_rows)])
        remaining = remaining - units[-1]
    return np.array(units[::-1]) - 1


def _n_partitions(n_rows: int, max_distance: int) -> int:
    """Choose the cheapest partition count. Larger corpora favour fewer, wider partitions."""

    def estimate_cost(n_partitions: int) -> float:
        width = 64 // n_partitions
        n_lookups = sum(
            math.comb(width, unit // n_partitions) for unit in range(max_distance + 1)
        )
        return n_lookups * (_LOOKUP_COST + n_rows / 2**width)

    return min(range(2, max(max_distance, 2) + 1), key=estimate_cost)


def _unpack_bits(ids: np.ndarray) -> np.ndarray:
    return np.unpackbits(
        ids.astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def _bits_to_int(bits: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return bits[:, positions] @ (1 << np.arange(len(positions)))


def _blocks(positions: np.ndarray) -> list[np.ndarray]:
    return np.array_split(positions, math.ceil(len(positions) / _HISTOGRAM_BITS))


def _flip_masks(n_bits: int, distance: int) -> list[int]:
    """Return all XOR masks that flip exactly ``distance`` of the low ``n_bits`` bits."""
    return [
        sum(1 << bit for bit in subset)
        for subset in combinations(range(n_bits), distance)
    ]


def _bit_cooccurrence(bits: np.ndarray) -> np.ndarray:
    float_bits = bits.astype(np.float64)
    return (float_bits.T @ float_bits).ravel()


def _histogram_by_distance(
    freqs: np.ndarray, n_bits: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << n_bits)
    histogram = np.zeros((max_distance + 1, len(values)))
    for distance, row in enumerate(histogram):
        for mask in _flip_masks(n_bits, distance):
            row += freqs[values ^ mask]
    return histogram


def _total(
    fingerprints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], n_counts: int
) -> np.ndarray:
    """Sum the fixed-length count vectors from ``count_fn`` over the bits of all fingerprints."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_counts)
        for batch in batches:
            counts += count_fn(_unpack_bits(batch["id"].to_numpy()))
        yield pa.record_batch({"slot": np.arange(n_counts), "n": counts})

    sums = (
        fingerprints.mapInArrow(sum_partition, "slot long, n double")
        .groupBy("slot")
        .sum("n")
    )
    totals = np.zeros(n_counts)
    for slot, total in sums.collect():
        totals[slot] = total
    return totals


def _generate_index_entries(
    search: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        bits = _unpack_bits(batch["id"].to_numpy())
        for partition in range(len(search.partitions)):
            yield pa.record_batch(
                {"cell": search.cells(bits, partition), "id": batch["id"]}
            )


def _generate_probes(
    search: SearchPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Emit one probe per cell within the threshold; ``slack`` is the distance left for the key."""
    for batch in batches:
        ids = batch["id"].to_numpy()
        bits = _unpack_bits(ids)
        for partition, thresholds in enumerate(allocate_thresholds(search.costs(bits))):
            cells = search.cells(bits, partition)
            for distance in range(thresholds.max(initial=-1) + 1):
                masks = np.array(_flip_masks(search.cell_bits, distance), np.int64)
                rows = np.flatnonzero(thresholds >= distance)
                yield pa.record_batch(
                    {
                        "cell": (cells[rows, None] ^ masks).ravel(),
                        "id": np.repeat(ids[rows], len(masks)),
                        "slack": np.repeat(thresholds[rows] - distance, len(masks)),
                    }
                )


def _verify_candidates(
    search: SearchPlan, entries: pa.Table, probes: pa.Table
) -> pa.Table:
    """Return a spanning forest of one tile's candidate pairs within the maximum distance."""
    entry_ids = entries["id"].to_numpy()
    probe_ids = probes["id"].to_numpy()
    nodes = np.union1d(entry_ids, probe_ids)
    roots = np.arange(len(nodes))
    if len(entry_ids) and len(probe_ids):
        partition = entries["cell"][0].as_py() >> search.cell_bits
        key_bits = search.partitions[partition][: -search.cell_bits]
        for a, b in _generate_candidates(
            entry_ids, probe_ids, probes["slack"].to_numpy(), key_bits
        ):
            # Each pair is found in both directions, so keeping a < b is sufficient.
            is_match = (
                np.bitwise_count((a ^ b).view(np.uint64)) <= search.max_distance
            ) & (a < b)
            roots = _union_pairs(
                roots,
                np.searchsorted(nodes, a[is_match]),
                np.searchsorted(nodes, b[is_match]),
            )
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"a": nodes[roots[has_parent]], "b": nodes[has_parent]})


def _generate_candidates(
    entry_ids: np.ndarray,
    probe_ids: np.ndarray,
    slack: np.ndarray,
    key_bits: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (probe, entry) pairs whose keys are within the probe's slack."""
    keys, probe_keys = (
        _bits_to_int(_unpack_bits(ids), key_bits) for ids in (entry_ids, probe_ids)
    )
    order = np.argsort(keys)
    keys, entry_ids = keys[order], entry_ids[order]
    for distance in range(slack.max() + 1):
        rows = np.flatnonzero(slack >= distance)
        for mask in _flip_masks(len(key_bits), distance):
            lookup_keys = probe_keys[rows] ^ mask
            starts = np.searchsorted(keys, lookup_keys)
            counts = np.searchsorted(keys, lookup_keys, "right") - starts
            for batch in bounded_slices(counts, _CANDIDATE_BATCH_SIZE):
                candidate_ids = entry_ids[concat_ranges(starts[batch], counts[batch])]
                yield np.repeat(probe_ids[rows[batch]], counts[batch]), candidate_ids


def _union_pairs(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the pairs with a vectorized union-find and return each node's root."""
    while (unmerged := roots[a] != roots[b]).any():
        a, b = roots[a[unmerged]], roots[b[unmerged]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
