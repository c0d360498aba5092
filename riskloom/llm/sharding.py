"""Partition ordered groups into contiguous shards, minimising the size of the largest shard.

A distributed prefix sum gives each row an offset, and a shard may end at any group boundary. A
capacity is feasible if greedily filling the shards covers all rows, and binary search finds the
smallest one. Rows are processed only with built-in DataFrame functions.

The search avoids collecting all group boundaries. It runs on a coarse index that treats every
position in an unexplored range as a candidate boundary, which gives a lower bound on the capacity.
The ranges around the resulting cuts are then refined and the search repeats, until every cut is an
actual boundary and the result is therefore optimal.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Sequence
from itertools import chain, pairwise
from operator import attrgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    shiftright,
    struct,
    when,
)

from riskloom.llm.frames import store, unpack_struct
from riskloom.operators.ordering import with_running_totals

RANGES_PER_PASS = 4096


def assign_shards(
    rows: DataFrame,
    n_shards: int,
    group: Column,
    size: Column,
    order: Column,
    stretches_per_pass: int = RANGES_PER_PASS,
) -> DataFrame:
    """Add ``shard`` and ``slot``, both consecutive from 0, ordered by ``group`` and then ``order``.

    A ``group`` is never split across shards; nulls form one group, which sorts first. A ``size``
    that is null or below 1 counts as 1. Tied and duplicate rows get consecutive slots. If an
    oversized group leaves shards unused, they are used to split the largest of the other shards.
    With fewer groups than shards, the trailing shards stay empty.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be at least 1")
    keyed = rows.select(
        struct("*").alias("row"),
        group.alias("group"),
        order.alias("order"),
        greatest(size.cast("long"), lit(1)).alias("size"),
        lit(1).alias("n"),
    )
    with_offsets = store(
        with_running_totals(store(keyed), [], ["group", "order"], ["size", "n"])
    )
    boundaries = with_offsets.groupBy("group").agg(
        F.max(col("size_before") + col("size")).alias("end"),
        F.max(col("n_before") + 1).alias("n_rows"),
    )
    boundaries = store(boundaries.drop("group"))
    starts = _GroupBoundaryIndex(boundaries, stretches_per_pass).shard_starts(n_shards)
    rows_before = {0: 0} | dict(boundaries.where(col("end").isin(starts)).collect())

    def build_assignment(low: int, high: int) -> Column:
        if high - low == 1:
            slot = col("n_before") - rows_before[starts[low]]
            return struct(lit(low).alias("shard"), slot.alias("slot"))
        middle = (low + high) // 2
        in_lower_half = col("size_before") < starts[middle]
        return when(in_lower_half, build_assignment(low, middle)).otherwise(
            build_assignment(middle, high)
        )

    assigned = with_offsets.select(
        "row", build_assignment(0, len(starts)).alias("place")
    )
    return unpack_struct(
        assigned, "row", shard=col("place.shard"), slot=col("place.slot")
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet table partitioned by shard, with each shard's files in slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


class _BoundaryRange(NamedTuple):
    """A range of group boundaries whose offsets differ only in their lowest ``shift`` bits."""

    first: int
    last: int
    n_ends: int
    shift: int

    @property
    def is_explored(self) -> bool:
        return self.n_ends <= 2


class _GroupBoundaryIndex:
    """An index of group end offsets, refined lazily around candidate cuts."""

    def __init__(self, boundaries: DataFrame, stretches_per_pass: int):
        self._ends = boundaries
        self._stretches_per_pass = stretches_per_pass
        first, last, n_ends = boundaries.agg(
            F.min("end"), F.max("end"), count("*")
        ).first()
        self._stretches = [_BoundaryRange(0, 0, 1, 0)]
        if n_ends:
            self._stretches.append(
                _BoundaryRange(first, last, n_ends, last.bit_length())
            )

    def shard_starts(self, n_shards: int) -> list[int]:
        """Return each shard's start offset, using any spare shards to split the largest ones."""
        cuts, unsplittable = [0, self._stretches[-1].last], set()
        while n_spare := n_shards + 1 - len(cuts):
            segments = [
                segment for segment in pairwise(cuts) if segment not in unsplittable
            ]
            if not segments:
                break
            inner_cuts = {
                segment: self._minimax_cuts(*segment, n_parts)[:-1]
                for segment, n_parts in _allocate_spare_shards(
                    segments, n_spare
                ).items()
            }
            unsplittable |= {
                segment for segment in inner_cuts if not inner_cuts[segment]
            }
            if all(inner_cuts.values()):
                cuts = sorted(chain(cuts, *inner_cuts.values()))
        return cuts[:-1]

    def _minimax_cuts(self, start: int, end: int, n_shards: int) -> list[int]:
        """Return the greedy shard end offsets for the smallest capacity that reaches ``end``."""

        def greedy_cuts(capacity: int) -> list[int]:
            cuts = [start]
            for _ in range(n_shards):
                cuts.append(self._furthest_end(min(cuts[-1] + capacity, end)))
            return sorted(set(cuts[1:]))

        while True:
            capacities = range(end - start + 1)
            cuts = greedy_cuts(
                bisect_left(
                    capacities, end, key=lambda capacity: greedy_cuts(capacity)[-1]
                )
            )
            unverified_cuts = [
                cut for cut in cuts if cut not in self._stretches[self._index(cut)][:2]
            ]
            if not unverified_cuts:
                return cuts
            self._explore_around(unverified_cuts)

    def _index(self, position: int) -> int:
        return bisect_right(self._stretches, position, key=attrgetter("first")) - 1

    def _furthest_end(self, limit: int) -> int:
        """Return the largest known or candidate group boundary at or before ``limit``."""
        boundary_range = self._stretches[self._index(limit)]
        if limit >= boundary_range.last:
            return boundary_range.last
        return boundary_range.first if boundary_range.is_explored else limit

    def _explore_around(self, positions: Sequence[int]) -> None:
        """Subdivide the ranges at and around ``positions`` in a single pass over the boundaries."""
        indexes = map(self._index, positions)
        nearby = {
            boundary_range
            for i in indexes
            for boundary_range in self._stretches[max(i - 2, 0) : i + 3]
        }
        unexplored = {
            boundary_range
            for boundary_range in nearby
            if not boundary_range.is_explored
        }
        extra_bits = max(
            (self._stretches_per_pass // len(unexplored)).bit_length() - 1, 2
        )
        prefixes_by_shift = defaultdict(list)
        for boundary_range in unexplored:
            prefixes_by_shift[boundary_range.shift].append(
                boundary_range.first >> boundary_range.shift
            )
        refined_shifts = (
            when(shiftright("end", shift).isin(prefixes), max(shift - extra_bits, 0))
            for shift, prefixes in prefixes_by_shift.items()
        )
        range_stats = (
            self._ends.withColumn("shift", coalesce(*refined_shifts))
            .where("shift IS NOT NULL")
            .groupBy("shift", expr("shiftright(`end`, shift)"))
            .agg(F.min("end"), F.max("end"), count("*"))
        )
        refined_ranges = [
            _BoundaryRange(*stats, shift) for shift, _, *stats in range_stats.collect()
        ]
        self._stretches = sorted(
            [*(set(self._stretches) - unexplored), *refined_ranges]
        )


def _allocate_spare_shards(
    segments: Sequence[tuple[int, int]], n_spare: int
) -> dict[tuple[int, int], int]:
    """Assign each spare shard to the segment with the largest average part size.

    Returns the number of parts for each segment that should be split.
    """
    heap = [(start - end, 1, start, end) for start, end in segments]
    heapq.heapify(heap)
    for _ in range(n_spare):
        _, n_parts, start, end = heap[0]
        heapq.heapreplace(
            heap, ((start - end) / (n_parts + 1), n_parts + 1, start, end)
        )
    return {(start, end): n_parts for _, n_parts, start, end in heap if n_parts > 1}
