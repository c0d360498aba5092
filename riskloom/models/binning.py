"""Feature binning, which gives MLlib the input format it trains trees on fastest.

MLlib validates, samples and bins its input on every fit, at a cost that grows with the number of
stored and distinct values, and it rejects missing values. Features are therefore binned once for
all fits and passed as sparse vectors that omit each feature's default (zero or missing) bin.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, xxhash64

from riskloom.models.scoring import to_matrix
from riskloom.models.trees import Batch
from riskloom.operators.features import FEATURES_COL, FeatureFrame

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bin edges are computed from a histogram of all values. These settings determine its capacity.
_BUCKETS_PER_BIN = 16
_MIN_BUCKETS = 1024

# The float32 range. Its lower bound is the bin edge that separates missing values from the rest.
FLOAT32_MAX = float(np.finfo(np.float32).max)
FLOAT32_MIN = -FLOAT32_MAX

# Binary column of a row's bin indices: one byte per feature, or more if there are over 256 bins.
BINNED = "binned"

_SPARSE_VECTOR = 0
_VECTOR_FIELDS = VectorUDT.sqlType().names
_SKETCH_SCHEMA = (
    "slot long, keys array<int>, counts array<double>, shift long, "
    "zeros_over_missing long, fingerprint long"
)


@dataclass(frozen=True)
class Bins:
    """Bin edges of one feature. Bin n holds values up to ``edges[n]``; bin 0 holds missing values.

    Vectors store bin indices relative to ``origin``. Features that are equal in every row have the
    same ``fingerprint``.
    """

    edges: tuple[float, ...] = (FLOAT32_MIN,)
    origin: int = 0
    fingerprint: int = 0

    def encode(self, values: np.ndarray) -> np.ndarray:
        """Return the bin index of each value, relative to ``origin``."""
        return np.searchsorted(self.edges, np.fmax(values, FLOAT32_MIN)) - self.origin

    def decode(self, encoded: np.ndarray) -> np.ndarray:
        """Map each encoded bin to a representative value that splits like the values in the bin."""
        return np.append(self.edges, np.inf)[encoded + self.origin]

    def threshold(self, encoded: float) -> float:
        """Convert a split threshold on encoded bins to the equivalent threshold on raw values."""
        return self.edges[math.floor(encoded) + self.origin]


@dataclass(frozen=True)
class _QuantileSketch:
    """A mergeable quantile sketch of one feature whose result does not depend on merge order.

    Values are counted by their order-preserving float32 integer key, with ``shift`` low bits
    dropped: none while the distinct values fit, and otherwise as few as necessary.
    """

    keys: np.ndarray
    counts: np.ndarray
    shift: int
    zeros_over_missing: int
    fingerprint: int

    @classmethod
    def of(cls, values: np.ndarray, row_hashes: np.ndarray) -> _QuantileSketch:
        is_missing = np.isnan(values)
        keys = _flip_negatives(np.where(is_missing, np.nan, values + 0).view(np.int32))
        hashes = (row_hashes ^ keys) * 0x2545F4914F6CDD1D
        return cls(
            *np.unique(keys[~is_missing], return_counts=True),
            shift=0,
            zeros_over_missing=int(
                np.count_nonzero(values == 0) - np.count_nonzero(is_missing)
            ),
            fingerprint=int(
                np.bitwise_xor.reduce((hashes ^ hashes >> 32) * 0x2545F4914F6CDD1D)
            ),
        )

    @classmethod
    def merge(
        cls, parts: Sequence[_QuantileSketch], max_buckets: int
    ) -> _QuantileSketch:
        shift = max(part.shift for part in parts)
        keys = np.concatenate(
            [np.int32(part.keys) >> shift - part.shift for part in parts]
        )
        keys, bucket_ids = np.unique(keys, return_inverse=True)
        while np.count_nonzero(np.diff(keys)) >= max_buckets:
            keys, shift = keys >> 1, shift + 1
        keys, merged_ids = np.unique(keys, return_inverse=True)
        return cls(
            keys,
            np.bincount(
                merged_ids[bucket_ids], np.concatenate([part.counts for part in parts])
            )
            + 0.0,
            shift,
            sum(part.zeros_over_missing for part in parts),
            int(np.bitwise_xor.reduce([part.fingerprint for part in parts])),
        )

    def bins(self, max_bins: int) -> Bins:
        midpoints = (self.keys << self.shift) + (1 << self.shift) // 2
        values = _flip_negatives(midpoints.clip(-0x7F800000, 0x7F7FFFFF)).view(
            np.float32
        )
        edges = (FLOAT32_MIN, *equal_frequency_edges(values, self.counts, max_bins - 1))
        origin = int(np.searchsorted(edges, 0.0)) if self.zeros_over_missing > 0 else 0
        return Bins(edges, origin, self.fingerprint)


def fit_bins(data: FeatureFrame, max_bins: int) -> list[Bins]:
    """Compute at most ``max_bins`` bins per feature in a single pass over all values.

    Each core shuffles only one bounded-size sketch per feature. Values are cast to float32, which
    merges sums that differ only because of summation order.
    """

    def accumulate(
        sketches: dict[int, _QuantileSketch], slot: int, part: _QuantileSketch
    ) -> None:
        parts = [sketches[slot], part] if slot in sketches else [part]
        sketches[slot] = _QuantileSketch.merge(
            parts, max(_BUCKETS_PER_BIN * max_bins, _MIN_BUCKETS)
        )

    def to_record_batches(results: Mapping[int, object]) -> list[pa.RecordBatch]:
        rows = [{"slot": slot, **vars(result)} for slot, result in results.items()]
        return pa.Table.from_pylist(rows).to_batches()

    def build_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = {}
        for batch in batches:
            with np.errstate(over="ignore"):
                columns = to_matrix(batch[FEATURES_COL]).T.astype(np.float32, order="C")
            for slot, values in enumerate(columns):
                accumulate(
                    sketches, slot, _QuantileSketch.of(values, batch["row"].to_numpy())
                )
        yield from to_record_batches(sketches)

    def merge_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketches = {}
        for batch in batches:
            for slot, *fields in batch.to_pandas().itertuples(index=False):
                accumulate(sketches, slot, _QuantileSketch(*fields))
        yield from to_record_batches(
            {slot: sketch.bins(max_bins) for slot, sketch in sketches.items()}
        )

    bins_df = (
        data.rows.select(xxhash64(*data.id_columns).alias("row"), FEATURES_COL)
        .coalesce(data.rows.sparkSession.sparkContext.defaultParallelism)
        .mapInArrow(build_sketches, _SKETCH_SCHEMA)
        .repartition("slot")
        .mapInArrow(
            merge_sketches,
            "slot long, edges array<double>, origin long, fingerprint long",
        )
    )
    bins = [Bins()] * len(data.features)
    for slot, edges, origin, fingerprint in bins_df.collect():
        bins[slot] = Bins(tuple(edges), origin, fingerprint)
    return bins


def equal_frequency_edges(
    values: Sequence[float], counts: Sequence[int], n_bins: int
) -> list[float]:
    """Return edges for at most ``n_bins`` equal-frequency bins, midway between distinct values.

    Each value's count is capped at one bin's share, so that a very frequent value does not use up
    the bins available to the other values.
    """
    distinct, inverse = np.unique(
        np.clip(np.float64(values), FLOAT32_MIN, FLOAT32_MAX), return_inverse=True
    )
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= n_bins:
        return midpoints.tolist()
    value_counts = np.bincount(inverse, counts)
    cumulative_counts = np.minimum(
        value_counts, math.ceil(value_counts.sum() / n_bins)
    ).cumsum()
    bins_filled = cumulative_counts[:-1] * n_bins // cumulative_counts[-1]
    return midpoints[np.diff(bins_filled, prepend=0) > 0].tolist()


def deduplicate_slots(slots: Sequence[int], bins: Sequence[Bins]) -> list[int]:
    """Return the slots in ascending order, dropping features that duplicate an earlier one.

    A duplicate adds no candidate splits, and duplicates can make up a quarter of a table that
    computes every statistic for every indicator.
    """
    return sorted(
        {bins[slot].fingerprint: slot for slot in sorted(slots, reverse=True)}.values()
    )


def binned_vector(bins: Mapping[int, Bins]) -> Column:
    """Return a sparse vector column of encoded bins for the slots in ``bins``, in that order."""

    @arrow_udf(VectorUDT())
    def encode(arrays: pa.Array) -> pa.Array:
        values = to_matrix(arrays).T[list(bins)]
        encoded = [
            feature.encode(column) for feature, column in zip(bins.values(), values)
        ]
        return _to_sparse_vectors(np.array(encoded, np.int32).T.copy())

    return encode(FEATURES_COL)


def shuffle_as_bytes(
    df: DataFrame,
    vector: Column,
    bins: Mapping[int, Bins],
    shuffle_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Shuffle and sort rows with ``shuffle_fn``, then add the binned vector as column ``vector``.

    A sparse vector takes twelve bytes per value, so it is packed into the ``BINNED`` column for
    the shuffle. That column is kept in the output.
    """

    @arrow_udf("binary")
    def to_bytes(vectors: pa.Array) -> pa.Array:
        return pa.array(
            [row.tobytes() for row in _to_bin_matrix(vectors, bins)], pa.binary()
        )

    return with_vectors(shuffle_fn(df.withColumn(BINNED, to_bytes(vector))), bins)


def with_vectors(
    df: DataFrame, bins: Mapping[int, Bins], slots: Sequence[int] | None = None
) -> DataFrame:
    """Unpack ``BINNED`` into a ``vector`` column of encoded bins for ``slots`` (default: all)."""
    index_by_slot = {slot: index for index, slot in enumerate(bins)}
    indices = [index_by_slot[slot] for slot in slots or bins]

    @arrow_udf(VectorUDT())
    def to_vectors(binned: pa.Array) -> pa.Array:
        encoded = (
            _to_bin_matrix(binned, bins).take(indices, axis=1) - _origins(bins)[indices]
        )
        return _to_sparse_vectors(encoded)

    return df.withColumn("vector", to_vectors(BINNED))


def goes_left_sql(bins: Mapping[int, Bins]) -> Callable[[int, float], str]:
    """Return a builder of SQL predicates: a slot's bin in ``BINNED`` is at most an encoded bin."""
    byte_width = _bin_dtype(bins).itemsize
    offsets = {slot: index * byte_width + 1 for index, slot in enumerate(bins)}

    def build_predicate(slot: int, encoded: float) -> str:
        max_bin = math.floor(encoded) + bins[slot].origin
        return f"substring({BINNED}, {offsets[slot]}, {byte_width}) <= X'{max_bin:0{2 * byte_width}x}'"

    return build_predicate


def unbinned_batch(
    binned: pa.Array, bins: Mapping[int, Bins], slots: Sequence[int]
) -> Batch:
    """Decode ``slots`` of binned rows into representative values that split like the originals."""
    bin_indices = dict(zip(bins, _to_bin_matrix(binned, bins).T))
    encoded = {
        slot: bin_indices[slot].astype(np.int32) - bins[slot].origin for slot in slots
    }
    return Batch(
        len(binned),
        {slot: bins[slot].decode(column) for slot, column in encoded.items()},
    )


def _to_bin_matrix(binned: pa.Array, bins: Mapping[int, Bins]) -> np.ndarray:
    """Convert ``BINNED`` bytes or unwrapped ``binned_vector`` rows to a matrix of 0-based bins."""
    dtype, origins = _bin_dtype(bins), _origins(bins)
    if not pa.types.is_struct(binned.type):
        return np.frombuffer(b"".join(binned.to_pylist()), dtype).reshape(-1, len(bins))
    matrix = np.tile(origins.astype(dtype), (len(binned), 1))
    row_indices, col_indices, encoded = _sparse_entries(binned)
    matrix[row_indices, col_indices] = encoded + origins[col_indices]
    return matrix


def _bin_dtype(bins: Mapping[int, Bins]) -> np.dtype:
    """Return the smallest dtype for bin indices, big-endian so that bytes sort numerically."""
    max_bin = max(len(feature.edges) for feature in bins.values())
    return np.min_scalar_type(max_bin).newbyteorder(">")


def _origins(bins: Mapping[int, Bins]) -> np.ndarray:
    return np.array([feature.origin for feature in bins.values()], np.int32)


def _to_sparse_vectors(matrix: np.ndarray) -> pa.Array:
    is_nonzero = matrix != 0
    offsets = np.append(0, is_nonzero.sum(axis=1).cumsum()).astype(np.int32)
    field_arrays = [
        np.full(len(matrix), _SPARSE_VECTOR, np.int8),
        np.full(len(matrix), matrix.shape[1], np.int32),
        pa.ListArray.from_arrays(offsets, is_nonzero.nonzero()[1].astype(np.int32)),
        pa.ListArray.from_arrays(offsets, matrix[is_nonzero].astype(float)),
    ]
    return pa.StructArray.from_arrays(field_arrays, _VECTOR_FIELDS)


def _sparse_entries(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row indices, column indices and values of the stored entries (COO format)."""
    indices = vectors.field("indices")
    values = vectors.field("values")
    row_indices = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
    return row_indices, indices.flatten().to_numpy(), values.flatten().to_numpy()


def _flip_negatives(bits: np.ndarray) -> np.ndarray:
    """Map float32 bit patterns to order-preserving integers. The mapping is its own inverse."""
    return bits ^ ((bits >> 31) & 0x7FFFFFFF)
