"""NumPy and Arrow helpers for vectorized text processing on executors."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

SLICE_BYTES = 1 << 20

_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def lengths_to_run_ids(lengths: np.ndarray) -> np.ndarray:
    """Expand run lengths into the run index of each element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def find_equal_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs in which every column is constant."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose total size, excluding the last element, is below ``limit``."""
    for start, length in zip(*find_equal_runs(lengths_to_offsets(sizes)[:-1] // limit)):
        yield slice(int(start), int(start + length))


def byte_lengths(texts: pa.Array) -> np.ndarray:
    """Return the byte length of each text, or 0 for null."""
    return pc.binary_length(texts).fill_null(0).to_numpy()


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Null is treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def text_udf(
    func: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that processes about ``slice_bytes`` of text at a time.

    The first input column holds the text. Any other columns are sliced along with it.
    """

    def process_batches(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch if isinstance(batch, tuple) else (batch,)
            for row_slice in bounded_slices(byte_lengths(columns[0]), slice_bytes):
                yield func(*(column[row_slice] for column in columns))
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not inline the UDF into filters on its
    # result, which would evaluate it twice.
    return arrow_udf(process_batches, return_type).asNondeterministic()


@dataclass(frozen=True)
class TokenizedTexts:
    """A batch of texts split into words on ASCII whitespace.

    ``data`` holds every word followed by one space, ``starts`` holds the byte offsets of the words
    in ``data``, and ``firsts`` holds the word offsets of the texts. Both include an end offset.
    """

    data: np.ndarray
    starts: np.ndarray
    firsts: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> TokenizedTexts:
        """Split strings or UTF-8 bytes into words. Null texts have no words."""
        data, offsets = flatten_bytes(texts)
        data = np.insert(data, offsets[1:], _SPACE)
        is_whitespace = (data == _SPACE) | ((data >= 0x09) & (data <= 0x0D))
        is_word_end = np.zeros_like(is_whitespace)
        is_word_end[1:] = is_whitespace[1:] & ~is_whitespace[:-1]
        ends = np.flatnonzero(is_word_end)
        data[ends] = _SPACE
        data = data[is_word_end | ~is_whitespace]
        starts = np.concatenate([[0], np.flatnonzero(data == _SPACE) + 1])
        return cls(
            data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.firsts)

    @property
    def lengths(self) -> np.ndarray:
        """The byte length of each word."""
        return np.diff(self.starts) - 1

    def phrases(
        self, word_offsets: np.ndarray, word_counts: np.ndarray
    ) -> Iterator[bytes]:
        """Yield the space-joined words of each span, given its word offset and word count."""
        data = self.data.tobytes()
        starts = self.starts[word_offsets]
        ends = np.maximum(self.starts[word_offsets + word_counts] - 1, starts)
        return (
            data[start:end] for start, end in zip(memoryview(starts), memoryview(ends))
        )

    def codes(self) -> np.ndarray:
        """Dictionary-encode the words. Two words share a code if and only if they are equal."""
        return (
            binary_array(self.data, self.starts).dictionary_encode().indices.to_numpy()
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word, deterministic across tasks."""
        lengths = self.lengths
        hashes = mix64(self.heads(8))
        long_word_idx = np.flatnonzero(lengths > 8)
        n_extra_blocks = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_extra_blocks)
        offsets = 8 * concat_ranges(np.ones_like(long_word_idx), n_extra_blocks)
        blocks = self._load(
            self.starts[word_idx] + offsets, np.minimum(lengths[word_idx] - offsets, 8)
        )
        np.add.at(hashes, word_idx, mix64(blocks + mix64(offsets.astype(np.uint64))))
        return hashes

    def heads(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` (at most 8) of each word as a little-endian integer."""
        return self._load(self.starts[:-1], np.minimum(self.lengths, n_bytes))

    def _load(self, starts: np.ndarray, n_bytes: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        return sliding_windows[starts] & _LOW_BYTE_MASKS[n_bytes]
