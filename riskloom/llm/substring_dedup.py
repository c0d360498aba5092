"""Exact substring deduplication by partitioning word windows into super-k-mers.

A window's minimiser is the smallest hash of its n-grams, so equal windows have equal minimisers.
Consecutive windows usually share a minimiser and are shuffled to its bucket as one compressed
string, a super-k-mer. This cuts the shuffle volume from about 50x the text size to about 3x. Within
a bucket, sorting the windows word by word makes duplicates adjacent. Hashes are used only for
partitioning, never to decide whether windows are equal.

A bucket too large for one task is split into parts. A window that matches an earlier one in the
same part is a confirmed duplicate, and the earlier window represents it from then on. Only the
unresolved windows go to the next round, which uses longer, more selective n-grams. In the last
round the n-gram is the whole window, and a bucket holds only the occurrences of that window left
unresolved by the earlier parts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import zstandard
from numpy.lib.stride_tricks import sliding_window_view
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    sqrt,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    SLICE_BYTES,
    TokenizedTexts,
    bounded_slices,
    byte_lengths,
    find_equal_runs,
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    mix64,
    text_udf,
)
from riskloom.llm.frames import (
    shuffle_partitions,
    store,
    unique_column_name,
    with_struct_fields,
)

MINIMISER_WORDS = 6
BUCKET_ROWS = 4096
MAX_RUN_WINDOWS = 64
MIN_HOT_ROWS = 256

# Sampling only determines the salted buckets and the compression dictionary, not the results.
_SAMPLED_TEXTS_PER_TASK = 20
_DICTIONARY_ROWS = 2000
_DICTIONARY_BYTES = 110_000

_PASSAGE_SCHEMA = "id long, text_hash long, start long, n_words long, text binary"
_SUPER_KMER_SCHEMA = (
    "minimiser long, part long, id long, text_hash long, start long, packed binary"
)


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, bucket_rows: int = BUCKET_ROWS
) -> DataFrame:
    """Remove every word covered by a window that also occurs in a document with a smaller id.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (zero-based word positions, end exclusive)
    and ``kept_text`` (the remaining words, joined by single spaces). Words are compared without
    normalisation, and windows are matched against the original input. Nothing is removed from null
    or empty texts, or from texts shorter than the window. Null ids sort last. Matches within one
    text, or between rows with the same id, do not count as duplicates.
    """
    key_col = unique_column_name(documents, "key")
    spans_col = unique_column_name(documents, "spans")
    spans_by_document = (
        _find_repeated_spans(documents, window, bucket_rows)
        .groupBy(struct("id", "text_hash").alias(key_col))
        .agg(collect_set(struct("start", "n_words")).alias(spans_col))
    )
    joined = documents.withColumn(key_col, struct(*_document_key_columns())).join(
        spans_by_document, key_col, "left"
    )
    remove_spans_udf = text_udf(
        _remove_spans,
        "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, "
        "kept_text string",
    )
    return with_struct_fields(joined, remove_spans_udf("text", spans_col)).drop(
        key_col, spans_col
    )


def _document_key_columns() -> list[Column]:
    """Return the document sort key and a hash that distinguishes texts sharing an id."""
    sort_key = coalesce(col("doc_id").cast("long"), lit(2**63 - 1))
    return [sort_key.alias("id"), xxhash64("text").alias("text_hash")]


def _find_repeated_spans(
    documents: DataFrame, window: int, bucket_rows: int
) -> DataFrame:
    """Return possibly overlapping spans that together cover all duplicate windows."""
    passages = documents.select(
        *_document_key_columns(),
        lit(0).alias("start"),
        col("text").cast("binary").alias("text"),
    )
    spans = []
    for ngram_size in sorted({min(MINIMISER_WORDS, window), (window + 1) // 2, window}):
        round_config = _RoundConfig(window, ngram_size, bucket_rows)
        routing = _plan_routing(passages, round_config)
        classified = store(
            passages.mapInArrow(
                partial(_split_into_super_kmers, round_config, routing),
                _SUPER_KMER_SCHEMA,
            )
            .repartition("minimiser", "part")
            .sortWithinPartitions("minimiser")
            .mapInArrow(partial(_scan_buckets, round_config, routing), _PASSAGE_SCHEMA)
        )
        spans.append(classified.where("text IS NULL").drop("text"))
        passages = classified.where("text IS NOT NULL")
        if passages.isEmpty():
            break
    return reduce(DataFrame.union, spans)


@dataclass(frozen=True)
class _RoundConfig:
    window: int
    phrase: int
    bucket_rows: int

    @property
    def is_last(self) -> bool:
        return self.phrase == self.window


@dataclass(frozen=True)
class _RoutingPlan:
    """The number of salted parts per hot minimiser, and the zstd compression dictionary."""

    parts: dict[int, int]
    dictionary: bytes = b""

    def packer(self) -> zstandard.ZstdCompressor:
        return zstandard.ZstdCompressor(
            dict_data=self._dictionary(), write_dict_id=False
        )

    def unpacker(self) -> zstandard.ZstdDecompressor:
        return zstandard.ZstdDecompressor(dict_data=self._dictionary())

    def part_of(self, minimisers: np.ndarray, salts: np.ndarray) -> np.ndarray:
        """Return each row's part number: 0 for unsalted buckets, otherwise starting at 1."""
        hot_rows = np.flatnonzero(np.isin(minimisers, list(self.parts)))
        n_parts = np.array(
            [self.parts[key] for key in minimisers[hot_rows].tolist()], np.uint64
        )
        parts = np.zeros(len(minimisers), np.int64)
        parts[hot_rows] = 1 + mix64(salts[hot_rows].astype(np.uint64)) % n_parts
        return parts

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )


def _plan_routing(passages: DataFrame, counting: _RoundConfig) -> _RoutingPlan:
    """Sample the passages to choose the buckets to salt and train the compression dictionary.

    Only buckets estimated to exceed half of a task's rows are salted, so at most two per task.
    """
    default_plan = _RoutingPlan({})
    n_tasks = shuffle_partitions(passages)
    fraction = min(1.0, _SAMPLED_TEXTS_PER_TASK * n_tasks / max(passages.count(), 1))
    sample = passages.sample(fraction, seed=0).mapInArrow(
        partial(_split_into_super_kmers, counting, default_plan), _SUPER_KMER_SCHEMA
    )
    sample = store(sample)
    n_sampled = sample.count()

    parts = {}
    if not counting.is_last:
        hot_threshold = max(n_sampled / (2 * n_tasks), MIN_HOT_ROWS * fraction)
        # Each part forwards one text to the next round, so sqrt(n_texts) parts balance both rounds.
        n_texts = (
            count("*") * count_distinct("id") / count_distinct("id", "start") / fraction
        )
        bucket_sizes = sample.groupBy("minimiser").agg(
            count("*").alias("n"), ceil(sqrt(n_texts))
        )
        parts = {
            key: min(n, n_tasks)
            for key, _, n in bucket_sizes.where(col("n") > hot_threshold).collect()
        }

    short_kmers = sample.where(length("packed") < 2048).select("packed")
    examples = short_kmers.orderBy(xxhash64("packed")).take(_DICTIONARY_ROWS)
    if len(examples) < _DICTIONARY_ROWS:
        return _RoutingPlan(parts)
    decompressor = default_plan.unpacker()
    texts = [decompressor.decompress(row.packed)[:4096] for row in examples]
    dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, texts, k=200, d=6)
    return _RoutingPlan(parts, dictionary.as_bytes())


def _split_into_super_kmers(
    counting: _RoundConfig, routing: _RoutingPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Split passages into compressed super-k-mers."""
    compress = routing.packer().compress
    partition_id = TaskContext.get().partitionId()
    for batch in batches:
        for row_slice in bounded_slices(byte_lengths(batch["text"]), SLICE_BYTES):
            words = TokenizedTexts.split(batch["text"][row_slice])
            row_ids, window_starts = _enumerate_windows(
                words.firsts[:-1], words.counts, counting.window
            )
            if len(window_starts) == 0:
                continue
            minimisers = _compute_minimisers(words, counting)[window_starts]
            run_starts, lengths = find_equal_runs(row_ids, minimisers)
            segment_ids = (
                concat_ranges(np.zeros_like(run_starts), lengths) // MAX_RUN_WINDOWS
            )
            run_starts, lengths = find_equal_runs(row_ids, minimisers, segment_ids)
            source = _source_positions(
                batch[row_slice],
                row_ids[run_starts],
                window_starts[run_starts] - words.firsts[row_ids[run_starts]],
            )
            super_kmers = words.phrases(
                window_starts[run_starts], lengths + counting.window - 1
            )
            salts = source["id"] ^ source["text_hash"] ^ (partition_id << 32)
            yield pa.record_batch(
                {
                    "minimiser": minimisers[run_starts],
                    "part": routing.part_of(minimisers[run_starts], salts),
                    **source,
                    "packed": pa.array(
                        [compress(kmer) for kmer in super_kmers], pa.binary()
                    ),
                }
            )


def _enumerate_windows(
    text_starts: np.ndarray, word_counts: np.ndarray, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and first word index of every sliding window."""
    n_windows = np.maximum(word_counts - window + 1, 0)
    return lengths_to_run_ids(n_windows), concat_ranges(text_starts, n_windows)


def _source_positions(
    batch: pa.RecordBatch, row_ids: np.ndarray, word_offsets: np.ndarray
) -> dict[str, np.ndarray]:
    """Map word offsets within the given rows to source document keys and word positions."""
    source = {
        name: batch[name].to_numpy()[row_ids] for name in ("id", "text_hash", "start")
    }
    return source | {"start": source["start"] + word_offsets}


def _compute_minimisers(words: TokenizedTexts, counting: _RoundConfig) -> np.ndarray:
    """Compute the partition key of the window at each word, using only that window's words.

    In the last round, periodic text would produce one row per window, all skewed into a few
    buckets. Periodic windows therefore use half-length n-grams, so rotations share a minimiser.
    """
    hashes, window = words.hashes(), counting.window
    minimisers = _min_phrase_hashes(hashes, window, counting.phrase)
    if not counting.is_last:
        return minimisers
    periodic_minimisers = _min_phrase_hashes(hashes, window, (window + 1) // 2)
    return np.where(_is_periodic(hashes, window), periodic_minimisers, minimisers)


def _is_periodic(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return whether the window at each word has a period of at most half its length."""
    periodic = np.zeros(len(hashes) - window + 1, bool)
    for period in range(1, window // 2 + 1):
        cumulative_mismatches = lengths_to_offsets(hashes[period:] != hashes[:-period])
        periodic |= (
            cumulative_mismatches[window - period :]
            == cumulative_mismatches[: len(periodic)]
        )
    return periodic


def _min_phrase_hashes(hashes: np.ndarray, window: int, ngram_size: int) -> np.ndarray:
    """Return the minimum n-gram hash in the window starting at each word."""
    ngram_hashes = np.zeros(len(hashes) - ngram_size + 1, np.uint64)
    for position in range(ngram_size):
        ngram_hashes *= 0x9E3779B97F4A7C15
        ngram_hashes += hashes[position : position + len(ngram_hashes)]
    min_hashes = mix64(ngram_hashes)
    n_covered = 1
    n_ngrams = window - ngram_size + 1
    while n_covered < n_ngrams:
        step = min(n_covered, n_ngrams - n_covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes.view(np.int64)


def _scan_buckets(
    counting: _RoundConfig, routing: _RoutingPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Scan sorted super-k-mers for duplicate spans (null text) and unresolved passages (with text)."""
    decompress = routing.unpacker().decompress
    for chunk, is_partial in _bucket_chunks(counting, batches):
        ids = chunk["id"].to_numpy()
        bucket_starts, bucket_sizes = find_equal_runs(chunk["minimiser"].to_numpy())
        has_multiple_ids = np.minimum.reduceat(
            ids, bucket_starts
        ) < np.maximum.reduceat(ids, bucket_starts)
        is_candidate = is_partial | np.repeat(has_multiple_ids, bucket_sizes)
        if is_candidate.any():
            classified = _classify_windows(
                chunk.filter(is_candidate),
                is_partial[is_candidate],
                decompress,
                counting.window,
            )
            distinct = classified.group_by(
                classified.column_names, use_threads=False
            ).aggregate([])
            yield from distinct.to_batches()


def _classify_windows(
    chunk: pa.RecordBatch,
    is_partial: np.ndarray,
    decompress: Callable[[bytes], bytes],
    window: int,
) -> pa.Table:
    """Return runs of duplicate or unresolved windows, sorting each distinct super-k-mer only once."""
    ids = chunk["id"].to_numpy()
    packed = chunk["packed"].dictionary_encode()
    kmer_indices = packed.indices.to_numpy()
    words = TokenizedTexts.split(
        pa.array([decompress(kmer) for kmer in packed.dictionary.to_pylist()])
    )
    min_ids = np.full(len(packed.dictionary), ids.max())
    np.minimum.at(min_ids, kmer_indices, ids)
    row_ids, window_starts = _enumerate_windows(
        words.firsts[kmer_indices], words.counts[kmer_indices], window
    )
    is_duplicate = (
        _min_id_per_window(words, min_ids, window)[window_starts] < ids[row_ids]
    )

    run_starts, lengths = find_equal_runs(row_ids, is_duplicate)
    should_emit = is_duplicate[run_starts] | is_partial[row_ids[run_starts]]
    run_starts = run_starts[should_emit]
    n_words = lengths[should_emit] + window - 1
    texts = pa.array(
        list(words.phrases(window_starts[run_starts], n_words)),
        pa.binary(),
        is_duplicate[run_starts],
    )
    source = _source_positions(
        chunk,
        row_ids[run_starts],
        window_starts[run_starts] - words.firsts[kmer_indices[row_ids[run_starts]]],
    )
    return pa.table(source | {"n_words": n_words, "text": texts})


def _bucket_chunks(
    counting: _RoundConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield bounded, bucket-aligned chunks, each with a mask of the rows whose bucket was split."""
    buffer, oversized_keys = None, []

    def with_partial_mask(chunk: pa.RecordBatch) -> tuple[pa.RecordBatch, np.ndarray]:
        is_split = np.isin(chunk["minimiser"].to_numpy(), oversized_keys)
        return chunk, is_split | (chunk["part"].to_numpy() > 0)

    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while len(buffer) > counting.bucket_rows:
            keys = buffer["minimiser"].to_numpy()
            end = np.searchsorted(keys, keys[counting.bucket_rows])
            if end == 0 and counting.is_last:
                end = np.searchsorted(keys, keys[0], "right")
            elif end == 0:
                end, oversized_keys = counting.bucket_rows, keys[:1]
            if end == len(buffer):
                break
            yield with_partial_mask(buffer[:end])
            buffer = buffer[end:]
    if buffer:
        yield with_partial_mask(buffer)


def _min_id_per_window(
    words: TokenizedTexts, ids: np.ndarray, window: int
) -> np.ndarray:
    """Group equal windows by sorting, and return each window's minimum id, indexed by first word."""
    row_ids, window_starts = _enumerate_windows(words.firsts[:-1], words.counts, window)
    windows = sliding_window_view(words.codes(), window)[window_starts]
    order = np.argsort(
        windows.view(f"V{windows.itemsize * window}").ravel(), kind="stable"
    )
    windows = windows[order]
    group_starts = np.flatnonzero(
        np.concatenate([[True], (windows[1:] != windows[:-1]).any(axis=1)])
    )
    group_min_ids = np.minimum.reduceat(ids[row_ids[order]], group_starts)
    min_ids = np.empty(words.firsts[-1], np.int64)
    min_ids[window_starts[order]] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(order))
    )
    return min_ids


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(texts)
    flat_spans = spans.flatten()
    row_ids = lengths_to_run_ids(words.counts)
    span_starts = words.firsts[
        lengths_to_run_ids(spans.value_lengths().fill_null(0).to_numpy())
    ]
    span_starts = span_starts + flat_spans.field("start").to_numpy()
    is_removed = np.zeros(len(row_ids), bool)
    is_removed[concat_ranges(span_starts, flat_spans.field("n_words").to_numpy())] = (
        True
    )

    run_starts, lengths = find_equal_runs(row_ids, is_removed)
    run_starts, lengths = (
        run_starts[is_removed[run_starts]],
        lengths[is_removed[run_starts]],
    )
    positions = run_starts - words.firsts[row_ids[run_starts]]
    merged_spans = pa.StructArray.from_arrays(
        [positions, positions + lengths], ["start", "end"]
    )

    word_sizes = words.lengths + 1
    kept_words = TokenizedTexts(
        words.data[np.repeat(~is_removed, word_sizes)],
        lengths_to_offsets(word_sizes[~is_removed]),
        lengths_to_offsets(~is_removed)[words.firsts],
    )
    kept_texts = pa.array(
        list(kept_words.phrases(kept_words.firsts[:-1], kept_words.counts)), pa.binary()
    )
    return pa.StructArray.from_arrays(
        [
            words.counts,
            words.counts - kept_words.counts,
            pa.ListArray.from_arrays(
                np.searchsorted(run_starts, words.firsts), merged_spans
            ),
            kept_texts.view(pa.string()),
        ],
        ["n_words", "n_removed", "removed_spans", "kept_text"],
    )
