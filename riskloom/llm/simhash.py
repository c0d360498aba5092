"""Near-duplicate detection: connected components of SimHash fingerprints by Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, isnull, min_by, struct

from riskloom.llm.arrays import (
    TokenizedTexts,
    lengths_to_run_ids,
    concat_ranges,
    text_udf,
)
from riskloom.llm.components import connected_components
from riskloom.llm.frames import document_key, join_skewed, store, unique_column_name
from riskloom.llm.hamming import find_hamming_edges

SHINGLE_SEED = 42

_BITS_OF_BYTE = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(np.float64)


def simhash(text: Column | str, shingle_words: int) -> Column:
    """Compute the 64-bit SimHash: a bit is set if over half of the shingles' XXH64 hashes set it.

    Shingles are word n-grams, ASCII-lowercased and joined by single spaces, including duplicates.
    A text shorter than ``shingle_words`` is one shingle. Null texts and texts without words have
    fingerprint 0.
    """
    return text_udf(partial(_compute_fingerprints, shingle_words), "long")(text)


def near_duplicate_groups(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` per row, ignoring other columns.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. Texts without words get no special treatment, and
    duplicate rows are preserved. Null ids sort last, so ``component_id`` is null only if the
    component has no other id.
    """
    fingerprints, groups = _cluster_fingerprints(documents, shingle_words, max_distance)
    return join_skewed(fingerprints, groups, ["fingerprint"], "key", "size").select(
        "key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep exactly one unmodified row per near-duplicate group, choosing the smallest id."""
    _, groups = _cluster_fingerprints(documents, shingle_words, max_distance)
    key_col = unique_column_name(documents, "key")
    canonical_keys = groups.where("first = own_first").select(
        col("first").alias(key_col)
    )
    # Duplicate rows are combined map-side, and the join reuses that shuffle.
    deduplicated = documents.withColumn(key_col, document_key()).dropDuplicates(
        [key_col]
    )
    return deduplicated.join(canonical_keys, key_col, "left_semi").drop(key_col)


def _cluster_fingerprints(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's fingerprint, and each fingerprint's own and component-wide minimum key.

    Fingerprints are deduplicated first, so the Hamming search processes each only once.
    """
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    fingerprints = store(documents.select(document_key().alias("key"), fingerprint))
    distinct = fingerprints.groupBy("fingerprint").agg(
        count("*").alias("size"), _min_document_key("key").alias("own_first")
    )
    distinct = store(distinct)
    edges = find_hamming_edges(
        distinct.select(col("fingerprint").alias("id")), max_distance
    )
    labels = connected_components(edges).withColumnRenamed("node", "fingerprint")
    members = store(labels.join(distinct.drop("size"), "fingerprint"))
    components = members.groupBy("component").agg(
        count("*").alias("size"), _min_document_key("own_first").alias("first")
    )
    members = join_skewed(
        members, store(components), ["component"], "fingerprint", "size"
    )
    groups = distinct.join(
        members.select("fingerprint", "first"), "fingerprint", "left"
    )
    return fingerprints, store(
        groups.withColumn("first", coalesce("first", "own_first"))
    )


def _min_document_key(key_col: str) -> Column:
    return min_by(key_col, struct(isnull(f"{key_col}.doc_id"), key_col))


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    word_counts = words.counts
    n_shingles = np.maximum(word_counts - shingle_words + 1, word_counts > 0)
    row_ids = lengths_to_run_ids(n_shingles)
    shingles = words.phrases(
        concat_ranges(words.firsts[:-1], n_shingles),
        np.minimum(word_counts, shingle_words)[row_ids],
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), "<u8"
    )
    bin_offsets = row_ids * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel())
