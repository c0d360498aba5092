"""Exact deduplication using most-significant-digit (MSD) radix partitioning of the text.

All documents start in one group. Each iteration splits the unresolved groups by their next chunk
of bytes (the radix digit), and a group is resolved once it has a single document or its texts are
exhausted. Equality is therefore based on the bytes themselves, never on a hash. Most documents are
resolved in the first iteration, and since each chunk is eight times the size of the previous one,
a 1 GB text takes nine iterations.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    decode,
    length,
    lit,
    monotonically_increasing_id,
    struct,
    substring,
    translate,
    when,
)

from riskloom.llm.frames import join_skewed, store, unpack_struct

INITIAL_CHUNK_BYTES = 256
CHUNK_GROWTH_FACTOR = 8


def ascii_lower(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def group_exact_duplicates(
    docs: DataFrame,
    ignore_case: bool = True,
    keep_text: bool = True,
    first_digit_bytes: int = INITIAL_CHUNK_BYTES,
) -> DataFrame:
    """Group documents with identical text, adding ``keep_id``, ``group_size`` and ``kept``.

    The row with the largest ``doc_id`` in each group is marked ``kept``. ``ignore_case`` applies
    to ASCII letters only. Null text equals empty text, and null ids sort lowest. Fully duplicate
    rows each count towards ``group_size``, and exactly one row per group is kept. If ``keep_text``
    is false, ``text`` is omitted from the result and is no longer stored once a row is resolved.
    """
    resolved_df = _radix_partition(docs, ignore_case, keep_text, first_digit_bytes)
    output_cols = {name: col(name) for name in ("keep_id", "group_size", "kept")}
    return unpack_struct(resolved_df, "document", **output_cols)


def drop_exact_duplicates(docs: DataFrame, ignore_case: bool = True) -> DataFrame:
    """Return the rows that ``group_exact_duplicates`` keeps, with their original columns."""
    resolved_df = _radix_partition(docs, ignore_case, True, INITIAL_CHUNK_BYTES)
    return resolved_df.where("kept").select("document.*")


def _radix_partition(
    docs: DataFrame, ignore_case: bool, keep_text: bool, chunk_bytes: int
) -> DataFrame:
    unresolved_df = docs.select(
        struct("*").alias("document"), lit(0).alias("group"), lit(0).alias("serial")
    )
    resolved_dfs, offset = [], 0
    while not resolved_dfs or not unresolved_df.isEmpty():
        chunked_df = unresolved_df.withColumn(
            "digit", _text_chunk(offset, chunk_bytes, ignore_case)
        )
        # The ``serial`` tiebreaker is not assigned until the first iteration is materialized.
        is_last_chunk = (length("digit") < chunk_bytes) & lit(offset > 0)
        split_df = store(_split_groups(chunked_df, is_last_chunk, keep_text))
        resolved_dfs.append(split_df.where("settled IS NOT NULL").select("settled.*"))
        unresolved_df = split_df.where("unsettled IS NOT NULL").select("unsettled.*")
        offset = offset + chunk_bytes
        chunk_bytes = chunk_bytes * CHUNK_GROWTH_FACTOR
    return reduce(DataFrame.union, resolved_dfs)


def _text_chunk(offset: int, chunk_bytes: int, ignore_case: bool) -> Column:
    """Return up to ``chunk_bytes`` bytes of text from ``offset``, as one character per byte."""
    text_bytes = coalesce("document.text", lit("")).cast("binary")
    chunk = decode(
        substring(text_bytes, offset + 1, min(chunk_bytes, 2**31 - 1)), "ISO-8859-1"
    )
    return ascii_lower(chunk) if ignore_case else chunk


def _split_groups(df: DataFrame, is_last_chunk: Column, keep_text: bool) -> DataFrame:
    """Split groups by their current chunk, routing each row to ``settled`` or ``unsettled``.

    These are separate struct columns so that either can be read without scanning the other. Groups
    are counted with a map-side combine, and the rows of large groups are salted for the join.
    """
    groups_df = df.groupBy("group", "digit").agg(
        count("*").alias("size"),
        F.max(struct(col("document.doc_id").alias("doc_id"), "serial")).alias("last"),
    )
    groups_df = store(
        groups_df.where("size > 1").withColumn(
            "subgroup", monotonically_increasing_id()
        )
    )
    is_unique = col("size").isNull()
    document = col("document") if keep_text else col("document").dropFields("text")
    resolved_row = struct(
        document.alias("document"),
        when(is_unique, col("document.doc_id"))
        .otherwise(col("last.doc_id"))
        .alias("keep_id"),
        coalesce("size", lit(1)).alias("group_size"),
        (is_unique | (col("serial") == col("last.serial"))).alias("kept"),
    )
    unresolved_row = struct(
        "document",
        col("subgroup").alias("group"),
        monotonically_increasing_id().alias("serial"),
    )
    return join_skewed(
        df, groups_df, ["group", "digit"], "document.doc_id", "size"
    ).select(
        when(is_unique | is_last_chunk, resolved_row).alias("settled"),
        when(~(is_unique | is_last_chunk), unresolved_row).alias("unsettled"),
    )
