"""Shared DataFrame utilities for corpus operators: materialization, skew joins, tiled cogroups."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Sequence
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, PandasCogroupedOps
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from riskloom.sources.files import ScratchFolder
from riskloom.sources.workspace import shared_folder

ROWS_PER_SALT = 256
MAX_HOT_KEYS = 1000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_intermediates: ContextVar[list[ScratchFolder]] = ContextVar("intermediates")


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet in the shared folder, so it survives executor loss.

    A materialized table is never recomputed from its shuffle files, so Spark is configured to
    delete them right after the write. A pipeline then only needs local disk for its largest step.
    """
    spark = df.sparkSession
    folder = ScratchFolder(spark, shared_folder(spark), "corpus-")
    _intermediates.get([]).append(folder)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        df.write.parquet(folder.path, compression="zstd")
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_setting)
    return spark.read.schema(df.schema).parquet(folder.path)


def materialize_with_cleanup(build_fn: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete the intermediate tables it wrote.

    Cleanup also runs on failure. No other DataFrame created by ``build_fn`` may be used afterwards.
    """
    scratch_folders: list[ScratchFolder] = []
    try:
        token = _intermediates.set(scratch_folders)
        try:
            df = build_fn()
        finally:
            _intermediates.reset(token)
        return store(df)
    finally:
        for folder in scratch_folders:
            folder.remove()


def shuffle_partitions(df: DataFrame) -> int:
    """Return the number of shuffle partitions configured for the DataFrame's session."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, replacing columns with the same names."""
    temp_name = unique_column_name(df, "fields")
    df = df.withColumn(temp_name, struct_col)
    field_names = df.schema[temp_name].dataType.names
    return df.withColumns({field: col(temp_name)[field] for field in field_names}).drop(
        temp_name
    )


def unpack_struct(df: DataFrame, packed: str, **extra_cols: Column) -> DataFrame:
    """Select the fields of the struct column ``packed`` and add ``extra_cols``."""
    name = unique_column_name(df.select(f"{packed}.*"), "added")
    fields = struct(*(column.alias(field) for field, column in extra_cols.items()))
    return with_struct_fields(
        df.select(f"{packed}.*", fields.alias(name)), col(name)
    ).drop(name)


def document_key() -> Column:
    """Return a non-null join key that distinguishes different texts with the same id.

    The key is cast to the exact type it has after materialization. Otherwise a join would add an
    implicit cast and trigger another shuffle.
    """
    return struct("doc_id", xxhash64("text")).cast(
        "struct<doc_id: long, text_hash: long>"
    )


def join_skewed(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    size: str | None = None,
) -> DataFrame:
    """Left-join ``rows`` to a materialized lookup table with unique keys, salting hot keys.

    The ``MAX_HOT_KEYS`` most frequent keys are salted using ``salt_by``, and only their lookup rows
    are replicated. ``size`` names a lookup column holding each key's row count; if omitted, the
    counts are computed from ``rows``. Null keys never match.
    """
    counts = (
        lookup_df.withColumn("count", col(size))
        if size
        else rows.groupBy(*keys).count()
    )
    key_hash = xxhash64(*keys)
    hot_keys = counts.where(col("count") > ROWS_PER_SALT).select(key_hash, "count")
    hashes_by_salt_count = defaultdict(list)
    for hot_hash, count in (
        hot_keys.orderBy(desc("count")).limit(MAX_HOT_KEYS).collect()
    ):
        hashes_by_salt_count[2 ** math.ceil(math.log2(count / ROWS_PER_SALT))].append(
            hot_hash
        )
    if not hashes_by_salt_count:
        return rows.join(lookup_df, list(keys), "left")

    tiers = (
        when(key_hash.isin(hashes), n) for n, hashes in hashes_by_salt_count.items()
    )
    n_salts = least(coalesce(*tiers, lit(1)), lit(shuffle_partitions(rows))).cast(
        "long"
    )
    salted = rows.withColumn(
        "_salt", pmod(xxhash64(salt_by, spark_partition_id()), n_salts)
    )
    replicated = lookup_df.withColumn("_salt", explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "_salt"], "left").drop("_salt")


def cogroup_in_tiles(
    entries: DataFrame, probes: DataFrame, key: str, max_entries: int, max_probes: int
) -> PandasCogroupedOps:
    """Cogroup two materialized tables so each entry-probe pair of a key is in exactly one group.

    A key that exceeds the row limits is split into a grid of tiles of roughly that size, so no
    single task holds an entire hot key. Both tables need an ``id`` column to hash-partition on.
    """
    tagged = entries.select(key, lit(True).alias("is_entry"))
    tagged = tagged.union(probes.select(key, lit(False)))
    grid_sizes = tagged.groupBy(key).agg(
        ceil(count_if("is_entry") / max_entries).alias("entry_bands"),
        ceil(count_if(~col("is_entry")) / max_probes).alias("probe_bands"),
    )
    grid_sizes = store(grid_sizes.where("entry_bands > 1 OR probe_bands > 1"))

    def group_by_tile(df: DataFrame, side: str, other_side: str):
        n_bands, n_other_bands = (
            greatest(f"{s}_bands", lit(1)) for s in (side, other_side)
        )
        df = df.toDF(*df.columns).join(grid_sizes, key, "left")
        df = df.withColumn(f"{side}_band", pmod(xxhash64("id"), n_bands))
        df = df.withColumn(
            f"{other_side}_band", explode(sequence(lit(0), n_other_bands - 1))
        )
        return df.drop("entry_bands", "probe_bands").groupBy(
            key, "entry_band", "probe_band"
        )

    return group_by_tile(entries, "entry", "probe").cogroup(
        group_by_tile(probes, "probe", "entry")
    )
