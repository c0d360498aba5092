"""Mix sources to target weights using only built-in DataFrame functions.

Each source gets a word budget. The source is repeated for as many full epochs as fit, and the
remainder is filled by weighted sampling without replacement (Efraimidis and Spirakis, 2006): each
document gets an exponential key divided by its quality weight, and the smallest keys are selected.

The result is a sampling plan with one row per source, including its cutoff key. The plan is applied
with a lookup join, so only keys and sizes are sorted, never the texts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nanvl,
    regexp_extract_all,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
)

from riskloom.llm.frames import store, unique_column_name
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import nulls_last, with_row_number, with_running_totals

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_MIN_QUALITY = 1e-9


def cycling_weights(weights: Sequence[float]) -> Column:
    """Return an expression that assigns ``weights`` to sources round-robin by ``position``."""
    index = (col("position") - 1) % len(weights)
    return array(*map(lit, weights))[index.cast("int")]


def mix_report(
    documents: DataFrame,
    source_weight: Column,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Return ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``copies`` per row.

    Sizes are in words. ``budget_fraction`` of the total word count is allocated across sources by
    ``source_weight``, an expression over ``source`` and ``position`` (the source's 1-based rank in
    code point order). A null source is treated as a regular source and sorts last. Targets are
    capped at ``max_epochs`` times the source size, and the excess is redistributed. ``quality`` is
    an expression over the document columns and defaults to lexical diversity. Documents with null
    or non-positive quality are sampled last.

    Documents are never split, so each source ends up within half a document of its target. Texts
    with no words and sources without a positive weight are never selected. Rows with the same id
    and text share a sampling key and are selected together. Results are deterministic regardless
    of partitioning.
    """
    keyed_df = _assign_sampling_keys(documents, quality, seed)
    keyed_df = store(keyed_df.select("document.doc_id", "source", "size", "key"))
    report_df = _apply_sampling_plan(
        keyed_df, _plan_sampling(keyed_df, source_weight, budget_fraction, max_epochs)
    )
    return report_df.select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_documents(
    documents: DataFrame,
    source_weight: Column,
    budget_fraction: float = 1.0,
    max_epochs: int = 3,
    quality: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """Repeat each row ``copies`` times (see ``mix_report``), keeping the input columns."""
    keyed_df = _assign_sampling_keys(documents, quality, seed)
    plan = _plan_sampling(
        store(keyed_df.drop("document")), source_weight, budget_fraction, max_epochs
    )
    repeats = explode(array_repeat(lit(0), col("copies").cast("int")))
    return (
        _apply_sampling_plan(keyed_df, plan)
        .select("document", repeats)
        .select("document.*")
    )


def _assign_sampling_keys(
    documents: DataFrame, quality: Column | None, seed: int
) -> DataFrame:
    """Return each ``document`` with its ``source``, ``size`` and exponential sampling ``key``."""
    words_col = unique_column_name(documents, "words")
    words = regexp_extract_all(coalesce("text", lit("")), lit(WORD_PATTERN), 0)
    tokenized_df = documents.withColumn(words_col, words)
    size = F.size(words_col).cast("long")
    if quality is None:
        # Herdan's index: about 0.9 for prose of any length, and much lower for repetitive text.
        quality = try_divide(log1p(F.size(array_distinct(words_col))), log1p(size))
    weight = greatest(nanvl(quality.cast("double"), lit(0.0)), lit(_MIN_QUALITY))
    hash_bits = shiftrightunsigned(xxhash64(lit(seed), "doc_id", "text"), 12)
    return tokenized_df.select(
        struct("*").dropFields(words_col).alias("document"),
        col("source").alias("source"),
        size.alias("size"),
        (-log((hash_bits + 0.5) / 2.0**52) / weight).alias("key"),
    )


def _plan_sampling(
    keyed_df: DataFrame, weight: Column, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Compute each source's target, number of full epochs, and cutoff key for the partial epoch."""
    epochs = coalesce(floor(try_divide("target", "source_size")), lit(0))
    sources = store(
        _allocate_targets(keyed_df, weight, budget_fraction, max_epochs).withColumn(
            "epochs", epochs
        )
    )
    key_sizes = (
        keyed_df.where("size > 0")
        .groupBy("source", "key")
        .agg(F.sum("size").alias("size"))
    )
    cumulative = lookup_join(
        with_running_totals(key_sizes, ["source"], ["key"], ["size"]),
        sources,
        ["source"],
    )
    selected = cumulative.where(
        "size_before + size / 2 <= target - epochs * source_size"
    )
    cutoff_keys = selected.groupBy(col("source").alias("of")).agg(
        F.max("key").alias("last_key")
    )
    return store(sources.join(cutoff_keys, expr("source <=> of"), "left").drop("of"))


def _allocate_targets(
    keyed_df: DataFrame, weight: Column, budget_fraction: float, max_epochs: int
) -> DataFrame:
    """Allocate the budget by water-filling: equal words per unit weight, up to each source's cap.

    Capping sources in ascending cap-to-weight order raises the water level while those sources
    exceed their caps and lowers it afterwards, so the correct level is the maximum over all steps.
    """
    sizes = store(keyed_df.groupBy("source").agg(F.sum("size").alias("source_size")))
    sources = with_row_number(sizes, [], [nulls_last("source")], "position").select(
        "source",
        "source_size",
        greatest(weight.cast("double"), lit(0.0)).alias("weight"),
        (col("source_size") * max_epochs).alias("cap"),
    )
    sources = store(sources)
    budget = budget_fraction * (sizes.agg(F.sum("source_size")).first()[0] or 0)
    cap_order = [col("cap") / col("weight"), "source"]
    cumulative = with_running_totals(
        sources.where("weight > 0"), [], cap_order, ["cap", "weight"]
    )
    levels = try_divide(
        budget - col("cap_before"), expr("weight_total - weight_before")
    )
    water_level = cumulative.agg(F.max(levels)).first()[0] or 0.0
    target = least(col("cap").cast("double"), col("weight") * water_level)
    return sources.select("source", "source_size", target.alias("target"))


def _apply_sampling_plan(keyed_df: DataFrame, plan: DataFrame) -> DataFrame:
    is_sampled = coalesce(col("key") <= col("last_key"), lit(False))
    copies = when(col("size") > 0, col("epochs") + is_sampled.cast("long")).otherwise(0)
    return lookup_join(keyed_df, plan, ["source"]).withColumn("copies", copies)
