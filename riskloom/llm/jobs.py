"""Jobs that run the corpus operators on a directory of tables with production parameters."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    unhex,
    when,
)

from riskloom.llm.exact_dedup import ascii_lower, group_exact_duplicates
from riskloom.llm.language import fit_dictionaries, identify_languages
from riskloom.llm.mixing import cycling_weights, mix_report
from riskloom.llm.quality import QualityModel, fit_quality_model, score_quality
from riskloom.llm.sharding import assign_shards
from riskloom.llm.simhash import near_duplicate_groups
from riskloom.llm.substring_dedup import remove_repeated_passages
from riskloom.llm.tokenization import PieceTokenizer
from riskloom.llm.vector_index import build_index
from riskloom.llm.vector_search import probes_for_recall, search
from riskloom.sources.tables import read_table

WINDOW_WORDS = 50
SHINGLE_WORDS = 4
MAX_BIT_DISTANCE = 4
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
N_SHARDS = 16
N_NEIGHBOURS = 20
LIST_RECALL = 0.97
PIECE_MODEL = "piece_bpe_32k.model"

JUNK, TOXIC, CLEAN = range(3)

# Equivalent DuckDB queries.
EXACT_DUPLICATES_SQL = (
    Path(__file__).with_name("exact_duplicates.sql").read_text("utf-8")
)
REPEATED_PASSAGES_SQL = (
    Path(__file__).with_name("repeated_passages.sql").read_text("utf-8")
)


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text, ignoring ASCII case, and mark the largest id as kept."""
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", sha2(ascii_lower(_text_or_empty()), 256).alias("text_sha256")
    )
    groups = group_exact_duplicates(documents, keep_text=False)
    return groups.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-word windows seen in earlier documents; return counts and the kept text's hash."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(documents, WINDOW_WORDS).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th id in ``embeddings``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    index = build_index(embeddings)
    queries = embeddings.where("vec_id % 20 = 0")
    n_probes = probes_for_recall(index, queries, N_NEIGHBOURS, LIST_RECALL)
    return search(index, queries, N_NEIGHBOURS, n_probes)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near duplicates."""
    documents = read_table(spark, data_dir, "documents")
    groups = near_duplicate_groups(documents, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using dictionaries fitted on a 75% training split.

    ``score`` is the margin over the runner-up language; ``rejected`` flags low-confidence results.
    """
    held_out = (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)
    documents = read_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    dictionaries = fit_dictionaries(
        documents.where("doc_id IS NOT NULL AND NOT held_out")
    )
    return identify_languages(
        documents.select("doc_id", "held_out", "text"), dictionaries
    ).select(
        "doc_id",
        "held_out",
        col("best_language").alias("lang_pred"),
        col("margin").alias("score"),
        (col("language") != col("best_language")).alias("rejected"),
    )


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on ``labels`` with three grades: junk, well-formed but toxic, clean."""
    grade = (
        when(col("quality") == 0, JUNK)
        .when((col("quality") == 1) & (col("toxic") == 1), TOXIC)
        .when((col("quality") == 1) & (col("toxic") == 0), CLEAN)
    )
    ratings = read_table(spark, data_dir, "labels").select(
        "doc_id", grade.alias("grade")
    )
    return fit_quality_model(read_table(spark, data_dir, "documents"), ratings)


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and selection flag."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_quality(documents, quality_model(spark, data_dir), CLEAN).drop("text")


def piece_tokenizer(model_path: str | None = None) -> PieceTokenizer:
    """Load the tokenizer from ``model_path``, or from ``PIECE_MODEL`` in ``$TOKENIZER_DIR``."""
    return PieceTokenizer.load(
        model_path or Path(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    )


def document_pieces(
    spark: SparkSession, data_dir: str, model_path: str | None = None
) -> DataFrame:
    """Return each document's piece ids, piece count, and whether the text round-trips exactly."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return piece_tokenizer(model_path).tokenize(documents).drop("text")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a mix the same size as the corpus."""
    documents = read_table(spark, data_dir, "documents")
    return mix_report(
        documents, cycling_weights(SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("copies") * col("size")).alias("taken"),
        "source",
        "copies",
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, keeping identical texts in one shard.

    Texts are ordered by SHA-256, which also randomizes their order. Null text is treated as empty.
    """
    documents = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (octet_length(_text_or_empty()).cast("long") + 1).alias("size"),
        crc32(_text_or_empty()).alias("text_crc32"),
        unhex(sha2(_text_or_empty(), 256)).alias("digest"),
    )
    sharded = assign_shards(
        documents, N_SHARDS, col("digest"), col("size"), col("doc_id")
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def _text_or_empty() -> Column:
    return coalesce("text", lit(""))
