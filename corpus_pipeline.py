"""Pipeline that turns raw documents into a tokenised training mix.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT_DIR

Each stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory, and its
output is materialized as Parquet for the next stage. Every row is treated as a document, even if
its id is null or duplicated. Null text is treated as empty, texts are never truncated, extra
columns pass through regardless of their names, and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm import jobs
from riskloom.llm.exact_dedup import drop_exact_duplicates
from riskloom.llm.frames import materialize_with_cleanup
from riskloom.llm.mixing import cycling_weights, mix_documents
from riskloom.llm.quality import select_by_quality
from riskloom.llm.simhash import drop_near_duplicates
from riskloom.session import build_session
from riskloom.sources.tables import read_table


def keep_clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that the quality model classifies as clean.

    The model is trained on the labelled documents in ``sf_dir``. Texts with no words are dropped.
    """
    return select_by_quality(docs, jobs.quality_model(spark, sf_dir), jobs.CLEAN)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the row with the largest id."""
    return drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest id in each SimHash cluster."""
    return drop_near_duplicates(docs, jobs.SHINGLE_WORDS, jobs.MAX_BIT_DISTANCE)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times so that the sources match their target weights."""
    return mix_documents(
        docs, cycling_weights(jobs.SOURCE_WEIGHTS), max_epochs=jobs.MAX_EPOCHS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each row's text with ``token_ids``, ``n_tokens`` and the ``round_trip`` check."""
    return jobs.piece_tokenizer().tokenize(docs).drop("text")


STAGES = [
    ("quality_classifier", keep_clean),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("source_mixing", mix_sources),
    ("sentencepiece", tokenize),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, cleaning up each stage's intermediate tables."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_with_cleanup(partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="From raw documents to a tokenised training mix."
    )
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output_dir", help="a new folder for the result")
    arguments = parser.parse_args()
    run_pipeline(build_session(), arguments.data_dir).write.parquet(
        arguments.output_dir
    )
