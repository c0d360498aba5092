"""Streaming jobs that monitor and score incoming applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, sha2, unhex

from riskloom.concurrency import map_concurrently
from riskloom.operators.aggregates import sum_or_zero
from riskloom.operators.features import join_feature_blocks
from riskloom.operators.reshape import union_with_tag
from riskloom.plans.features.blocks import build_application_features, history_features
from riskloom.plans.features.profiles import HistoryBlock
from riskloom.plans.ingest.application_lines import OUTCOME_OK, parse_lines
from riskloom.plans.modelling.deployment import ScoringModel, as_new_applications
from riskloom.sources.feature_store import load_features, save_features
from riskloom.sources.schemas import APPLICANT_ID
from riskloom.sources.stored_table import VersionedTable
from riskloom.sources.tables import read_tables
from riskloom.sources.workspace import resolve_output_folder
from riskloom.streaming.feeds import (
    TriggerOptions,
    upsert_stream_to_table,
    read_parquet_stream,
    run_micro_batches,
)


def stream_application_intake(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Aggregate lines by sent date: accepted and rejected counts, requested credit, null ratings.

    Lines are deduplicated on timestamp and content, and late lines update the day they were sent.
    To detect duplicates at any delay, the state store keeps a 32-byte digest of every line.
    """
    lines_df = read_parquet_stream(spark, landing_dir, "application_lines", pace).where(
        "sent_at IS NOT NULL"
    )
    digest = unhex(sha2("line", 256)).alias("digest")
    parsed_df = parse_lines(lines_df).select(
        "sent_at", digest, "outcome", "amt_credit", "ext_source_2"
    )
    is_ok = col("outcome") == OUTCOME_OK
    daily_metrics_df = (
        parsed_df.dropDuplicates(["sent_at", "digest"])
        .groupBy(col("sent_at").cast("date").alias("sent_day"))
        .agg(
            count_if(is_ok).alias("n_ok"),
            count_if(~is_ok).alias("n_rejected"),
            sum_or_zero("amt_credit").alias("credit_sum"),
            count_if(is_ok & col("ext_source_2").isNull()).alias("n_unrated"),
        )
    )
    folder = resolve_output_folder(spark, "stream_application_intake", output_dir)
    return upsert_stream_to_table(daily_metrics_df, ["sent_day"], folder, pace)


def store_history_blocks(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str
) -> DataFrame:
    """Precompute and save each history block with a saved model's layout, for stream scoring.

    Blocks are bucketed by applicant ID so that a micro-batch reads only the buckets it needs.
    Returns the number of applicants in each block.
    """
    model = ScoringModel.load(spark, model_dir)
    tables = read_tables(spark, data_dir, model.profile.history_tables)

    def save_block(block: HistoryBlock) -> tuple[str, DataFrame]:
        folder = f"{output_dir}/{block.name}"
        save_features(
            history_features(block, tables, model.layout), folder, APPLICANT_ID
        )
        return block.name, load_features(spark, folder).rows.agg(
            count("*").alias("n_applicants")
        )

    return union_with_tag(
        dict(map_concurrently(spark, save_block, model.profile.history)), "block"
    )


def stream_application_scoring(
    spark: SparkSession,
    landing_dir: str,
    model_dir: str,
    history_dir: str,
    output_dir: str | None = None,
    pace: TriggerOptions = TriggerOptions(),
) -> DataFrame:
    """Score incoming applications exactly once, with the same results as batch scoring.

    ``history_dir`` is the output directory of ``store_history_blocks``. ``n_history_blocks`` is the
    number of those blocks that contain the applicant.
    """
    model = ScoringModel.load(spark, model_dir)
    block_paths = [f"{history_dir}/{block.name}" for block in model.profile.history]
    folder = resolve_output_folder(spark, "stream_application_scoring", output_dir)
    scores_table = VersionedTable(spark, f"{folder}/table")

    def score_batch(batch_df: DataFrame, batch_id: int) -> None:
        applications_df = as_new_applications(batch_df)
        application_features = build_application_features(
            model.profile.application, applications_df, model.layout
        )
        ids_df = batch_df.select(APPLICANT_ID)
        history_blocks = map_concurrently(
            spark, lambda path: load_features(spark, path, ids_df), block_paths
        )
        features = join_feature_blocks(
            application_features,
            history_blocks,
            APPLICANT_ID,
            count_as="n_history_blocks",
        )
        scores_table.append(
            model.score(features).select(APPLICANT_ID, "n_history_blocks", "score"),
            batch_id,
        )

    run_micro_batches(
        read_parquet_stream(spark, landing_dir, "application_test", pace),
        folder,
        pace,
        score_batch,
    )
    return scores_table.read_or_empty(
        "sk_id_curr bigint, n_history_blocks int, score double"
    )
