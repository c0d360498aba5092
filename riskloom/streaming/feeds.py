"""Read a landing directory as a stream and write each micro-batch exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.schemas import schema_ddl
from riskloom.sources.stored_table import VersionedTable


@dataclass(frozen=True)
class TriggerOptions:
    """Maximum files per micro-batch, and an optional trigger interval for long-running jobs."""

    files_per_batch: int = 1000
    interval: str | None = None


def read_parquet_stream(
    spark: SparkSession, landing_dir: str, table_name: str, pace: TriggerOptions
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the declared schema of ``table_name``."""
    reader = spark.readStream.schema(schema_ddl(table_name))
    return reader.option("maxFilesPerTrigger", pace.files_per_batch).parquet(
        str(landing_dir)
    )


def run_micro_batches(
    stream_df: DataFrame,
    folder: str,
    pace: TriggerOptions,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Run the stream, passing each micro-batch's new or updated rows and ID to ``process_batch``.

    Offsets and state are checkpointed under ``folder``. On restart, the unfinished batch is
    replayed with the same rows and batch ID.
    """
    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    query = (
        stream_df.writeStream.outputMode("update")
        .option("checkpointLocation", f"{folder}/checkpoint")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream_to_table(
    stream_df: DataFrame, keys: Sequence[str], folder: str, pace: TriggerOptions
) -> DataFrame:
    """Upsert a streaming aggregation into ``<folder>/table`` and return the table."""
    table = VersionedTable(stream_df.sparkSession, f"{folder}/table")

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if table.has_batch(batch_id):
            # Evaluate the replayed batch anyway: Spark commits state only if all rows are computed.
            batch_df.write.format("noop").mode("append").save()
        else:
            table.upsert(batch_df, keys, batch_id)

    run_micro_batches(stream_df, folder, pace, upsert_batch)
    return table.read_or_empty(stream_df.schema)
