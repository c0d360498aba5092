"""Manage checkpoints, intermediate results and default output locations for jobs."""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Mapping

from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession

from riskloom.concurrency import map_concurrently

_CHECKPOINT_DIR_CONFIG_KEY = "spark.checkpoint.dir"

# Above this many columns, Parquet dictionary encoding makes the writer's state exceed the
# CPU caches: writes take several times longer and the files are barely smaller.
_MAX_NARROW_COLUMNS = 200

# Minimum interval between explicit JVM garbage collections, as each briefly pauses the driver.
_SECONDS_BETWEEN_RELEASES = 15

_FOLDER_LOCK = threading.Lock()
_last_release = time.monotonic()


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    A cluster must name one. A single-process session may leave it out: it then works in its own
    scratch space, which Spark removes, with all that is in it, when the session stops.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(_CHECKPOINT_DIR_CONFIG_KEY, None)
    with _FOLDER_LOCK:
        if sc.getCheckpointDir() is None:
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    f"Set {_CHECKPOINT_DIR_CONFIG_KEY} to a folder that all executors share"
                )
            sc.setCheckpointDir(configured_dir or SparkFiles.getRootDirectory())
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def resolve_output_folder(
    spark: SparkSession, job: str, output_dir: str | None = None
) -> str:
    """Return ``output_dir`` if given, else a unique path for this run in the shared directory."""
    if output_dir is not None:
        return str(output_dir).rstrip("/")
    return f"{shared_folder(spark)}/{job}-{uuid.uuid4().hex}"


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so that it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def clean_up_shuffle_files(spark: SparkSession) -> None:
    """Trigger a rate-limited driver GC so that Spark deletes unreferenced shuffle files.

    Spark only detects them when the driver JVM runs garbage collection, which may be 30 minutes
    away. Until then, shuffle files from every loop iteration would accumulate on executor disks.
    """
    global _last_release
    if time.monotonic() - _last_release >= _SECONDS_BETWEEN_RELEASES:
        _last_release = time.monotonic()
        spark._jvm.System.gc()


def materialize_partitioned(frame: DataFrame, part: str) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet, partitioned by ``part`` to allow pruning."""
    path = resolve_output_folder(frame.sparkSession, "staged")
    frame.write.partitionBy(part).parquet(path)
    return (
        frame.sparkSession.read.schema(frame.schema)
        .parquet(path)
        .select(*frame.columns)
    )


def write_table(frame: DataFrame, path: str) -> DataFrame:
    """Write a new Parquet table and read it back. Fails if the table already exists."""
    is_narrow = len(frame.columns) <= _MAX_NARROW_COLUMNS
    frame.write.option("parquet.enable.dictionary", is_narrow).parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def write_tables(dfs: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Concurrently write each DataFrame to ``<name>.parquet`` and read it back."""
    spark = next(iter(dfs.values())).sparkSession
    written_dfs = map_concurrently(
        spark, lambda name: write_table(dfs[name], f"{folder}/{name}.parquet"), dfs
    )
    return dict(zip(dfs, written_dfs))
