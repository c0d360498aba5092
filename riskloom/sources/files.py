"""Hadoop FileSystem helpers for small files such as configs, models and summaries."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


class ScratchFolder:
    """A uniquely named directory under ``parent``. The library never deletes any other kind."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str = ""):
        self._spark = spark
        self.name = f"{prefix}{uuid.uuid4().hex}"
        self.path = f"{parent}/{self.name}"

    def remove(self) -> None:
        """Recursively delete the directory."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted names of a directory's entries, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def total_bytes(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files in a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    return fs.getContentSummary(hadoop_path).getLength()


def change_suffixes(
    spark: SparkSession, folder: str, old_suffix: str, new_suffix: str
) -> None:
    """Rename newly written files in a directory so their suffix matches their actual format."""
    for name in list_names(spark, folder):
        if name.endswith(old_suffix):
            fs, source = _resolve_hadoop_path(spark, f"{folder}/{name}")
            _, target = _resolve_hadoop_path(
                spark, f"{folder}/{name.removesuffix(old_suffix)}{new_suffix}"
            )
            if not fs.rename(source, target):
                raise OSError(f"{folder}/{name} could not be renamed")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Atomically write a new UTF-8 file. Raise ``FileExistsError`` if it already exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    _, temp_path = _resolve_hadoop_path(
        spark, f"{hadoop_path.getParent().toString()}/_draft-{uuid.uuid4().hex}"
    )
    stream = fs.create(temp_path, False)
    try:
        stream.write(text.encode("utf-8"))
    finally:
        stream.close()
    if fs.exists(hadoop_path) or not fs.rename(temp_path, hadoop_path):
        raise FileExistsError(f"{path} already exists")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode("utf-8")
    finally:
        stream.close()


def write_json(spark: SparkSession, path: str, content: Any) -> None:
    """Atomically write a new JSON file."""
    write_text(spark, path, json.dumps(content, ensure_ascii=False, indent=2) + "\n")


def read_json(spark: SparkSession, path: str) -> Any:
    """Read and parse a JSON file."""
    return json.loads(read_text(spark, path))
