"""Web archive file I/O: read records as a stream and write one gzip member per record."""

from __future__ import annotations

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.arrays import SLICE_BYTES, text_udf
from riskloom.sources import files

RECORDS_PER_FILE = 5000

_GZIP_MAGIC = b"\x1f\x8b"
_DECOMPRESS_CHUNK_BYTES = 4096
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read files as ``path`` and ``content``. A task loads each file whole, up to 2 GB."""
    return spark.read.format("binaryFile").load(path).select("path", "content")


def parse_archives(
    archives_df: DataFrame,
    parser: Callable[[BinaryIO], Iterable[dict[str, Any]]],
    schema: pa.Schema,
    with_payloads: bool,
) -> DataFrame:
    """Parse plain or gzipped archives into one row per record, with the path in ``archive``."""
    if not with_payloads:
        schema = schema.remove(schema.get_field_index("payload"))
    schema = schema.insert(0, pa.field("archive", pa.string()))

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in parser(_open_archive(content.as_py() or b"")):
                    buffer.append(record | {"archive": path})
                    n_bytes += len(record.get("payload", b"")) + 256
                    if n_bytes >= SLICE_BYTES:
                        yield pa.RecordBatch.from_pylist(buffer, schema)
                        buffer, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, schema)

    return archives_df.select("path", "content").mapInArrow(
        parse_batches, from_arrow_schema(schema)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so a corrupt length cannot cause a huge allocation."""
    chunks = []
    while length > 0 and (chunk := stream.read(min(length, SLICE_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http_response(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP response into its headers (including the trailing blank line) and payload."""
    header_end = _HTTP_HEADER_END.search(block)
    return (
        (block[: header_end.end()], block[header_end.end() :])
        if header_end
        else (block, b"")
    )


def write_archives(
    df: DataFrame,
    record: Column,
    path: str,
    suffix: str,
    records_per_file: int = RECORDS_PER_FILE,
) -> None:
    """Write archives to a new directory, with each row's ``record`` bytes as one gzip member.

    Spark's text writer copies bytes verbatim, which lets us reuse its commit protocol and file
    system support. It appends a separator to every row, so each member's final zero byte is
    stripped and then restored by using NUL as the separator.
    """
    members_df = df.select(
        text_udf(_gzip_without_last_byte, "binary")(record).cast("string")
    )
    writer = members_df.write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="none", lineSep="\0")
    files.change_suffixes(df.sparkSession, path, ".txt", suffix)


def _open_archive(content: bytes) -> BinaryIO:
    if content.startswith(_GZIP_MAGIC):
        return io.BufferedReader(_MultiMemberGzipReader(content), 1 << 16)
    return io.BytesIO(content)


class _MultiMemberGzipReader(io.RawIOBase):
    """Read many small gzip members as one stream, avoiding ``GzipFile``'s repeated read-ahead."""

    def __init__(self, content: bytes):
        self._rest = memoryview(content)
        self._member = None

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data and (self._rest or self._member):
            decompressor = self._member or zlib.decompressobj(31)
            chunk = self._rest[:_DECOMPRESS_CHUNK_BYTES]
            data = decompressor.decompress(chunk, len(buffer))
            if not (chunk or data or decompressor.eof):
                raise EOFError("The last gzip member is cut short")
            unread = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
            self._rest = self._rest[len(chunk) - len(unread) :]
            self._member = None if decompressor.eof else decompressor
        buffer[: len(data)] = data
        return len(data)


def _gzip_without_last_byte(records: pa.Array) -> pa.Array:
    """Gzip each record and strip the trailing zero byte.

    A member ends with the most significant byte of its uncompressed size, which is usually zero.
    When it is not, an empty member is appended first.
    """
    members = (
        gzip.compress(record, compresslevel=1, mtime=0)
        for record in records.to_pylist()
    )
    empty_member = gzip.compress(b"", mtime=0)
    return pa.array(
        [(m + empty_member if m[-1] else m)[:-1] for m in members], pa.binary()
    )
