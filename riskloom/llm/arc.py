"""Reader for versions 1 and 2 of ARC, the web archive format that preceded WARC."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.llm.archive_files import parse_archives, read_block, split_http_response

_RECORD_SCHEMA = pa.schema(
    {
        "offset": pa.int64(),
        "version": pa.int32(),
        "url": pa.string(),
        "ip_address": pa.string(),
        "captured_at": pa.timestamp("us", "UTC"),
        "content_type": pa.string(),
        "result_code": pa.string(),
        "checksum": pa.string(),
        "location": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "truncated": pa.bool_(),
        "damage": pa.string(),
    }
)

# Header line patterns by ARC version. Old crawlers left spaces in URLs and content types.
_HEADER_PREFIX_PATTERN = (
    r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<ip_address>[\da-fA-F.:-]+) (?P<date>\d{8,17}) "
)
_HEADER_PATTERNS = {
    1: re.compile(
        _HEADER_PREFIX_PATTERN + r"(?P<content_type>.*?) ?(?<= )(?P<length>\d{1,18})",
        re.ASCII,
    ),
    2: re.compile(
        _HEADER_PREFIX_PATTERN
        + r"(?P<content_type>.*?) (?P<result_code>\d{1,3}|-) (?P<checksum>\S+) "
        r"(?P<location>.+?) \d+ \S+ (?P<length>\d{1,18})",
        re.ASCII,
    ),
}
_MAX_HEADER_BYTES = 1 << 16


def read_arc(archives_df: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse ARC files (``path``, ``content``) into one row per record, including version blocks.

    A version block sets the header format for subsequent records, and record boundaries depend
    only on the declared length. ``offset`` is in uncompressed bytes. HTTP responses are split into
    ``http_head`` and ``payload``; any other content goes entirely into ``payload``. The digest is
    hex-encoded SHA-256.

    Corrupt input does not raise. An incomplete record is marked ``truncated``. A section with no
    valid header, or a decompression error, produces one row with the reason in ``damage``. After
    an invalid header, parsing resumes at the next valid one. Null and empty files produce no rows.
    """
    return parse_archives(archives_df, _parse_records, _RECORD_SCHEMA, with_payloads)


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    version, offset, is_resyncing = 1, 0, False
    try:
        while line := stream.readline(_MAX_HEADER_BYTES):
            start, offset = offset, offset + len(line)
            block = b""
            if line.startswith(b"filedesc:"):
                block = stream.readline(_MAX_HEADER_BYTES)
                version = 2 if block.startswith(b"2 ") else 1
            if header := _parse_header(line, version):
                block += read_block(stream, header["length"] - len(block))
                yield header | _parse_content(header, block) | {
                    "offset": start,
                    "version": version,
                }
                is_resyncing = False
            elif line.strip() and not is_resyncing:
                yield {"offset": start, "damage": "unreadable header"}
                is_resyncing = True
            offset += len(block)
    except (EOFError, zlib.error):
        yield {"offset": offset, "damage": "broken compression"}


def _parse_header(line: bytes, version: int) -> dict[str, Any] | None:
    match = _HEADER_PATTERNS[version].fullmatch(line.rstrip().decode(errors="replace"))
    if not match:
        return None
    timestamp = match["date"].ljust(14, "0")
    try:
        parts = [timestamp[:4], *(timestamp[i : i + 2] for i in range(4, 14, 2))]
        captured_at = datetime(*map(int, parts), tzinfo=UTC)
    except ValueError:
        return None
    fields = {
        name: value
        for name, value in match.groupdict().items()
        if value not in ("", "-")
    }
    return fields | {"captured_at": captured_at, "length": int(match["length"])}


def _parse_content(header: dict[str, Any], block: bytes) -> dict[str, Any]:
    http_head, payload = (
        split_http_response(block) if block.startswith(b"HTTP/") else (b"", block)
    )
    return {
        "http_head": http_head,
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": hashlib.sha256(payload).hexdigest(),
        "truncated": len(block) < header["length"],
    }
