"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files."""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterator
from typing import Any, BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    decode,
    lit,
    nullif,
    overlay,
    regexp_extract,
    regexp_replace,
    sha1,
    sha2,
    struct,
    substring,
    to_csv,
    translate,
    when,
)

from riskloom.llm.arc import read_arc
from riskloom.llm.archive_files import (
    parse_archives,
    read_block,
    split_http_response,
    write_archives,
)
from riskloom.llm.frames import join_skewed, store

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "content_type": pa.string(),
        "refers_to": pa.string(),
        "http_head": pa.binary(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "intact": pa.bool_(),
    }
)


def get_http_header(name: str) -> Column:
    """Extract a header value from ``http_head`` by case-insensitive name; null if absent."""
    pattern = rf"(?imd)^\Q{name}\E:[ \t]*([^\r\n]*)"
    return nullif(
        regexp_extract(decode("http_head", "ISO-8859-1"), pattern, 1), lit("")
    )


def convert_arc_to_warc(
    archives_df: DataFrame,
    path: str,
    min_revisit_bytes: int = 100,
    order: Column | None = None,
) -> DataFrame:
    """Convert ARC files (``path``, ``content``) to a new directory of ``.warc.gz`` files.

    Version blocks become ``warcinfo`` records, HTTP responses ``response`` and everything else
    ``resource``. Record ids are name-based UUIDs of the archive path and offset, so they are stable
    across reruns. Untruncated responses with payloads of at least ``min_revisit_bytes`` are
    deduplicated by digest: the first by ``order`` (capture time by default; nulls last, ties broken
    by archive and offset) keeps its payload, and the rest become ``revisit`` records that refer
    to it.

    The archives are read twice: once for digests, which are aggregated map-side, and once to
    convert. Returns the ``archive``, ``offset`` and ``damage`` of any data that could not be read.
    """
    order = col("captured_at") if order is None else order
    meets_min_size = col("payload_bytes") >= min_revisit_bytes
    can_deduplicate = _is_response() & meets_min_size & ~col("truncated")
    dedup_key = when(can_deduplicate, col("payload_digest"))
    capture = struct(
        order.isNull().alias("unordered"),
        order.alias("order"),
        *("archive", "offset", "url", "captured_at"),
    )
    metadata_df = read_arc(archives_df, with_payloads=False)
    metadata_df = store(
        metadata_df.select(dedup_key.alias("key"), capture.alias("capture"), "damage")
    )
    originals_df = metadata_df.where("key IS NOT NULL").groupBy("key")
    originals_df = originals_df.agg(
        F.min("capture").alias("original"), count("*").alias("size")
    )

    # Give records that cannot be revisits a unique join key to avoid skew on null keys.
    records_df = read_arc(archives_df).where("damage IS NULL")
    records_df = records_df.withColumn("key", coalesce(dedup_key, _record_location("")))
    records_df = join_skewed(
        records_df, store(originals_df.where("size > 1")), ["key"], "offset", "size"
    )
    write_archives(_add_warc_fields(records_df), _serialise_record(), path, ".warc.gz")
    return metadata_df.where("damage IS NOT NULL").select(
        "capture.archive", "capture.offset", "damage"
    )


def read_warc(archives_df: DataFrame, with_payloads: bool = True) -> DataFrame:
    """Parse plain or gzipped WARC files (``path``, ``content``) into one row per record.

    ``payload_digest`` is the declared digest, including its algorithm prefix. ``intact`` is true if
    the record matches its declared length and digests. Revisit records have an empty payload, and
    ``refers_to`` identifies the record that holds it. Lines between records are skipped; null and
    empty files produce no rows.
    """
    return parse_archives(archives_df, _parse_records, _RECORD_SCHEMA, with_payloads)


def _is_response() -> Column:
    return F.length("http_head") > 0


def _record_location(prefix: str) -> Column:
    return concat_ws("#", f"{prefix}archive", col(f"{prefix}offset").cast("string"))


def _record_id(location: Column) -> Column:
    """Build a WARC record id from the version 5 UUID of ``location`` in the URL namespace."""
    hex_digest = sha1(concat(lit(uuid.NAMESPACE_URL.bytes), location.cast("binary")))
    variant = translate(substring(hex_digest, 17, 1), "0123456789abcdef", "89ab" * 4)
    pattern = r"(.{8})(.{4}).(.{3})(.{4})(.{12}).*"
    return regexp_replace(
        overlay(hex_digest, variant, 17), pattern, "<urn:uuid:$1-$2-5$3-$4-$5>"
    )


def _add_warc_fields(records_df: DataFrame) -> DataFrame:
    """Add the WARC ``type`` and ``block`` columns to ARC records."""
    is_revisit = col("original").isNotNull() & (
        _record_location("original.") != _record_location("")
    )
    record_type = (
        when(col("url").startswith("filedesc:"), "warcinfo")
        .when(is_revisit, "revisit")
        .when(_is_response(), "response")
        .otherwise("resource")
    )
    block = when(is_revisit, col("http_head")).otherwise(concat("http_head", "payload"))
    return records_df.withColumns({"type": record_type, "block": block})


def _serialise_record() -> Column:
    """Serialise a row as a binary WARC record, omitting null header fields."""

    def format_utc(col_name: str) -> Column:
        options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ssX", "timeZone": "Z"}
        return to_csv(struct(col_name), options)

    def sanitise_uri(col_name: str) -> Column:
        return regexp_replace(regexp_replace(col_name, " ", "%20"), r"\p{Cntrl}", "")

    is_capture = col("type") != "warcinfo"
    is_revisit = col("type") == "revisit"
    declared_type = nullif(
        regexp_replace("content_type", r"\p{Cntrl}", ""), lit("no-type")
    )
    fields = {
        "WARC-Type": col("type"),
        "WARC-Record-ID": _record_id(_record_location("")),
        "WARC-Date": format_utc("captured_at"),
        "WARC-Target-URI": when(is_capture, sanitise_uri("url")),
        "WARC-IP-Address": when(is_capture, nullif("ip_address", lit("0.0.0.0"))),
        "WARC-Block-Digest": concat(lit("sha256:"), sha2("block", 256)),
        "WARC-Payload-Digest": when(
            is_capture, concat(lit("sha256:"), "payload_digest")
        ),
        "WARC-Truncated": when(col("truncated"), "unspecified"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(_record_location("original."))),
        "WARC-Refers-To-Target-URI": when(is_revisit, sanitise_uri("original.url")),
        "WARC-Refers-To-Date": when(is_revisit, format_utc("original.captured_at")),
        "Content-Type": coalesce(
            when(_is_response(), "application/http;msgtype=response"),
            declared_type,
            lit("application/octet-stream"),
        ),
        "Content-Length": F.length("block").cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    header = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit("\r\n"))
    return concat(header.cast("binary"), "block", lit(b"\r\n\r\n"))


def _parse_records(stream: BinaryIO) -> Iterator[dict[str, Any]]:
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            continue
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        declared_length = fields.get("content-length", "")
        length = int(declared_length) if declared_length.isdecimal() else -1
        block = read_block(stream, length)
        is_http = fields.get("content-type", "").startswith("application/http")
        http_head, payload = split_http_response(block) if is_http else (b"", block)
        record_type = fields.get("warc-type")
        payload_digest = fields.get("warc-payload-digest")
        yield {
            "record_type": record_type,
            "record_id": fields.get("warc-record-id"),
            "date": fields.get("warc-date"),
            "url": fields.get("warc-target-uri"),
            "content_type": fields.get("content-type"),
            "refers_to": fields.get("warc-refers-to"),
            "http_head": http_head,
            "payload": payload,
            "payload_bytes": len(payload),
            "payload_digest": payload_digest,
            "intact": len(block) == length
            and _digest_matches(block, fields.get("warc-block-digest"))
            and (record_type == "revisit" or _digest_matches(payload, payload_digest)),
        }


def _digest_matches(data: bytes, declared_digest: str | None) -> bool:
    """Check ``data`` against a hex or Base32 digest. Missing or unsupported digests pass."""
    algorithm, _, value = (declared_digest or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return True
    digest = hashlib.new(algorithm, data).digest()
    if value == digest.hex():
        return True
    return value.rstrip("=") == base64.b32encode(digest).decode().lower().rstrip("=")
