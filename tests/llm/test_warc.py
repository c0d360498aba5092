"""Round-trip tests for ARC-to-WARC conversion. All archives are synthetic."""

import gzip
import hashlib
import uuid

import pytest
from pyspark.sql.functions import expr

from riskloom.llm.arc import read_arc
from riskloom.llm.archive_files import read_archives, write_archives
from riskloom.llm.warc import convert_arc_to_warc, read_warc
from tests.llm.corpora import with_clashing_columns

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"


def record(
    version, url, content, date="19961104142103", content_type="text/html"
) -> bytes:
    v2_fields = (
        "200 fac069150613fe55599cc7fa88aa089d - 209 a.arc " if version == 2 else ""
    )
    header = f"{url} 192.0.2.7 {date} {content_type} {v2_fields}{len(content)}\n"
    return header.encode() + content + b"\n"


def make_arc_file(version, *records) -> bytes:
    version_block = f"{version} 0 Example\nURL IP-address Archive-date Content-type Archive-length\n"
    file_header = record(
        version, "filedesc://a.arc", version_block.encode(), content_type="text/plain"
    )
    return file_header + b"".join(record(version, *fields) for fields in records)


def make_archives_frame(spark, **contents):
    return spark.createDataFrame(list(contents.items()), "path string, content binary")


def run_conversion(spark, output_dir, archives_df):
    errors = convert_arc_to_warc(archives_df, str(output_dir / "warc")).collect()
    records = read_warc(read_archives(spark, str(output_dir / "warc"))).collect()
    assert all(row.intact for row in records)
    assert len({row.record_id for row in records}) == len(records)
    return [row for row in records if row.record_type != "warcinfo"], errors


@pytest.mark.parametrize("version", [1, 2])
def test_arbitrary_payloads_round_trip(spark, tmp_path, version):
    payloads = [
        b"",
        bytes(range(256)),
        make_arc_file(1, ("http://inner/", b"x")),
        b"\r\n\r\nWARC/1.1\r\n",
    ]
    pages = [
        (f"http://example.org/a b/{n}", HTTP_HEADER + payload)
        for n, payload in enumerate(payloads)
    ]
    content = make_arc_file(
        version, *pages, ("dns:example.org", b"a\n\nb", "19961104", "text/dns; x=1")
    )
    archives_df = with_clashing_columns(
        make_archives_frame(spark, a=gzip.compress(content))
    )
    records, errors = run_conversion(spark, tmp_path, archives_df)
    assert not errors
    assert [(row.record_type, row.url, row.payload) for row in records] == [
        *(
            ("response", f"http://example.org/a%20b/{n}", payload)
            for n, payload in enumerate(payloads)
        ),
        ("resource", "dns:example.org", b"a\n\nb"),
    ]
    assert (records[-1].date, records[-1].content_type) == (
        "1996-11-04T00:00:00Z",
        "text/dns; x=1",
    )


def test_written_record_conforms_to_warc_spec(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    run_conversion(
        spark,
        tmp_path,
        make_archives_frame(
            spark, a=record(1, "http://example.org/", HTTP_HEADER + b"hi")
        ),
    )
    written = b"".join(
        file.read_bytes() for file in (tmp_path / "warc").glob("*.warc.gz")
    )
    expected_header = (
        "WARC/1.1\r\nWARC-Type: response\r\n"
        f"WARC-Record-ID: <{uuid.uuid5(uuid.NAMESPACE_URL, 'a#0').urn}>\r\n"
        "WARC-Date: 1996-11-04T14:21:03Z\r\n"
        "WARC-Target-URI: http://example.org/\r\nWARC-IP-Address: 192.0.2.7\r\n"
        f"WARC-Block-Digest: sha256:{hashlib.sha256(HTTP_HEADER + b'hi').hexdigest()}\r\n"
        f"WARC-Payload-Digest: sha256:{hashlib.sha256(b'hi').hexdigest()}\r\n"
        "Content-Type: application/http;msgtype=response\r\nContent-Length: 46\r\n\r\n"
    )
    assert (
        gzip.decompress(written)
        == expected_header.encode() + HTTP_HEADER + b"hi\r\n\r\n"
    )


def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, many_partitions
):
    large = HTTP_HEADER + b"x" * 100
    small = HTTP_HEADER + b"y" * 99
    duplicates_arc = make_arc_file(
        1, *[("http://example.org/copy", body) for body in [large] * 600 + [small] * 2]
    )
    original_arc = make_arc_file(
        2, ("http://example.org/first", large, "19960101000000")
    )
    records, _ = run_conversion(
        spark, tmp_path, make_archives_frame(spark, a=duplicates_arc, b=original_arc)
    )
    (original,) = [row for row in records if row.url.endswith("first")]
    revisits = [row for row in records if row.record_type == "revisit"]
    assert (len(records), len(revisits), original.payload_bytes) == (603, 600, 100)
    assert {(row.refers_to, row.payload_digest, row.payload) for row in revisits} == {
        (original.record_id, original.payload_digest, b"")
    }


def test_reports_corruption_and_converts_readable_records(spark, tmp_path):
    # Deliberately corrupt input: non-record lines, a truncated record and a truncated gzip stream.
    valid_record = record(1, "http://example.org/", HTTP_HEADER + b"whole")
    contents = {
        "a": b"stray\nlines\n" + valid_record + valid_record[:-3],
        "b": gzip.compress(valid_record)[:20],
    }
    archives_df = make_archives_frame(spark, **contents, empty=b"", null=None)
    records, errors = run_conversion(spark, tmp_path, archives_df)
    assert [row.payload for row in records] == [b"whole", b"who"]
    assert [
        row.payload for row in read_arc(archives_df).where("truncated").collect()
    ] == [b"who"]
    assert sorted(errors) == [
        ("a", 0, "unreadable header"),
        ("b", 0, "broken compression"),
    ]


def test_large_record_is_written_as_valid_gzip(spark, tmp_path):
    sizes_df = spark.createDataFrame([(1 << 24,), (3,)], "n int").coalesce(1)
    write_archives(
        sizes_df, expr("binary(repeat('a', n))"), str(tmp_path / "out"), ".gz"
    )
    (file,) = (tmp_path / "out").glob("*.gz")
    assert gzip.decompress(file.read_bytes()) == b"a" * ((1 << 24) + 3)


def test_modified_payload_fails_digest_check(spark):
    digest = hashlib.sha256(b"hi").hexdigest()
    header = f"WARC/1.1\r\nWARC-Block-Digest: sha256:{digest}\r\nContent-Length: 2\r\n\r\n".encode()
    rows = read_warc(
        make_archives_frame(spark, a=header + b"hi\r\n\r\n" + header + b"ho\r\n\r\n")
    ).collect()
    assert [row.intact for row in rows] == [True, False]


def test_empty_input(spark, tmp_path):
    assert run_conversion(spark, tmp_path, make_archives_frame(spark)) == ([], [])
