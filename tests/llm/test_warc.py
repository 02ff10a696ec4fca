"""Tests for reading, deriving and writing WARC records. All archives, including the corrupt ones, are synthetic."""

import base64
import gzip
import hashlib
import json

import pytest

from reelrank.llm.queries import archive_derivatives
from reelrank.llm.warc import derive_records, read_archives, write_archives
from reelrank.llm.warc_records import (
    iter_archive_records,
    decode_body,
    parse_message,
    parse_record,
)
from reelrank.sources.output import JobOutput
from tests.llm.support import collect_sorted, generate_text, with_conflicting_columns

PAGE = (
    "<title>A &amp; B</title><meta name=robots content=all><script>x()</script>"
    "<p>Café <a href='/n?a&amp;b'>next</a><p>End"
)


def sha1(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def make_response_record(
    body=PAGE.encode(),
    http_headers="Content-Type: text/html",
    kind="response",
    number=0,
    payload=None,
):
    block = (
        f"HTTP/1.1 200 OK\r\n{http_headers}\r\nSet-Cookie: a\r\nSet-Cookie: b,\r\n c\r\n\r\n".encode()
        + body
    )
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:test:{number}>\r\nWARC-Date: 2020-02-02T00:00:00Z\r\n"
        f"warc-target-uri: http://made-up.example/é\r\nWARC-Block-Digest: {sha1(block)}\r\n"
        f"WARC-Payload-Digest: {sha1(payload or body)}\r\nContent-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def run_derive_records(spark, records):
    records_df = spark.createDataFrame(
        list(enumerate(records)), "doc_id long, record binary"
    ).coalesce(2)
    return derive_records(
        with_conflicting_columns(records_df, "record_type", "problem")
    )


def test_derived_records_are_linked_and_preserve_headers_and_digests(spark):
    metadata_row, conversion_row = run_derive_records(
        spark, [make_response_record()]
    ).collect()
    metadata = parse_record(metadata_row.record)
    conversion = parse_record(conversion_row.record)
    for row, record, record_type in (
        (metadata_row, metadata, "metadata"),
        (conversion_row, conversion, "conversion"),
    ):
        assert record.get("WARC-Type") == row.record_type == record_type
        assert record.get("WARC-Refers-To") == row.refers_to == "<urn:test:0>"
        assert (
            record.get("WARC-Target-URI")
            == row.target_uri
            == "http://made-up.example/é"
        )
        assert record.get("WARC-Block-Digest") == row.block_digest == sha1(record.body)
        assert (row.source_payload_digest, row.source_intact, row.problem) == (
            sha1(PAGE.encode()),
            True,
            None,
        )
    assert (
        metadata.get("WARC-Concurrent-To")
        == conversion.get("WARC-Record-ID")
        != metadata.get("WARC-Record-ID")
    )
    assert conversion.body.decode() == "Café next\nEnd"
    metadata_json = json.loads(metadata.body)
    assert [tuple(field) for field in metadata_json["warc_fields"]] == parse_record(
        make_response_record()
    ).fields
    assert metadata_json["http_fields"] == [
        ["Content-Type", "text/html"],
        ["Set-Cookie", "a"],
        ["Set-Cookie", "b, c"],
    ]
    assert metadata_json["html"] == {
        "title": "A & B",
        "metas": [{"name": "robots", "content": "all"}],
        "links": [{"tag": "a", "url": "/n?a&b"}],
    }


@pytest.mark.parametrize(
    "fields, body",
    [
        ("Content-Type: text/plain; charset=ISO-8859-1", "Café".encode("latin-1")),
        ("Content-Type: text/plain; charset=unheard-of", "Café".encode()),
        ("Content-Type: text/plain", "Café".encode("utf-16")),
        ("Content-Encoding: gzip", gzip.compress("Café".encode(), mtime=0)),
        ("Transfer-Encoding: chunked", b"2;x=y\r\nCa\r\n3\r\nf\xc3\xa9\r\n0\r\n\r\n"),
        ("Transfer-Encoding: chunked", "Café".encode()),
    ],
)
def test_decodes_http_encodings_and_charsets(fields, body):
    assert (
        decode_body(
            parse_message(parse_record(make_response_record(body, fields)).body, "HTTP")
        )
        == "Café"
    )


def test_handles_malformed_and_edge_case_records(spark):
    long_text = generate_text(0, 200_000)
    records = [
        None,
        b"",
        make_response_record()[:-30],
        make_response_record().replace(b"WARC-Record-ID", b"X"),
        make_response_record(kind="request"),
        make_response_record(b"\x89PNG", "Content-Type: image/png"),
        make_response_record(b"not gzip", "Content-Encoding: gzip"),
        make_response_record(b"", payload=b"something else"),
        make_response_record(long_text.encode()),
        make_response_record(long_text.encode()),
    ]
    rows = collect_sorted(run_derive_records(spark, records))
    assert [
        (row.doc_id, row.record_type, row.problem, row.source_intact)
        for row in rows[:8]
    ] == [
        (0, None, "no WARC header", None),
        (1, None, "no WARC header", None),
        (2, None, "truncated", None),
        (3, None, "no record id", None),
        (5, "metadata", "not text", True),
        (6, "metadata", "damaged content coding", True),
        (7, "metadata", None, False),
        (7, "conversion", None, False),
    ]
    assert [parse_record(row.record).body.decode() for row in rows[7::2]] == [
        "",
        long_text,
        long_text,
    ]
    assert [row.record for row in rows[8:10]] == [row.record for row in rows[10:]]
    assert run_derive_records(spark, []).count() == 0


def test_read_derive_write_round_trip(spark, tmp_path):
    records = [
        make_response_record(f"text\r\n\r\nWARC/1.0\r\n{i}".encode(), number=i)
        for i in range(4)
    ]
    (tmp_path / "crawl").mkdir()
    (tmp_path / "crawl/a.warc").write_bytes(
        records[0] + b"stray bytes\r\n" + records[1]
    )
    (tmp_path / "crawl/b.warc.gz").write_bytes(
        gzip.compress(records[2]) + gzip.compress(records[3])
    )
    records_df = read_archives(spark, str(tmp_path / "crawl"))
    ordered_records = [
        row.record for row in records_df.orderBy("file", "position").collect()
    ]
    assert ordered_records == [records[0], b"stray bytes\r\n", *records[1:]]

    derived_df = derive_records(records_df)
    write_archives(derived_df, str(tmp_path / "derived"))
    reloaded_rows = read_archives(spark, str(tmp_path / "derived")).collect()
    assert sorted(row.record for row in reloaded_rows) == sorted(
        row.record for row in derived_df.collect() if row.record
    )
    assert len(reloaded_rows) == 8


def test_reads_large_padded_and_arbitrarily_split_gzip_members():
    records = [
        make_response_record(generate_text(i, 40_000).encode(), number=i)
        for i in range(3)
    ]
    uncompressed = b"".join(records)
    for split_offsets in (
        [],
        [5],
        [len(records[0]), len(records[0]), len(uncompressed) - 1],
    ):
        members = [
            gzip.compress(uncompressed[start:end])
            for start, end in zip([0, *split_offsets], [*split_offsets, None])
        ]
        assert (
            list(iter_archive_records(memoryview(b"\0".join(members) + b"\0\0")))
            == records
        )
    assert list(iter_archive_records(memoryview(b""))) == []


def test_recovers_intact_records_from_corrupt_archive(spark, tmp_path):
    records = [make_response_record(number=i) for i in range(5)]
    members = [gzip.compress(record, mtime=0) for record in records]
    members[1] = members[1][:40] + b"\xff" * 20 + members[1][60:]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(members)[:-40])
    records_df = read_archives(spark, str(tmp_path))
    actual = [row.record for row in records_df.orderBy("position").collect()]
    assert actual[:4] + actual[5:] == [records[0], None, records[2], records[3], None]
    errors_df = derive_records(records_df).select("position", "problem").dropna()
    assert sorted(errors_df.collect()) == [
        (1, "no WARC header"),
        (4, "truncated"),
        (5, "no WARC header"),
    ]


def test_job_result_matches_written_archives(spark, tmp_path, out_dir):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/a.warc").write_bytes(
        make_response_record() + make_response_record(kind="request", number=1)
    )
    result_rows = archive_derivatives(spark, str(tmp_path), out_dir).collect()
    written_rows = read_archives(
        spark, JobOutput(spark, out_dir).folder("derived_archives").latest().path
    ).collect()
    assert [row.refers_to for row in result_rows] == ["<urn:test:0>"] * 2
    assert {parse_record(row.record).get("WARC-Record-ID") for row in written_rows} == {
        row.record_id for row in result_rows
    }
