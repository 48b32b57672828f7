"""Tests for lossless WARC round trips and corruption reporting. The corruption is synthetic."""

import base64
import gzip
import hashlib
import io
import random

import pytest

from shelfcast.llm import queries, sql
from shelfcast.llm.warc import read_warc, resolve_revisits, write_warc
from shelfcast.llm.warc_records import digest, encode_record, read_records
from tests.comparison import assert_tables_equal
from tests.llm.corpus import generate_prose, run_corpus_sql, table

PAGE_SCHEMA = "page_id bigint, url string, html string, digest int, payload int"


def make_gzip_member(block: bytes) -> bytes:
    return encode_record(
        {"WARC-Type": "resource", "WARC-Payload-Digest": digest(block)}, block, 6
    )


def make_altered_member(block: bytes, old: bytes, new: bytes) -> bytes:
    return gzip.compress(gzip.decompress(make_gzip_member(block)).replace(old, new))


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_corpus_sql(sample_dir, sql.ARCHIVED_PAGES)
    assert_tables_equal(queries.warc_round_trip(spark, sample_dir), expected)


@pytest.mark.parametrize("read_bytes", [1, 7, 65536])
def test_records_are_framed_by_length_regardless_of_content(read_bytes):
    fake_record = b"\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    blocks = [
        b"",
        fake_record,
        random.Random(1).randbytes(5000),
        b"z" * 3_000_000,
        make_gzip_member(b"in"),
    ]
    members = [make_gzip_member(block) for block in blocks]
    records = list(read_records(io.BytesIO(b"".join(members)), read_bytes))
    assert [(record.payload, record.problem) for record in records] == [
        (b, None) for b in blocks
    ]
    assert [record.offset for record in records] == [
        len(b"".join(members[:n])) for n in range(5)
    ]


@pytest.mark.parametrize(
    ("problem", "damaged"),
    [
        ("bad_gzip", b"junk \x1f\x8b\x08 junk"),
        ("bad_gzip", make_gzip_member(b"hello")[:-8] + bytes(8)),
        ("bad_header", gzip.compress(b"no record")),
        (
            "bad_header",
            make_altered_member(
                b"hello", b"Content-Length: 5", b"Content-Length: five"
            ),
        ),
        (
            "bad_length",
            make_altered_member(b"hello", b"Content-Length: 5", b"Content-Length: 4"),
        ),
        (
            "bad_length",
            make_altered_member(b"hello", b"Content-Length: 5", b"Content-Length: 6"),
        ),
        ("bad_block_digest", make_altered_member(b"hello", b"hello", b"jello")),
        (
            "bad_payload_digest",
            make_altered_member(
                b"x", b"Payload-Digest: sha256:", b"Payload-Digest: md5:"
            ),
        ),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_continues_after_corrupt_record(problem, damaged):
    records = list(
        read_records(
            io.BytesIO(make_gzip_member(b"a") + damaged + make_gzip_member(b"b"))
        )
    )
    assert [record.problem for record in records] == [None, problem, None]
    assert records[2].payload == b"b"


def test_reports_truncated_file():
    records = read_records(
        io.BytesIO(make_gzip_member(b"a") + make_gzip_member(b"b")[:-3])
    )
    assert [record.problem for record in records] == [None, "truncated"]


def test_reads_format_variants_from_other_writers():
    declared_digest = base64.b32encode(hashlib.sha1(b"body").digest())
    template = (
        b"WARC/1.0\r\nwarc-type: response\r\ncontent-type: application/http;\r\n msgtype=response"
        b"\r\nWARC-Payload-Digest: sha1:%s\r\ncontent-length:23\r\n\r\n"
        b"HTTP/1.1 200 OK\r\n\r\n%s\r\n\r\n"
    )
    archive = b"".join(
        gzip.compress(template % (declared_digest, body)) for body in (b"body", b"bodY")
    )
    actual = [
        (record.payload, record.problem) for record in read_records(io.BytesIO(archive))
    ]
    assert actual == [(b"body", None), (b"bodY", "bad_payload_digest")]


def test_round_trip_preserves_edge_case_payloads(spark, tmp_path):
    multibyte_html = "é" * 50
    short_html = "x" * 99
    long_html = generate_prose(200_000)
    rows = [
        (3, "http://a.example/é 1\r\nPage-ID: 9", multibyte_html, 2),
        (2, None, multibyte_html, None),
        (2, None, multibyte_html, None),
        (None, "http://b.example", multibyte_html, None),
        (4, "", short_html, None),
        (5, "", short_html, None),
        (6, "", None, None),
        (7, "", long_html, None),
        (8, "", long_html, 7),
    ]
    pages_df = table(spark, [(*r, 0) for r in rows], PAGE_SCHEMA)
    warc_dir = str(tmp_path / "a 100%")
    assert write_warc(pages_df, warc_dir) == 9
    records = resolve_revisits(read_warc(spark, warc_dir)).collect()
    assert sorted(
        (r.page_id or 0, r.payload.decode(), r.original_id) for r in records
    ) == sorted(
        (page_id or 0, html or "", original_id)
        for page_id, _, html, original_id in rows
    )
    assert all(
        (r.record_type == "revisit") == (r.original_id is not None) for r in records
    )
    assert not any(record.problem for record in records)
    assert (
        gzip.open(next(tmp_path.glob("*/*.warc.gz"))).read().startswith(b"WARC/1.1\r\n")
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, warc_dir)


def test_empty_input_writes_no_records(spark, tmp_path):
    assert write_warc(table(spark, [], PAGE_SCHEMA), str(tmp_path)) == 0
    assert read_warc(spark, str(tmp_path)).collect() == []
