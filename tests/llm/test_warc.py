"""Tests for WARC round trips and parsing of hand-written archives. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib

import pytest

from counterhand.llm import jobs
from counterhand.llm.warc_captures import assemble_captures, resolve_revisits
from counterhand.llm.warc_files import ArchiveSettings, read_records, write_archives
from counterhand.session import create_small_dataframe
from counterhand.sources import storage
from tests.llm.support import with_clashing_columns

PAGES_SCHEMA = "page_id long, url string, html string"
WARC_LIKE_PAYLOAD = (
    "é\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nWARC/WARC/\0"
)


def make_raw_record(record_type, record_id, *fields, block=b"", length=None):
    lines = [
        "WARC/1.0",
        f"warc-type: {record_type}",
        f"WARC-Record-ID: <{record_id}>",
        *fields,
    ]
    header = "\r\n".join(
        [*lines, f"Content-Length: {len(block) if length is None else length}"]
    )
    return header.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_round_trip_preserves_page_payloads(spark, like_a_cluster, tmp_path):
    pages = [
        (7, None, None),
        (3, "", ""),
        (-1, "http://é.test/a b\r\nWARC/", WARC_LIKE_PAYLOAD),
        (-1, "http://é.test/a b\r\nWARC/", WARC_LIKE_PAYLOAD),
        (None, "http://a.test/", WARC_LIKE_PAYLOAD),
        (1 << 40, "no scheme", "long " * 4_000_000),
        *(
            (n, "http://a.test/", "hot" if n % 3 else f"<p>{n}</p>")
            for n in range(100, 700)
        ),
    ]
    with_clashing_columns(
        create_small_dataframe(spark, pages, PAGES_SCHEMA)
    ).write.parquet(f"{tmp_path}/pages.parquet")
    actual = jobs.warc_round_trip(spark, str(tmp_path)).collect()

    first_id_by_payload, expected = {}, set()
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        first_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_reference = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.add((page_id, len(payload), digest, *type_and_reference, 3))
    assert len(actual) == len(expected) and set(map(tuple, actual)) == expected


def test_writes_one_gzip_member_per_record(spark, tmp_path):
    pages_df = create_small_dataframe(
        spark,
        [(n, f"http://a.test/{n}?q#f", WARC_LIKE_PAYLOAD) for n in range(5)],
        PAGES_SCHEMA,
    )
    archive_dir = tmp_path / "archives"
    write_archives(
        pages_df.coalesce(1), str(archive_dir), ArchiveSettings(captures_per_file=2)
    )
    members = []
    for content in (path.read_bytes() for path in archive_dir.glob("*.warc.gz")):
        while content:
            members.append((decompressor := zlib.decompressobj(31)).decompress(content))
            assert decompressor.eof
            content = decompressor.unused_data
    assert len(members) == 15 and len(list(archive_dir.glob("*.warc.gz"))) == 3
    assert all(
        m.startswith(b"WARC/1.1\r\n") and m.endswith(b"\r\n\r\n") for m in members
    )

    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(archive_dir)))
    ).collect()
    for n, capture in enumerate(
        sorted(captures, key=lambda capture: capture.response.target_uri)
    ):
        assert (
            capture.original or capture
        ).response.payload == WARC_LIKE_PAYLOAD.encode()
        assert capture.requests[0].http_header == f"GET /{n}?q HTTP/1.1\r\nHost: a.test"
        assert (
            capture.response.problem is None and capture.response.payload_bytes * n == 0
        )
    with pytest.raises(Exception, match="already exists"):
        write_archives(pages_df, str(archive_dir))


def test_assembles_captures_from_references_in_either_direction(spark, tmp_path):
    files = {
        "one": [
            make_raw_record("warcinfo", "info"),
            make_raw_record("request", "q1"),
            make_raw_record("request", "q2", "WARC-Concurrent-To:\r\n <r2>"),
            make_raw_record("metadata", "m3", "WARC-Concurrent-To: <gone>"),
            make_raw_record("revisit", "r2", "WARC-Refers-To: <elsewhere>"),
        ],
        "two": [
            make_raw_record("metadata", "m1", "WARC-Concurrent-To: <q1>"),
            make_raw_record(
                "metadata", "m2", "WARC-Concurrent-To: <r2>", "WARC-Concurrent-To: <r1>"
            ),
            *[
                make_raw_record(
                    "response", "r1", "WARC-Concurrent-To: <q1>", block=b"\xff\xfe"
                )
            ]
            * 2,
        ],
    }
    for name, records in files.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    captures = resolve_revisits(
        assemble_captures(read_records(spark, str(tmp_path)))
    ).collect()
    assert not any(capture.original for capture in captures)
    assert sorted(
        (
            c.capture_id,
            c.response and c.response.payload,
            [r.record_id for r in c.requests + c.metadata],
        )
        for c in captures
    ) == [
        ("<info>", None, ["<info>"]),
        ("<m3>", None, ["<m3>"]),
        ("<r1>", b"\xff\xfe", ["<q1>", "<m1>", "<m2>"]),
        ("<r2>", b"", ["<q2>"]),
    ]


def test_reports_corrupt_records_and_continues_reading(spark, tmp_path):
    # Deliberately corrupted for the test.
    records = {
        "not a record": b"junk",
        "no length": make_raw_record("response", "a", length="many"),
        "wrong length": make_raw_record("response", "b", block=b"abcdef", length=2),
        "wrong digest": make_raw_record(
            "response", "c", f"WARC-Payload-Digest: sha1:{'A' * 32}"
        ),
        None: make_raw_record("response", "d", block=b"whole"),
        "truncated": make_raw_record("response", "e", block=b"cut", length=99),
    }
    (tmp_path / "damaged.warc.gz").write_bytes(
        gzip.compress(b"".join(records.values()))
    )
    assert [
        row.problem for row in read_records(spark, str(tmp_path)).collect()
    ] == list(records)


def records_by_file(spark, archive_dir):
    records = {}
    for row in read_records(spark, str(archive_dir)).collect():
        records.setdefault(row.file.rpartition("/")[2], []).append(
            row.problem or row.payload
        )
    return records


def test_truncated_archive_yields_complete_records_and_one_error(spark, tmp_path):
    # Deliberately truncate the last gzip member at every byte offset.
    blocks = [b"first", WARC_LIKE_PAYLOAD.encode(), b"last"]
    *intact_members, last_member = (
        gzip.compress(make_raw_record("resource", "r", block=block)) for block in blocks
    )
    for length in range(1, len(last_member)):
        (tmp_path / f"{length}.warc.gz").write_bytes(
            b"".join(intact_members) + last_member[:length]
        )
    actual = records_by_file(spark, tmp_path)
    assert len(actual) == len(last_member) - 1
    for records in actual.values():
        assert records in ([*blocks[:2], "truncated"], [*blocks, "truncated"])


def test_reads_uncompressed_files_and_skips_corrupt_gzip_members(spark, tmp_path):
    blocks = [
        random.Random(n).randbytes(n) + b"WARC/" * 4_000 for n in (3, 70_000, 5, 16_000)
    ]
    records = [
        make_raw_record("resource", n, block=block) for n, block in enumerate(blocks)
    ]
    a, b, c, d = map(gzip.compress, records)
    # Deliberately corrupted for the test.
    files = {
        "plain.warc": (b"".join(records), blocks),
        "one-member.warc.gz": (gzip.compress(b"".join(records)), blocks),
        "start.warc.gz": (a[1:] + b + c + d, ["bad compression", *blocks[1:]]),
        "sum.warc.gz": (
            a + c[:-8] + bytes(8) + d,
            [blocks[0], "bad compression", blocks[3]],
        ),
        "long.warc.gz": (
            a + b[:-8] + bytes(8) + d,
            [blocks[0], "truncated", blocks[3]],
        ),
        "empty.warc.gz": (b"", None),
        "other.txt": (records[0], None),
    }
    (archive_dir := tmp_path / "a crawl").mkdir()
    for name, (content, _) in files.items():
        (archive_dir / name).write_bytes(content)
    assert records_by_file(spark, archive_dir) == {
        name: expected for name, (_, expected) in files.items() if expected
    }


def test_spark_only_storage_yields_same_records(spark, tmp_path, monkeypatch):
    pages_df = create_small_dataframe(
        spark,
        [(n, "http://a.test/", f"<p>{n % 3}</p>") for n in range(5)],
        PAGES_SCHEMA,
    )
    settings, results = ArchiveSettings(), []
    for name in ("open", "closed"):
        write_archives(pages_df, f"{tmp_path}/{name}", settings)
        results.append(
            sorted(read_records(spark, f"{tmp_path}/{name}").drop("file").collect())
        )
        monkeypatch.setattr(storage, "tasks_can_open", lambda *_: False)
    assert len(results[0]) == 15 and results[0] == results[1]
