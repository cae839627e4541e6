"""Write pages as WARC 1.1 archives, and read archives as one row per record.

Writes use Spark's built-in text sink, so any storage that Spark supports works, and output from
failed or duplicate task attempts is never committed. All per-file work runs on the executors.
"""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, timezone
from operator import itemgetter
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, sha2, to_json, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterhand.functions.arrays import record
from counterhand.llm.batches import bounded
from counterhand.llm.gzip_members import MemberReader
from counterhand.operators.hot_keys import lookup_join
from counterhand.sources import storage

RECORD_SCHEMA = (
    "file string, record_id string, record_type string, target_uri string, date string, "
    "concurrent_to array<string>, refers_to string, header string, http_header string, "
    "payload binary, payload_bytes long, payload_digest string, problem string"
)

_PART_FILE_GLOB = "part-*.txt"
_ARCHIVES = f"{{*.warc,*.warc.gz,{_PART_FILE_GLOB}}}"
_BUFFER_BYTES = 1 << 20
_MAGIC, _BLANK_LINE = b"WARC/", b"\r\n\r\n"
_HOST_AND_TARGET_PATTERN = re.compile(r"(?:.*?://([^/?#]*))?([^#]*)")
_BASE32_SHA1_PATTERN = re.compile("sha1:[A-Z2-7]{32}")
_FOLDED_LINE_PATTERN = re.compile(r"\r\n[ \t]+")
# Spark appends a separator to each row. A gzip member under 16 MB always ends in a zero byte, so
# the separator supplies that byte. Larger members are followed by an empty member.
_ROW_TERMINATOR = b"\0"
_EMPTY_GZIP_MEMBER = bytes.fromhex("1f8b0800000000000003" "0300" "0000000000000000")


@dataclass(frozen=True)
class ArchiveSettings:
    """WARC writer settings. Payloads of at least ``min_revisit_bytes`` are deduplicated."""

    captured_at: datetime = field(default_factory=lambda: datetime.now(timezone.utc))
    min_revisit_bytes: int = 0
    captures_per_file: int = 50_000
    gzip_level: int = 1


def _compute_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _build_record_id(capture_hash: str, record_type: str) -> str:
    digest = hashlib.sha1(f"{capture_hash}/{record_type}".encode()).digest()[:16]
    return f"<urn:uuid:{uuid.UUID(bytes=digest, version=5)}>"


def _encode_target_uri(url: str | None) -> str:
    return quote(url or "about:blank", safe=punctuation)


def _build_gzip_member(fields: dict[str, str], block: bytes, level: int) -> bytes:
    """Compress one record as a separate gzip member so that other tools can seek to it."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}\r\n\r\n".encode()
    compressor = zlib.compressobj(level, wbits=31)
    return compressor.compress(header + block + _BLANK_LINE) + compressor.flush()


def _serialize_page_records(page: dict, date: str, level: int) -> bytes:
    """Serialize a page as a request, a response or revisit, and a metadata record with its ID."""
    identity = page["own"]
    original = page["original"]
    payload = page["payload"]
    uri = _encode_target_uri(identity["url"])
    response_id = _build_record_id(identity["capture"], "response")
    host, target = _HOST_AND_TARGET_PATTERN.match(uri).groups("")

    def build_record(
        record_type: str, content_type: str, block: bytes, extra: dict[str, str]
    ) -> bytes:
        common = {
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return _build_gzip_member(
            {"WARC-Type": record_type, **extra, **common}, block, level
        )

    def build_related_record(record_type: str, content_type: str, block: str) -> bytes:
        id_fields = {
            "WARC-Record-ID": _build_record_id(identity["capture"], record_type),
            "WARC-Concurrent-To": response_id,
        }
        return build_record(record_type, content_type, block.encode(), id_fields)

    status = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    record_type, block = (
        "response",
        f"{status}Content-Length: {len(payload)}\r\n\r\n".encode(),
    )
    fields = {
        "WARC-Record-ID": response_id,
        "WARC-Payload-Digest": f"sha1:{_compute_digest(payload)}",
    }
    if original in (None, identity):
        block += payload
    else:
        record_type = "revisit"
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _build_record_id(original["capture"], "response")
        fields["WARC-Refers-To-Target-URI"] = _encode_target_uri(original["url"])
        fields["WARC-Refers-To-Date"] = date
    request = f"GET /{target.removeprefix('/')} HTTP/1.1\r\nHost: {host}\r\n\r\n"
    metadata = (
        "" if identity["page_id"] is None else f"page-id: {identity['page_id']}\r\n"
    )
    return (
        build_related_record("request", "application/http; msgtype=request", request)
        + build_record(record_type, "application/http; msgtype=response", block, fields)
        + build_related_record("metadata", "application/warc-fields", metadata)
    )


def _with_revisit_targets(pages: DataFrame, date: str, min_bytes: int) -> DataFrame:
    """Return each page's ``payload``, identity (``own``) and, for duplicates, the ``original``."""
    payload = coalesce("html", lit("")).cast("binary")
    page_id = col("page_id").cast("long")
    content_hash = col("content")
    capture_hash = sha2(
        to_json(record(id=page_id, url="url", content=content_hash, date=lit(date))),
        256,
    )
    identity = record(
        lacks_id=page_id.isNull(), page_id=page_id, capture=capture_hash, url="url"
    )
    # Key payloads below the revisit threshold by capture so that they are not deduplicated.
    dedup_key = when(length("payload") >= min_bytes, content_hash).otherwise(
        col("own.capture")
    )
    keyed = (
        pages.select(
            "page_id",
            "url",
            payload.alias("payload"),
            sha2(payload, 256).alias("content"),
        )
        .withColumn("own", identity)
        .select("payload", "own", dedup_key.alias("key"))
    )
    groups = keyed.groupBy("key").agg(
        F.min("own").alias("original"), count("*").alias("n")
    )
    duplicates = storage.checkpoint(groups.where("n > 1"))
    return lookup_join(keyed, duplicates, "key", "own", "left", "n").select(
        "own", "original", "payload"
    )


def _read_binary_files(
    spark: SparkSession, folder: str, glob_pattern: str
) -> DataFrame:
    """Return the URI (``file``) and ``content`` of non-empty files. Unused content is not read."""
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=glob_pattern)
    return files.selectExpr("_metadata.file_path AS file", "content")


def _rename_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rename ``.txt`` part files to ``.warc.gz``. Task retries skip files already renamed."""
    for batch in batches:
        for file_system, path in map(storage.locate_in_task, batch["file"].to_pylist()):
            with suppress(FileNotFoundError):
                file_system.move(path, path.removesuffix(".txt") + ".warc.gz")
        yield batch


def write_archives(
    pages: DataFrame, folder: str, settings: ArchiveSettings | None = None
) -> None:
    """Write pages (``page_id``, ``url``, ``html``) as ``.warc.gz`` files into a new folder.

    Among pages with identical payloads, the one with the smallest ID is written as a response and
    the others as revisit records that refer to it.

    Null HTML becomes an empty payload, and long HTML is never truncated. A null or empty URL
    becomes ``about:blank``; spaces, control and non-ASCII characters in URLs are percent-encoded.
    Null IDs sort last. Duplicate rows are written with the same record IDs, so they read back as
    one capture. Empty input produces no archives, and extra columns are ignored.

    The archives are committed together and then renamed. Files that keep their part file names,
    after a crash or on storage that only Spark can access, are complete and can still be read by
    ``read_records``.
    """
    spark, settings = pages.sparkSession, settings or ArchiveSettings()
    date = f"{settings.captured_at.astimezone(timezone.utc):%Y-%m-%dT%H:%M:%SZ}"

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "payload"):
            rows = (
                _serialize_page_records(page, date, settings.gzip_level)
                for page in batch.to_pylist()
            )
            padded = (
                row if row.endswith(_ROW_TERMINATOR) else row + _EMPTY_GZIP_MEMBER
                for row in rows
            )
            yield pa.record_batch(
                {"members": [row.removesuffix(_ROW_TERMINATOR) for row in padded]}
            )

    captures = _with_revisit_targets(pages, date, settings.min_revisit_bytes)
    encoded = captures.mapInArrow(encode_batches, "members binary").select(
        col("members").cast("string")
    )
    writer = encoded.write.option("maxRecordsPerFile", settings.captures_per_file)
    writer.text(folder, compression="none", lineSep=_ROW_TERMINATOR.decode())
    if storage.tasks_can_open(spark, folder):
        part_files = _read_binary_files(spark, folder, _PART_FILE_GLOB).select("file")
        part_files.mapInArrow(_rename_archives, part_files.schema).write.save(
            format="noop", mode="append"
        )


def _parse_header_fields(header: str) -> dict[str, list[str]]:
    fields: dict[str, list[str]] = {}
    for line in _FOLDED_LINE_PATTERN.sub(" ", header).split("\r\n")[1:]:
        name, _, value = line.partition(":")
        fields.setdefault(name.lower(), []).append(value.strip())
    return fields


def _split_on_warc_marker(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Split a byte stream on ``WARC/``, including markers that span chunk boundaries."""
    parts, carryover = [], b""
    for chunk in chunks:
        *complete_parts, tail = (carryover + chunk).split(_MAGIC)
        for part in complete_parts:
            yield b"".join([*parts, part])
            parts = []
        parts.append(tail[: -len(_MAGIC)])
        carryover = tail[-len(_MAGIC) :]
    yield b"".join([*parts, carryover])


def _iter_raw_records(
    fragments: Iterable[bytes],
) -> Iterator[tuple[str, dict, bytes, str | None]]:
    """Yield ``(header, fields, block, error)`` for each record in a file split on ``WARC/``.

    Records are framed by their declared ``Content-Length``, so a block may itself contain what
    looks like a record.
    """
    fragments = iter(fragments)
    if (preamble := next(fragments, b"")).strip():
        yield "", {}, preamble, "not a record"
    for fragment in fragments:
        while (
            _BLANK_LINE not in fragment
            and (next_fragment := next(fragments, None)) is not None
        ):
            fragment += _MAGIC + next_fragment
        raw_header, blank_line, block = fragment.partition(_BLANK_LINE)
        header = (_MAGIC + raw_header).decode(errors="replace")
        fields = _parse_header_fields(header)
        declared_length = fields.get("content-length", [""])[0]
        if not blank_line:
            yield header, {}, block, "truncated"
            continue
        if not (declared_length.isdecimal() and len(declared_length) < 20):
            yield header, fields, block, "no length"
            continue
        parts = [block]
        remaining_bytes = int(declared_length) - len(block)
        while (
            remaining_bytes > 0 and (next_fragment := next(fragments, None)) is not None
        ):
            parts.append(next_fragment)
            remaining_bytes -= len(_MAGIC) + len(next_fragment)
        content = _MAGIC.join(parts)
        trailing = content[int(declared_length) :]
        is_too_long = trailing.strip() and not (_BLANK_LINE + _MAGIC).startswith(
            trailing
        )
        error = (
            "truncated"
            if remaining_bytes > 0
            else "wrong length" if is_too_long else None
        )
        yield header, fields, content[: int(declared_length)], error


def _read_raw_records(
    file: str, stream: BinaryIO
) -> Iterator[tuple[str, dict, bytes, str | None]]:
    """Yield a file's raw records, adding an empty record for any otherwise unreported corruption."""
    reader = MemberReader(stream, file.endswith(".gz"))
    error = None
    for segment in reader.stretches():
        for header, fields, block, error in _iter_raw_records(
            _split_on_warc_marker(segment)
        ):
            yield header, fields, block, error
        if reader.damage and not error:
            error = reader.damage
            yield "", {}, b"", error


def _open_stream(row: pa.StructScalar) -> BinaryIO:
    if row["content"].is_valid:
        return pa.BufferReader(row["content"].as_buffer())
    file_system, path = storage.locate_in_task(row["file"].as_py())
    return file_system.open_input_stream(
        path, compression=None, buffer_size=_BUFFER_BYTES
    )


def _parse_records(file: str, stream: BinaryIO) -> Iterator[tuple]:
    for index, (header, fields, block, error) in enumerate(
        _read_raw_records(file, stream)
    ):
        get_field = {name: values[0] for name, values in fields.items()}.get
        http_header, payload = None, block
        if get_field("content-type", "").startswith("application/http"):
            raw_header, _, payload = block.partition(_BLANK_LINE)
            http_header = raw_header.decode("latin-1")
        digest = _compute_digest(payload)
        declared_digest = get_field("warc-payload-digest", "")
        can_verify = get_field(
            "warc-type"
        ) == "response" and _BASE32_SHA1_PATTERN.fullmatch(declared_digest)
        if can_verify and not declared_digest.endswith(digest):
            error = error or "wrong digest"
        yield (
            file,
            get_field("warc-record-id", f"<{file}#{index}>"),
            get_field("warc-type"),
            get_field("warc-target-uri"),
            get_field("warc-date"),
            fields.get("warc-concurrent-to", []),
            get_field("warc-refers-to"),
            header,
            http_header,
            payload,
            len(payload),
            digest,
            error,
        )


def read_records(
    spark: SparkSession, folder: str, batch_bytes: int = 4 << 20
) -> DataFrame:
    """Read a folder's ``.warc`` and ``.warc.gz`` files as one ``RECORD_SCHEMA`` row per record.

    Each file is streamed by one task, so it may be of any size. On storage that only Spark can
    access, each file is loaded into memory instead and must be under 2 GB. ``payload`` is the block
    without its HTTP header; its length and base32 SHA-1 digest are computed from the bytes read.

    Corrupt records are returned with ``problem`` set, and missing IDs are derived from the record's
    position in the file. A truncated file yields its complete records and one error row. So does a
    corrupt gzip member, after which reading resumes at the next member. Empty files yield no rows.
    """
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))
    get_content = itemgetter(
        schema.get_field_index("header"), schema.get_field_index("payload")
    )

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, n_bytes = [], 0
        for archive in (row for batch in batches for row in batch.to_struct_array()):
            with _open_stream(archive) as stream:
                for row in _parse_records(archive["file"].as_py(), stream):
                    rows.append(row)
                    if (
                        n_bytes := n_bytes + sum(map(len, get_content(row)))
                    ) >= batch_bytes:
                        yield pa.record_batch(list(zip(*rows)), schema=schema)
                        rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=schema)

    files = _read_binary_files(spark, folder, _ARCHIVES)
    if storage.tasks_can_open(spark, folder):
        files = files.withColumn("content", lit(None).cast("binary"))
    return files.mapInArrow(parse_batches, RECORD_SCHEMA)
