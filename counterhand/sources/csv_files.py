"""Ingestion of uploaded CSV files: catalogs, FAQs and utterances.

Quoted fields may contain commas, line breaks and doubled quotes. Backslashes are treated literally
and empty lines are skipped. Files are read in parallel, each by a single task.
"""

import re
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    expr,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
)

from counterhand.functions.arrays import record
from counterhand.functions.text import find_all
from counterhand.session import run_concurrently, create_small_dataframe
from counterhand.sources.storage import checkpoint, make_folder, write_table


class Layout(NamedTuple):
    """Field names and header flag for one kind of CSV file."""

    fields: tuple[str, ...]
    header: bool


LAYOUTS = {
    "catalog": Layout(
        (
            "title",
            "title_link",
            "image",
            "price",
            "size",
            "ram",
            "weight",
            "specs",
            "color",
        ),
        True,
    ),
    "faq": Layout(("device", "question", "answer"), True),
    "intents": Layout(("intent", "text"), True),
    "questions": Layout(("text",), False),
}

_QUOTED_PATTERN = r'"[^"]*+"?'
_RECORD_PATTERN = rf'(?:{_QUOTED_PATTERN}|[^"\n]++)++'


def _normalise_line_endings() -> Column:
    return replace(coalesce("content", lit("")), lit("\r\n"), lit("\n"))


def write_upload_files(uploads: DataFrame, folder: str) -> None:
    """Write each ``(file_id, content)`` row to ``folder/<file_id>.csv`` from the executors.

    Each file is written to a temporary path and then renamed, so failed or repeated tasks are safe.
    Line endings are normalised to LF because Spark's reader infers the line separator from the
    first line break and misparses files that mix LF and CRLF.
    """
    # PyArrow expects the s3 scheme rather than Hadoop's s3a or s3n.
    uri = re.sub("^s3[an]:", "s3:", make_folder(uploads.sparkSession, folder))

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, path = FileSystem.from_uri(uri)
        temp_path = f"{path}/.{uuid.uuid4().hex}"
        for batch in batches:
            for file_id, content in zip(batch["file_id"].to_pylist(), batch["content"]):
                with fs.open_output_stream(temp_path) as stream:
                    stream.write(content.as_buffer())
                fs.move(temp_path, f"{path}/{file_id}.csv")
            yield batch.select(["file_id"])

    contents = uploads.select("file_id", _normalise_line_endings().alias("content"))
    contents.mapInArrow(write_partition, "file_id long").write.format("noop").mode(
        "append"
    ).save()


def _get_max_field_count(spark: SparkSession, path: str) -> int:
    """Return an upper bound on the number of fields per record.

    In a multiline record, every line with a field delimiter also contains a quote.
    """
    count_exprs = (f"length(value) - length(replace(value, '{char}'))" for char in ',"')
    lines = spark.read.text(path).selectExpr("_metadata.file_path", *count_exprs)
    multiline_commas = "IF(any(quotes % 2 = 1), sum(IF(quotes > 0, commas, 0)), 0)"
    by_file = lines.toDF("file", "commas", "quotes").groupBy("file")
    return (
        by_file.agg(expr(f"max(commas) + {multiline_commas} + 2 AS n"))
        .agg(F.max("n"))
        .first()[0]
        or 0
    )


def read_files(
    spark: SparkSession, path: str, layout: Layout, max_fields: int | None = None
) -> DataFrame:
    """Read a CSV file or folder using the schema defined by ``layout``.

    Empty fields are null, and ``bad_record`` holds the raw text of records with the wrong field
    count. ``origin`` holds the source ``file``, its ``modified`` time and ``place``, an ID that
    increases monotonically within the file. The parser's column limit must fit the widest record,
    so ``max_fields`` is computed from the data if omitted.
    """
    records = spark.read.csv(
        path,
        schema=", ".join(f"{name} string" for name in (*layout.fields, "bad_record")),
        header=layout.header,
        multiLine=True,
        escape='"',
        maxColumns=len(layout.fields)
        + (max_fields or _get_max_field_count(spark, path)),
        columnNameOfCorruptRecord="bad_record",
    )
    origin = record(
        file="_metadata.file_path",
        place=monotonically_increasing_id(),
        modified="_metadata.file_modification_time",
    )
    # Checkpoint to prevent column pruning: field counts are only checked when all columns are read.
    return checkpoint(records.withColumn("origin", origin))


def quarantine_bad_records(records: DataFrame, quarantine_path: str) -> DataFrame:
    """Write malformed ``read_files`` records to a quarantine table and return the valid ones."""
    write_table(records.filter("bad_record IS NOT NULL"), quarantine_path)
    return records.filter("bad_record IS NULL").drop("bad_record")


def load_uploads(uploads: DataFrame, kind: str, folder: str) -> DataFrame:
    """Load valid records for one upload kind; malformed ones go to ``folder/quarantine/<kind>``."""
    spark = uploads.sparkSession
    path = f"{folder}/files/{kind}"
    filtered_uploads = uploads.filter(col("kind") == kind)
    _, (max_commas,) = run_concurrently(
        spark,
        lambda: write_upload_files(filtered_uploads, path),
        filtered_uploads.selectExpr(
            "coalesce(max(regexp_count(content, ',')), 0)"
        ).first,
    )
    file_id = regexp_extract("origin.file", r"([^/]+)\.csv$", 1).try_cast("long")
    staged_records = read_files(spark, path, LAYOUTS[kind], max_commas + 2).withColumn(
        "file_id", file_id
    )
    # Exclude any files left in the folder by previous runs.
    records = staged_records.join(filtered_uploads, "file_id", "semi")
    return quarantine_bad_records(records, f"{folder}/quarantine/{kind}")


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Validate the field counts of uploads without writing them to files.

    Returns ``(file_id, kind, n_good, n_bad, bad_records)`` for each upload.
    """
    layouts = create_small_dataframe(
        uploads.sparkSession,
        [
            (kind, len(layout.fields), int(layout.header))
            for kind, layout in LAYOUTS.items()
        ],
        "kind string, n_fields int, n_headers int",
    )

    def is_malformed(line: Column) -> Column:
        separators = regexp_replace(line, rf'{_QUOTED_PATTERN}|[^",]++', "")
        return length(separators) + 1 != col("n_fields")

    lines = find_all(_normalise_line_endings(), _RECORD_PATTERN)
    return (
        uploads.join(broadcast(layouts), "kind")
        .withColumn(
            "records", F.filter(lines, lambda _, index: index >= col("n_headers"))
        )
        .withColumn("bad_records", F.filter("records", is_malformed))
        .selectExpr(
            "file_id",
            "kind",
            "bigint(size(records) - size(bad_records)) AS n_good",
            "bigint(size(bad_records)) AS n_bad",
            "bad_records",
        )
    )
