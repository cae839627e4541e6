"""Group WARC records into captures: a response with its associated request and metadata records.

Crawlers point ``WARC-Concurrent-To`` in either direction and may spread a transaction over several
files, so records are joined by ID rather than by file position.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    isnotnull,
    lit,
    make_valid_utf8,
    nullif,
    regexp_extract,
    struct,
    transform,
    when,
)

from counterhand.operators.hot_keys import lookup_join
from counterhand.sources.storage import checkpoint

_RESPONSE_TYPES = ("response", "revisit", "resource")


def _is_response() -> Column:
    return coalesce(col("record_type").isin(*_RESPONSE_TYPES), lit(False))


def _resolve_capture_ids(records: DataFrame) -> DataFrame:
    """Propagate ``capture_id`` from responses to linked records by breadth-first search."""
    references = records.select("record_id", explode("concurrent_to").alias("other"))
    bidirectional_expr = (
        "stack(2, record_id, other, other, record_id) AS (record_id, neighbour)"
    )
    edges = references.selectExpr(bidirectional_expr)
    frontier = records.filter(_is_response()).selectExpr(
        "record_id", "record_id AS capture_id"
    )
    assignments = [frontier.limit(0)]
    while (edges := checkpoint(edges.join(frontier, "record_id", "anti"))).count():
        candidates = lookup_join(
            edges, frontier.toDF("neighbour", "capture_id"), "neighbour", "record_id"
        )
        frontier = checkpoint(
            candidates.groupBy("record_id").agg(F.min("capture_id").alias("capture_id"))
        )
        if not frontier.count():
            break
        assignments.append(frontier)
    return reduce(DataFrame.union, assignments)


def assemble_captures(records: DataFrame) -> DataFrame:
    """Return one row per capture with ``capture_id``, ``response``, ``requests`` and ``metadata``.

    ``records`` uses the schema of ``read_records``. Only ``record_id``, ``record_type`` and
    ``concurrent_to`` are required, and all input columns are nested in the output.

    Each response, revisit or resource starts a capture. Any other record is assigned to the capture
    with the shortest link path, with ties broken by the smallest ID, and is listed under
    ``metadata`` unless it is a request. A record with no path to a response becomes its own capture
    with a null response. Records are deduplicated by ID, and empty input produces empty output.
    """
    records = checkpoint(
        records.select(
            "record_id", "record_type", "concurrent_to", struct("*").alias("record")
        ).dropDuplicates(["record_id"])
    )
    is_request = col("record_type").eqNullSafe("request")

    def collect_sorted(condition: Column) -> Column:
        return array_sort(
            collect_list(when(condition, col("record"))),
            lambda a, b: when(a.record_id < b.record_id, -1).otherwise(1),
        )

    related_records = (
        records.filter(~_is_response())
        .join(_resolve_capture_ids(records), "record_id", "left")
        .groupBy(coalesce("capture_id", "record_id").alias("capture_id"))
        .agg(
            collect_sorted(is_request).alias("requests"),
            collect_sorted(~is_request).alias("metadata"),
        )
    )
    responses = records.filter(_is_response()).selectExpr(
        "record_id AS capture_id", "record AS response"
    )
    non_null_arrays = {
        name: coalesce(name, array()) for name in ("requests", "metadata")
    }
    return responses.join(related_records, "capture_id", "full").withColumns(
        non_null_arrays
    )


def resolve_revisits(captures: DataFrame) -> DataFrame:
    """Add ``original``: the capture that a revisit refers to, or null if there is none."""
    captures = checkpoint(captures.drop("original"))
    target = when(col("response.record_type") == "revisit", col("response.refers_to"))
    revisits = captures.withColumn("target", target).filter(isnotnull("target"))
    candidates = captures.select(
        col("capture_id").alias("target"), struct("*").alias("original")
    )
    originals = checkpoint(
        candidates.join(revisits.groupBy("target").count(), "target")
    )
    resolved = lookup_join(revisits, originals, "target", "capture_id", "left", "count")
    without_target = captures.filter(target.isNull())
    return resolved.drop("target", "count").unionByName(
        without_target, allowMissingColumns=True
    )


def get_metadata_field(metadata: Column, name: str) -> Column:
    """Return the first value of field ``name`` in a capture's metadata records, or null."""
    blocks = transform(
        metadata, lambda entry: make_valid_utf8(entry.payload.cast("string"))
    )
    value = regexp_extract(
        array_join(blocks, "\n"), rf"(?im)^\Q{name}\E:[ \t]*(.*)$", 1
    )
    return nullif(value, lit(""))
