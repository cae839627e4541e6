"""Deduplicate lines that recur across documents, such as menus, notices and copied passages.

A first pass builds Bloom filters of the lines seen once and seen twice. Only candidate lines that
match the second filter are shuffled and counted by their full text. As long as that filter can be
broadcast, documents with no candidate lines are never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count_distinct,
    get,
    inline,
    isnotnull,
    lit,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import from_arrow_type

from counterhand.functions.arrays import let, record
from counterhand.llm.batches import bounded
from counterhand.llm.bloom import BloomFilter, BloomFilterSettings, might_contain
from counterhand.llm.columns import (
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from counterhand.operators.hot_keys import lookup_join
from counterhand.sources.storage import checkpoint

_CANDIDATE_LINES_TYPE = pa.list_(
    pa.struct([("line_no", pa.int32()), ("key", pa.binary())])
)


@dataclass(frozen=True)
class LineDedupRules:
    """Rules for cross-document line deduplication.

    A line is a duplicate if its key has at least ``min_chars`` code points and appears in at least
    ``min_documents`` documents. It is retained in the document with the smallest ID, or the largest
    if ``keep_last`` is set.
    """

    min_chars: int = 20
    min_documents: int = 3
    keep_last: bool = False
    filters: BloomFilterSettings = BloomFilterSettings()

    def __post_init__(self) -> None:
        if self.min_documents < 2:
            raise ValueError("a repeat needs at least two documents")


def _extract_line_keys(text: bytes | None, min_chars: int) -> list[tuple[int, bytes]]:
    """Return ``(line_no, key)`` for each line whose key has at least ``min_chars`` code points.

    Keys are lowercased and stripped as bytes, so only ASCII characters are affected.
    """
    keys = enumerate(line.strip() for line in (text or b"").lower().split(b"\n"))
    return [
        (line_no, key)
        for line_no, key in keys
        if len(key.decode(errors="replace")) >= min_chars
    ]


def _extract_batch_line_keys(
    texts: pa.Array, min_chars: int
) -> list[list[tuple[int, bytes]]]:
    return [
        _extract_line_keys(text, min_chars)
        for text in texts.cast(pa.large_binary()).to_pylist()
    ]


def _hash_keys(keys: Iterator[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, keys), np.uint64).view(np.int64)


def _hash_lines(rows: DataFrame, min_chars: int) -> DataFrame:
    """Return a ``(document, hash)`` row for each distinct line key in each input row."""

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            keys = [
                {key for _, key in lines}
                for lines in _extract_batch_line_keys(batch["text"], min_chars)
            ]
            documents = batch["document"].take(
                np.repeat(np.arange(len(keys)), list(map(len, keys)))
            )
            yield pa.record_batch(
                {"document": documents, "hash": _hash_keys(chain.from_iterable(keys))}
            )

    schema = rows.select("document").schema.add("hash", "long")
    return rows.select("document", "row.text").mapInArrow(hash_batches, schema)


def _add_candidates_by_broadcast(
    rows: DataFrame, twice: BloomFilter, min_chars: int
) -> DataFrame:
    """Add each row's candidate duplicate lines as ``suspects``, using a broadcast Bloom filter."""
    broadcast_filter = rows.sparkSession.sparkContext.broadcast(twice.folded())

    def probe_batch(batch: pa.RecordBatch) -> pa.Array:
        lines_by_doc = _extract_batch_line_keys(batch["text"], min_chars)
        matches = iter(
            might_contain(
                broadcast_filter.value,
                _hash_keys(key for lines in lines_by_doc for _, key in lines),
            )
        )
        return pa.array(
            [[line for line in lines if next(matches)] for lines in lines_by_doc],
            _CANDIDATE_LINES_TYPE,
        )

    @arrow_udf(from_arrow_type(_CANDIDATE_LINES_TYPE))
    def find_candidates(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            map(probe_batch, bounded([pa.record_batch({"text": texts})]))
        )

    # Mark the UDF nondeterministic so Spark does not run it for both a filter and the projection.
    return rows.withColumn("suspects", find_candidates.asNondeterministic()("row.text"))


def _add_candidates_by_join(
    rows: DataFrame, twice: BloomFilter, min_chars: int
) -> DataFrame:
    """Add ``suspects`` by joining line hashes to a Bloom filter that is too large to broadcast."""

    @arrow_udf(from_arrow_type(_CANDIDATE_LINES_TYPE))
    def find_candidates(texts: pa.Array, matched_hashes: pa.Array) -> pa.Array:
        def filter_lines(text: pa.Scalar, hashes: pa.Scalar) -> list[tuple[int, bytes]]:
            lines = (
                _extract_line_keys(text.as_py(), min_chars) if hashes.is_valid else []
            )
            return list(
                compress(
                    lines, np.isin(_hash_keys(key for _, key in lines), hashes.values)
                )
            )

        return pa.array(
            map(filter_lines, texts.cast(pa.large_binary()), matched_hashes),
            _CANDIDATE_LINES_TYPE,
        )

    matches_df = twice.passing(_hash_lines(rows, min_chars), "document")
    doc_hashes_df = matches_df.groupBy("document").agg(
        collect_set("hash").alias("suspects")
    )
    joined_df = rows.join(doc_hashes_df, "document", "left")
    return checkpoint(
        joined_df.withColumn("suspects", find_candidates("row.text", "suspects"))
    )


def _add_duplicate_candidates(docs: DataFrame, rules: LineDedupRules) -> DataFrame:
    rows = pack_columns(docs, document=document_key())
    n_lines = docs.agg(F.sum(size(split(text_or_empty(), "\n")))).first()[0] or 0
    duplicate_filter = rules.filters.seen_twice(
        _hash_lines(rows, rules.min_chars), n_lines
    )
    add_candidates = (
        _add_candidates_by_broadcast
        if duplicate_filter.folds_well
        else _add_candidates_by_join
    )
    return add_candidates(rows, duplicate_filter, rules.min_chars)


def _find_lines_to_drop(candidates_df: DataFrame, rules: LineDedupRules) -> DataFrame:
    lines_df = candidates_df.select("document", inline("suspects"))
    has_id = isnotnull("document.doc_id")
    agg_func, priority = (F.max, has_id) if rules.keep_last else (F.min, ~has_id)
    key_counts_df = lines_df.groupBy("key").agg(
        count_distinct("document").alias("n_documents"),
        agg_func(record(preferred=priority, document="document")).document.alias(
            "keeper"
        ),
    )
    duplicates_df = checkpoint(
        key_counts_df.where(col("n_documents") >= rules.min_documents)
    )
    return (
        lookup_join(
            lines_df,
            duplicates_df,
            "key",
            struct("document", "line_no"),
            count="n_documents",
        )
        .where("document != keeper")
        .groupBy("document")
        .agg(collect_set("line_no").alias("dropped"))
    )


def drop_repeated_lines(
    docs: DataFrame, rules: LineDedupRules = LineDedupRules()
) -> DataFrame:
    """Remove duplicate lines from ``text``, adding the original ``n_lines`` and ``n_dropped``.

    Lines are split on line feeds and compared ignoring ASCII case and leading or trailing ASCII
    whitespace. The document that retains a duplicate line retains every occurrence of it.

    All rows are returned. Null or empty text counts as one empty line, and text with every line
    removed becomes empty. Rows with the same ID and text count as one document and get identical
    results. A document with a null ID is counted, but retains a duplicate line only if no document
    with an ID contains it. Empty input produces empty output. Output columns overwrite input
    columns with the same names.
    """
    rows = _add_duplicate_candidates(docs, rules)
    candidates_df = checkpoint(rows.where(size("suspects") > 0))
    resolved_df = candidates_df.drop("suspects").join(
        _find_lines_to_drop(candidates_df, rules), "document", "left"
    )
    passthrough_df = rows.where(size("suspects") == 0).select("row")

    text = coalesce("row.text", lit(""))
    dropped_line_nos = col("dropped")

    def rebuild_text(lines: Column) -> Column:
        retained_line_nos = array_except(
            sequence(lit(0), size(lines) - 1), dropped_line_nos
        )
        return array_join(
            transform(retained_line_nos, lambda line_no: get(lines, line_no)), "\n"
        )

    return unpack_columns(
        resolved_df.select("row", "dropped").unionByName(
            passthrough_df, allowMissingColumns=True
        ),
        text=when(dropped_line_nos.isNull(), text).otherwise(
            let(split(text, "\n"), rebuild_text)
        ),
        n_lines=size(split(text, "\n")).cast("long"),
        n_dropped=when(dropped_line_nos.isNull(), 0)
        .otherwise(size(dropped_line_nos))
        .cast("long"),
    )
