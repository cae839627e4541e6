"""Split a corpus into the runs of words that can contain a frequent phrase.

A phrase is at most as frequent as any bigram or trigram in it. A first pass counts all bigrams and
trigrams in hashed counters (Park, Chen and Yu, 1995). Counters can only overestimate, so splitting
the texts wherever a counter is below the threshold loses no frequent phrase. The result is mostly
short, repeated runs, each of which is shuffled once with its count.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from counterhand.functions.vectors import to_lists
from counterhand.llm.batches import bounded, get_string_buffers, from_bytes, mix64
from counterhand.llm.bloom import BloomFilterSettings, might_contain
from counterhand.sources.storage import checkpoint

# Longer runs are split into segments of this many words.
_SEGMENT_WORDS = 64

# Word separators, and delimiters that also end a phrase.
_BLANKS, _BREAKS = b" \t", b".,;:!?\n\v\f\r"
_IS_DELIMITER = np.isin(np.arange(256), list(_BREAKS))
_IS_LETTER = ~np.isin(np.arange(256), list(_BLANKS + _BREAKS))

# A task sums one slab of counters at a time. The slab count scales with the shuffle partitions.
_SLAB_BITS = 20
_SLABS_PER_PARTITION = 4


class _NgramBatch(NamedTuple):
    """A batch's words and row indices, with its bigram and trigram start positions and counters."""

    words: pa.Array
    rows: np.ndarray
    pairs: np.ndarray
    triples: np.ndarray
    counters: np.ndarray


def _extract_ngrams(batch: pa.RecordBatch, n_slabs: int) -> _NgramBatch:
    offsets, content = get_string_buffers(pc.ascii_lower(batch["text"]))
    is_letter = _IS_LETTER[content]
    starts, ends = np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
    words = from_bytes(np.append(0, np.cumsum(ends - starts)), content[is_letter])
    row_indices = np.repeat(
        np.arange(len(batch)), np.diff(np.searchsorted(starts, offsets))
    )

    has_previous = np.arange(len(words) + 1) > 0
    has_previous[np.searchsorted(starts, np.flatnonzero(_IS_DELIMITER[content]))] = (
        False
    )
    bigram_starts = np.flatnonzero(has_previous) - 1
    has_third = has_previous[bigram_starts + 2]

    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64)
    hashes = (
        hashes[encoded.indices.to_numpy()]
        ^ batch["lang_hash"].to_numpy().view(np.uint64)[row_indices]
    )
    bigram_hashes = mix64(hashes[bigram_starts]) + hashes[bigram_starts + 1]
    trigram_hashes = (
        mix64(bigram_hashes[has_third]) + hashes[bigram_starts[has_third] + 2]
    )
    counter_ids = np.append(bigram_hashes, trigram_hashes) % np.uint64(
        n_slabs << _SLAB_BITS
    )
    return _NgramBatch(
        words, row_indices, bigram_starts, bigram_starts[has_third], counter_ids
    )


def _hash_counters(counter_ids: np.ndarray) -> np.ndarray:
    return mix64(counter_ids.astype(np.uint64)).view(np.int64)


def _find_frequent_counters(
    texts: DataFrame, min_count: int, n_slabs: int
) -> DataFrame:
    """Return the ``hash`` of each counter whose total is at least ``min_count``."""

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            counter_ids, counts = np.unique(
                _extract_ngrams(batch, n_slabs).counters, return_counts=True
            )
            slab_ids, offsets = np.divmod(counter_ids.astype(np.int64), 1 << _SLAB_BITS)
            slabs, sizes = np.unique(slab_ids, return_counts=True)
            lists = (
                to_lists(pa.array(values, pa.int32()), sizes)
                for values in (offsets, counts)
            )
            yield pa.record_batch([slabs, *lists], ["slab", "places", "counts"])

    def aggregate_slab(
        slab_key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(1 << _SLAB_BITS, np.int64)
        for batch in batches:
            offsets, counts = (
                batch[name].flatten().to_numpy() for name in ("places", "counts")
            )
            np.add.at(totals, offsets, counts.astype(np.int64))
        frequent_ids = np.flatnonzero(totals >= min_count) + (
            slab_key[0].as_py() << _SLAB_BITS
        )
        yield pa.record_batch({"hash": _hash_counters(frequent_ids)})

    partial_counts = texts.mapInArrow(
        count_ngrams, "slab long, places array<int>, counts array<int>"
    )
    return checkpoint(
        partial_counts.groupBy("slab").applyInArrow(aggregate_slab, "hash long")
    )


def _split_segments(
    ngrams: _NgramBatch, is_frequent: np.ndarray, overlap: int
) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Return each segment's row index, text and word count excluding overlap.

    A word stays in the same run as the next if they end a potentially frequent trigram. A run is
    extended by one overlap word if that word and the run's last form a potentially frequent bigram.
    """
    positions = np.arange(len(ngrams.words) + 1)
    has_next = np.zeros(len(positions), bool)
    is_run_start = np.ones(len(positions), bool)
    has_next[ngrams.pairs] = is_frequent[: len(ngrams.pairs)]
    trigram_starts = ngrams.triples[is_frequent[len(ngrams.pairs) :]]
    is_run_start[trigram_starts + 1] = ~(
        has_next[trigram_starts] & has_next[trigram_starts + 1]
    )

    run_starts = positions[is_run_start]
    run_ids = np.cumsum(is_run_start[:-1]) - 1
    starts = np.flatnonzero(
        (positions[:-1] - run_starts[run_ids]) % _SEGMENT_WORDS == 0
    )
    stops = run_starts[run_ids[starts] + 1]
    sizes = np.minimum(stops + has_next[stops - 1] - starts, _SEGMENT_WORDS + overlap)
    word_indices = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(
        sizes.sum()
    )
    segment_texts = pc.binary_join(
        to_lists(ngrams.words.take(word_indices), sizes), b" "
    )
    return (
        ngrams.rows[starts],
        segment_texts,
        np.minimum(stops - starts, _SEGMENT_WORDS),
    )


def count_runs(
    texts: DataFrame, min_count: int, overlap: int, filters: BloomFilterSettings
) -> DataFrame:
    """Return the ``count`` per ``lang`` and space-joined ``run``, given ``lang`` and ``text``.

    Every word of every text is among the first ``n_own`` words of exactly one run. Up to
    ``overlap`` further words are included as lookahead only. Neither input column may be null.

    The Bloom filter of frequent counters is broadcast within the size limit in ``filters``. If it
    saturates, there are fewer splits and longer runs, which affects only performance.
    """
    spark = texts.sparkSession
    n_slabs = _SLABS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = texts.selectExpr(
        "lang", "xxhash64(lang) AS lang_hash", "concat(text, '.') AS text"
    )
    frequent_counters = _find_frequent_counters(texts, min_count, n_slabs)
    broadcast_filter = spark.sparkContext.broadcast(
        filters.seen_once(frequent_counters, frequent_counters.count()).folded()
    )

    def count_batch_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            ngrams = _extract_ngrams(batch, n_slabs)
            is_frequent = might_contain(
                broadcast_filter.value, _hash_counters(ngrams.counters)
            )
            row_indices, runs, n_own = _split_segments(ngrams, is_frequent, overlap)
            segments = pa.table(
                {"lang": batch["lang"].take(row_indices), "run": runs, "n_own": n_own}
            )
            run_counts = segments.group_by(segments.column_names, False).aggregate(
                [([], "count_all")]
            )
            yield from run_counts.to_batches()

    partial_counts = texts.mapInArrow(
        count_batch_runs, "lang string, run binary, n_own long, count_all long"
    )
    by_run = partial_counts.groupBy(
        "lang", col("run").cast("string").alias("run"), "n_own"
    )
    return by_run.agg(F.sum("count_all").alias("count"))
