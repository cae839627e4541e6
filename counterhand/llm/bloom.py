"""Distributed Bloom filters of the hashes that occur at least once or at least twice in a table.

Each hash sets three bits of one 64-bit word. Tasks emit only non-zero words, which are merged in a
shuffle, so neither filter has to fit on one machine. A filter is then folded by ORing its segments
until it is small enough to broadcast, which adds false positives but no false negatives. A filter
that would need too many folds remains a DataFrame and is probed with a join.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, lit, pmod, shiftright

from counterhand.operators.hot_keys import salted_look_up
from counterhand.sources.storage import checkpoint

_BATCHES_PER_FILTER = 100
_MAX_FOLDS = 32


class _SparseFilterWords(NamedTuple):
    """Sparse representation of the seen-once and seen-twice filters, keyed by word index."""

    number: np.ndarray
    once: np.ndarray
    twice: np.ndarray


def _get_word_indices_and_masks(
    hashes: np.ndarray, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = (
        (1 << (hashes & 63))
        | (1 << ((hashes >> 6) & 63))
        | (1 << ((hashes >> 12) & 63))
    )
    return (hashes >> 18) % n_words, masks


def might_contain(words: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a mask of the 64-bit hashes that may be in the filter, with no false negatives."""
    word_indices, masks = _get_word_indices_and_masks(hashes, len(words))
    return words[word_indices] & masks == masks


def _merged(partials: Iterable[_SparseFilterWords]) -> _SparseFilterWords:
    """Merge partial filters. A ``twice`` bit is set if any input has it or two have its ``once``."""
    columns = [np.concatenate(column) for column in zip(*partials)]
    order = np.argsort(columns[0])
    word_indices, once, twice = (column[order] for column in columns)
    stride = 1
    while (
        duplicates := np.flatnonzero(word_indices[stride:] == word_indices[:-stride])
        + stride
    ).size:
        twice[duplicates] |= twice[duplicates - stride] | (
            once[duplicates] & once[duplicates - stride]
        )
        once[duplicates] |= once[duplicates - stride]
        stride *= 2
    is_last = np.append(word_indices[1:] != word_indices[:-1], True)
    return _SparseFilterWords(word_indices[is_last], once[is_last], twice[is_last])


@dataclass(frozen=True)
class BloomFilter:
    """A filter of ``n_words`` words. ``words`` has each non-zero word's ``number`` and ``bits``."""

    words: DataFrame
    n_words: int
    n_folded: int

    @property
    def folds_well(self) -> bool:
        """Whether the folded filter still has a low false positive rate."""
        return self.n_words <= _MAX_FOLDS * self.n_folded

    def folded(self) -> np.ndarray:
        """Fold the filter into ``n_folded`` words and collect it for ``might_contain``."""
        folded_index = (col("number") % self.n_folded).cast("int")
        word_indices, bits = (
            self.words.groupBy(folded_index).agg(bit_or("bits")).toArrow().columns
        )
        words = np.zeros(self.n_folded, np.int64)
        words[word_indices.to_numpy()] = bits.to_numpy()
        return words

    def passing(self, df: DataFrame, salt_by: str) -> DataFrame:
        """Return the rows whose ``hash`` may be in the unfolded filter."""
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in (0, 6, 12)
        )
        keyed_df = df.withColumn(
            "number", pmod(shiftright("hash", 18), lit(self.n_words))
        )
        joined_df = salted_look_up(
            checkpoint(keyed_df), checkpoint(self.words), "number", salt_by
        )
        return joined_df.filter(f"({mask_sql}) & ~bits = 0").select(*df.columns)


@dataclass(frozen=True)
class BloomFilterSettings:
    """Settings for a filter's size at build time and its maximum broadcast size."""

    bits_per_hash: int = 32
    max_broadcast_bytes: int = 32 << 20

    def seen_once(self, hashes_df: DataFrame, n_expected: int) -> BloomFilter:
        """Build a filter of all values in the ``hash`` column, sized for ``n_expected`` values."""
        return self._build(hashes_df, n_expected, "once")

    def seen_twice(self, hashes_df: DataFrame, n_expected: int) -> BloomFilter:
        """Build a filter of the values that occur more than once in the ``hash`` column."""
        return self._build(hashes_df, n_expected, "twice")

    def _build(
        self, hashes_df: DataFrame, n_expected: int, bits_column: str
    ) -> BloomFilter:
        min_words = n_expected * self.bits_per_hash // 64 + 1
        n_folded = min(min_words, max(self.max_broadcast_bytes // 8, 1))
        n_words = -(-min_words // n_folded) * n_folded

        def build_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            hash_arrays = (batch["hash"].to_numpy() for batch in batches if len(batch))
            while chunk := list(islice(hash_arrays, _BATCHES_PER_FILTER)):
                word_indices, masks = _get_word_indices_and_masks(
                    np.concatenate(chunk), n_words
                )
                partial_filter = _merged(
                    [_SparseFilterWords(word_indices, masks, np.zeros_like(masks))]
                )
                yield pa.record_batch(partial_filter._asdict())

        def merge_partials(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            carryover = []
            for batch in filter(len, batches):
                merged = _merged(
                    [
                        *carryover,
                        _SparseFilterWords(*(c.to_numpy() for c in batch.columns)),
                    ]
                )
                carryover = [_SparseFilterWords(*(column[-1:] for column in merged))]
                yield pa.record_batch(merged._asdict())

        schema = "number long, once long, twice long"
        partials_df = (
            hashes_df.select("hash")
            .mapInArrow(build_partials, schema)
            .repartition("number")
        )
        merged_df = partials_df.sortWithinPartitions("number").mapInArrow(
            merge_partials, schema
        )
        words_df = merged_df.select("number", col(bits_column).alias("bits")).filter(
            "bits != 0"
        )
        return BloomFilter(words_df, n_words, n_folded)
