"""Executor-side text helpers for size-bounded batching, tokenization and word hashing."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_BATCH_BYTES = 4 << 20


class TokenizedBatch(NamedTuple):
    """Dictionary-encoded word hashes: text i has ``hashes[codes[offsets[i]:offsets[i + 1]]]``."""

    hashes: np.ndarray
    codes: np.ndarray
    offsets: np.ndarray


def bounded(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into a few megabytes of ``column`` each, to limit derived array sizes."""
    for batch in batches:
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy(), dtype=np.int64
        )
        _, starts = np.unique(cumulative_bytes // _BATCH_BYTES, return_index=True)
        for start, stop in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, stop - start)


def tokenize_and_hash(texts: pa.Array) -> TokenizedBatch:
    """Split on ASCII whitespace, lowercase ASCII letters, and hash each distinct word once."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = pc.dictionary_encode(word_lists.flatten())
    distinct_words = encoded.dictionary.cast(pa.large_binary()).to_numpy(
        zero_copy_only=False
    )
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy()
    return TokenizedBatch(
        np.fromiter(map(xxhash.xxh3_64_intdigest, distinct_words), np.uint64).view(
            np.int64
        ),
        encoded.indices.to_numpy(),
        np.concatenate([[0], np.cumsum(lengths)]),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def to_hash_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build a list array of 64-bit hashes, reinterpreted as signed integers for Spark."""
    return pa.ListArray.from_arrays(
        pa.array(offsets, pa.int32()), values.view(np.int64)
    )


def get_string_buffers(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' offsets, including the final end offset, and their concatenated bytes."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return offsets - offsets[0], np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]]


def from_bytes(offsets: np.ndarray, data: np.ndarray) -> pa.Array:
    """Build a binary array from offsets and bytes, as returned by ``get_string_buffers``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
