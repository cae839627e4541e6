"""Feature hashing of words and character trigrams into unit vectors (Weinberger et al., 2009).

Longer words are more informative, so they get more weight, up to a cap. Blank text maps to null.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_repeat,
    arrow_udf,
    coalesce,
    concat,
    crc32,
    flatten,
    get,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    sqrt,
    transform,
    when,
    zip_with,
)

from counterhand.functions import text, vectors
from counterhand.functions.arrays import ColumnOrName, let, record, tabulate

_FULL_IMPORTANCE, _SYMBOL_IMPORTANCE = 5, 0.5
# Small enough for the dense vectors to stay in the CPU cache while they are summed and normalised.
_TEXT_BATCH_SIZE = 256


def _build_feature_column(word: Column, width: int) -> Column:
    """Encode a word and each of its trigrams as a hash bucket index plus a fractional weight."""
    trigrams = regexp_extract_all(text.padded(word), lit("(?s)(?=(...))."), 1)
    is_word = word.rlike(f"^{text.LETTER_OR_NUMBER}")
    length = F.length(word)
    capped_length = least(length, lit(_FULL_IMPORTANCE))
    importance = when(is_word, capped_length).otherwise(_SYMBOL_IMPORTANCE)
    weights = array_repeat(importance / sqrt(length + 1) / 4, length + 1)
    terms = array_append(trigrams, word)
    return zip_with(terms, weights, lambda term, weight: crc32(term) % width + weight)


def _bucket(features: Column, position: Column) -> Column:
    return coalesce(get(features, position).cast("int"), lit(-1))


def _with_bucket_boundaries(features: Column) -> Column:
    """Pair sorted ``features`` with ``borders``, the offsets where each bucket starts or ends."""

    def mark_boundary(position: Column, values: Column) -> Column:
        return when(
            _bucket(values, position) != _bucket(values, position - 1), position
        )

    boundaries = array_compact(tabulate(size(features) + 1, features, mark_boundary))
    return record(features=features, borders=boundaries)


def _aggregate_buckets(runs: Column) -> Column:
    """Return each non-empty bucket's total ``weight`` and ``gap`` (preceding empty buckets)."""

    def aggregate_bucket(index: Column, grouped: Column) -> Column:
        features = grouped.features
        start = grouped.borders[index]
        stop = grouped.borders[index + 1]
        bucket_features = F.slice(features, start + 1, stop - start)
        weight = aggregate(bucket_features, lit(0.0), lambda acc, x: acc + x % 1)
        return record(
            gap=_bucket(features, start) - _bucket(features, start - 1) - 1,
            weight=weight,
        )

    return tabulate(size(runs.borders) - 1, runs, aggregate_bucket)


def _to_unit_vector(buckets: Column, width: int) -> Column:
    def zeros(count: Column) -> Column:
        return array_repeat(lit(0).cast("float"), count)

    def densify(bucket: Column, norm: Column) -> Column:
        return concat(zeros(bucket.gap), array((bucket.weight / norm).cast("float")))

    sum_sq = aggregate(buckets, lit(0.0), lambda acc, x: acc + x.weight * x.weight)
    dense = flatten(
        zip_with(buckets, array_repeat(sqrt(sum_sq), size(buckets)), densify)
    )
    return let(dense, lambda values: concat(values, zeros(width - size(values))))


def hashed_vector(width: int, column: ColumnOrName) -> Column:
    """Vectorise text with native column expressions, sorting and summing features while sparse."""

    def encode_words(words: Column) -> Column:
        features = sort_array(
            flatten(transform(words, lambda word: _build_feature_column(word, width)))
        )
        buckets = let(let(features, _with_bucket_boundaries), _aggregate_buckets)
        return when(size(words) > 0, let(buckets, lambda x: _to_unit_vector(x, width)))

    return let(text.words(column), encode_words)


def _hash_word_features(word: str) -> tuple[list[int], float]:
    """Return the hashes of a word and its character trigrams, and their shared weight."""
    padded = f" {word} "
    terms = [word, *(padded[i : i + 3] for i in range(len(word)))]
    importance = (
        min(len(word), _FULL_IMPORTANCE) if word[0].isalnum() else _SYMBOL_IMPORTANCE
    )
    return [zlib.crc32(term.encode()) for term in terms], importance / len(terms) ** 0.5


def hashed_vector_in_batches(width: int, column: ColumnOrName) -> Column:
    """Compute ``hashed_vector`` in a UDF for NumPy consumers, hashing each word once per batch."""

    def encode_words(texts: pa.Array) -> Iterator[pa.Array]:
        words = texts.flatten().dictionary_encode()
        features = [
            _hash_word_features(text.piece_word(x))
            for x in words.dictionary.to_pylist()
        ]
        vocab_hashes = pa.array(
            [hashes for hashes, _ in features], pa.list_(pa.int64())
        )
        weights = np.array([weight for _, weight in features])
        offsets = np.append(0, np.cumsum(texts.value_lengths().fill_null(0).to_numpy()))
        for start in range(0, max(len(texts), 1), _TEXT_BATCH_SIZE):
            block = texts[start : start + _TEXT_BATCH_SIZE]
            ids = words.indices[offsets[start] : offsets[start + len(block)]]
            lengths, hashes = (
                block.value_lengths().drop_null().to_numpy(),
                vocab_hashes.take(ids),
            )
            word_idx = pc.list_parent_indices(hashes).to_numpy()
            text_idx = np.repeat(np.arange(len(lengths)), lengths)[word_idx]
            flat_idx = text_idx * width + hashes.flatten().to_numpy() % width
            totals = np.bincount(
                flat_idx, weights[ids.to_numpy()][word_idx], len(lengths) * width
            )
            valid_mask = vectors.not_null(block)
            yield vectors.to_unit_vectors(
                totals.reshape(-1, width), valid_mask, np.float32
            )

    def encode_batch(texts: pa.Array) -> pa.Array:
        chunks = vectors.split_list_batch(texts)
        return pa.concat_arrays(
            [block for chunk in chunks for block in encode_words(chunk)]
        )

    # The tagger takes the same tokens, so text used by both is tokenised and sent to Python once.
    return arrow_udf(encode_batch, "array<float>")(text.token_pieces(column))
