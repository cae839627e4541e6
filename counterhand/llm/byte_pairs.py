"""Byte-level BPE: from texts to token ids and back, with the vocabulary of a ``tokenizer.json``.

Nothing is shuffled. The vocabulary is broadcast, and a task merges each distinct word of a few
megabytes of text once.
"""

import json
import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from counterhand.functions.arrays import ColumnOrName
from counterhand.functions.vectors import split_list_batch, to_lists
from counterhand.llm.batches import bounded, get_string_buffers, from_bytes
from counterhand.llm.columns import text_or_empty
from counterhand.llm.rank_array import INSIDE, Merges
from counterhand.sources.storage import read_bytes

# The pre-tokenization pattern that byte-level tokenizers use to split text into words.
_WORD = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Letters and numbers added after Unicode 16, which ``tokenizers`` treats as symbols.
_RECENT_UNICODE_CHARS = re.compile(
    "[\u0558\u058b\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011df1\U0001246f\U00012475-\U0001247f"
    "\U00012550-\U00012686\U00016ea0-\U00016ed3\U00016ff2-\U00016ff6\U000187f8-\U000187ff"
    "\U00018cd6-\U00018cda\U00018d09-\U000191d2\U0001b123-\U0001b128\U0001b168\U0001d6a6"
    "\U0001df1f-\U0001df24\U0001df2b-\U0001dfff\U0001e6c0-\U0001e6ff\U0002b73a-\U0002b73f"
    "\U0002b81e\U0002cea2-\U0002cead\U000323b0-\U0003ffff]"
)

# Vocabulary files store these bytes as is and map the rest to code points starting at U+0100.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(0x100)) - set(_PRINTABLE)), 0x100)
)

_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    return (
        (model.get("type", "BPE"), pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (config.get("normalizer") or pre_tokenizer.get("add_prefix_space"))
        and not any(model.get(option) for option in _MODEL_OPTIONS)
        and not any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    )


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary: id-to-bytes and byte-to-id lookups, merge rules and special token ids."""

    spellings: pa.Array
    byte_ids: np.ndarray
    merges: Merges
    special: Mapping[str, int]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Vocabulary":
        """Read a ``tokenizer.json``. One that would need other rules than these is refused."""
        config = json.loads(read_bytes(spark, path))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        token_to_id = config["model"]["vocab"]
        merge_rules = config["model"]["merges"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair for pair in merge_rules
        )
        merges = Merges.in_order(
            [
                (token_to_id[left], token_to_id[right], token_to_id[left + right])
                for left, right in pairs
            ]
        )

        bytes_to_id = {
            token.translate(_CODE_POINT_TO_BYTE).encode("latin-1"): n
            for token, n in token_to_id.items()
        }
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        id_to_bytes = {n: token for token, n in bytes_to_id.items()}
        id_to_bytes |= {n: token.encode() for token, n in special_tokens.items()}
        token_bytes = pa.array(
            [id_to_bytes.get(n, b"") for n in range(max(id_to_bytes) + 1)], pa.binary()
        )
        byte_ids = np.array(
            [bytes_to_id[bytes([byte])] for byte in range(0x100)], np.int32
        )
        return cls(token_bytes, byte_ids, merges, special_tokens)


def _pre_tokenize(text: str, special_pattern: re.Pattern) -> Iterator[list[str]]:
    for index, segment in enumerate(special_pattern.split(text)):
        if index % 2:
            yield [segment]
        elif segment.isascii() or not _RECENT_UNICODE_CHARS.search(segment):
            yield _WORD.findall(segment)
        else:
            masked_segment = _RECENT_UNICODE_CHARS.sub("\ufffd", segment)
            yield [
                segment[slice(*word.span())] for word in _WORD.finditer(masked_segment)
            ]


def _encode(
    texts: pa.Array, vocabulary: Vocabulary, special_tokens: Mapping[str, int]
) -> pa.Array:
    alternation = "|".join(
        map(re.escape, sorted(special_tokens, key=len, reverse=True))
    )
    special_pattern = re.compile(f"({alternation or '(?!)'})")
    pre_tokenized = (
        list(_pre_tokenize(text, special_pattern)) for text in texts.to_pylist()
    )
    segments = pa.array(pre_tokenized, pa.list_(pa.list_(pa.string())), size=len(texts))
    words = segments.flatten().flatten().dictionary_encode()

    offsets, data = get_string_buffers(words.dictionary)
    tokens = vocabulary.byte_ids[data]
    lengths = np.diff(offsets)
    for word_index in np.flatnonzero(
        pc.is_in(words.dictionary, pa.array(special_tokens, pa.string()))
    ):
        tokens[offsets[word_index] : offsets[word_index + 1]] = INSIDE
        tokens[offsets[word_index]], lengths[word_index] = (
            special_tokens[words.dictionary[word_index].as_py()],
            1,
        )
    vocabulary.merges.apply(tokens, offsets[:-1], lengths)

    token_starts = np.flatnonzero(tokens != INSIDE)
    tokens_by_word = to_lists(
        pa.array(tokens[token_starts]), np.diff(np.searchsorted(token_starts, offsets))
    )
    encoded_words = tokens_by_word.take(words.indices)
    text_offsets = encoded_words.offsets.take(
        segments.flatten().offsets.take(segments.offsets)
    )
    return pa.ListArray.from_arrays(text_offsets, encoded_words.flatten())


def _decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    valid_ids = pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(token_bytes)))
    byte_lists = to_lists(
        token_bytes.take(valid_ids).fill_null(b""), ids.value_lengths().fill_null(0)
    )
    joined = pc.binary_join(byte_lists, b"").to_pylist()
    return pa.array([data.decode(errors="replace") for data in joined], pa.string())


def encode_texts(
    docs_df: DataFrame, vocabulary: Vocabulary, match_special: bool = True
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, with no extra tokens, truncation or padding.

    A special token is encoded as its single id if ``match_special``, otherwise as ordinary text.

    Null or empty text has no tokens, and invalid UTF-8 is treated as U+FFFD. Runtime is roughly
    linear in length, even for very long texts or words. When a merge applies at several positions,
    the leftmost goes first. Duplicate rows get identical tokens, and an empty input produces an
    empty result. Other columns pass through, but an existing ``token_ids`` is overwritten.
    """
    broadcast_vocabulary = docs_df.sparkSession.sparkContext.broadcast(vocabulary)
    special_tokens = vocabulary.special if match_special else {}

    @arrow_udf("array<int>")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in bounded(pa.record_batch({"text": texts}) for texts in batches):
            yield _encode(chunk["text"], broadcast_vocabulary.value, special_tokens)

    # Prevent Spark from re-evaluating the UDF for each reference to its output.
    encode_udf = encode_batches.asNondeterministic()
    return docs_df.withColumn("token_ids", encode_udf(make_valid_utf8(text_or_empty())))


def decode_tokens(df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode each row's ``token_ids``, including special tokens, into a ``decoded`` column.

    A null or empty list gives an empty string, and long lists are never truncated. Null and unknown
    ids are skipped. Invalid UTF-8, such as from a list that ends mid-character, becomes U+FFFD.
    Duplicate rows, empty inputs and other columns are handled as in ``encode_texts``.
    """
    broadcast_token_bytes = df.sparkSession.sparkContext.broadcast(vocabulary.spellings)

    @arrow_udf("string")
    def decode_batch(ids: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _decode(chunk, broadcast_token_bytes.value)
                for chunk in split_list_batch(ids)
            ]
        )

    return df.withColumn("decoded", decode_batch("token_ids"))


def pack_token_ids(token_ids: ColumnOrName) -> Column:
    """Pack ids as little-endian uint32 for training loaders to memory-map, dropping null ids."""

    @arrow_udf("binary")
    def pack_batch(ids: pa.Array) -> pa.Array:
        values = ids.flatten()
        lengths = ids.value_lengths().fill_null(0).to_numpy()
        offsets = np.append(0, np.cumsum(lengths))
        offsets -= np.searchsorted(
            pc.indices_nonzero(values.is_null()).to_numpy(), offsets
        )
        data = values.drop_null().to_numpy().astype("<u4").view(np.uint8)
        return from_bytes(4 * offsets, data)

    return pack_batch(token_ids)
