"""Test byte-level BPE against the ``tokenizers`` library as a reference, using synthetic text."""

import hashlib
import json
import os
import random
import re
import struct
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from counterhand.llm import byte_pairs, jobs
from counterhand.llm.byte_pairs import (
    Vocabulary,
    decode_tokens,
    encode_texts,
    pack_token_ids,
)
from counterhand.llm.rank_array import SHORT_WORD_BYTES
from counterhand.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_words,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows


@pytest.fixture(scope="module")
def path() -> str:
    return str(Path(os.environ["TOKENIZER_DIR"]) / jobs.TOKENIZER_FILE)


@pytest.fixture(scope="module")
def vocabulary(spark, path) -> Vocabulary:
    return Vocabulary.load(spark, path)


@pytest.fixture
def tokenizer(path) -> Tokenizer:
    return Tokenizer.from_file(path)


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(2)
    fragments = [
        *"aAeé1٣²'sd.!-_<|> \t\n\r\x00\x1c\x85\xa0\u2028\u3000\u0301中🙂",
        "'ll",
        "<|endoftext|>",
    ]
    boundary_sizes = range(SHORT_WORD_BYTES - 2, SHORT_WORD_BYTES + 3)
    return [
        *("".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2_000)),
        *(char * size for char in "a =0" for size in (*range(1, 20), *boundary_sizes)),
        *("".join(generate_words(size, 40))[:size] for size in boundary_sizes),
        "<|endoftext|><|endoftext|> <|endoftext| I'LL we've",
        "".join(generate_words("one word", 30_000)),
        "-" * 100_000,
    ]


@pytest.mark.parametrize("match_special", [True, False])
def test_token_ids_match_reference_and_round_trip(
    spark, vocabulary, tokenizer, match_special
):
    tokenizer.encode_special_tokens = not match_special
    rows = [*enumerate(generate_edge_case_texts()), *EDGE_CASE_TEXTS]
    docs_df = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "1 token_ids", "2 decoded"
    )
    actual = as_dicts(
        decode_tokens(encode_texts(docs_df, vocabulary, match_special), vocabulary)
    )
    assert len(actual) == len(rows) and preserves_clashing_columns(actual)
    for row in actual:
        text = row["text"] or ""
        assert row["token_ids"] == tokenizer.encode(text, add_special_tokens=False).ids
        assert row["decoded"] == text


def test_pre_tokenization_matches_reference_across_unicode(tokenizer):
    chars = [
        chr(code_point)
        for code_point in range(0x40000)
        if not 0xD800 <= code_point < 0xE000
    ]
    text = "".join(f"a{char}1" for char in chars)
    (words,) = byte_pairs._pre_tokenize(text, re.compile("(?!)"))
    spans = (span for _, span in tokenizer.pre_tokenizer.pre_tokenize_str(text))
    assert words == [text[start:end] for start, end in spans]


def test_decoding_arbitrary_ids_matches_reference(spark, vocabulary, tokenizer):
    rng = random.Random(3)
    id_lists = [
        rng.choices(range(rng.choice([256, 50_300])), k=n % 12) for n in range(2_000)
    ]
    id_lists += [None, [None, 15_496, -1, 50_256, 1 << 30]]
    tokens_df = create_small_dataframe(
        spark, enumerate(id_lists), "id long, token_ids array<int>"
    )
    result_df = decode_tokens(tokens_df, vocabulary).select(
        "id", "decoded", pack_token_ids("token_ids")
    )
    for (_, decoded, packed), ids in zip(
        collect_sorted_rows(result_df), id_lists, strict=True
    ):
        ids = [token for token in ids or [] if token is not None]
        assert decoded == tokenizer.decode(
            [n for n in ids if n >= 0], skip_special_tokens=False
        )
        assert packed == struct.pack(f"<{len(ids)}i", *ids)


def test_invalid_utf8_bytes_are_replaced(spark, vocabulary):
    docs_df = spark.sql("SELECT CAST(X'61FF62' AS string) AS text")
    assert (
        decode_tokens(encode_texts(docs_df, vocabulary), vocabulary).first().decoded
        == "a\ufffdb"
    )


def test_round_trip_job_matches_reference_hashes_without_shuffle(
    spark, sample_dir, tokenizer
):
    def compute_count_and_hashes(text: str) -> tuple:
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = sorted(
        (row["doc_id"], *compute_count_and_hashes(row["text"] or ""))
        for row in read_parquet_rows(sample_dir)
    )
    result_df = jobs.token_round_trip(spark, sample_dir)
    assert collect_sorted_rows(result_df) == expected
    plan = executed_plan(result_df)
    assert "Exchange" not in plan and plan.count("encoded(") == 1


def test_empty_input_returns_no_rows(spark, vocabulary):
    result_df = decode_tokens(
        encode_texts(documents(spark, []), vocabulary), vocabulary
    )
    assert (
        result_df.columns[-2:] == ["token_ids", "decoded"] and result_df.collect() == []
    )


def test_rejects_unsupported_tokenizer_config(spark, path, tmp_path):
    config = json.loads(Path(path).read_text()) | {"normalizer": {"type": "Lowercase"}}
    (tmp_path / "tokenizer.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(spark, f"{tmp_path}/tokenizer.json")
