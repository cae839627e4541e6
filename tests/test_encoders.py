"""Tests for sentence encoders, using synthetic texts and a minimal ONNX model."""

import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer, models, pre_tokenizers

from counterhand.functions.vectors import unit_vector_in_batches
from counterhand.models.encoders import hashed_encoder
from counterhand.models.onnx_encoder import load_onnx_encoder
from counterhand.plans import embedding, help_desk
from counterhand.sources.tables import read_table
from tests.support import TOKEN_PATTERN, at, collect_sorted_rows, write_tables

WORD_VECTORS = {
    "?": [0, 0, 1],
    "screen": [1, 0, 0],
    "display": [1, 0, 0],
    "battery": [0, 1, 0],
}


def field(field_number: int, value: int | str | bytes) -> bytes:
    """Encode a single protobuf field."""

    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, int):
        return encode_varint(field_number << 3) + encode_varint(value)
    payload = value.encode() if isinstance(value, str) else value
    return encode_varint(field_number << 3 | 2) + encode_varint(len(payload)) + payload


def build_lookup_model(table: np.ndarray) -> bytes:
    """Build a serialized ONNX model that looks up each token in an embedding table."""
    float_type, int64_type = 1, 7

    def encode_value_info(name: str, elem_type: int) -> bytes:
        return field(1, name) + field(2, field(1, field(1, elem_type)))

    node = (
        field(1, "table")
        + field(1, "input_ids")
        + field(2, "vectors")
        + field(4, "Gather")
    )
    shape = b"".join(field(1, size) for size in table.shape)
    weights = (
        shape + field(2, float_type) + field(8, "table") + field(9, table.tobytes())
    )
    graph_io = field(11, encode_value_info("input_ids", int64_type)) + field(
        12, encode_value_info("vectors", float_type)
    )
    graph = field(1, node) + field(2, "lookup") + field(5, weights) + graph_io
    return field(1, 8) + field(7, graph) + field(8, field(2, 13))


@pytest.fixture(scope="module")
def pretrained(spark, tmp_path_factory):
    model_dir = tmp_path_factory.mktemp("encoder")
    tokenizer = Tokenizer(
        models.WordLevel({word: n for n, word in enumerate(WORD_VECTORS)}, "?")
    )
    tokenizer.pre_tokenizer = pre_tokenizers.Whitespace()
    tokenizer.save(str(model_dir / "tokenizer.json"))
    (model_dir / "model.onnx").write_bytes(
        build_lookup_model(np.float32(list(WORD_VECTORS.values())))
    )
    return load_onnx_encoder(spark, str(model_dir), window=4)


def test_pretrained_encoder_does_not_truncate_long_texts(spark, tmp_path, pretrained):
    texts = ["display", "screen " * 300 + "battery " * 400, "display", " ", None]
    messages = [
        (message_id, 1, at(0), at(0), text) for message_id, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path, {"messages": messages})
    expected = [[1, 0, 0], pytest.approx([0.6, 0.8, 0]), [1, 0, 0], None, None]
    assert collect_sorted_rows(
        embedding.embed_messages(spark, data_dir, pretrained)
    ) == [*enumerate(expected)]


def test_pretrained_encoder_matches_faq_by_semantic_similarity(
    spark, tmp_path, pretrained
):
    tables = {
        "faq": [(1, None, "battery", "Charge it."), (2, None, "screen", "Wipe it.")],
        "help_questions": [(7, at(0), "display")],
    }
    data_dir = write_tables(tmp_path, tables)
    answers_df = help_desk.faq_answer_from_text(spark, data_dir, encoder=pretrained)
    assert collect_sorted_rows(answers_df) == [(7, 2, 1.0, "Wipe it.")]


def test_hashed_vectors_depend_only_on_tokens(spark):
    texts = ["Red  LAPTOP?", "red\nlaptop ?", "🙂", "\xa0", "", None]
    df = spark.createDataFrame(enumerate(texts), "id long, text string")
    first, second, emoji, *blank = (
        vector
        for _, vector in collect_sorted_rows(
            df.select("id", hashed_encoder().encode("text"))
        )
    )
    assert first == second and len(first) == 256 and blank == [None] * 3
    assert np.linalg.norm([first, emoji], axis=1) == pytest.approx(1)


@pytest.mark.parametrize("width", [1, 7, 256])
def test_hashed_vectors_match_reference_implementation(spark, width):
    def reference_encode(text: str) -> np.ndarray:
        totals = np.zeros(width)
        for token in map(str.lower, TOKEN_PATTERN.findall(text)):
            features = [token, *(f" {token} "[i : i + 3] for i in range(len(token)))]
            weight = (min(len(token), 5) if token[0].isalnum() else 0.5) / len(
                features
            ) ** 0.5
            np.add.at(
                totals,
                [zlib.crc32(feature.encode()) % width for feature in features],
                weight,
            )
        return totals / np.linalg.norm(totals)

    texts = [
        "a",
        "Red laptop, 15.6 inch?",
        "𝐀é🙂 ²",
        "x" * 100_000,
        "the same, again " * 9_000,
    ]
    df = spark.createDataFrame(enumerate(texts), "id long, text string")
    encoder = hashed_encoder(width)
    udf_normalised = unit_vector_in_batches(encoder.encode("text"), width)
    for vector_col in (
        encoder.encode("text"),
        encoder.encode_in_batches("text"),
        udf_normalised,
    ):
        for text_id, vector in collect_sorted_rows(df.select("id", vector_col)):
            assert vector == pytest.approx(reference_encode(texts[text_id]), abs=1e-6)


def test_faq_answers_from_text_agree_with_answers_from_embeddings(spark, sample_dir):
    def load_embeddings(table: str, key_col: str) -> dict:
        return dict(
            read_table(spark, sample_dir, table).select(key_col, "embedding").collect()
        )

    question_vectors = load_embeddings("help_questions", "question_id")
    faq_vectors = load_embeddings("faq", "faq_id")

    def is_similar(question_id: int, faq_id: int | None) -> bool:
        a = np.array(question_vectors[question_id], float)
        b = np.array(faq_vectors.get(faq_id) or [], float)
        return len(a) == len(b) and a @ b > 0.6 * np.linalg.norm(a) * np.linalg.norm(b)

    high_score_df = help_desk.faq_answer(spark, sample_dir).filter("score > 0.8")
    text_answers_df = help_desk.faq_answer_from_text(spark, sample_dir).join(
        high_score_df, "question_id", "semi"
    )
    assert np.mean([is_similar(*row[:2]) for row in text_answers_df.collect()]) > 0.7
