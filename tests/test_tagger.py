"""Tests for training, saving and extending the entity tagger. Hand-written texts are synthetic."""

import tracemalloc
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from counterhand.functions import text
from counterhand.models import viterbi
from counterhand.models.tagger import (
    Tagger,
    TaggerSettings,
    TrainingSummary,
    _with_tags,
)
from counterhand.operators import labelling
from tests.support import assert_same_rows, at, collect_sorted_rows

ANNOTATIONS_SCHEMA = (
    "text string, spans array<struct<start_char: int, end_char: int, label: string>>"
)
NEW_LABELS = ("battery_spec", "port_spec", "warranty_spec")


def f1(scores_df) -> float:
    return scores_df.selectExpr(
        "2 * sum(n_correct) / sum(n_gold + n_predicted)"
    ).first()[0]


def test_held_out_f1_exceeds_threshold(artifacts):
    texts_df = artifacts.table("annotated_corpus").select("text", "spans").distinct()
    keyed_df = texts_df.selectExpr("*", "xxhash64(text) AS id")
    held_out_df = keyed_df.filter("pmod(id, 5) = 0")
    tagger = Tagger.fit(keyed_df.filter("pmod(id, 5) != 0"))
    assert (
        f1(
            labelling.score_spans(
                held_out_df, tagger.mentions(held_out_df, ["id"]), "id"
            )
        )
        > 0.95
    )


def is_valid(tags) -> bool:
    return all(b == 0 or b % 2 == 1 or a in (b - 1, b) for a, b in pairwise([0, *tags]))


def test_viterbi_matches_brute_force_over_valid_sequences():
    rng = np.random.default_rng(4)
    lengths = rng.integers(6, size=40)
    transitions = rng.normal(size=(3, 5))
    scores = rng.normal(size=(lengths.sum(), 5))
    expected = []
    for emissions in np.split(scores, np.cumsum(lengths)[:-1]):
        valid = np.array(
            [
                tags
                for tags in product(range(5), repeat=len(emissions))
                if is_valid(tags)
            ],
            int,
        )
        padded = np.pad(valid, ((0, 0), (1, 1)))
        transition_scores = transitions[
            viterbi.kinds(padded[:, 1:]), padded[:, :-1]
        ].sum(axis=1)
        expected += valid[
            np.argmax(
                transition_scores
                + emissions[np.arange(len(emissions)), valid].sum(axis=1)
            )
        ].tolist()
    assert viterbi.best_tags(scores, lengths, transitions).tolist() == expected


@pytest.mark.parametrize("one_in", [8, 32], ids=["from enough texts", "from few texts"])
def test_decoded_sequences_are_valid_and_outperform_per_token_argmax(
    artifacts, monkeypatch, one_in
):
    texts_df = artifacts.table("annotated_corpus").select("text", "spans").distinct()
    tagger = Tagger.fit(texts_df.filter(f"pmod(xxhash64(text), {one_in}) = 0"))
    held_out = labelling.tag_tokens(
        texts_df.filter(f"pmod(xxhash64(text), {one_in}) != 0")
    ).toArrow()
    tokens = pa.array(held_out["tokens"].to_pylist())
    gold = [
        tagger.tags.index(tag) for tags in held_out["tags"].to_pylist() for tag in tags
    ]

    def extract_spans(tags) -> set[tuple]:
        spans = []
        text_starts = set(tokens.offsets.to_pylist())
        for i, tag in enumerate(tags):
            if (
                tag
                and tag % 2 == 0
                and tags[i - 1] in (tag - 1, tag)
                and i not in text_starts
            ):
                spans[-1] = (*spans[-1][:2], i)
            elif tag:
                spans.append(((tag - 1) // 2, i, i))
        return set(spans)

    def compute_f1(tags) -> float:
        return (
            2
            * len(extract_spans(tags) & extract_spans(gold))
            / (len(extract_spans(tags)) + len(extract_spans(gold)))
        )

    decoded = tagger._best_tags(tokens)
    decode = viterbi.best_tags
    monkeypatch.setattr(
        viterbi, "best_tags", lambda s, n, transitions: decode(s, n, 0 * transitions)
    )
    zero_transition_tags = tagger._best_tags(tokens)
    monkeypatch.setattr(viterbi, "best_tags", lambda scores, *_: scores.argmax(axis=1))
    argmax_tags = tagger._best_tags(tokens)
    assert all(map(is_valid, np.split(decoded, tokens.offsets))) and not is_valid(
        argmax_tags
    )
    assert (
        compute_f1(decoded)
        >= compute_f1(zero_transition_tags)
        > compute_f1(argmax_tags)
    )
    assert compute_f1(decoded) > compute_f1(zero_transition_tags) or one_in == 8


def test_reloaded_tagger_returns_spans_of_original_text(spark, tmp_path):
    annotations = [
        ("🙂 a k5 k5 with orbo os", [(4, 6, "cpu"), (7, 9, "cpu"), (15, 22, "os")])
    ]
    tagger = Tagger.fit(spark.createDataFrame(annotations, ANNOTATIONS_SCHEMA))
    tagger.save(spark, str(tmp_path))
    samples = [None, " 🙂 A K5  k5 with ORBO\n os ", "", "a"]
    texts_df = spark.createDataFrame(
        enumerate(samples), "id long, text string"
    ).coalesce(1)
    mentions_df = Tagger.load(spark, str(tmp_path)).mentions(texts_df, ["id"])
    assert collect_sorted_rows(mentions_df) == [
        (1, "cpu", 5, 7, "K5"),
        (1, "cpu", 9, 11, "k5"),
        (1, "os", 17, 25, "ORBO\n os"),
    ]
    assert_same_rows(mentions_df, tagger.mentions(texts_df, ["id"]))


def test_long_texts_are_tagged_without_truncation(spark, artifacts):
    long_text = "help me order a laptop. " * 30_000
    texts_df = spark.createDataFrame(
        enumerate([long_text, None, long_text, long_text]), ["id", "text"]
    )
    grouped_mentions = (
        artifacts.tagger().mentions(texts_df.coalesce(1), ["id"]).groupBy("id", "value")
    )
    last_offset = long_text.rindex("laptop")
    assert collect_sorted_rows(grouped_mentions.max("start_char")) == [
        (text_id, "laptop", last_offset) for text_id in (0, 2, 3)
    ]


def test_many_labels_fit_configured_table_regardless_of_batch_size(spark, configure):
    annotations = [(f"a w{n:04} b", [(2, 7, f"label {n:04}")]) for n in range(1_200)]
    texts_df = spark.createDataFrame(annotations, ANNOTATIONS_SCHEMA)
    settings = TaggerSettings(slot_bits=18)
    tagger = Tagger.fit(texts_df, passes=5, settings=settings)
    correct_df = tagger.mentions(texts_df, ["text"]).filter(
        "substring(value, 2) = substring(label, 7)"
    )
    assert correct_df.count() > 1_100 and tagger.settings == settings
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "200"})
    assert Tagger.fit(texts_df, passes=5, settings=settings).training == tagger.training


def test_task_memory_and_broadcast_stay_small_with_many_nonzero_weights(spark):
    indices = np.arange(0, 16 << 20, 2)
    values = np.random.default_rng(5).normal(0, 0.01, len(indices)).astype(np.float32)
    tagger = Tagger(
        ["name"], TaggerSettings(), indices, values, TrainingSummary(0, 0, [])
    )
    initial_weights = tagger._table.copy()
    examples = pa.record_batch(
        {"tokens": [["an", "oddbook"]] * 9, "tags": [["O", "B-name"]] * 9}
    )

    tracemalloc.start()
    training_output = list(tagger._study([examples], 5, 0, True))
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < initial_weights.nbytes / 8
    assert len(training_output[0]) > 0 and (tagger._table == initial_weights).all()

    broadcast_tagger = tagger._broadcast(spark).value
    assert (
        broadcast_tagger.places.nbytes + broadcast_tagger.values.nbytes
        < 0.6 * initial_weights.nbytes
    )
    assert list(broadcast_tagger._study([examples], 5, 0, True)) == training_output


def test_with_tags_matches_labelling_tag_tokens(spark):
    annotations = [
        (" 🙂 a  k5 with orbo\n os", [(6, 8, "cpu"), (14, 22, "os")]),
        (None, []),
        ("nothing here", None),
        ("", []),
        ("k5 k5,orbo", [(0, 2, "cpu"), (3, 5, "cpu"), (6, 10, None)]),
    ]
    texts_df = spark.createDataFrame(annotations, ANNOTATIONS_SCHEMA)
    expected = (
        labelling.tag_tokens(texts_df).select("tokens", "tags").toArrow().to_pylist()
    )
    expected[1] = {"tokens": [], "tags": []}
    examples = texts_df.select(
        text.token_pieces("text").alias("pieces"), "spans"
    ).toArrow()
    for batch_size in (1, len(annotations)):
        batches = map(_with_tags, examples.combine_chunks().to_batches(batch_size))
        assert [row for batch in batches for row in batch.to_pylist()] == expected


def test_training_does_not_mutate_worker_weight_table():
    empty_weights = np.empty(0, np.int64), np.empty(0, np.float32)
    tagger = Tagger(
        ["name"],
        TaggerSettings(slot_bits=10),
        *empty_weights,
        TrainingSummary(0, 0, []),
    )
    tagger._table.flags.writeable = False
    examples = pa.record_batch(
        {"tokens": [["an", "oddbook"]] * 9, "tags": [["O", "B-name"]] * 9}
    )
    updates, losses = tagger._study([examples], 5, 0, True)
    assert (
        len(updates) > 0 and losses["amount"][-1].as_py() < losses["amount"][0].as_py()
    )


def test_persisted_examples_are_smaller_than_raw_texts(spark, bytes_kept):
    words = np.random.default_rng(6).choice(
        ["red", "blue", "thin", "new", "big"], (4_000, 12)
    )
    annotations = [(" ".join(["oddbook", *row]), [(0, 7, "name")]) for row in words]
    bytes_kept()
    tagger = Tagger.fit(spark.createDataFrame(annotations, ANNOTATIONS_SCHEMA))
    assert bytes_kept() < sum(len(sample) for sample, _ in annotations) / 4
    assert (
        tagger.training.n_texts == len(annotations)
        and len(tagger.training.losses) == 20
    )
