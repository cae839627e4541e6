"""Tests for the context-window network and pseudo-likelihood scoring, using synthetic text."""

import random
from collections import Counter

import numpy as np
import pytest
import xxhash

from counterhand.llm import jobs
from counterhand.llm.pseudo_likelihood import (
    LanguageModel,
    LanguageModelSettings,
    fit_language_model,
    score_documents,
)
from counterhand.llm.window_network import WindowNetwork
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    read_parquet_rows,
    with_clashing_columns,
    split_words,
)

SMALL_NETWORK = WindowNetwork(reach=2, embedding=8, hidden=15, classes=8, members=8)


def phrases(seed, count=40):
    """Generate random trigrams whose middle word is determined only by both neighbours together."""
    rng = random.Random(seed)
    pairs = [(rng.randrange(3), rng.randrange(3)) for _ in range(count)]
    return [
        word for a, b in pairs for word in (f"left{a}", f"middle{a}{b}", f"right{b}")
    ]


def reference_pseudo_log_likelihood(model, word_counts, text):
    """Compute a text's pseudo-log-likelihood with one forward pass per word."""
    layers = SMALL_NETWORK.layers(model.weights.astype(float))
    frequent_words = list(model.lexicon.frequent)
    digests = (
        xxhash.xxh3_64_digest(word.encode()) for word in split_words(ascii_lower(text))
    )
    hashes = [int.from_bytes(digest, "big", signed=True) for digest in digests]
    token_ids = [
        8 + frequent_words.index(word) if word in frequent_words else word % 8
        for word in hashes
    ]
    padded, total = [64, 64, *token_ids, 64, 64], 0.0
    for i, (word, token_id) in enumerate(zip(hashes, token_ids)):
        context = layers.embeddings[padded[i : i + 2] + padded[i + 3 : i + 5]]
        hidden = np.append(np.tanh(layers.hidden @ np.append(context, 1)), 1)
        for matrix, target in (
            (layers.classes, token_id // 8),
            (layers.members[token_id // 8], token_id % 8),
        ):
            exp_logits = np.exp(matrix @ hidden)
            total += np.log(exp_logits[target] / exp_logits.sum())
        if word not in frequent_words:
            total += np.log(
                word_counts.get(word, 1) / (model.unit_counts[token_id] + 1)
            )
    return total


@pytest.fixture(scope="module")
def model(spark):
    texts = [" ".join([*phrases(n), f"rare{n % 200}"]) for n in range(900)]
    settings = LanguageModelSettings(
        SMALL_NETWORK, shared_units=8, batch_words=64, learning_rate=0.2
    )
    return fit_language_model(
        documents(spark, enumerate(texts)).repartition(3), settings
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    weights = rng.normal(0, 0.3, SMALL_NETWORK.initial_weights(np.ones(64), 0).shape)
    context_ids = rng.integers(0, 65, (4, 30))
    target_ids = np.sort(rng.integers(0, 64, 30))
    gradient = SMALL_NETWORK.gradient(weights, context_ids, target_ids)
    for direction in rng.normal(0, 1e-6, (5, len(weights))):
        log_prob_minus, log_prob_plus = (
            SMALL_NETWORK.log_probabilities(
                SMALL_NETWORK.layers(weights + sign * direction),
                context_ids,
                target_ids,
            ).sum()
            for sign in (-1, 1)
        )
        assert (log_prob_minus - log_prob_plus) / 2 == pytest.approx(
            gradient @ direction, rel=1e-5
        )


@pytest.mark.parametrize(
    "broadcast_words", [0, 150, 1_000], ids=["joined", "both", "broadcast"]
)
def test_scores_match_per_word_reference(spark, model, broadcast_words):
    rare_words = [f"Rare{n}" for n in (*range(0, 200, 7), 7, 7, 999)]
    texts = [
        "",
        "left0",
        " ".join(rare_words),
        " ".join([*phrases(1, 9), "É", *rare_words]),
    ]
    scores_df = score_documents(
        documents(spark, enumerate(texts)), model, 16, broadcast_words
    )
    word_counts = dict(model.word_counts.collect())
    expected = [
        reference_pseudo_log_likelihood(model, word_counts, text) for text in texts
    ]
    assert [row[2] for row in sorted(scores_df.collect())] == pytest.approx(
        expected, rel=1e-5
    )


def test_weights_are_independent_of_partitioning(spark, configure):
    docs = documents(
        spark, [(n % 90 or None, " ".join(phrases(n % 250))) for n in range(300)]
    )
    settings = LanguageModelSettings(
        SMALL_NETWORK, shared_units=8, batch_words=64, replica_words=1_000
    )
    baseline_model = fit_language_model(docs.repartition(2), settings)
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "3"})
    repartitioned_model = fit_language_model(docs.repartition(32), settings)
    assert np.array_equal(baseline_model.weights, repartitioned_model.weights)
    assert not np.allclose(
        baseline_model.weights,
        SMALL_NETWORK.initial_weights(baseline_model.unit_counts, settings.seed),
    )


def test_vocabulary_probabilities_sum_to_at_most_one(spark, model):
    vocabulary = {*phrases(0, 500), *(f"rare{n}" for n in range(200))}
    scores = score_documents(documents(spark, enumerate(vocabulary)), model).toArrow()
    assert 0.95 < np.exp(scores["pseudo_log_likelihood"].to_numpy()).sum() <= 1.0001


def test_held_out_words_are_predicted_from_bidirectional_context(spark, model):
    template = "left2 middle22 right2 left0 {} right1 left2 middle20 right0"
    held_out = phrases("held out")
    texts = [
        *map(template.format, ("middle01", "middle11", "middle00")),
        " ".join(held_out),
        " ".join(random.Random(0).sample(held_out, len(held_out))),
    ]
    correct, wrong_left, wrong_right, original, shuffled = sorted(
        score_documents(documents(spark, enumerate(texts)), model).collect()
    )
    assert correct.pseudo_log_likelihood > 3 + max(wrong_left[2], wrong_right[2])
    assert original.pseudo_perplexity < 1.5 and shuffled.pseudo_perplexity > 50


def test_reloaded_model_reproduces_edge_case_scores(
    spark, model, like_a_cluster, tmp_path
):
    model.save(str(tmp_path))
    docs = with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    rows = score_documents(docs, LanguageModel.load(spark, str(tmp_path))).collect()
    assert Counter(row[:2] for row in rows) == Counter(
        (n, len(split_words(t))) for n, t in EDGE_CASE_TEXTS
    )
    assert all(
        row[2] < 0 < row[3] if row.n_tokens else row[2:] == (0, None) for row in rows
    )
    repartitioned_rows = score_documents(
        docs.repartition(5), model, batch_words=333
    ).collect()
    assert sorted(row[2] for row in rows) == pytest.approx(
        sorted(row[2] for row in repartitioned_rows)
    )


def test_training_handles_edge_case_documents(spark):
    trained_model = fit_language_model(
        with_clashing_columns(documents(spark, EDGE_CASE_TEXTS))
    )
    assert np.isfinite(trained_model.weights).all()
    assert trained_model.unit_counts.sum() == sum(
        len(split_words(text)) for _, text in EDGE_CASE_TEXTS
    )


def test_symbol_heavy_text_has_higher_perplexity_than_clean_text(spark, sample_dir):
    scores = {
        row[0]: row[3]
        for row in jobs.pseudo_likelihood_scores(spark, sample_dir).collect()
    }
    clean_scores = [
        scores[row["doc_id"]]
        for row in read_parquet_rows(sample_dir, "labels")
        if row["quality"]
    ]
    noisy_scores = [
        scores[d["doc_id"]]
        for d in read_parquet_rows(sample_dir)
        if d["text"].count("###") > 5
    ]
    assert np.greater.outer(noisy_scores, clean_scores).mean() > 0.95
