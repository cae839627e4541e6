"""Tests for the tagger's memory usage on workers. Weights and texts are synthetic."""

import tracemalloc

import numpy as np
import pyarrow as pa

from counterhand.models.tagger import Tagger, TaggerSettings, TrainingSummary


def make_full_tagger() -> Tagger:
    values = np.random.default_rng(3).normal(0, 0.01, 16 << 16).astype(np.float32)
    labels = [*"abcdefghij"]
    settings = TaggerSettings(slot_bits=16)
    return Tagger(
        labels, settings, np.arange(len(values)), values, TrainingSummary(0, 0, [])
    )


def test_worker_holds_one_copy_of_dense_weight_table(spark):
    tagger = make_full_tagger()
    broadcast_tagger = tagger._broadcast(spark).value
    assert (broadcast_tagger._table == tagger._table).all()
    total_bytes = sum(
        value.nbytes
        for value in vars(broadcast_tagger).values()
        if isinstance(value, np.ndarray)
    )
    assert total_bytes < 1.1 * tagger._table.nbytes


def test_batch_tagging_does_not_materialise_full_score_matrix():
    tagger = make_full_tagger()
    texts = pa.array([["an", " oddbook"] * 10] * 10_000)
    tagger._tag(texts[:1])
    tracemalloc.start()
    assert len(tagger._tag(texts)) == len(texts)
    _, peak = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert peak < 8 * len(texts.flatten()) * len(tagger.tags)
