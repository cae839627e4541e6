"""Tests that skipping tokens known to have zero loss leaves tagger training unchanged. Texts are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from counterhand.models import tagger as tagging
from counterhand.models.tagger import Tagger, TaggerSettings, TrainingSummary


@pytest.mark.parametrize("n_labels", [3, 12])
def test_training_skips_scoring_most_tokens_without_changing_updates(
    monkeypatch, n_labels
):
    rng, passes = np.random.default_rng(2), 20
    word_ids = rng.integers(40, size=2_000)
    indices = np.arange(0, 16 << 11, 3)
    examples = pa.record_batch(
        {
            "tokens": [
                ["show", "me", f"w{word_id}", "pro", "now"] for word_id in word_ids
            ],
            "tags": [
                ["O", "O", f"B-{label}", f"I-{label}", "O"]
                for label in word_ids % n_labels
            ],
        }
    )
    # A weight table this small causes many feature hash collisions.
    values = rng.normal(0, 0.02, len(indices)).astype(np.float32)
    labels = [*map(str, range(n_labels))]
    settings = TaggerSettings(slot_bits=11)
    tagger = Tagger(labels, settings, indices, values, TrainingSummary(0, 0, []))
    original_scores = tagging._LocalWeights.scores
    scored_counts = []

    def scores_spy(self, features, batch):
        scored_counts.append(len(features))
        return original_scores(self, features, batch)

    monkeypatch.setattr(tagging._LocalWeights, "scores", scores_spy)
    training_output = list(tagger._study([examples], passes, 0, True))
    assert sum(scored_counts) < passes * 5 * len(word_ids) / 2

    monkeypatch.setattr(
        tagging._LocalWeights, "doubtful", lambda _, __, batch: np.arange(len(batch))
    )
    assert list(tagger._study([examples], passes, 0, True)) == training_output
