"""Tests for restricting Viterbi decoding to text segments that may contain entities."""

import numpy as np
import pytest

from counterhand.models import viterbi


@pytest.mark.parametrize("n_tags", [1, 3, 9])
@pytest.mark.parametrize("spread", [0, 0.3, 1.5])
def test_segment_decoding_matches_full_text_decoding(n_tags, spread):
    rng = np.random.default_rng(n_tags)
    lengths = rng.integers(12, size=2_000)
    transitions = rng.normal(0, spread, (3, n_tags))
    # Integer-valued scores produce many ties between sequences.
    scores = rng.normal(0, 2, (lengths.sum(), n_tags)).round().astype(np.float32)
    scores[:, 0] += rng.integers(12, size=len(scores))
    expected = viterbi._search(scores, lengths, transitions)
    assert (viterbi.best_tags(scores, lengths, transitions) == expected).all()


def test_decoding_steps_for_long_text_equal_longest_entity_length(monkeypatch):
    tags = np.tile([0, 0, 1, 2, 0], 2_000)
    original_search = viterbi._search
    steps = []

    def search_spy(scores, lengths, transitions):
        steps.append(lengths.max())
        return original_search(scores, lengths, transitions)

    monkeypatch.setattr(viterbi, "_search", search_spy)
    decoded = viterbi.best_tags(
        np.eye(3)[tags], np.array([len(tags)]), np.zeros((3, 3))
    )
    assert (decoded == tags).all() and steps == [2]
