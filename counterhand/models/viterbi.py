"""Batched Viterbi decoding of valid BIO (begin, inside, outside) tag sequences.

Tag 0 is outside, followed by a begin and an inside tag for each label. An inside tag may only
follow a tag with the same label. ``transitions`` holds the score from every tag to each *kind* of
tag (outside, begin, inside, in that order), so each step is linear rather than quadratic in the
number of tags. Positions before and after a text are treated as outside.
"""

from itertools import pairwise

import numpy as np

N_KINDS = 3
# Slack required before relying on a score bound, well above any floating-point rounding error.
ROUNDING_TOLERANCE = 0.01

_WORDS_PER_CHUNK = 1_024


def kinds(tags: np.ndarray) -> np.ndarray:
    """Return each tag's kind: 0 for outside, 1 for begin and 2 for inside."""
    return (tags > 0) * (2 - tags % 2)


def count_transitions(tags: np.ndarray, lengths: np.ndarray, n_tags: int) -> np.ndarray:
    """Count transitions from each tag to each kind in concatenated texts of these ``lengths``."""
    padded = np.insert(tags, np.append(0, np.cumsum(lengths)), 0)
    counts = np.bincount(
        kinds(padded[1:]) * n_tags + padded[:-1], minlength=N_KINDS * n_tags
    )
    return counts.reshape(N_KINDS, n_tags)


def _find_forced_outside_tokens(
    scores: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Flag tokens where switching to O (and a following I to B) improves any sequence's score."""
    by_tag = np.ascontiguousarray(scores.T)
    begin, inside = by_tag[1::2], by_tag[2::2]
    entry_bound = (transitions[1:] - transitions[0]).max()
    exit_bound = (transitions[:2] - transitions[:2, :1]).max()
    continue_bound = transitions[2].max() - transitions[1, 0]
    continue_bound += (transitions[:, 2::2] - transitions[:, 1::2]).max(initial=0)
    next_bound = np.maximum(
        np.roll(inside - begin, -1, axis=1) + continue_bound, exit_bound
    )
    entity_bound = (np.maximum(begin, inside) + next_bound).max(axis=0, initial=-np.inf)
    return by_tag[0] > entity_bound + entry_bound + ROUNDING_TOLERANCE


def best_tags(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Return the highest-scoring tag sequences, given one row of ``scores`` per token.

    A token that must be outside acts as a text boundary, so only the segments between such tokens
    are decoded. A long text therefore takes only as many steps as its longest segment.
    """
    token_idx = np.flatnonzero(~_find_forced_outside_tokens(scores, transitions))
    text_ids = np.repeat(np.arange(len(lengths)), lengths)[token_idx]
    starts = np.flatnonzero(np.diff(token_idx + text_ids, prepend=-2) > 1)
    tags = np.zeros(len(scores), np.int64)
    tags[token_idx] = _search(
        scores[token_idx], np.diff(starts, append=len(token_idx)), transitions
    )
    return tags


def _search(
    scores: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Decode the best tags for concatenated segments of these ``lengths`` (Viterbi, 1967)."""
    longest_first = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[longest_first]
    n_active = np.searchsorted(
        -lengths[longest_first], -np.arange(lengths.max(initial=0))
    )
    # Pack tokens into columns in time-major order: every segment's first, then second, and so on.
    # Each step then works on slices, which stays cheap when only one long segment remains.
    offsets = np.append(0, np.cumsum(n_active))
    columns = np.arange(len(scores))
    positions = np.repeat(np.arange(len(n_active)), n_active)
    token_idx = starts[columns - offsets[positions]] + positions
    steps = [*pairwise(offsets.tolist())]
    emissions = np.ascontiguousarray(scores[token_idx].T)
    transition_scores = transitions[:, :, None].astype(np.float64)

    tag_ids = np.arange(scores.shape[1])[:, None]
    path_scores = np.tile(np.where(tag_ids, -np.inf, 0), len(lengths))
    prev_scores = np.empty(emissions.shape)
    for start, stop in steps:
        prev_scores[:, start:stop] = active = path_scores[:, : stop - start]
        candidates = active + transition_scores
        best = np.maximum.reduce(candidates[:2], axis=1)
        active[0], active[1::2] = best[0], best[1]
        np.maximum(candidates[2, 1::2], candidates[2, 2::2], out=active[2::2])
        active += emissions[:, start:stop]

    backpointers = np.empty(emissions.shape, np.int32)
    for start in range(0, len(token_idx), _WORDS_PER_CHUNK):
        chunk = slice(start, start + _WORDS_PER_CHUNK)
        candidates = prev_scores[:, chunk] + transition_scores
        backpointers[0, chunk], backpointers[1::2, chunk] = candidates[:2].argmax(
            axis=1
        )
        backpointers[2::2, chunk] = tag_ids[2::2] - (
            candidates[2, 1::2] >= candidates[2, 2::2]
        )

    tags = np.empty(len(scores), np.int64)
    current_tags = (path_scores + transition_scores[0]).argmax(axis=0)
    for start, stop in reversed(steps):
        tags[token_idx[start:stop]] = active = current_tags[: stop - start]
        active[:] = backpointers[active, columns[start:stop]]
    return tags
