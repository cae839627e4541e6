"""Apply byte-pair encoding (BPE) merges to a batch of words.

The words are concatenated, and ``tokens`` holds the ID of the token starting at each byte offset.
Each step merges the adjacent token pair with the lowest rank in a word, taking the leftmost on ties.
"""

import heapq
from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Sentinel in ``tokens`` for a byte that has been merged into the preceding token.
INSIDE = -1
# Scanning is quadratic in word length, so longer words use a heap to find the lowest-ranked pair.
SHORT_WORD_BYTES = 128

_NO_MERGE_RANK = np.iinfo(np.int32).max


@dataclass(frozen=True)
class Merges:
    """BPE merge table: sorted token ID ``pairs``, their ``ranks`` and the ``merged`` ID by rank."""

    pairs: np.ndarray
    ranks: np.ndarray
    merged: np.ndarray

    @classmethod
    def in_order(cls, merges: list[tuple[int, int, int]]) -> "Merges":
        """Build the table from ``(left, right, merged)`` token IDs listed in rank order."""
        rank_by_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        pairs, ranks = zip(
            *sorted(rank_by_pair.items()), (np.iinfo(np.int64).max, _NO_MERGE_RANK)
        )
        merged_ids = [merged_id for _, _, merged_id in merges]
        return cls(
            np.array(pairs), np.array(ranks, np.int32), np.array(merged_ids, np.int32)
        )

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each token pair, or ``_NO_MERGE_RANK`` if it has no merge."""
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(self.pairs, pairs)
        return np.where(
            self.pairs[indices] == pairs, self.ranks[indices], _NO_MERGE_RANK
        )

    @cached_property
    def _rank_of_pair(self) -> dict[int, int]:
        return dict(zip(self.pairs.tolist(), self.ranks.tolist()))

    def apply(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges in place to the words given by ``starts`` and ``lengths``, both in bytes."""
        is_short = lengths <= SHORT_WORD_BYTES
        self._by_scanning(tokens, starts[is_short], lengths[is_short])
        for start, end in zip(starts[~is_short], (starts + lengths)[~is_short]):
            tokens[start:end] = self._by_heap(tokens[start:end].tolist())

    def _by_scanning(
        self, tokens: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> None:
        """Apply merges to short words in place with a vectorised scan.

        Each word has a row of token boundaries and a row of adjacent-pair ranks. An iteration finds
        each row's lowest rank, deletes that boundary and updates the neighbouring ranks. The rows
        shrink by one, so words that are one byte shorter can be added in the next iteration.
        """
        max_length = lengths.max(initial=1)
        boundaries = np.empty((0, max_length), np.int64)
        ranks = np.empty((0, max_length - 1), np.int32)
        for n_tokens in range(max_length, 1, -1):
            columns = np.arange(n_tokens)
            new_boundaries = starts[lengths == n_tokens, None] + columns
            boundaries = np.vstack([boundaries, new_boundaries])
            ranks = np.vstack(
                [
                    ranks,
                    self.rank(
                        tokens[new_boundaries[:, :-1]], tokens[new_boundaries[:, 1:]]
                    ),
                ]
            )

            merge_idx = ranks.argmin(axis=1)
            active_rows = np.flatnonzero(
                ranks[np.arange(len(merge_idx)), merge_idx] != _NO_MERGE_RANK
            )
            merge_idx = merge_idx[active_rows]
            tokens[boundaries[active_rows, merge_idx]] = self.merged[
                ranks[active_rows, merge_idx]
            ]
            tokens[boundaries[active_rows, merge_idx + 1]] = INSIDE
            keep_mask = columns != merge_idx[:, None] + 1
            boundaries = boundaries[active_rows][keep_mask].reshape(
                len(active_rows), n_tokens - 1
            )
            ranks = ranks[active_rows][keep_mask[:, 1:]].reshape(
                len(active_rows), n_tokens - 2
            )
            for pair_idx in (merge_idx - 1, merge_idx):
                rows = np.flatnonzero((pair_idx >= 0) & (pair_idx < n_tokens - 2))
                left = boundaries[rows, pair_idx[rows]]
                right = boundaries[rows, pair_idx[rows] + 1]
                ranks[rows, pair_idx[rows]] = self.rank(tokens[left], tokens[right])

    def _by_heap(self, tokens: list[int]) -> list[int]:
        n_bytes = len(tokens)
        rank_by_pair = self._rank_of_pair
        prev_start = list(range(-1, n_bytes))
        next_start = list(range(1, n_bytes + 1))

        def heap_key(boundary: int) -> int:
            pair = tokens[prev_start[boundary]] << 32 | tokens[boundary]
            return rank_by_pair.get(pair, _NO_MERGE_RANK) * n_bytes + boundary

        heap = sorted(map(heap_key, range(1, n_bytes)))
        while heap and heap[0] < _NO_MERGE_RANK * n_bytes:
            rank, boundary = divmod(min_key := heapq.heappop(heap), n_bytes)
            if tokens[boundary] != INSIDE and heap_key(boundary) == min_key:
                left = prev_start[boundary]
                right = next_start[boundary]
                tokens[left], tokens[boundary] = int(self.merged[rank]), INSIDE
                next_start[left], prev_start[right] = right, left
                for neighbour in {left, right} - {0, n_bytes}:
                    heapq.heappush(heap, heap_key(neighbour))
        return tokens
