"""One-permutation MinHash of word shingles, with optimal densification and LSH banding.

Each shingle is hashed once. The hash selects a bin, and each bin keeps its minimum hash (Li, Owen
and Zhang, 2012). An empty bin then copies the first non-empty bin in its fixed random probe sequence,
so the probability that two texts match in a bin equals their Jaccard similarity (Shrivastava, 2017).
"""

from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from counterhand.llm.batches import tokenize_and_hash, mix64

_EMPTY_HASH = np.iinfo(np.uint64).max


def _deduplicate_sorted(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


@dataclass(frozen=True)
class MinHash:
    """Compute MinHash signatures and LSH buckets.

    With the defaults, two texts with similarity 0.75 share no band with a probability of about 5e-6.
    """

    shingle_words: int = 5
    bands: int = 32
    bins_per_band: int = 4

    def shingle_sets(self, texts: pa.Array) -> list[np.ndarray]:
        """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle has one."""
        words = tokenize_and_hash(texts)
        width = self.shingle_words
        ngram_hashes = [words.hashes.view(np.uint64)[words.codes]]
        for length in range(1, width):
            ngram_hashes.append(mix64(ngram_hashes[-1][:-1]) + ngram_hashes[0][length:])

        def get_shingles(start: int, end: int) -> np.ndarray:
            length = min(max(end - start, 1), width)
            return _deduplicate_sorted(
                ngram_hashes[length - 1][start : end - length + 1]
            )

        return [
            get_shingles(start, end) for start, end in pairwise(words.offsets.tolist())
        ]

    def signatures(self, hash_sets: list[np.ndarray]) -> np.ndarray:
        """Compute one signature per shingle set. Every bin is filled unless the set is empty."""
        n_bins = self.bands * self.bins_per_band
        sizes = np.array([len(hashes) for hashes in hash_sets])
        hashes = np.concatenate(hash_sets)
        sparse = np.full(len(hash_sets) * n_bins, _EMPTY_HASH)
        row_offsets = np.repeat(np.arange(len(hash_sets)) * n_bins, sizes)
        np.minimum.at(sparse, row_offsets + (hashes % n_bins).astype(np.int64), hashes)
        sparse = sparse.reshape(len(hash_sets), n_bins)

        dense = sparse.copy()
        rows, bins = np.nonzero((sparse == _EMPTY_HASH) & (sizes > 0)[:, None])
        for attempt in count(1):
            if not len(rows):
                return dense
            source_bins = (
                mix64(np.arange(n_bins, dtype=np.uint64) + attempt * n_bins) % n_bins
            )
            fill_values = dense[rows, bins] = sparse[rows, source_bins[bins]]
            rows = rows[fill_values == _EMPTY_HASH]
            bins = bins[fill_values == _EMPTY_HASH]

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Compute one LSH bucket key per signature and band, seeded by band to keep bands distinct."""
        keys = np.arange(1, self.bands + 1, dtype=np.uint64)
        for values in np.split(signatures, self.bins_per_band, axis=1):
            keys = mix64(keys) + values
        return keys
