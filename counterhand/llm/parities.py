"""Fixed-size bitmap filters that rule out dissimilar set pairs (Sandes, Teodoro and Melo, 2020).

Each element flips one bit. Shared elements cancel out, so the Hamming distance between two bitmaps
is a lower bound on the size of the sets' symmetric difference. The bound is close as long as the
sets have fewer elements than the bitmaps have bits.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import aggregate, bit_count, lit, zip_with

from counterhand.llm.batches import to_hash_list_array, mix64


def parity_bitmaps(hash_sets: list[np.ndarray], n_longs: int) -> pa.Array:
    """Return the parity bitmap of each set of 64-bit hashes as a list of ``n_longs`` longs."""
    bit_indices = mix64(np.concatenate(hash_sets)) % (64 * n_longs)
    offsets = np.repeat(
        np.arange(len(hash_sets)) * n_longs, [len(hashes) for hashes in hash_sets]
    )
    bitmaps = np.zeros(len(hash_sets) * n_longs, np.uint64)
    np.bitwise_xor.at(
        bitmaps,
        offsets + (bit_indices // 64).astype(np.int64),
        np.uint64(1) << bit_indices % 64,
    )
    return to_hash_list_array(np.arange(len(hash_sets) + 1) * n_longs, bitmaps)


def min_symmetric_difference(left_col: str, right_col: str) -> Column:
    """Return a lower bound on the symmetric difference size, given two sets' bitmap columns."""
    bit_counts = zip_with(left_col, right_col, lambda a, b: bit_count(a.bitwiseXOR(b)))
    return aggregate(bit_counts, lit(0), lambda total, n_bits: total + n_bits)
