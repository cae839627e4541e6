"""A sorted, memory-mapped index for looking up string keys without loading the table into memory."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

# Must match the seed used by Spark's ``xxhash64``.
_SEED = 42


def key_digests(keys: Sequence[str]) -> np.ndarray:
    """Compute the 64-bit digest of each key, matching Spark's ``xxhash64``."""
    digests = (xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys)
    return np.fromiter(digests, np.uint64, len(keys)).view(np.int64)


def serialise_index(entries: DataFrame) -> bytes:
    """Serialise the entries to an Arrow IPC file sorted by ``digest``. ``key`` must be unique."""
    table = entries.withColumn("digest", xxhash64("key")).orderBy("digest").toArrow()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_file(sink, table.schema) as writer:
        writer.write_table(table.combine_chunks())
    return sink.getvalue().to_pybytes()


class DigestIndex:
    """Reader for a local ``serialise_index`` file. Workers on the same host share its mapped pages."""

    def __init__(
        self, path: str, digest_fn: Callable[[Sequence[str]], np.ndarray] = key_digests
    ):
        self.entries = pa.ipc.open_file(pa.memory_map(path)).read_all()
        self._sorted = self.entries["digest"].to_numpy()
        self._digests = digest_fn

    def find(self, keys: Sequence[str]) -> np.ndarray:
        """Return each key's row index in ``entries``, or -1 if it is missing.

        A vectorised binary search locates all digests. Stored keys with a matching digest are then
        compared in turn, so hash collisions cause neither false positives nor false negatives.
        """
        digests = self._digests(keys)
        query_keys = pa.array(keys, self.entries["key"].type)
        cursors, ends = (
            np.searchsorted(self._sorted, digests, side) for side in ("left", "right")
        )
        row_indices = np.full(len(keys), -1)
        while (pending := np.flatnonzero((row_indices < 0) & (cursors < ends))).size:
            is_match = pc.equal(
                self.entries["key"].take(cursors[pending]), query_keys.take(pending)
            )
            row_indices[pending] = np.where(is_match.to_numpy(), cursors[pending], -1)
            cursors[pending] += 1
        return row_indices

    def get(self, keys: Sequence[str], column: str) -> list:
        """Return the value of ``column`` for each key, or None if the key is missing."""
        row_indices = self.find(keys)
        return (
            self.entries[column]
            .take(pa.array(row_indices, mask=row_indices < 0))
            .to_pylist()
        )
