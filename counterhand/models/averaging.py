"""Average sparse updates from many tasks to one large weight table.

Shuffling one row per task and weight would move several times as much data as the training texts.
Instead, the table is partitioned into ranges, and each task emits one compressed row per range
that it updated.
"""

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_WEIGHTS_PER_RANGE = 1 << 20

TrainPartitionFn = Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]]


def _serialize_updates(updates: pa.RecordBatch) -> bytes:
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.table(updates),
        sink,
        compression="zstd",
        use_dictionary=False,
        column_encoding={"place": "DELTA_BINARY_PACKED"},
        write_statistics=False,
        store_schema=False,
    )
    return sink.getvalue().to_pybytes()


def _deserialize_updates(content: pa.Scalar) -> list[np.ndarray]:
    table = pq.ParquetFile(pa.BufferReader(content.as_buffer())).read(use_threads=False)
    return [column.to_numpy() for column in table.columns]


def _split_by_range(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for updates in filter(len, batches):
        range_ids = updates["place"].to_numpy() // _WEIGHTS_PER_RANGE
        offsets = [0, *np.flatnonzero(np.diff(range_ids)) + 1, len(range_ids)]
        serialized = [
            _serialize_updates(updates[start:stop]) for start, stop in pairwise(offsets)
        ]
        yield pa.record_batch(
            {"range_no": range_ids[offsets[:-1]], "changes": serialized}
        )


def _average_updates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (
        row
        for batch in batches
        for row in zip(batch["range_no"].to_pylist(), batch["changes"])
    )
    for range_id, group in groupby(rows, itemgetter(0)):
        start, (totals, shares) = range_id * _WEIGHTS_PER_RANGE, np.zeros(
            (2, _WEIGHTS_PER_RANGE)
        )
        for indices, deltas, task_shares in (
            _deserialize_updates(content) for _, content in group
        ):
            np.add.at(totals, indices - start, deltas)
            np.add.at(shares, indices - start, task_shares)
        updated = np.flatnonzero(shares)
        means = {"place": start + updated, "mean": totals[updated] / shares[updated]}
        yield pa.record_batch(
            {
                "range_no": [range_id],
                "changes": [_serialize_updates(pa.record_batch(means))],
            }
        )


def compute_mean_updates(
    examples: DataFrame, train_fn: TrainPartitionFn
) -> Iterator[list[np.ndarray]]:
    """Return the updated weight indices and their mean updates for each range, in index order.

    ``train_fn`` maps a partition's examples to batches of ``(place, amount, share)``, each sorted
    by the weight index ``place``. The mean is ``sum(amount) / sum(share)``. At most one mean per
    weight is collected to the driver.
    """
    schema = "range_no long, changes binary"
    updates = examples.mapInArrow(
        lambda batches: _split_by_range(train_fn(batches)), schema
    )
    partitioned = updates.repartition("range_no").sortWithinPartitions("range_no")
    return map(
        _deserialize_updates,
        partitioned.mapInArrow(_average_updates, schema)
        .toArrow()
        .sort_by("range_no")["changes"],
    )
