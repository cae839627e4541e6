"""Shared model utilities: weight persistence and distributed sums over DataFrame rows."""

import json
import math
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from counterhand.sources import storage

_WEIGHTS_FILE = "weights.parquet"
_FAN_IN = 32


def save_weights(
    spark: SparkSession, folder: str, arrays: Mapping[str, np.ndarray], **details: Any
) -> None:
    """Save arrays as a Parquet table ``(name, shape, values)``, with ``details`` in its footer."""
    table = pa.table(
        {
            "name": list(arrays),
            "shape": [list(array.shape) for array in arrays.values()],
            "values": [array.astype(np.float64).ravel() for array in arrays.values()],
        },
        metadata={"details": json.dumps(details)},
    )
    sink = pa.BufferOutputStream()
    pq.write_table(table, sink, use_dictionary=False)
    storage.write_bytes(
        spark, f"{folder}/{_WEIGHTS_FILE}", sink.getvalue().to_pybytes()
    )
    storage.write_bytes(spark, f"{folder}/{storage.COMPLETION_MARKER}", b"")


def load_weights(
    spark: SparkSession, folder: str
) -> tuple[dict[str, np.ndarray], dict[str, Any]]:
    """Load the arrays and metadata written by ``save_weights``."""
    if not storage.is_complete(spark, folder):
        raise FileNotFoundError(f"no complete model in {folder}")
    table = pq.read_table(
        pa.BufferReader(storage.read_bytes(spark, f"{folder}/{_WEIGHTS_FILE}"))
    )
    arrays = {
        name.as_py(): values.values.to_numpy().reshape(shape.as_py())
        for name, shape, values in zip(*table.columns)
    }
    return arrays, json.loads(table.schema.metadata[b"details"])


def _sum_arrays(arrays: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
    total = sum(arrays)
    if isinstance(total, np.ndarray):
        yield pa.record_batch({"total": [total.tobytes()]})


def _deserialize_totals(batches: Iterable[pa.RecordBatch]) -> Iterator[np.ndarray]:
    return (
        np.frombuffer(blob.as_buffer()) for batch in batches for blob in batch["total"]
    )


def sum_over_tasks(
    rows: DataFrame,
    measure: Callable[[Iterator[pa.RecordBatch]], Iterable[np.ndarray]],
    n_partitions: int | None = None,
) -> np.ndarray | None:
    """Sum the fixed-size float64 arrays that ``measure`` produces for each partition.

    Each task sums its own arrays, followed by a tree aggregation, so the driver collects only a few
    partial sums regardless of the partition count. Returns a flat array, or None if there are no
    arrays. Pass ``n_partitions`` if ``rows`` was just shuffled, because asking Spark for the
    partition count would run that shuffle a second time.
    """
    partial_sums = rows.mapInArrow(
        lambda batches: _sum_arrays(measure(batches)), "total binary"
    )
    n_tasks = n_partitions or rows.rdd.getNumPartitions()
    while n_tasks > _FAN_IN:
        n_tasks = math.ceil(n_tasks / _FAN_IN)
        # Repartition by source partition ID so a recomputed sum goes to the same partition.
        keyed_sums = partial_sums.selectExpr("total", "spark_partition_id() AS origin")
        partial_sums = keyed_sums.repartition(n_tasks, "origin").mapInArrow(
            lambda batches: _sum_arrays(_deserialize_totals(batches)), "total binary"
        )
    collected_sums = list(_deserialize_totals(partial_sums.toArrow().to_batches()))
    return sum(collected_sums) if collected_sums else None


def sum_over_batches(
    rows: DataFrame, measure: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Run ``sum_over_tasks`` with one array per batch. ``rows`` must not be empty."""
    return sum_over_tasks(rows, lambda batches: map(measure, batches))
