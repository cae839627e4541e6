"""Shard rows along a Hilbert curve over their metadata columns to enable file skipping.

Each dimension is quantised into equal-frequency cells. Consecutive cells on the curve are adjacent,
so any contiguous range of the curve has a compact bounding box and each file spans a narrow range
of every dimension.
"""

import math
from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate, count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    col,
    expr,
    floor,
    inline,
    lit,
    monotonically_increasing_id,
    shiftright,
    when,
    xxhash64,
)

from counterhand.functions.arrays import record
from counterhand.llm.columns import pack_columns, unpack_columns
from counterhand.llm.running_sums import add_exclusive_prefix_sum
from counterhand.session import create_small_dataframe
from counterhand.sources.storage import checkpoint

# ``monotonically_increasing_id`` puts the row number in these low bits and the partition ID above.
_ROW_BITS = 33


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each column of ``cells`` using Skilling's transform (2004)."""
    axes = cells.astype(np.int64)
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            is_reflected = (axis >> level) & 1 == 1
            swap_mask = np.where(is_reflected, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_reflected, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for level in range(bits - 1, -1, -1):
        for axis in axes:
            # The interleaved bits form a Gray code, so XOR each with the previous decoded bit.
            index = (index << 1) | ((index ^ (axis >> level)) & 1)
    return index


def _compute_cell_boundaries(
    docs: DataFrame, dimensions: Sequence[str], bits: int
) -> pa.Table:
    """Return the minimum ``value`` per ``axis`` and ``cell``, using exact counts over all rows.

    Each value is assigned to a cell by its midrank. ``value`` is a struct with one field per axis,
    so axes of different types can be counted in a single pass.
    """

    def build_axis_record(axis: int) -> Column:
        fields = {
            f"on_{k}": when(lit(k == axis), col(name))
            for k, name in enumerate(dimensions)
        }
        return record(axis=lit(axis), value=record(**fields))

    values_df = docs.select(
        inline(array(*map(build_axis_record, range(len(dimensions)))))
    )
    counts_df = checkpoint(values_df.groupBy("axis", "value").count())
    n_rows = counts_df.filter("axis = 0").agg(F.sum("count")).first()[0] or 1
    cell = floor((col("before") + col("count") / 2) / n_rows * (1 << bits)).alias(
        "cell"
    )
    ranked_df = add_exclusive_prefix_sum(counts_df, "axis", ["value"], "count")
    return (
        ranked_df.groupBy("axis", cell)
        .agg(F.min("value").alias("value"))
        .toArrow()
        .sort_by("cell")
    )


def _curve_index(docs: DataFrame, dimensions: Sequence[str], bits: int) -> Column:
    boundaries = _compute_cell_boundaries(docs, dimensions, bits).flatten()
    axis_boundaries = (
        boundaries.select([f"value.on_{k}", "cell"]).drop_null()
        for k in range(len(dimensions))
    )
    cell_lookups = [
        (axis[0].to_numpy(), np.append(0, axis[1].to_numpy()))
        for axis in axis_boundaries
    ]

    @arrow_udf("long")
    def compute_index(*columns: pa.Array) -> pa.Array:
        cells = np.zeros((len(columns), len(columns[0])), np.int64)
        for axis_cells, values, (lower_bounds, cell_ids) in zip(
            cells, columns, cell_lookups
        ):
            non_null_values = values.drop_null().to_numpy(zero_copy_only=False)
            is_valid = values.is_valid().to_numpy(zero_copy_only=False)
            axis_cells[is_valid] = cell_ids[
                np.searchsorted(lower_bounds, non_null_values, "right")
            ]
        return pa.array(hilbert_index(cells, bits))

    return compute_index(*dimensions)


def _permute_slot(slot: Column, shard_size: int) -> Column:
    """Permute a shard's slots with a near-golden-ratio stride to spread adjacent slots evenly."""
    stride = next(
        n
        for n in count(round(shard_size * (5**0.5 - 1) / 2))
        if math.gcd(n, shard_size) == 1
    )
    return (slot.cast("decimal(19)") * stride % shard_size).cast("long")


def shard_by_curve(
    docs: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    bits: int = 10,
    content: str = "text",
    scatter: bool = False,
) -> DataFrame:
    """Sort rows by Hilbert index and add ``curve_index``, ``shard`` and a contiguous ``slot``.

    ``dimensions`` are numeric, string or temporal columns, each bucketed into 2 ** ``bits`` cells.
    Shard sizes differ by at most one row. A skewed cell can span multiple tasks and shards because
    ties are broken by ``doc_id`` and a hash of the ``content`` column.

    Nulls map to the lowest cell of their dimension. Rows with a null ID or text are sharded like
    any other, and text length is ignored. Duplicate rows get adjacent slots unless ``scatter`` is
    set, which permutes each shard's slots so that neighbours on the curve end up far apart, as
    needed for training. With fewer rows than shards, some shards are empty. Empty input produces
    empty output. Output columns overwrite input columns with the same names.
    """
    if not 0 < bits * len(dimensions) < 64 or n_shards < 1:
        raise ValueError(
            "a curve needs 1 to 63 bits over all dimensions, and at least one shard"
        )
    tiebreaker = record(doc_id="doc_id", content=xxhash64(content))
    packed_df = pack_columns(
        docs, curve_index=_curve_index(docs, dimensions, bits), document=tiebreaker
    )
    sorted_df = packed_df.orderBy("curve_index", "document").drop("document")
    # Range partition boundaries are sampled, so checkpoint to fix them before counting rows.
    numbered_df = checkpoint(
        sorted_df.withColumn("row_id", monotonically_increasing_id())
    )
    partitioned_df = numbered_df.withColumn("slice", shiftright("row_id", _ROW_BITS))

    partition_sizes = dict(sorted(partitioned_df.groupBy("slice").count().collect()))
    partition_offsets = zip(
        partition_sizes, accumulate(partition_sizes.values(), initial=0)
    )
    offsets_df = broadcast(
        create_small_dataframe(
            docs.sparkSession, partition_offsets, "slice long, first long"
        )
    )
    n_rows = sum(partition_sizes.values()) or 1
    sharded_df = (
        partitioned_df.join(offsets_df, "slice")
        .withColumn("rank", col("first") + col("row_id") % (1 << _ROW_BITS))
        .withColumn("shard", expr(f"rank * {n_shards} DIV {n_rows}"))
    )
    shard_start, shard_end = (
        expr(f"((shard + {k}) * {n_rows} + {n_shards - 1}) DIV {n_shards}")
        for k in (0, 1)
    )
    slot = col("rank") - shard_start
    min_shard_size = max(n_rows // n_shards, 1)
    if scatter:
        slot = when(
            shard_end - shard_start == min_shard_size,
            _permute_slot(slot, min_shard_size),
        ).otherwise(_permute_slot(slot, min_shard_size + 1))
    return unpack_columns(
        sharded_df, curve_index="curve_index", shard=col("shard").cast("int"), slot=slot
    )


def write_shards(
    sharded_df: DataFrame, output_dir: str, dimensions: Sequence[str]
) -> DataFrame:
    """Write ``shard_by_curve`` output as Parquet partitioned by shard, and return a file manifest.

    ``output_dir`` must not already exist. The manifest lists each ``file`` with its ``shard``,
    ``n_rows``, and the minimum (``low``) and maximum (``high``) of each dimension. Parquet's own
    statistics let Spark skip the same files when reading the directory with a filter.
    """
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    written_df = sharded_df.sparkSession.read.schema(sharded_df.schema).parquet(
        output_dir
    )
    return written_df.groupBy(
        written_df.metadataColumn("_metadata").file_path.alias("file"), "shard"
    ).agg(
        F.count("*").alias("n_rows"),
        record(**{name: F.min(name) for name in dimensions}).alias("low"),
        record(**{name: F.max(name) for name in dimensions}).alias("high"),
    )


def prune_files(
    manifest: DataFrame, ranges: Mapping[str, tuple[Any, Any]]
) -> DataFrame:
    """Filter the manifest to files whose min/max bounds overlap all the given inclusive ranges."""
    overlap_conditions = (
        (col("low")[name] <= upper) & (col("high")[name] >= lower)
        for name, (lower, upper) in ranges.items()
    )
    return reduce(DataFrame.where, overlap_conditions, manifest)
