"""Skew-tolerant joins, ranking and row numbering that stay parallel when one key dominates."""

from collections.abc import Iterator, Sequence
from itertools import islice

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lag,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    row_number,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from counterhand.sources.storage import checkpoint

SLICE_COLUMN = "slice_no"

_BATCHES_PER_CHUNK = 50


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    row_keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to ``lookup`` on one column, salting the join key to spread rows across tasks.

    Each lookup row is replicated only for the salts its key uses, so the replicas never outnumber
    the result rows. ``df`` is read twice and should be cheap to compute.
    """
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("salt", pmod(xxhash64(*row_keys), lit(n_salts)))
    replicated_lookup = salted.select(on, "salt").distinct().join(lookup, on)
    return salted.join(replicated_lookup, [on, "salt"], how).drop("salt")


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group. Each task applies the limit before the shuffle."""
    return _filter_by_rank(df, row_number(), keys, order_by, n)


def top_with_ties(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the top-ranked rows of each group, including ties."""
    return _filter_by_rank(df, F.rank(), keys, order_by, 1)


def _filter_by_rank(
    df: DataFrame,
    rank_expr: Column,
    keys: Sequence[str],
    order_by: Sequence[str],
    max_rank: int,
) -> DataFrame:
    rank = rank_expr.over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(f"place <= {max_rank}").drop("place")


def _chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    while chunk := list(islice(batches, _BATCHES_PER_CHUNK)):
        yield pa.Table.from_batches(chunk)


def partial_top_n(
    df: DataFrame, keys: Sequence[str], order_by: str, n: int, value_column: str
) -> DataFrame:
    """Aggregate groups map-side into ``n_rows``, the ``largest`` value and a top-N ``shortlist``.

    Spark has no aggregate that keeps only the top N values, and ``collect_list`` would shuffle
    them all. A group can be emitted more than once, so the caller must merge its partial results.
    """
    keys, non_key_columns = list(keys), [
        name for name in df.columns if name not in keys
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches):
            sort_indices = pc.sort_indices(chunk[order_by])
            sorted_chunk = chunk.select([*keys, value_column]).take(sort_indices)
            grouped = sorted_chunk.append_column("position", sort_indices).group_by(
                keys, False
            )
            groups = grouped.aggregate([("position", "list"), (value_column, "max")])
            row_indices = groups["position_list"].combine_chunks()
            top_indices = pc.list_slice(row_indices, 0, n)
            top_rows = (
                chunk.select(non_key_columns)
                .take(top_indices.flatten())
                .to_struct_array()
                .combine_chunks()
            )
            yield from (
                groups.select(keys)
                .append_column("n_rows", pc.list_value_length(row_indices))
                .append_column("largest", groups[f"{value_column}_max"])
                .append_column(
                    "shortlist", pa.ListArray.from_arrays(top_indices.offsets, top_rows)
                )
                .to_batches()
            )

    entry_schema = df.select(*non_key_columns).schema
    schema = df.selectExpr(*keys, "0 AS n_rows", f"{value_column} AS largest").schema
    return df.mapInArrow(
        aggregate_partition,
        schema.add("shortlist", ArrayType(entry_schema)).toNullable(),
    )


def min_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the minimum row of each group by ``order_by``, with the group size in ``n_rows``."""
    non_key_columns = [name for name in df.columns if name not in keys]
    min_row = min_by(struct(*non_key_columns), struct(*order_by))
    groups = df.groupBy(*keys).agg(min_row.alias("best"), count("*").alias("n_rows"))
    return groups.select(*keys, "best.*", "n_rows")


def first_distinct(df: DataFrame, n: int) -> DataFrame:
    """Return one row for each of the ``n`` smallest ids, prefixed with its position ``ord``.

    The id is the first column. To avoid deduplicating the whole table, a cheap first pass finds an
    upper bound from the minimum id of each hash bucket. Only rows up to that bound are processed.
    """
    id_column = df.columns[0]
    bucket_min_ids = df.groupBy(pmod(xxhash64(id_column), lit(16 * n))).agg(
        F.min(id_column)
    )
    upper_bounds = sorted(min_id for _, min_id in bucket_min_ids.collect())[n - 1 :]
    candidates = df.filter(col(id_column) <= upper_bounds[0]) if upper_bounds else df
    return (
        candidates.dropDuplicates([id_column])
        .orderBy(id_column)
        .limit(n)
        .select(posexplode(sort_array(collect_list(struct("*")))).alias("ord", "row"))
        .select("ord", "row.*")
    )


def range_partition(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Sort rows into similarly sized range partitions, adding the partition id as ``slice_no``.

    A large group can span several partitions. The result is checkpointed because the partition
    boundaries are sampled, and every later pass must see the same ones.
    """
    partitioned = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return checkpoint(partitioned.withColumn(SLICE_COLUMN, spark_partition_id()))


def number_rows(
    df: DataFrame,
    key: str | None,
    order_by: Sequence[str],
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add ``ord``, the zero-based row number within each ``key``, or globally if ``key`` is None.

    For each column in ``previous``, ``prev_<name>`` holds its value in the preceding row. The
    result is equivalent to ``row_number`` and ``lag`` over the key, but each window covers a single
    range partition. A second window over one summary row per partition carries over the state from
    earlier partitions. The key must not be null, and ``order_by`` must be unique within it.
    """
    if key is None:
        with_constant_key = df.withColumn("all_rows", lit(0))
        return number_rows(with_constant_key, "all_rows", order_by, previous).drop(
            "all_rows"
        )

    partitioned = range_partition(df, [key, *order_by]).withColumn(
        "own", struct(*order_by, *previous)
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # At most one group crosses each partition boundary, so this has at most one row per partition.
    carry_over = (
        partitioned.groupBy(key, SLICE_COLUMN)
        .agg(count("*").alias("n"), F.max("own").alias("last"))
        .select(
            key,
            SLICE_COLUMN,
            F.sum("n").over(preceding_window).alias("n_before"),
            last("last").over(preceding_window).alias("before"),
        )
        .filter("n_before > 0")
    )
    partition_window = Window.partitionBy(key, SLICE_COLUMN).orderBy(*order_by)
    position = coalesce("n_before", lit(0)) + row_number().over(partition_window) - 1
    return (
        partitioned.join(broadcast(carry_over), [key, SLICE_COLUMN], "left")
        .withColumns(
            {
                "ord": position,
                "before": coalesce(lag("own").over(partition_window), "before"),
            }
        )
        .selectExpr(
            *df.columns, "ord", *(f"before.{name} AS prev_{name}" for name in previous)
        )
    )


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value for the same ``key``.

    As in ``number_rows``, each window covers a single range partition, the key must not be null,
    and ``order_by`` must be unique within it.
    """
    partitioned = range_partition(df, [key, *order_by])
    last_values = (
        max_by(name, when(isnotnull(name), struct(*order_by))).alias(name)
        for name in columns
    )
    preceding_window = (
        Window.partitionBy(key)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    preceding_values = struct(
        *(last(name, True).over(preceding_window).alias(name) for name in columns)
    )
    carry_over = (
        partitioned.groupBy(key, SLICE_COLUMN)
        .agg(*last_values)
        .select(
            key,
            SLICE_COLUMN,
            preceding_values.alias("before"),
            count("*").over(preceding_window).alias("n_before"),
        )
        .filter("n_before > 0")
    )
    running_window = (
        Window.partitionBy(key, SLICE_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_columns = {
        name: coalesce(last(name, True).over(running_window), f"before.{name}")
        for name in columns
    }
    joined = partitioned.join(broadcast(carry_over), [key, SLICE_COLUMN], "left")
    return joined.withColumns(filled_columns).select(*df.columns)
