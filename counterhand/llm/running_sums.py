"""Running sums that stay parallel under heavy key skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit

from counterhand.operators.skew import SLICE_COLUMN, range_partition


def add_exclusive_prefix_sum(
    df: DataFrame, key_col: str, order_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``before``, the sum of ``value_col`` over the preceding rows with the same ``key_col``.

    Rows are range-partitioned, so a key can span multiple partitions. Each window covers a single
    partition, and the totals of preceding partitions are broadcast as offsets, one row per
    partition. The key must not be null.
    """
    partitioned_df = range_partition(df, [key_col, *order_cols])
    offset_window = (
        Window.partitionBy(key_col)
        .orderBy(SLICE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(key_col, SLICE_COLUMN)
        .agg(F.sum(value_col).alias("in_slice"))
        .select(
            key_col,
            SLICE_COLUMN,
            F.sum("in_slice").over(offset_window).alias("carried"),
        )
        .filter("carried > 0")
    )
    partition_window = Window.partitionBy(key_col, SLICE_COLUMN).orderBy(*order_cols)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    prefix_sum = (
        coalesce("carried", lit(0))
        + F.sum(value_col).over(running_window)
        - col(value_col)
    )
    joined_df = partitioned_df.join(
        broadcast(offsets_df), [key_col, SLICE_COLUMN], "left"
    )
    return joined_df.select(*df.columns, prefix_sum.alias("before"))
