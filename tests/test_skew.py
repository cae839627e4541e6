"""Tests that skew handling spreads hot keys across tasks without changing results."""

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import (
    col,
    lag,
    last,
    lit,
    pmod,
    row_number,
    spark_partition_id,
    when,
)

from counterhand.operators import gazetteer, skew
from counterhand.operators.hot_keys import fits_broadcast, lookup_join
from tests.support import assert_same_rows, executed_plan

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def rows(spark):
    """Return a skewed DataFrame in which key 0 has two thirds of the rows."""
    return spark.range(3000).selectExpr(
        "xxhash64(id) AS id",
        "IF(id % 3 = 0, id % 100, 0) AS key",
        "nullif(id % 5, 0) AS value",
    )


def largest_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_number_rows_matches_window_partitioned_by_key(rows):
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.select(
        "*", row_number().over(window) - 1, lag("value").over(window)
    )
    assert_same_rows(
        skew.number_rows(rows, "key", ["id"], previous=["value"]), expected_df
    )


def test_range_partitions_are_balanced(rows):
    assert largest_partition_share(skew.range_partition(rows, ["key", "id"])) < 0.2


def test_salted_join_matches_plain_join(spark, rows):
    right_df = spark.range(120).selectExpr("id % 60 AS key", "id AS detail")
    joined_df = skew.salted_join(rows, right_df, "key", ["id"], "left")
    assert_same_rows(joined_df, rows.join(right_df, "key", "left"))
    assert largest_partition_share(joined_df) < 0.35


def test_lookup_join_spreads_hot_key_across_partitions(spark):
    skewed_df = spark.range(30_000).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")
    lookup_df = spark.range(0, 30_000, 2).selectExpr("id AS key", "-id AS fact")
    joined_df = lookup_join(skewed_df, lookup_df, "key", "id", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    assert largest_partition_share(joined_df) < 1 / 6


def test_fits_broadcast_uses_byte_size_of_values(spark):
    wide_df = spark.range(10).selectExpr(
        "struct(repeat('x', 1000) AS a) AS s", "array(id) AS numbers"
    )
    assert fits_broadcast(wide_df, 11_000) and not fits_broadcast(wide_df, 10_000)


def test_top_n_per_group_applies_partial_limit_before_shuffle(rows):
    plan = executed_plan(skew.top_n_per_group(rows, ["key"], ["id"], 3))
    assert "row_number(), 3, Partial" in plan


def test_hot_phrase_is_spread_across_partitions_without_broadcast(spark):
    texts_df = spark.range(0, 40_000, numPartitions=1).withColumn(
        "text", lit("a laptop")
    )
    entries_df = spark.createDataFrame(
        [("product_type", "laptop")], ["label", "phrase"]
    )
    matches_df = gazetteer.find_phrases(
        texts_df, ["id"], gazetteer.normalise(entries_df)
    )
    assert (
        "Broadcast" not in executed_plan(matches_df)
        and largest_partition_share(matches_df) < 0.2
    )


def test_forward_fill_matches_window_partitioned_by_key(rows):
    rows = rows.withColumn("rare", when(pmod("id", lit(900)) == 0, col("id")))
    window = Window.partitionBy("key").orderBy("id")
    expected_df = rows.withColumns(
        {c: last(c, True).over(window) for c in ("value", "rare")}
    )
    assert_same_rows(
        skew.forward_fill(rows, "key", ["id"], ["value", "rare"]), expected_df
    )
