"""Skew tests for prefix sums, Bloom filters and connected components (one key in a third of rows)."""

import random

import numpy as np
import pytest

from counterhand.llm.bloom import BloomFilterSettings, might_contain
from counterhand.llm.components import connected_components
from counterhand.llm.running_sums import add_exclusive_prefix_sum
from counterhand.session import create_small_dataframe
from tests.support import collect_sorted_rows


def make_skewed_df(spark, n_rows):
    return spark.range(n_rows).selectExpr("id", "IF(id % 3 = 0, 0, id) AS key")


def test_prefix_sums_carry_across_partitions(spark, like_a_cluster):
    result_df = add_exclusive_prefix_sum(
        make_skewed_df(spark, 900), "key", ["id"], "id"
    )
    expected = [(n, n, 0) if n % 3 else (n, 0, sum(range(0, n, 3))) for n in range(900)]
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.parametrize("max_bytes, false_share", [(1 << 20, 0.01), (4096, 0.2)])
def test_bloom_filter_detects_all_duplicates_with_few_false_positives(
    spark, like_a_cluster, max_bytes, false_share
):
    hashes = np.random.default_rng(1).integers(-(1 << 63), 1 << 63, 10_000)
    rows = [(int(value),) for value in (*hashes, *hashes[:500], *[hashes[0]] * 5_000)]
    settings = BloomFilterSettings(max_broadcast_bytes=max_bytes)
    duplicate_filter = settings.seen_twice(
        create_small_dataframe(spark, rows, "hash long"), len(rows)
    ).folded()
    assert duplicate_filter.nbytes <= max_bytes
    assert might_contain(duplicate_filter, hashes[:500]).all()
    assert might_contain(duplicate_filter, hashes[500:]).mean() < false_share


def test_connected_components_merge_across_tasks(spark):
    ids = random.Random(3).sample(range(-500, 5_000), 900)
    chain = ids[:300]
    star = ids[300:700]
    pairs = ids[700:]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), n) for n in star),
        *zip(pairs[::2], pairs[1::2]),
    ]
    components = [chain, star, *zip(pairs[::2], pairs[1::2])]
    edges_df = create_small_dataframe(
        spark, random.Random(4).sample(edges, len(edges)), "a long, b long"
    )
    expected = sorted(
        (n, min(nodes)) for nodes in components for n in nodes if n != min(nodes)
    )
    assert (
        collect_sorted_rows(connected_components(edges_df, links_per_task=250))
        == expected
    )
