"""Tests for source mixing: per-source targets, quota splitting and shuffled shards."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from counterhand.llm import jobs
from counterhand.llm.mixing import MixtureSettings, assign_cyclic_weights, mix_sources
from counterhand.llm.splitting_tree import sample_hypergeometric, split_quotas
from counterhand.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
    split_words,
)


def reference_targets(sizes):
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s)), cycle((5, 2, 1))))
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        if not (
            newly_capped := {
                s: 3 * sizes[s]
                for s, weight in uncapped.items()
                if scale * weight > 3 * sizes[s]
            }
        ):
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= newly_capped


def test_samples_follow_hypergeometric_distribution(spark):
    def draw_samples(*params):
        param_cols = (lit(n).cast("long") for n in params)
        return np.ravel(
            spark.range(4_000)
            .select(sample_hypergeometric(*param_cols, col("id")))
            .collect()
        )

    expected_pmf = [
        math.comb(7, k) * math.comb(5, 6 - k) / math.comb(12, 6) for k in range(7)
    ]
    assert np.bincount(draw_samples(12, 7, 6)) / 4_000 == pytest.approx(
        expected_pmf, abs=0.025
    )
    samples = draw_samples(30_000, 10_000, 15_000)
    assert (samples.mean(), samples.std()) == pytest.approx((5_000, 40.8), abs=2)


@pytest.mark.parametrize("n_shards, sources_per_tree", [(1, 256), (7, 256), (100, 3)])
def test_quotas_are_split_exactly_and_evenly(spark, n_shards, sources_per_tree):
    quotas = dict(zip("abcdefgh", [0, 1, 2, 33, 100, 999, 50_000, 7]))
    quotas_df = create_small_dataframe(
        spark, quotas.items(), "source string, quota long"
    )
    offsets, sizes = defaultdict(list), Counter()
    for shard, source, start, count in sorted(
        split_quotas(quotas_df, n_shards, 1, sources_per_tree).collect()
    ):
        offsets[source] += range(start, start + count)
        sizes[shard] += count
    assert all(
        offsets[source] == list(range(quota)) for source, quota in quotas.items()
    )
    assert (
        sorted(sizes) == list(range(n_shards))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_sources_meet_capped_targets_in_contiguous_shards(
    spark, like_a_cluster, tmp_path
):
    sources = ["hot"] * 400 + [
        "B",
        "é",
        "a",
        "a",
        "",
        *["mid"] * 40,
        *[None] * 90,
        *["z"] * 60,
    ]
    rows = [
        (n, generate_prose(n, 5 + n % 60), "en", source)
        for n, source in enumerate(sources)
    ]
    rows += [
        (-1, None, None, "silent"),
        (-2, "", None, "hot"),
        (-3, generate_prose(0, 9_000), None, "hot"),
    ]
    with_clashing_columns(documents(spark, rows)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    results = {
        row.doc_id: row for row in jobs.source_mixture(spark, str(tmp_path)).collect()
    }

    by_source = defaultdict(list)
    for doc_id, text, _, source in rows:
        assert results[doc_id].size == len(split_words(text))
        by_source[source].append(results[doc_id])
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in reference_targets(sizes).items():
        source_rows = by_source[source]
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= 0.5
        epochs = [row.taken / row.size for row in source_rows if row.size] or [0]
        assert (
            max(epochs) <= min(3, min(epochs) + 1)
            and sum(n % 1 > 0 for n in epochs) <= 1
        )

    word_positions = [
        (piece.shard, piece.position + k, row.doc_id, piece.epoch, piece.first_word + k)
        for row in results.values()
        for piece in row.pieces
        for k in range(piece.n_words)
    ]
    assert sorted(word[2:] for word in word_positions) == sorted(
        (row.doc_id, *divmod(k, row.size))
        for row in results.values()
        for k in range(row.taken)
    )
    words_per_shard = Counter(word[0] for word in word_positions)
    assert sorted(word[:2] for word in word_positions) == [
        (shard, position)
        for shard in range(16)
        for position in range(words_per_shard[shard])
    ]
    assert (
        len(words_per_shard) == 16
        and max(words_per_shard.values()) <= 2 * MixtureSettings().block_words
    )


def test_mixture_is_shuffled_and_independent_of_input_order(spark):
    rows = [
        (n, generate_prose(n, 10), "en", "ab"[n % 4 > 0]) for n in range(1_000, 3_000)
    ]
    weights_df = create_small_dataframe(
        spark, [("a", 1.0), ("b", 1.0), ("c", 9.0)], "source string, weight double"
    )
    settings = MixtureSettings(n_shards=4, block_words=10)
    docs = with_clashing_columns(documents(spark, rows)).selectExpr(
        "*", "'x' shard", "'y' epoch"
    )
    mixed_rows = as_dicts(mix_sources(docs, weights_df, settings))
    rerun_df = mix_sources(
        documents(spark, rows[::-1] + rows[:9]).repartition(3), weights_df, settings
    )
    assert [row["doc_id"] for row in mixed_rows] == [
        row.doc_id for row in rerun_df.collect()
    ]
    assert preserves_clashing_columns(mixed_rows)
    assert Counter(row["shard"] for row in mixed_rows) == dict.fromkeys(range(4), 500)
    assert Counter((row["source"], row["epoch"]) for row in mixed_rows) == {
        ("a", 0): 500,
        ("a", 1): 500,
        ("b", 0): 1_000,
    }
    source_a_fractions = (
        np.array([row["source"] == "a" for row in mixed_rows])
        .reshape(10, -1)
        .mean(axis=1)
    )
    assert source_a_fractions == pytest.approx(0.5, abs=0.12)


def test_single_source_returns_each_non_blank_document_once(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs, [1]), annotate=False)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        [-2, 1 << 40, 900, None]
    )
