"""Tests for hard-negative mining against a brute-force reference."""

import math
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from counterhand.llm import jobs
from counterhand.llm.angular_index import AngularIndexSettings, Extent
from counterhand.llm.hard_negatives import (
    MiningSettings,
    index_embeddings,
    mine_negatives,
)
from counterhand.session import create_small_dataframe
from tests.llm.support import read_parquet_rows, with_clashing_columns
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, label int"
COLUMNS = [
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
]


def reference_triplets(
    rows, anchor_every: int, settings: MiningSettings = MiningSettings()
) -> list[tuple]:
    valid_rows = {}
    for vec_id, vector, label in rows:
        if (
            None in (vec_id, vector, label)
            or None in vector
            or not all(np.abs(vector) < 1e8)
        ):
            continue
        row = label, [math.floor(settings.scale * x) for x in vector]
        valid_rows[vec_id] = min(valid_rows.get(vec_id, row), row)
    triplets = []
    for anchor_id in (vec_id for vec_id in valid_rows if vec_id % anchor_every == 0):
        anchor_label, anchor = valid_rows[anchor_id]
        candidates = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label == anchor_label)
            for vec_id, (label, vector) in valid_rows.items()
            if vec_id != anchor_id
        ]
        candidates.sort(key=lambda c: (-c[0], c[1]))
        for positive_score, positive_id, _ in [c for c in candidates if c[2]][
            : settings.n_positives
        ]:
            hard_negatives = [
                (vec_id, positive_score, score)
                for score, vec_id, same_label in candidates
                if not same_label
                and settings.min_share * positive_score
                <= 100 * score
                <= settings.max_share * positive_score
            ]
            ranked = enumerate(hard_negatives[: settings.n_negatives], 1)
            triplets += [
                (anchor_id, positive_id, rank, *negative) for rank, negative in ranked
            ]
    return sorted(triplets)


def generate_clustered_embeddings(n_rows: int, dim: int = 12) -> list[tuple]:
    rng = np.random.default_rng(3)
    centroids = rng.normal(size=(12, dim))
    vectors = centroids[rng.integers(12, size=n_rows)] + 0.08 * rng.normal(
        size=(n_rows, dim)
    )
    vectors *= (
        rng.uniform(0.8, 1.2, (n_rows, 1)) / np.linalg.norm(vectors, axis=1)[:, None]
    )
    return list(
        zip(range(n_rows), vectors.tolist(), rng.integers(4, size=n_rows).tolist())
    )


def test_training_triplets_match_brute_force(spark, sample_dir):
    rows = [tuple(row.values()) for row in read_parquet_rows(sample_dir, "embeddings")]
    triplets_df = jobs.training_triplets(
        jobs.read_corpus_table(spark, sample_dir, "embeddings")
    )
    assert triplets_df.columns == COLUMNS
    assert collect_sorted_rows(triplets_df) == reference_triplets(rows, 100) != []


@pytest.mark.usefixtures("like_a_cluster")
def test_index_prunes_most_candidates_for_clustered_embeddings(spark):
    rows = generate_clustered_embeddings(3_000)
    settings = MiningSettings(
        3, 4, 85, 95, angles=AngularIndexSettings(block_values=320)
    )
    index = index_embeddings(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA),
        expr("vec_id % 10 = 0"),
        settings,
    )
    assert (
        collect_sorted_rows(mine_negatives(index, settings))
        == reference_triplets(rows, 10, settings)
        != []
    )
    assert 0 < index.n_scored.value < 0.15 * 300 * 3_000


def test_score_bounds_hold_for_parallel_opposite_large_and_zero_vectors(spark):
    rng = np.random.default_rng(5)
    base = rng.integers(-9, 10, (40, 3))
    vectors = np.vstack(
        [base, -base, base * 10**7, base * 10**7 + 1, np.zeros((1, 3), int)]
    )
    embeddings_df = create_small_dataframe(
        spark, ((n, v, 0) for n, v in enumerate(vectors.tolist())), EMBEDDINGS_SCHEMA
    )
    index = index_embeddings(
        embeddings_df,
        lit(True),
        MiningSettings(scale=1, angles=AngularIndexSettings(80)),
    )
    _, norms, angles = map(
        np.array, zip(*collect_sorted_rows(index.rows.select("id", "norm", "angles")))
    )
    extents = [
        Extent(bounds, bounds, norms, norms)
        for bounds in (angles.T, angles.T.astype(np.float32))
    ]
    for extent, (anchor_id, vector) in product(extents, enumerate(vectors)):
        lower, upper = extent.score_bounds(angles[anchor_id], norms[anchor_id])
        assert np.all((lower <= vectors @ vector) & (vectors @ vector <= upper))


def test_scores_beyond_32_bits_stay_exact(spark):
    rows = [
        (n, [x * 4 ** (n % 8) for x in vector], label)
        for n, vector, label in generate_clustered_embeddings(400)
    ]
    triplets = collect_sorted_rows(
        jobs.training_triplets(
            create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA), 7
        )
    )
    assert (
        triplets == reference_triplets(rows, 7)
        and max(row[-1] for row in triplets) > 1 << 40
    )


def test_handles_edge_cases_ties_and_skewed_vectors(spark):
    rows = generate_clustered_embeddings(200, 3) + [
        (n, [0.5, 0.5, -0.25], n % 3) for n in range(200, 300)
    ]
    rows += [
        (None, [0.5, 0.5, 0.5], 1),
        (300, None, 1),
        (305, [0.5, 0.5, 0.5], None),
        (310, [0.5, None, 0.5], 1),
        (315, [math.nan, 0.0, 0.0], 1),
        (320, [-math.inf, 0.0, 0.0], 1),
        (325, [1e30, 0.0, 0.0], 1),
        (330, [], 1),
        (335, [0.0, 0.0, 0.0], 2),
        (340, [0.7], 0),
        (345, [0.1] * 5_000, 0),
        (350, [0.1] * 4_000, 0),
        (355, [0.1] * 3_900, 1),
        (360, [0.9, 0.0, 0.0], 8),
        (365, [-0.9, 0.0, 0.0], 8),
        (370, [0.2, 0.2, 0.2], 9),
        (-5, [0.3, 0.1, 0.2], 2),
        (-5, [0.3, 0.1, 0.2], 2),
        (5 << 40, [0.4, 0.4, 0.4], 3),
        (5 << 40, [0.3, 0.3, 0.3], 1),
    ]
    embeddings_df = with_clashing_columns(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    )
    embeddings_df = embeddings_df.selectExpr(
        "*", "'mine' AS id", "0 AS vector", "false AS is_anchor", "1 AS x"
    )
    triplets = collect_sorted_rows(jobs.training_triplets(embeddings_df, 5))
    assert triplets == reference_triplets(rows, 5)
    assert {330, 335, 345, -5} <= {row[0] for row in triplets}


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [], 1)], [(0, None, None)]])
def test_input_without_pairs_returns_no_triplets(spark, rows):
    triplets_df = jobs.training_triplets(
        create_small_dataframe(spark, rows, EMBEDDINGS_SCHEMA)
    )
    assert triplets_df.columns == COLUMNS and triplets_df.collect() == []
