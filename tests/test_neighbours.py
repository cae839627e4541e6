"""Tests comparing nearest-neighbour joins with brute-force search."""

import numpy as np
import pyarrow as pa
import pytest

from counterhand.functions.vectors import find_nearest_neighbours
from counterhand.operators import examples, neighbours
from counterhand.operators.neighbours import (
    BroadcastIndex,
    Nearest,
    PartitionedIndex,
    ProbeSettings,
)
from counterhand.plans import help_desk, intents
from counterhand.sources.tables import read_table
from tests.support import at, embedding, collect_sorted_rows, write_tables

WIDTH, K = 6, 5


@pytest.fixture(scope="module")
def grid(spark):
    """Build points and queries on a coarse grid to force ties. A third of each are identical."""
    rng = np.random.default_rng(6)
    points, queries = (
        rng.integers(-2, 3, (n, WIDTH)).astype(float) for n in (900, 240)
    )
    points[::3] = queries[::3] = 1
    points[1], queries[1] = 1e6, -1e6
    distances = np.square(queries[:, None] - points).sum(axis=2)
    expected = [
        *enumerate(np.argsort(distances, kind="stable")[:, :K].tolist()),
        (240, []),
    ]
    points_df = spark.createDataFrame(
        enumerate(points.tolist()), "point_id long, vector array<float>"
    )
    query_rows = [*enumerate(queries.tolist()), (240, None)]
    return (
        points_df,
        spark.createDataFrame(query_rows, "id long, vector array<float>"),
        expected,
    )


def nearest_ids(index, queries_df) -> list[tuple]:
    return collect_sorted_rows(
        index.join(queries_df, ["id"]).select("id", "neighbours.point_id")
    )


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("limit", "kind"), [(1 << 20, BroadcastIndex), (1000, PartitionedIndex)]
)
def test_exact_index_respects_broadcast_limit_and_matches_brute_force(
    grid, limit, kind
):
    points_df, queries_df, expected = grid
    index = neighbours.exact_index(
        points_df, Nearest(K, WIDTH), max_broadcast_bytes=limit
    )
    assert isinstance(index, kind)
    assert nearest_ids(index, queries_df) == expected


def test_splitting_skewed_cells_into_blocks_preserves_results(grid):
    points_df, queries_df, expected = grid
    index = PartitionedIndex(points_df, Nearest(K, WIDTH), block_rows=40)
    assert nearest_ids(index, queries_df) == expected


def test_approximate_knn_is_close_to_exact_and_deterministic(
    spark, sample_dir, configure
):
    exact = collect_sorted_rows(intents.knn_classify(spark, sample_dir))
    approximate = collect_sorted_rows(intents.knn_classify_approx(spark, sample_dir))
    assert (
        np.mean([a[:3] == b[:3] for a, b in zip(exact, approximate, strict=True)])
        > 0.95
    )
    assert all(len(set(row[3])) == K for row in approximate)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    assert (
        collect_sorted_rows(intents.knn_classify_approx(spark, sample_dir))
        == approximate
    )


def test_approximate_knn_has_high_recall(spark, sample_dir):
    labelled_df = read_table(spark, sample_dir, "intent_examples")
    train, test = (
        dict(
            examples.filter_usable(labelled_df, split)
            .select("example_id", "vector")
            .collect()
        )
        for split in ("train", "test")
    )
    points, hits = np.array(list(train.values())), []
    for row in intents.knn_classify_approx(
        spark, sample_dir, ProbeSettings(cell_size=16)
    ).collect():
        distances = dict(
            zip(train, np.square(points - test[row.example_id]).sum(axis=1))
        )
        hits += [
            distances[n] <= sorted(distances.values())[K - 1] for n in row.neighbour_ids
        ]
    assert np.mean(hits) > 0.9


def test_approximate_query_cost_scales_sublinearly(spark, monkeypatch):
    pair_counts = []
    original_workload = neighbours._PartitionedPoints.workload

    def workload_spy(self, queries):
        cells_df = original_workload(self, queries)
        pair_counts.append(cells_df.selectExpr("sum(n_queries * n_points)").first()[0])
        return cells_df

    def count_scored_pairs(n_points: int) -> int:
        points, queries = (
            np.random.default_rng(n).random((n, WIDTH)) for n in (n_points, 200)
        )
        points_df = spark.createDataFrame(
            pa.table({"point_id": range(n_points), "vector": list(points)})
        )
        settings = ProbeSettings(cell_size=24, top_cells=100, refinements=1)
        index = neighbours.approximate_index(points_df, Nearest(K, WIDTH), settings)
        pair_counts.clear()
        queries_df = spark.createDataFrame(
            pa.table({"id": range(200), "vector": list(queries)})
        )
        exact_ids = find_nearest_neighbours(queries, points, K)
        assert (
            np.mean(
                [
                    np.isin(ids, exact_ids[n])
                    for n, ids in nearest_ids(index, queries_df)
                ]
            )
            > 0.9
        )
        return sum(pair_counts) + settings.top_cells * len(queries)

    monkeypatch.setattr(neighbours._PartitionedPoints, "workload", workload_spy)
    assert count_scored_pairs(20_000) < 2.2 * count_scored_pairs(2_000)


def test_approximate_faq_answers_mostly_match_exact(spark, sample_dir):
    exact = collect_sorted_rows(help_desk.faq_answer(spark, sample_dir))
    approximate = collect_sorted_rows(help_desk.faq_answer_approx(spark, sample_dir))
    pairs = list(zip(exact, approximate, strict=True))
    assert all(
        actual[1:] == (None, None) for expected, actual in pairs if expected[1] is None
    )
    assert (
        np.mean(
            [
                actual == expected[:3]
                for expected, actual in pairs
                if expected[1] is not None
            ]
        )
        > 0.95
    )


def test_score_at_threshold_returns_fallback_answer(spark, tmp_path):
    tables = {
        "faq": [
            (faq_id, None, "Why?", " Because. ", embedding(faq_id)) for faq_id in (3, 7)
        ],
        "help_questions": [
            (1, at(0), None, embedding(2, 4, 2, 1)),
            (2, at(0), None, embedding(3, 4)),
            (3, at(0), None, embedding()),
        ],
    }
    assert collect_sorted_rows(
        help_desk.faq_answer(spark, write_tables(tmp_path, tables))
    ) == [
        (1, None, 0.4, "Sorry, I could not understand."),
        (2, 3, 0.6, "Because."),
        (3, None, None, "Sorry, I could not understand."),
    ]


def test_knn_breaks_vote_ties_lexicographically(spark, tmp_path):
    train = [
        (n, "train", intent, None, embedding(1, n)) for n, intent in enumerate("bZbZa")
    ]
    tables = {"intent_examples": [*train, (9, "test", "b", None, embedding(1))]}
    predictions_df = intents.knn_classify(spark, write_tables(tmp_path, tables))
    assert collect_sorted_rows(predictions_df) == [(9, "b", "Z", 2)]


def test_fit_cells_does_not_replicate_points_when_centroids_are_broadcast(
    spark, monkeypatch, rows_shuffled
):
    points = np.random.default_rng(3).integers(-3, 4, (6_000, WIDTH)).astype(float)
    points_df = spark.createDataFrame(
        pa.table({"point_id": range(6_000), "vector": list(points)})
    )
    settings = ProbeSettings(cell_size=12, top_cells=100)

    def assign_cells() -> list[tuple]:
        return collect_sorted_rows(
            neighbours.fit_cells(points_df, WIDTH, settings)[0].select(
                "point_id", "cell"
            )
        )

    rows_shuffled()
    broadcast_result = assign_cells()
    assert rows_shuffled() < 3 * len(points)
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BYTES", 0)
    assert assign_cells() == broadcast_result


def test_cell_lookup_avoids_shuffle_when_centroids_are_broadcast(
    grid, monkeypatch, rows_shuffled
):
    centroids_df, queries_df, _ = grid
    settings = Nearest(K, WIDTH), ProbeSettings(
        cell_size=12, top_cells=100, refinements=1
    )
    index = neighbours._build_centroid_index(centroids_df, *settings)
    rows_shuffled()
    broadcast_result = nearest_ids(index, queries_df)
    assert rows_shuffled() == 0
    monkeypatch.setattr(neighbours, "MAX_BROADCAST_BYTES", 0)
    assert (
        nearest_ids(
            neighbours._build_centroid_index(centroids_df, *settings), queries_df
        )
        == broadcast_result
    )
