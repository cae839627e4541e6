"""Compare stored vector indexes with brute-force search after inserts and deletes."""

from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from counterhand.functions.vectors import find_nearest_neighbours
from counterhand.operators import neighbours, vector_store
from counterhand.operators.neighbours import (
    Nearest,
    PartitionedIndex,
    ProbedIndex,
    ProbeSettings,
)
from counterhand.operators.vector_store import ExactStore, ProbedStore
from counterhand.plans import intents
from counterhand.plans.sql import render_job_sql
from tests.support import (
    query_duckdb,
    assert_same_rows,
    embedding,
    collect_sorted_rows,
    write_tables,
)

K = 5


def make_points_df(spark, vectors: np.ndarray, ids):
    ids = np.asarray(ids)
    table = pa.table({"point_id": ids, "vector": list(vectors[ids].astype(np.float32))})
    return spark.createDataFrame(table)


def nearest_ids(spark, index, queries: np.ndarray) -> list[list[int]]:
    queries_df = make_points_df(spark, queries, range(len(queries))).toDF(
        "id", "vector"
    )
    return [
        ids
        for _, ids in collect_sorted_rows(
            index.join(queries_df, ["id"]).select("id", "neighbours.point_id")
        )
    ]


def count_last_written_rows(store) -> int:
    return store.log.read().filter(f"step = {store.log.manifest().version}").count()


@pytest.mark.parametrize("job", [intents.knn_classify, intents.knn_classify_approx])
def test_rerun_reuses_index_and_writes_one_row_per_new_example(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    first_result = job(spark, odd_dir, output_dir=str(tmp_path / "out")).toArrow()
    initial_files = set((tmp_path / "out").rglob("*"))
    monkeypatch.delattr(neighbours, "fit_cells")
    monkeypatch.delattr(vector_store, "fit_centres")
    assert_same_rows(
        job(spark, odd_dir, output_dir=str(tmp_path / "out")), first_result
    )
    assert set((tmp_path / "out").rglob("*")) == initial_files

    extra_rows = {"intent_examples": [(-777, "train", "yes", None, embedding(0.1))]}
    data_dir = write_tables(tmp_path / "in", extra_rows, Path(odd_dir))
    updated_df = job(spark, data_dir, output_dir=str(tmp_path / "out"))
    new_files = set((tmp_path / "out").rglob("*.parquet")) - initial_files
    assert spark.read.parquet(*map(str, new_files)).count() == 1
    if job is intents.knn_classify:
        assert_same_rows(
            updated_df, query_duckdb(data_dir, render_job_sql("knn_classify"))
        )


def test_exact_store_matches_brute_force_after_upserts_and_deletes(spark, tmp_path):
    rng = np.random.default_rng(1)
    store = ExactStore(spark, str(tmp_path), 4)
    store.log = replace(store.log, fan_in=3)
    vectors, queries = (rng.integers(-3, 4, (n, 4)).astype(float) for n in (900, 100))
    vectors[::3], vectors[800:], queries[90:] = 1, vectors[800:] + 50, queries[90:] + 25
    store.insert(make_points_df(spark, -vectors, range(100)))
    store.insert(make_points_df(spark, vectors, range(50, 700)))
    store.remove(make_points_df(spark, vectors, range(100, 200)))
    store.insert(make_points_df(spark, vectors, [*range(100), *range(700, 900)]))
    assert count_last_written_rows(store) == 50 + 200

    ids = np.r_[:100, 200:900]
    assert_same_rows(store.points(), make_points_df(spark, vectors, ids))
    index = ExactStore(spark, str(tmp_path), 4).index(
        Nearest(K, 4), max_broadcast_bytes=1_000
    )
    distances = np.square(queries[:, None] - vectors[ids]).sum(axis=2)
    expected = ids[np.argsort(distances, kind="stable")[:, :K]].tolist()
    assert (
        isinstance(index, PartitionedIndex)
        and nearest_ids(spark, index, queries) == expected
    )


def test_two_level_store_has_90_percent_recall_after_incremental_updates(
    spark, tmp_path
):
    rng = np.random.default_rng(2)
    centroids = rng.normal(size=(10, 64))[np.arange(300) // 30] + rng.normal(
        size=(300, 64)
    )
    vectors = centroids[np.arange(12_000) // 40] + 0.7 * rng.normal(size=(12_000, 64))
    queries = centroids + 0.7 * rng.normal(size=centroids.shape)
    probe_settings = ProbeSettings(cell_size=16, top_cells=100)
    store = ProbedStore(spark, str(tmp_path), 64, probe_settings)
    store.insert(make_points_df(spark, vectors, range(0, 6_000, 5)))
    store.insert(make_points_df(spark, vectors, range(11_990)))
    store.insert(make_points_df(spark, vectors, range(11_990, 12_000)))
    assert count_last_written_rows(store) < 200
    store.remove(make_points_df(spark, vectors, range(400)))

    index = ProbedStore(spark, str(tmp_path), 64, probe_settings).index(Nearest(K, 64))
    assert isinstance(index, ProbedIndex) and isinstance(index.centres, ProbedIndex)
    assert collect_sorted_rows(store.points().select("point_id")) == [
        (n,) for n in range(400, 12_000)
    ]
    actual = nearest_ids(spark, index, queries)
    expected = find_nearest_neighbours(queries, vectors[400:], K) + 400
    assert np.mean([np.isin(*pair) for pair in zip(actual, expected)]) >= 0.9


@pytest.mark.parametrize("kind", [ExactStore, ProbedStore])
def test_store_can_be_emptied_and_repopulated(spark, tmp_path, kind):
    store = kind(spark, str(tmp_path), 2)
    vectors = np.ones((3, 2))
    points_df = make_points_df(spark, vectors, range(3))
    for predicate, expected in (
        ("point_id < 2", [0, 1]),
        ("false", []),
        ("point_id > 0", [1, 2]),
    ):
        index = store.up_to_date(points_df.filter(predicate), Nearest(K, 2))
        assert nearest_ids(spark, index, vectors[:1]) == [expected]
