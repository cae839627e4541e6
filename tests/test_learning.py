"""Tests for triplet sampling, the projection model, the linear classifier and 2D layouts."""

from collections import Counter
from dataclasses import replace
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from counterhand.artifacts import Artifacts
from counterhand.functions.vectors import find_nearest_neighbours
from counterhand.models import layout, svc
from counterhand.models.labels import count_labels
from counterhand.models.projection import Projection, fit_projection
from counterhand.models.svc import LinearClassifier
from counterhand.models.weights import sum_over_batches
from counterhand.operators import examples, neighbour_map, triplets
from counterhand.plans import embedding, intents
from counterhand.sources.tables import read_table
from tests.support import collect_sorted_rows, write_tables

SHAPES = [(64, 50), (50, 7)]


def read_valid_examples(spark, data_dir, split=None):
    return examples.filter_usable(read_table(spark, data_dir, "intent_examples"), split)


def collect_column(df, col_name) -> np.ndarray:
    return np.array(
        [value for _, value in collect_sorted_rows(df.select("example_id", col_name))]
    )


def test_triplets_are_balanced_across_intents(spark):
    class_sizes = {"large": 400, "small": 2, "medium": 30, "single": 1}
    labels = [intent for intent, size in class_sizes.items() for _ in range(size)]
    labelled_df = spark.createDataFrame(
        enumerate(labels), "example_id long, intent string"
    )
    sampled = collect_sorted_rows(triplets.sample_triplets(labelled_df, 25_600))

    assert [row[:2] for row in sampled] == [(i, i // 128) for i in range(25_600)]
    assert all(
        a != p and labels[a] == labels[p] != labels[n] for *_, a, p, n in sampled
    )
    pair_counts = Counter((labels[a], labels[n]) for *_, a, _, n in sampled)
    assert len(pair_counts) == 9
    assert all(
        count / 25_600 == pytest.approx(1 / 9, abs=0.01)
        for count in pair_counts.values()
    )
    assert len({row[3] for row in sampled}) == 432
    assert (
        collect_sorted_rows(
            triplets.sample_triplets(labelled_df.repartition(3), 25_600)
        )
        == sampled
    )


@pytest.mark.parametrize("labels", ["", "aa", "ab"])
def test_triplets_require_positive_and_negative_examples(spark, labels):
    rows = [(example_id, label, [1.0]) for example_id, label in enumerate(labels)]
    labelled_df = spark.createDataFrame(
        rows, "example_id long, intent string, vector array<float>"
    )
    assert triplets.sample_triplets(labelled_df, 10).isEmpty()
    assert triplets.build_cyclic_triplets(labelled_df).isEmpty()


def test_gradient_matches_finite_differences():
    projection = Projection.random([4, 7, 5, 3], seed=1)
    batch = np.random.default_rng(7).normal(size=(9, 3, 4))
    loss, gradient = projection.loss_and_gradient(batch)
    perturbed = [
        replace(
            projection, parameters=projection.parameters + 1e-7 * unit
        ).loss_and_gradient(batch)
        for unit in np.eye(len(gradient))
    ]
    assert loss > 0
    assert [(new_loss - loss) / 1e-7 for new_loss, _ in perturbed] == pytest.approx(
        gradient, abs=1e-4
    )


def test_projection_reduces_test_loss(spark, sample_dir, artifacts):
    def compute_total_loss(labelled_df) -> float:
        losses_df = triplets.compute_batch_losses(
            triplets.build_cyclic_triplets(labelled_df)
        )
        return sum(row.loss for row in losses_df.collect())

    projected_df = embedding.metric_fit(spark, sample_dir, artifacts.folder).where(
        "split = 'test'"
    )
    assert np.linalg.norm(
        collect_column(projected_df, "vector"), axis=1
    ) == pytest.approx(1)
    assert compute_total_loss(projected_df) < 0.7 * compute_total_loss(
        read_valid_examples(spark, sample_dir, "test")
    )


def test_resumed_training_equals_uninterrupted_training(
    spark, sample_dir, artifacts, tmp_path
):
    train_df = read_valid_examples(spark, sample_dir, "train")
    fit_projection(train_df, f"{tmp_path}/checkpoints", epochs=10)
    partial_checkpoint = next((tmp_path / "checkpoints").iterdir()) / "epoch-000011"
    partial_checkpoint.mkdir()
    (partial_checkpoint / "weights.parquet").write_text("cut off")
    history = collect_sorted_rows(
        embedding.metric_fit_resume(spark, sample_dir, str(tmp_path))
    )
    expected_history = fit_projection(
        train_df, f"{artifacts.folder}/checkpoints"
    ).history
    assert [row[:2] for row in history] == [
        (n, 1 if n <= 10 else 2) for n in range(1, 21)
    ]
    assert [row[3] for row in history] == pytest.approx(
        [epoch.loss for epoch in expected_history]
    )


def test_checkpoints_are_not_resumed_when_data_or_settings_change(
    spark, odd_dir, tmp_path
):
    train_df = read_valid_examples(spark, odd_dir, "train")
    runs = [
        (train_df, {}),
        (train_df, {}),
        (train_df.where("intent != 'yes'"), {}),
        (train_df, {"triplets_per_epoch": 1}),
    ]
    histories = [
        fit_projection(df, str(tmp_path), epochs=1, **kwargs).history
        for df, kwargs in runs
    ]
    assert (
        histories[0] == histories[1] and len({history[0] for history in histories}) == 3
    )


def test_saved_projection_matches_numpy_forward_pass(spark, odd_dir, tmp_path):
    rng = np.random.default_rng(9)
    artifacts = Artifacts(spark, str(tmp_path))
    hidden_layer, output_layer = (
        (rng.normal(size=shape), rng.normal(size=shape[1])) for shape in SHAPES
    )
    Projection.from_layers([hidden_layer, output_layer]).save(
        spark, artifacts.path("projection")
    )
    inputs = collect_column(
        examples.with_vectors(read_table(spark, odd_dir, "intent_examples")), "vector"
    )
    outputs = (inputs @ hidden_layer[0] + hidden_layer[1]).clip(0) @ output_layer[
        0
    ] + output_layer[1]
    projected = collect_column(
        embedding.metric_project(spark, odd_dir, artifacts), "vector"
    )
    assert projected == pytest.approx(
        outputs / np.linalg.norm(outputs, axis=1, keepdims=True)
    )
    assert len(np.unique(projected, axis=0)) == len(np.unique(inputs, axis=0))


def test_classifier_converges_to_minimum_loss(spark):
    rng = np.random.default_rng(8)
    classes = np.append(rng.integers(3, size=300), 3)
    points = rng.normal(size=(301, 4)) + 2 * np.eye(4)[classes]
    rows = zip(map(str, classes), points.tolist())
    model = LinearClassifier.fit(
        spark.createDataFrame(rows, ["intent", "vector"]), width=4
    )
    design_matrix = np.column_stack([points, np.ones(301)])
    for label, weights in zip(model.labels, model.weights, strict=True):
        targets = np.where(classes == int(label), 1, -1)
        slack = (1 - targets * (design_matrix @ weights)).clip(0)
        assert weights == pytest.approx(2 * (slack * targets) @ design_matrix, abs=0.05)


def test_classifier_training_passes_do_not_grow_with_label_count(spark, monkeypatch):
    calls, original_sum = [], svc.sum_over_tasks
    monkeypatch.setattr(
        svc, "sum_over_tasks", lambda *args: calls.append(1) or original_sum(*args)
    )

    def count_passes(n_labels: int) -> int:
        rng = np.random.default_rng(8)
        classes = np.arange(2_000) % n_labels
        centroids, noise = (rng.normal(size=(n, 256)) / 22 for n in (n_labels, 2_000))
        points = centroids[classes] + noise
        table = pa.table(
            {"intent": [f"{n:03}" for n in classes], "vector": list(points)}
        )
        calls.clear()
        weights = LinearClassifier.fit(
            spark.createDataFrame(table).coalesce(2), 256
        ).weights
        assert (
            (points @ weights[:, :-1].T + weights[:, -1]).argmax(axis=1) == classes
        ).all()
        return len(calls)

    assert count_passes(500) <= count_passes(10) + 4 <= 20


def test_classifier_predictions_are_unchanged_after_save_and_load(spark, sample_dir):
    scored_df = intents.score_saved_model(spark, sample_dir)
    assert scored_df.where("NOT unchanged OR prediction IS NULL").isEmpty()
    test_df = scored_df.where("split = 'test' AND intent IS NOT NULL").drop(
        "split", "unchanged"
    )
    assert collect_sorted_rows(test_df) == collect_sorted_rows(
        intents.svc_classify(spark, sample_dir)
    )


def test_knn_and_svc_are_accurate_on_held_out_examples(spark, sample_dir, artifacts):
    intents.intent_model_train(spark, sample_dir, artifacts.folder)
    projection_metrics = collect_sorted_rows(
        spark.read.parquet(f"{artifacts.folder}/reports/accuracy")
    )
    embedding_metrics = collect_sorted_rows(intents.accuracy(spark, sample_dir))
    for model, n, n_correct, accuracy in projection_metrics + embedding_metrics:
        assert model in ("knn", "svc") and n > 50 and n_correct / n == accuracy > 0.9


def test_text_classifier_is_accurate_on_held_out_texts(spark, sample_dir, artifacts):
    report_df = intents.text_classifier_report(spark, sample_dir, artifacts)
    assert report_df.where("kind = 'weighted'").first().recall > 0.85


def test_tree_aggregation_sums_all_partitions(spark):
    df = spark.range(0, 50, numPartitions=70)
    total = sum_over_batches(
        df, lambda batch: np.bincount(batch["id"], minlength=50) / 2
    )
    assert total.tolist() == [0.5] * 50


def test_count_labels_raises_only_when_model_exceeds_size_limit(spark):
    assert len(count_labels(spark.range(5000), "id")) == 5000
    with pytest.raises(ValueError, match="bytes"):
        count_labels(spark.range(5000), "id", bytes_per_label=1000, max_bytes=1 << 20)


def test_classifier_handles_many_singleton_intents(spark, sample_dir, tmp_path):
    singletons = np.random.default_rng(5).normal(0, 1 / 8, (1500, 64)).tolist()
    rows = [
        (-n, "train", f"stray {n}", None, vector)
        for n, vector in enumerate(singletons, 1)
    ]
    data_dir = write_tables(tmp_path, {"intent_examples": rows}, Path(sample_dir))
    assert (
        np.mean(
            [
                row[1] == row[2]
                for row in intents.svc_classify(spark, data_dir).collect()
            ]
        )
        > 0.9
    )


def test_pca_projection_matches_numpy(spark, odd_dir):
    vectors = collect_column(read_valid_examples(spark, odd_dir), "vector")
    centred = vectors - vectors.mean(axis=0)
    projected_df = embedding.project_2d(spark, odd_dir)
    for col_name, component in zip("xy", np.linalg.svd(centred).Vh):
        sign_corrected = component * np.sign(component[np.abs(component).argmax()])
        assert collect_column(projected_df, col_name) == pytest.approx(
            centred @ sign_corrected, abs=1e-9
        )


def test_layout_places_held_out_examples_near_same_intent(spark, sample_dir, artifacts):
    layout_pdf = embedding.neighbour_map_2d(
        spark, sample_dir, artifacts.folder
    ).toPandas()
    train_pdf, test_pdf = (
        layout_pdf[layout_pdf.split == split] for split in ("train", "test")
    )
    deltas = test_pdf[["x", "y"]].to_numpy()[:, None] - train_pdf[["x", "y"]].to_numpy()
    nearest_intents = train_pdf.intent.to_numpy()[
        np.square(deltas).sum(axis=2).argmin(axis=1)
    ]
    assert (nearest_intents == test_pdf.intent).mean() > 0.85


def test_layout_preserves_neighbours_and_small_clusters(spark):
    rng = np.random.default_rng(2)
    cluster_ids = np.repeat(np.arange(30), [4_000] * 10 + [20] * 20)
    noise_scale = np.array([1, 1, 1, *[0.1] * 13])
    points = (
        3 * rng.normal(size=(30, 16))[cluster_ids]
        + rng.normal(size=(len(cluster_ids), 16)) * noise_scale
    )
    table = pa.table({"example_id": range(len(points)), "vector": points.tolist()})
    layout_df = neighbour_map.compute_layout(spark.createDataFrame(table), width=16)
    coords = np.array(collect_sorted_rows(layout_df.select("example_id", "x", "y")))[
        :, 1:
    ]

    small_cluster_idx = np.flatnonzero(cluster_ids >= 10)
    same_cluster = (
        cluster_ids[find_nearest_neighbours(coords[small_cluster_idx], coords, 11)]
        == cluster_ids[small_cluster_idx, None]
    )
    assert same_cluster.reshape(20, -1).mean(axis=1).min() > 0.9
    input_knn, layout_knn = (
        find_nearest_neighbours(vectors[::100], vectors, 11)
        for vectors in (points, coords)
    )
    assert (
        np.mean([len(set(a) & set(b)) - 1 for a, b in zip(input_knn, layout_knn)]) > 3
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3])
def test_layouts_handle_empty_and_tiny_inputs(spark, count):
    df = spark.range(count).selectExpr("id AS example_id", "array(1D, id) AS vector")
    for layout_df in (
        neighbour_map.compute_layout(df, 2, steps=2),
        layout.project_pca_2d(df, 2),
    ):
        assert np.isfinite(collect_sorted_rows(layout_df.select("x", "y"))).all()
