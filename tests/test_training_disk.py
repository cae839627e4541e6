"""Tests for disk usage during training and inference. Texts and vectors are synthetic."""

import time
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from counterhand.models.averaging import compute_mean_updates
from counterhand.models.svc import LinearClassifier
from counterhand.models.tagger import Tagger, TaggerSettings
from counterhand.sources import storage

ANNOTATIONS_SCHEMA = (
    "text string, spans array<struct<start_char: int, end_char: int, label: string>>"
)


def test_tagger_shuffle_volume_does_not_scale_with_updated_weights(
    spark, rows_shuffled
):
    annotations = [(f"a w{n:04} b", [(2, 7, "name")]) for n in range(2_000)]
    texts_df = spark.createDataFrame(annotations, ANNOTATIONS_SCHEMA)
    rows_shuffled()
    tagger = Tagger.fit(
        texts_df, passes=5, settings=TaggerSettings(texts_per_model=500)
    )
    assert rows_shuffled() < 3 * len(annotations) < len(tagger.places) / 4


def test_updates_are_averaged_per_weight(spark):
    rng = np.random.default_rng(1)
    indices = rng.choice([-2, -1, 0, 5, (1 << 20) - 1, 1 << 20, 9 << 20], 300)
    table = pa.table(
        {"place": indices, "amount": rng.normal(size=300), "share": indices % 3 + 1.0}
    )
    updates_df = (
        spark.createDataFrame(table).repartition(3).sortWithinPartitions("place")
    )
    expected = sorted(updates_df.groupBy("place").sum("amount", "share").collect())
    updated_indices, means = map(
        np.concatenate, zip(*compute_mean_updates(updates_df, lambda batches: batches))
    )
    assert updated_indices.tolist() == [index for index, _, _ in expected]
    assert means == pytest.approx(
        [amount / share for _, amount, share in expected], abs=1e-12
    )


def test_classifier_fit_leaves_no_persisted_examples(spark, bytes_kept):
    examples_df = spark.range(200).selectExpr(
        "string(id % 2) intent", "array(id % 2, 1D) vector"
    )
    initial_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    bytes_kept()
    assert LinearClassifier.fit(examples_df, 2).n_examples == 200
    assert (
        bytes_kept() == 0
        and set(spark.sparkContext._jsc.getPersistentRDDs()) <= initial_rdd_ids
    )


def test_short_lived_shuffle_files_are_deleted_after_action(spark, tmp_path):
    disk_block_manager = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            path
            for local_dir in disk_block_manager.localDirs()
            for path in Path(local_dir.getPath()).glob("*/shuffle_*")
        }

    initial_files = list_shuffle_files()
    with storage.short_lived_shuffles(spark):
        checkpointed_df = storage.checkpoint(spark.range(1_000).repartition(3))
        stored_df = storage.store(
            checkpointed_df.repartition(2), str(tmp_path / "table")
        )
    deadline = time.monotonic() + 20
    while list_shuffle_files() - initial_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - initial_files
    assert checkpointed_df.count() == stored_df.count() == 1_000
    assert spark.conf.get(storage._SHUFFLE_CLEANUP_SETTING) == "false"
