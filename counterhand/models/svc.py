"""A one-vs-rest linear support vector classifier."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, lit

from counterhand.functions import vectors
from counterhand.functions.arrays import ColumnOrName
from counterhand.models.labels import MAX_MODEL_BYTES, count_labels
from counterhand.models.quasi_newton import MEMORY, LossEvaluation, minimise
from counterhand.models.weights import load_weights, save_weights, sum_over_tasks

MAX_PASSES = 100
_TOLERANCE = 1e-4
_SCORES_PER_BLOCK = 1 << 21


def _with_intercept(batch: pa.Array, width: int) -> np.ndarray:
    return np.pad(vectors.to_matrix(batch, width), ((0, 0), (0, 1)), constant_values=1)


class _Objective:
    """Computes the loss and gradient for every label in a single pass over the examples.

    At exponentially growing intervals, a pass also aggregates one matrix shared by all labels: the
    second moments of the examples that violate their margins. Scaled by a label's violation count,
    it approximates that label's Hessian.
    """

    def __init__(self, examples: DataFrame, labels: list[str], cost: float):
        self._examples = examples
        self._labels = labels
        self._cost = cost
        self._n_passes = 0

    def __call__(self, weights: np.ndarray) -> LossEvaluation:
        with_moments = self._n_passes.bit_count() <= 1
        self._n_passes += 1
        sums, moments = np.split(
            self._sum(weights, with_moments), [weights.size + 2 * len(weights)]
        )
        losses, n_active, neg_grads = np.split(
            sums.reshape(len(weights), -1), [1, 2], axis=1
        )
        if with_moments:
            mean_moments = moments.reshape(weights.shape[1], -1) / max(
                n_active.sum(), 1
            )
            self._spreads, self._axes = np.linalg.eigh(mean_moments)
        basis = self._axes
        curvatures = 1 + 2 * self._cost * n_active * self._spreads.clip(0)
        return LossEvaluation(
            np.square(weights).sum(1) / 2 + self._cost * losses[:, 0],
            weights - 2 * self._cost * neg_grads,
            lambda x: np.einsum(
                "la,wa->lw", np.einsum("lw,wa->la", x, basis) / curvatures, basis
            ),
        )

    def _sum(self, weights: np.ndarray, with_moments: bool) -> np.ndarray:
        sc = self._examples.sparkSession.sparkContext
        model_bc = sc.broadcast((self._labels, weights))
        step = _SCORES_PER_BLOCK // len(weights) + 1

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[np.ndarray]:
            labels, current_weights = model_bc.value
            for block in (
                b.slice(i, step) for b in batches for i in range(0, len(b), step)
            ):
                rows = _with_intercept(block["vector"], current_weights.shape[1] - 1)
                label_idx = pc.index_in(block["intent"], pa.array(labels)).to_numpy()
                targets = np.where(label_idx == np.c_[: len(labels)], 1.0, -1.0)
                hinge = (1 - targets * (current_weights @ rows.T)).clip(0)
                is_active = hinge > 0
                sums = np.c_[
                    np.square(hinge).sum(1), is_active.sum(1), hinge * targets @ rows
                ]
                yield np.append(
                    sums, rows.T * is_active.sum(0) @ rows if with_moments else []
                )

        total = sum_over_tasks(self._examples, compute_partial_sums)
        model_bc.destroy()
        return total


@dataclass(frozen=True)
class LinearClassifier:
    """Predicts the highest-scoring label. ``weights`` has one row per label, intercept last."""

    labels: list[str]
    weights: np.ndarray
    n_examples: int

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        width: int,
        cost: float = 1.0,
        max_bytes: int = MAX_MODEL_BYTES,
    ) -> "LinearClassifier":
        """Minimise the L2-regularised squared hinge loss over ``(intent, vector)`` rows.

        All labels share each pass and there is no per-label Hessian, so a few dozen passes suffice
        for any number of labels. MLlib's ``OneVsRest`` would need that many passes per label.
        """
        cached_df = examples.select("intent", "vector").persist(StorageLevel.DISK_ONLY)
        try:
            examples = cached_df.dropna()
            label_counts = count_labels(
                examples, "intent", 8 * (width + 1) * 2 * MEMORY, max_bytes
            )
            labels, weights = list(label_counts), np.zeros(
                (len(label_counts), width + 1)
            )
            if labels:
                objective = _Objective(examples, labels, cost)
                weights = minimise(objective, weights, _TOLERANCE, MAX_PASSES)
        finally:
            cached_df.unpersist()
        return cls(labels, weights, sum(label_counts.values()))

    def predict(self, vector: ColumnOrName) -> Column:
        """Predict each vector's label; null if the vector is null or the model has no labels."""
        if not self.labels:
            return lit(None).cast("string")
        model_bc = SparkSession.active().sparkContext.broadcast(
            (pa.array(self.labels), self.weights)
        )

        @arrow_udf("string")
        def predict_batch(batch: pa.Array) -> pa.Array:
            (labels, weights), valid_mask = model_bc.value, vectors.not_null(batch)
            rows = _with_intercept(batch, weights.shape[1] - 1)
            blocks = np.array_split(
                rows, len(rows) * len(labels) // _SCORES_PER_BLOCK + 1
            )
            label_idx = np.zeros(len(batch), np.int64)
            # Unlike a matrix product, einsum rounds identical rows identically.
            label_idx[valid_mask] = np.concatenate(
                [
                    np.einsum("rv,lv->rl", block, weights).argmax(axis=1)
                    for block in blocks
                ]
            )
            return labels.take(pa.array(label_idx, mask=~valid_mask))

        return predict_batch(vector)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights and the label names."""
        metadata = {"labels": self.labels, "n_examples": self.n_examples}
        save_weights(spark, folder, {"weights": self.weights}, **metadata)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "LinearClassifier":
        """Load a classifier from a folder written by ``save``."""
        arrays, metadata = load_weights(spark, folder)
        return cls(metadata["labels"], arrays["weights"], metadata["n_examples"])
