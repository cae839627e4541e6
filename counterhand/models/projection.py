"""A learned projection that clusters vectors of the same intent and separates different intents.

The model is a small dense network trained with triplet loss (Schroff, Kalenichenko and Philbin,
2015). Spark samples the triplets from all examples. In each epoch, several tasks take Adam steps
on their own triplets, then their weights are averaged and checkpointed.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr

from counterhand.functions import vectors
from counterhand.functions.arrays import ColumnOrName
from counterhand.functions.draws import DEFAULT_SEED
from counterhand.models.weights import load_weights, save_weights, sum_over_tasks
from counterhand.operators.triplets import (
    BATCH_SIZE,
    MARGIN,
    ClassIndex,
    sample_triplet_members,
)
from counterhand.sources import storage

# Layer sizes and training schedule.
LAYER_WIDTHS = (256, 64, 128)
EPOCHS = 20
STEPS_PER_EPOCH = 10
TRIPLETS_PER_REPLICA = STEPS_PER_EPOCH * BATCH_SIZE
TRIPLETS_PER_EPOCH = 2 * TRIPLETS_PER_REPLICA

_ROWS_PER_CHUNK = 512
_LEARNING_RATE = 0.002
_WEIGHT_DECAY = 0.001
_ADAM_BETAS = np.array([[0.9], [0.999]])


@dataclass(frozen=True)
class Projection:
    """A dense network with the given ``widths`` and a ReLU after every layer but the last.

    ``parameters`` holds each layer's flattened (inputs, units) weights, followed by its biases.
    """

    widths: Sequence[int]
    parameters: np.ndarray

    @classmethod
    def from_layers(
        cls, layers: Sequence[tuple[np.ndarray, np.ndarray]]
    ) -> "Projection":
        """Build a projection from each layer's weight matrix and biases."""
        widths = [len(layers[0][0]), *(len(biases) for _, biases in layers)]
        return cls(
            widths, np.concatenate([np.vstack(layer).ravel() for layer in layers])
        )

    @classmethod
    def random(cls, widths: Sequence[int], seed: int) -> "Projection":
        """Create a projection with He initialisation to preserve activation scale across layers."""
        rng = np.random.default_rng(seed)
        return cls.from_layers(
            [
                (
                    rng.normal(0, math.sqrt(2 / fan_in), (fan_in, fan_out)),
                    np.full(fan_out, 0.01),
                )
                for fan_in, fan_out in pairwise(widths)
            ]
        )

    def _layers(self) -> list[np.ndarray]:
        """Return each layer's weight matrix, with the biases as the last row."""
        sizes = [(fan_in + 1) * fan_out for fan_in, fan_out in pairwise(self.widths)]
        flat_layers = np.split(self.parameters, np.cumsum(sizes)[:-1])
        return [
            layer.reshape(-1, fan_out)
            for layer, fan_out in zip(flat_layers, self.widths[1:])
        ]

    def _activations(self, rows: np.ndarray) -> list[np.ndarray]:
        """Run a forward pass and return the input rows followed by each layer's output."""
        *hidden_layers, output_layer = self._layers()
        activations = [rows]
        for layer in hidden_layers:
            activations.append(np.maximum(activations[-1] @ layer[:-1] + layer[-1], 0))
        return [*activations, activations[-1] @ output_layer[:-1] + output_layer[-1]]

    def loss_and_gradient(self, triplets: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean loss and parameter gradient for triplets of shape (n, 3, width)."""
        *inputs, output = self._activations(triplets.reshape(-1, self.widths[0]))
        norms = np.maximum(np.linalg.norm(output, axis=1, keepdims=True), 1e-12)
        normed = output / norms
        anchor = normed[0::3]
        positive = normed[1::3]
        negative = normed[2::3]
        losses = np.maximum(
            2 * (anchor * (negative - positive)).sum(axis=1) + MARGIN, 0
        )

        role_grads = np.stack([negative - positive, -anchor, anchor], axis=1)
        grad = (role_grads * (2 * (losses > 0) / len(losses))[:, None, None]).reshape(
            normed.shape
        )
        grad = (grad - normed * (grad * normed).sum(axis=1, keepdims=True)) / norms
        layer_grads = []
        for layer, layer_input in zip(reversed(self._layers()), reversed(inputs)):
            layer_grads.append(
                np.vstack([layer_input.T @ grad, grad.sum(axis=0)]).ravel()
            )
            grad = (grad @ layer[:-1].T) * (layer_input > 0)
        return float(losses.mean()), np.concatenate(layer_grads[::-1])

    def project(self, vector: ColumnOrName) -> Column:
        """Return the L2-normalised projection; null if the input is null or the output is zero."""

        def project_block(block: pa.Array) -> pa.Array:
            rows = vectors.to_matrix(block, self.widths[0])
            # Use a stack of one-row matrices so equal vectors round identically at any position.
            output = self._activations(rows[:, None, :])[-1][:, 0, :]
            return vectors.to_unit_vectors(output, vectors.not_null(block))

        @arrow_udf("array<double>")
        def project_batch(batch: pa.Array) -> pa.Array:
            starts = range(0, max(len(batch), 1), _ROWS_PER_CHUNK)
            blocks = (batch.slice(start, _ROWS_PER_CHUNK) for start in starts)
            return pa.concat_arrays(map(project_block, blocks))

        return project_batch(vector)

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights."""
        save_weights(
            spark, folder, {"parameters": self.parameters}, widths=list(self.widths)
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Projection":
        """Load a projection from a folder written by ``save``, or from a checkpoint."""
        arrays, metadata = load_weights(spark, folder)
        return cls(metadata["widths"], arrays["parameters"])


class EpochMetrics(NamedTuple):
    """One epoch's entry in the training history. ``run`` increments whenever training resumes."""

    epoch: int
    run: int
    n_examples: int
    loss: float


@dataclass(frozen=True)
class TrainingState:
    """The state needed to resume training: weights, both Adam moments and the history."""

    projection: Projection
    moments: np.ndarray
    history: list[EpochMetrics] = field(default_factory=list)

    def save(self, spark: SparkSession, checkpoint_dir: str) -> None:
        """Checkpoint the state to a new folder named after its epoch."""
        folder = f"{checkpoint_dir}/epoch-{len(self.history):06d}"
        arrays = {"parameters": self.projection.parameters, "moments": self.moments}
        widths = list(self.projection.widths)
        save_weights(spark, folder, arrays, widths=widths, history=self.history)

    @classmethod
    def latest(
        cls, spark: SparkSession, checkpoint_dir: str, epochs: int
    ) -> "TrainingState | None":
        """Load the latest complete checkpoint within the first ``epochs`` epochs, if any."""
        for name in reversed(storage.list_names(spark, checkpoint_dir)[:epochs]):
            if storage.is_complete(spark, f"{checkpoint_dir}/{name}"):
                arrays, metadata = load_weights(spark, f"{checkpoint_dir}/{name}")
                projection = Projection(metadata["widths"], arrays["parameters"])
                return cls(
                    projection,
                    arrays["moments"],
                    [EpochMetrics(*e) for e in metadata["history"]],
                )
        return None

    def descend(self, triplets: np.ndarray) -> np.ndarray:
        """Train a replica for an epoch. Return mean loss, parameters and moments in one array."""
        projection = self.projection
        moments = self.moments
        losses = []
        first_step = len(self.history) * STEPS_PER_EPOCH + 1
        for step, batch in enumerate(
            np.array_split(triplets, STEPS_PER_EPOCH), first_step
        ):
            loss, gradient = projection.loss_and_gradient(batch)
            gradient += _WEIGHT_DECAY * projection.parameters
            moments = _ADAM_BETAS * moments + (1 - _ADAM_BETAS) * [
                gradient,
                gradient**2,
            ]
            mean, variance = moments / (1 - _ADAM_BETAS**step)
            update = _LEARNING_RATE * mean / (np.sqrt(variance) + 1e-8)
            projection = replace(projection, parameters=projection.parameters - update)
            losses.append(loss)
        return np.concatenate(
            [[np.mean(losses)], projection.parameters, moments.ravel()]
        )


def _build_training_batches(
    index: ClassIndex, epochs: range, replicas: int, seed: int
) -> DataFrame:
    """Materialise one row of triplet vectors per epoch and replica, partitioned by ``epoch``."""
    spark = index.members.sparkSession
    per_epoch = replicas * TRIPLETS_PER_REPLICA
    train_df = (
        sample_triplet_members(
            index, range(epochs.start * per_epoch, epochs.stop * per_epoch), seed
        )
        .groupBy(expr(f"triplet_id DIV {TRIPLETS_PER_REPLICA} AS lesson"))
        .agg(
            expr(
                "collect_list(struct(3 * triplet_id + role AS place, vector)) AS members"
            )
        )
        .repartitionById(replicas * len(epochs), col("lesson").cast("int"))
        .selectExpr(
            f"lesson DIV {replicas} epoch",
            "members.place",
            "flatten(members.vector) flat",
        )
    )
    folder = storage.new_work_folder(spark, "lessons")
    train_df.write.partitionBy("epoch").option(
        "parquet.enable.dictionary", False
    ).parquet(folder)
    return spark.read.schema(train_df.schema).parquet(folder)


def _train_epoch(
    train_df: DataFrame, replicas: int, state: TrainingState
) -> tuple[float, TrainingState]:
    """Train every replica from the same state and average the results."""
    width = state.projection.widths[0]

    def run_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for batch in batches:
            for positions, flat in zip(batch["place"], batch["flat"]):
                rows = flat.values.to_numpy().reshape(-1, width)[
                    np.argsort(positions.values)
                ]
                yield state.descend(rows.astype(np.float64).reshape(-1, 3, width))

    mean = (
        sum_over_tasks(train_df.filter(f"epoch = {len(state.history)}"), run_replicas)
        / replicas
    )
    parameters, *moments = mean[1:].reshape(3, -1)
    projection = replace(state.projection, parameters=parameters)
    return float(mean[0]), TrainingState(projection, np.array(moments), state.history)


def fit_projection(
    examples: DataFrame,
    checkpoint_dir: str,
    width: int = vectors.EMBEDDING_SIZE,
    epochs: int = EPOCHS,
    seed: int = DEFAULT_SEED,
    triplets_per_epoch: int = TRIPLETS_PER_EPOCH,
) -> TrainingState:
    """Train on ``(example_id, intent, vector)`` rows until ``epochs`` epochs are complete.

    Each epoch samples ``triplets_per_epoch`` triplets from all examples, regardless of dataset
    size, rounded up to a whole number of replicas. Training resumes from the latest complete
    checkpoint in ``checkpoint_dir`` for the same examples and settings. Sampling depends only on
    the seed and epoch number, so a resumed run matches an uninterrupted one. If no triplet can be
    formed, the initial weights are returned.
    """
    spark = examples.sparkSession
    examples = examples.select("example_id", "intent", "vector")
    replicas = math.ceil(triplets_per_epoch / TRIPLETS_PER_REPLICA)
    content_hash = examples.selectExpr(
        "hex(coalesce(bit_xor(xxhash64(*)), 0))"
    ).first()[0]
    checkpoint_dir = f"{checkpoint_dir}/{content_hash}-{seed}-{replicas}"
    state = TrainingState.latest(spark, checkpoint_dir, epochs)
    if state is None:
        initial_projection = Projection.random([width, *LAYER_WIDTHS], seed)
        state = TrainingState(
            initial_projection, np.zeros((2, len(initial_projection.parameters)))
        )
    remaining_epochs = range(len(state.history), epochs)
    if not remaining_epochs:
        return state
    index = ClassIndex.build(examples)
    if not index.has_triplets:
        return state

    run = state.history[-1].run + 1 if state.history else 1
    train_df = _build_training_batches(index, remaining_epochs, replicas, seed)
    for epoch in remaining_epochs:
        loss, state = _train_epoch(train_df, replicas, state)
        metrics = EpochMetrics(epoch + 1, run, index.n_examples, loss)
        state = replace(state, history=[*state.history, metrics])
        state.save(spark, checkpoint_dir)
    return state
