"""Jobs for sentence embeddings: encoding, evaluation, metric learning and visualisation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from counterhand.artifacts import PROJECTED_WIDTH, Artifacts
from counterhand.functions.draws import DEFAULT_SEED
from counterhand.functions.text import has_text
from counterhand.functions.vectors import EMBEDDING_SIZE
from counterhand.models import layout
from counterhand.models.encoders import Encoder, hashed_encoder
from counterhand.models.onnx_encoder import load_onnx_encoder
from counterhand.models.projection import (
    EPOCHS,
    STEPS_PER_EPOCH,
    TRIPLETS_PER_EPOCH,
    Projection,
    fit_projection,
)
from counterhand.operators import examples, neighbour_map, skew, triplets
from counterhand.session import create_small_dataframe
from counterhand.sources import storage
from counterhand.sources.tables import read_table

N_TRIPLETS = EPOCHS * STEPS_PER_EPOCH * triplets.BATCH_SIZE


def _read_usable_examples(
    spark: SparkSession, data_dir: str, split: str | None = None
) -> DataFrame:
    return examples.filter_usable(read_table(spark, data_dir, "intent_examples"), split)


def _train(
    spark: SparkSession, data_dir: str, folder: str, **fit_kwargs: int
) -> DataFrame:
    """Train up to the target epoch, save the weights and history, and return the saved history."""
    train = _read_usable_examples(spark, data_dir, "train")
    state = fit_projection(train, f"{folder}/checkpoints", **fit_kwargs)
    state.projection.save(spark, f"{folder}/projection")
    schema = "epoch int, run int, n_examples long, loss double"
    return storage.store(
        create_small_dataframe(spark, state.history, schema),
        f"{folder}/reports/history",
    )


def embed_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each example's text as a unit vector with the hashing encoder (no model download)."""
    return read_table(spark, data_dir, "intent_examples").select(
        "example_id",
        has_text("text").alias("has_text"),
        hashed_encoder().encode("text").alias("vector"),
    )


def embed_messages(spark: SparkSession, data_dir: str, encoder: Encoder) -> DataFrame:
    """Encode every message with a pretrained encoder; each distinct text is encoded only once."""
    messages = read_table(spark, data_dir, "messages").select("message_id", "text")
    encoded = (
        messages.select("text").distinct().withColumn("vector", encoder.encode("text"))
    )
    joined = skew.salted_join(messages, encoded, "text", ["message_id"], "left")
    return joined.select("message_id", "vector")


def embed_messages_pretrained(
    spark: SparkSession, data_dir: str, model_dir: str
) -> DataFrame:
    """Encode every message with the ``model.onnx`` and ``tokenizer.json`` in a folder."""
    return embed_messages(spark, data_dir, load_onnx_encoder(spark, model_dir))


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the training examples within each intent, so that they can be sampled by position."""
    labelled = read_table(spark, data_dir, "intent_examples").dropna(subset="intent")
    train = labelled.filter("split = 'train'").select("example_id", "intent")
    class_sizes = train.groupBy("intent").agg(expr("count(*) AS n"))
    with_class_size = skew.salted_join(train, class_sizes, "intent", ["example_id"])
    return skew.number_rows(with_class_size, "intent", ["example_id"]).select(
        *train.columns, "ord", "n"
    )


def sample_triplets(
    spark: SparkSession,
    data_dir: str,
    count: int = N_TRIPLETS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Sample batches of training triplets in which every intent is equally likely."""
    return triplets.sample_triplets(
        _read_usable_examples(spark, data_dir, "train"), count, seed
    )


def normalized_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute squared unit-vector distances from each training example to a positive and a negative."""
    return triplets.build_cyclic_triplets(
        _read_usable_examples(spark, data_dir, "train")
    )


def triplet_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triplet loss per batch. Lower means the input embeddings separate intents better."""
    return triplets.compute_batch_losses(normalized_distances(spark, data_dir))


def metric_fit(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
    triplets_per_epoch: int = TRIPLETS_PER_EPOCH,
) -> DataFrame:
    """Fit a projection that separates the intents, save it and apply it to all usable examples."""
    folder = output_dir or storage.new_work_folder(spark, "projection")
    _train(spark, data_dir, folder, seed=seed, triplets_per_epoch=triplets_per_epoch)
    projection = Projection.load(spark, f"{folder}/projection")
    return _read_usable_examples(spark, data_dir).withColumn(
        "vector", projection.project("vector")
    )


def metric_fit_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Train the projection in two runs, resuming the second from the first run's checkpoints."""
    folder = output_dir or storage.new_work_folder(spark, "projection")
    _train(spark, data_dir, folder, epochs=EPOCHS // 2, seed=seed)
    return _train(spark, data_dir, folder, seed=seed)


def metric_project(
    spark: SparkSession, data_dir: str, artifacts: Artifacts
) -> DataFrame:
    """Apply a saved projection to every usable embedding, regardless of split or intent."""
    projected = artifacts.projection().project("vector").alias("vector")
    embedded = examples.with_vectors(read_table(spark, data_dir, "intent_examples"))
    return embedded.select("example_id", projected)


def project_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each labelled embedding onto the first two principal components."""
    return layout.project_pca_2d(
        _read_usable_examples(spark, data_dir), EMBEDDING_SIZE
    ).drop("vector")


def neighbour_map_2d(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute a neighbourhood-preserving 2D layout of the projected train and test examples."""
    projected = storage.checkpoint(metric_fit(spark, data_dir, output_dir, seed))
    return neighbour_map.compute_layout(projected, PROJECTED_WIDTH, seed=seed).drop(
        "vector"
    )
