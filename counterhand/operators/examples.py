"""Filter hand-labelled intent examples to those that are valid model input."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull

from counterhand.functions import text, vectors
from counterhand.models.encoders import Encoder


def with_vectors(intent_examples: DataFrame) -> DataFrame:
    """Return ``(example_id, split, intent, vector)`` for examples with a valid embedding."""
    embedded = intent_examples.filter(vectors.is_valid_vector("embedding"))
    return embedded.selectExpr("example_id", "split", "intent", "embedding AS vector")


def filter_usable(intent_examples: DataFrame, split: str | None = None) -> DataFrame:
    """Return examples with an intent and a valid embedding, optionally limited to one split."""
    labelled = with_vectors(intent_examples).filter("intent IS NOT NULL")
    return labelled if split is None else labelled.filter(col("split") == split)


def filter_with_text(intent_examples: DataFrame, split: str) -> DataFrame:
    """Return the examples in ``split`` that have both an intent and text."""
    condition = (col("split") == split) & isnotnull("intent") & text.has_text("text")
    return intent_examples.filter(condition).select(
        "example_id", "split", "intent", "text"
    )


def encode_examples(
    intent_examples: DataFrame, split: str, encoder: Encoder
) -> DataFrame:
    """Encode the examples from ``filter_with_text``, replacing ``text`` with its ``vector``."""
    examples = filter_with_text(intent_examples, split)
    return examples.withColumn("vector", encoder.encode_in_batches("text")).drop("text")


def count_unusable(intent_examples: DataFrame) -> DataFrame:
    """Count examples per split: in total, without an intent, and without a valid embedding."""
    return intent_examples.groupBy("split").agg(
        count("*").alias("n_examples"),
        count_if(isnull("intent")).alias("n_without_intent"),
        count_if(~vectors.is_valid_vector("embedding")).alias("n_without_vector"),
    )
