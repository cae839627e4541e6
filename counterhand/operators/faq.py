"""Answer questions from the FAQ by cosine similarity of their embeddings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, get, when

from counterhand.functions import text, vectors
from counterhand.models.encoders import Encoder
from counterhand.operators.neighbours import (
    COSINE_DECIMALS,
    IndexFactory,
    Nearest,
    VectorIndex,
    exact_index,
)
from counterhand.sources.storage import checkpoint

# An entry answers a question only if their cosine similarity is strictly above the threshold.
# Otherwise the fallback answer is returned.
SIMILARITY_THRESHOLD = 0.4
FALLBACK_ANSWER = "Sorry, I could not understand."


def _entries(faq: DataFrame, unit_vector: Column) -> DataFrame:
    text_columns = [
        text.trim_to_null(name).alias(name) for name in ("question", "answer")
    ]
    return faq.select(
        "faq_id", "device", *text_columns, unit_vector.alias("unit_vector")
    )


def index_by_embedding(faq: DataFrame) -> DataFrame:
    """Return entries that have a valid embedding, with trimmed text and their ``unit_vector``."""
    return _entries(
        faq.filter(vectors.is_valid_vector("embedding")),
        vectors.unit_vector("embedding"),
    )


def index_by_wording(faq: DataFrame, encoder: Encoder) -> DataFrame:
    """Return entries that have a question, with trimmed text and the question's ``unit_vector``."""
    return _entries(
        faq.filter(text.has_text("question")), encoder.encode_in_batches("question")
    )


def normalised_embedding() -> Column:
    """Return a question's ``embedding`` normalised to unit length, or null if it is invalid."""
    valid_embedding = when(vectors.is_valid_vector("embedding"), col("embedding"))
    return vectors.unit_vector_in_batches(valid_embedding)


@dataclass(frozen=True)
class HelpSheet:
    """A vector index of FAQ entries, reusable across question DataFrames."""

    index: VectorIndex

    @classmethod
    def open(
        cls,
        entries: DataFrame,
        width: int = vectors.EMBEDDING_SIZE,
        k: int = 1,
        make_index: IndexFactory = exact_index,
    ) -> "HelpSheet":
        """Build an index for retrieving the ``k`` most similar entries."""
        points = entries.selectExpr(
            "faq_id AS point_id", "answer", "unit_vector AS vector"
        )
        return cls(
            make_index(points.filter("vector IS NOT NULL"), Nearest.by_cosine(k, width))
        )

    def _scored(
        self, questions: DataFrame, keys: Sequence[str], vector: Column
    ) -> DataFrame:
        scored_entries = f"""
            transform(neighbours, entry -> struct(
                entry.point_id AS faq_id,
                round(1 - entry.distance / 2, {COSINE_DECIMALS}) AS score,
                entry.answer AS answer))
        """
        with_neighbours = self.index.join(questions.withColumn("vector", vector), keys)
        return with_neighbours.selectExpr(
            *questions.columns, f"{scored_entries} AS entries"
        )

    def most_similar(
        self, questions: DataFrame, keys: Sequence[str], vector: Column
    ) -> DataFrame:
        """Return ``keys``, ``rank``, ``faq_id`` and ``score`` for each question's top matches."""
        return (
            self._scored(questions, keys, vector)
            .selectExpr(*keys, "posexplode_outer(entries) AS (place, entry)")
            .filter("entry IS NOT NULL")
            .selectExpr(*keys, "place + 1 AS rank", "entry.faq_id", "entry.score")
        )

    def answer(
        self,
        questions: DataFrame,
        keys: Sequence[str],
        vector: Column,
        threshold: float = SIMILARITY_THRESHOLD,
    ) -> DataFrame:
        """Add the best entry's ``faq_id``, ``score`` and ``answer``, or the fallback answer."""
        is_match = f"best.score > {threshold}D"
        return (
            self._scored(questions, keys, vector)
            .withColumn("best", get("entries", 0))
            .selectExpr(
                *questions.columns,
                f"IF({is_match}, best.faq_id, NULL) AS faq_id",
                "best.score AS score",
                f"IF({is_match}, best.answer, '{FALLBACK_ANSWER}') AS answer",
            )
        )


def compute_coverage(faq: DataFrame, answered: DataFrame) -> DataFrame:
    """Return each FAQ entry's answer count and mean score, plus the overall fallback count."""
    answer_stats = checkpoint(
        answered.groupBy("faq_id").agg(
            expr("count(*) AS n"), expr("avg(score) AS mean_score")
        )
    )
    n_fallback = answer_stats.filter("faq_id IS NULL").agg(F.sum("n")).first()[0] or 0
    return faq.join(answer_stats, "faq_id", "left").selectExpr(
        "faq_id",
        "device",
        "coalesce(n, 0) AS n_answered",
        "mean_score",
        f"{n_fallback}L AS n_fallback",
    )
