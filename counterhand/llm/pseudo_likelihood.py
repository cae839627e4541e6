"""Score documents by masked pseudo-likelihood: each word's probability given its two-sided context.

Every word in the corpus is counted and trained on. The most frequent words get dedicated units in a
window network. All others are hashed into a few shared units and split their unit's probability in
proportion to their counts, which stay in a DataFrame. The vocabulary can therefore grow with the
corpus while the network size stays fixed.
"""

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import accumulate, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exp,
    explode,
    floor,
    length,
    lit,
    log,
    log2,
    monotonically_increasing_id,
    pmod,
    try_divide,
    xxhash64,
)

from counterhand.functions.draws import DEFAULT_SEED, draw
from counterhand.llm.batches import (
    TokenizedBatch,
    bounded,
    from_bytes,
    tokenize_and_hash,
    to_hash_list_array,
)
from counterhand.llm.window_network import WindowNetwork
from counterhand.models.weights import load_weights, save_weights, sum_over_tasks
from counterhand.sources.storage import checkpoint

_REPLICAS_PER_TASK = 32
# Multiples of this step sum without rounding error, so the total is independent of order.
_QUANTISATION_STEP = 2.0**-42


@dataclass(frozen=True)
class LanguageModelSettings:
    """Training settings. Each epoch reads every document once, over ``mixes`` averaging rounds.

    A round's documents are hash-partitioned into replicas of about ``replica_words`` words. Each
    trains a copy of the network with Adagrad, and the copies are averaged, weighted by word count.
    """

    network: WindowNetwork = WindowNetwork()
    shared_units: int = 256
    epochs: int = 1
    mixes: int = 3
    replica_words: int = 1_000_000
    batch_words: int = 4096
    learning_rate: float = 0.1
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class Lexicon:
    """Maps words to network units. The ``frequent`` words get dedicated units, in array order."""

    network: WindowNetwork
    shared_units: int
    frequent: np.ndarray

    @property
    def unit_type(self) -> np.dtype:
        """The smallest dtype that can hold every unit id."""
        return np.min_scalar_type(self.network.n_units)

    def units(self, words: TokenizedBatch) -> np.ndarray:
        """Return the unit id of every word in the batch."""
        units = words.hashes % self.shared_units
        _, frequent_indices, ranks = np.intersect1d(
            words.hashes, self.frequent, return_indices=True
        )
        units[frequent_indices] = self.shared_units + ranks
        return units[words.codes]

    def windows(
        self,
        units: np.ndarray,
        offsets: np.ndarray,
        order: np.ndarray,
        batch_words: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of word positions from ``order``, with context units from the same text."""
        radius = self.network.reach
        text_ids = np.repeat(np.arange(1, len(offsets)), np.diff(offsets))
        padded_positions = np.arange(len(units)) + radius * text_ids
        padded = np.full(len(units) + radius * len(offsets), self.network.n_units)
        padded[padded_positions] = units
        context_offsets = np.delete(np.arange(-radius, radius + 1), radius)[:, None]
        for start in range(0, len(order), batch_words):
            batch = order[start : start + batch_words]
            batch = batch[np.argsort(units[batch])]
            yield batch, padded[padded_positions[batch] + context_offsets]


@dataclass(frozen=True)
class LanguageModel:
    """A trained network, the count of each unit, and the ``count`` of each repeated ``word``."""

    lexicon: Lexicon
    weights: np.ndarray
    unit_counts: np.ndarray
    word_counts: DataFrame

    def save(self, path: str) -> None:
        """Save the model to a directory, which must not already contain one."""
        self.word_counts.write.parquet(f"{path}/word_counts")
        save_weights(
            self.word_counts.sparkSession,
            f"{path}/network",
            {"weights": self.weights, "unit_counts": self.unit_counts},
            network=asdict(self.lexicon.network),
            shared_units=self.lexicon.shared_units,
            frequent=self.lexicon.frequent.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LanguageModel":
        """Load a model written by ``save``."""
        arrays, metadata = load_weights(spark, f"{path}/network")
        frequent = np.array(metadata["frequent"], np.int64)
        lexicon = Lexicon(
            WindowNetwork(**metadata["network"]), metadata["shared_units"], frequent
        )
        counts = spark.read.parquet(f"{path}/word_counts")
        return cls(
            lexicon, arrays["weights"].astype(np.float32), arrays["unit_counts"], counts
        )


def _count_words(docs: DataFrame) -> DataFrame:
    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = tokenize_and_hash(batch["text"])
            yield pa.record_batch(
                {"word": words.hashes, "count": np.bincount(words.codes)}
            )

    partial_counts = docs.select("text").mapInArrow(
        count_batch_words, "word long, count long"
    )
    return checkpoint(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))


def _log_count_bucket() -> Column:
    return floor(8 * log2("count"))


def _build_cumulative_histogram(counts: DataFrame) -> list[tuple[int, int]]:
    """Return each log-count bucket, descending, with the number of words in or above it."""
    histogram = sorted(
        counts.groupBy(_log_count_bucket()).count().collect(), reverse=True
    )
    return list(
        zip((bucket for bucket, _ in histogram), accumulate(n for _, n in histogram))
    )


def _select_top_words(counts: DataFrame, n_words: int) -> pa.Table:
    """Return the top words by count. A histogram cutoff avoids sending ``n_words`` per task."""
    min_bucket = next(
        (bucket for bucket, n in _build_cumulative_histogram(counts) if n >= n_words), 0
    )
    candidates = counts.filter(_log_count_bucket() >= min_bucket)
    return candidates.orderBy(desc("count"), "word").limit(n_words).toArrow()


def _build_lexicon(
    counts: DataFrame, settings: LanguageModelSettings
) -> tuple[Lexicon, np.ndarray]:
    network = settings.network
    n_shared = settings.shared_units
    top_words = _select_top_words(counts, network.n_units - n_shared)
    frequent = top_words["word"].to_numpy()
    frequent_counts = top_words["count"].to_numpy()
    unit_counts = np.zeros(network.n_units)
    for unit, total in (
        counts.groupBy(pmod("word", lit(n_shared))).sum("count").collect()
    ):
        unit_counts[unit] = total
    np.subtract.at(unit_counts, frequent % n_shared, frequent_counts)
    unit_counts[n_shared : n_shared + len(frequent)] = frequent_counts
    return Lexicon(network, n_shared, frequent), unit_counts


def _encode_as_units(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Encode each text as packed ``units``, a third of its size. ``key`` distinguishes copies."""

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            words = tokenize_and_hash(batch["text"])
            units = lexicon.units(words).astype(lexicon.unit_type)
            packed = from_bytes(words.offsets * units.itemsize, units.view(np.uint8))
            yield pa.record_batch({"key": batch["key"], "units": packed})

    keyed = docs.select(
        xxhash64(col("doc_id").cast("long"), "text").alias("key"), "text"
    )
    return checkpoint(keyed.mapInArrow(encode_batches, "key long, units binary"))


def _train_replica(
    texts: list[bytes],
    lexicon: Lexicon,
    initial_weights: np.ndarray,
    settings: LanguageModelSettings,
) -> tuple[np.ndarray, int]:
    """Train for one shuffled pass over the encoded texts and return the weights and word count."""
    units = np.frombuffer(b"".join(texts), lexicon.unit_type).astype(np.int64)
    offsets = np.cumsum([0, *map(len, texts)]) // lexicon.unit_type.itemsize
    weights = initial_weights.copy()
    squared_grad_sum = np.ones_like(initial_weights)
    order = np.random.default_rng(settings.seed).permutation(len(units))
    for masked, context in lexicon.windows(units, offsets, order, settings.batch_words):
        gradient = lexicon.network.gradient(weights, context, units[masked])
        squared_grad_sum += gradient * gradient
        weights -= settings.learning_rate * gradient / np.sqrt(squared_grad_sum)
    return weights, len(units)


def _train_and_mix(
    texts: DataFrame,
    expected_words: float,
    lexicon: Lexicon,
    initial_weights: np.ndarray,
    settings: LanguageModelSettings,
) -> np.ndarray:
    """Train replicas and average their weights. The result is independent of task assignment."""
    sc = texts.sparkSession.sparkContext
    broadcast_weights = sc.broadcast(initial_weights)

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
        for _, replica_rows in groupby(rows, itemgetter(0)):
            replica_texts = [units for _, units in replica_rows]
            weights, n_words = _train_replica(
                replica_texts, lexicon, broadcast_weights.value, settings
            )
            weighted = (
                n_words / expected_words * np.append(weights.astype(np.float64), 1)
            )
            yield np.rint(weighted / _QUANTISATION_STEP)

    n_replicas = math.ceil(expected_words / settings.replica_words)
    n_tasks = max(
        min(n_replicas, sc.defaultParallelism), n_replicas // _REPLICAS_PER_TASK
    )
    partitioned = (
        texts.filter(length("units") > 0)
        .withColumn(
            "replica", draw(n_replicas, settings.seed, "replica", "key").cast("int")
        )
        .repartitionById(n_tasks, "replica")
        .sortWithinPartitions("replica", "key")
    )
    total = sum_over_tasks(
        partitioned.select("replica", "units"), train_partition, n_tasks
    )
    broadcast_weights.destroy()
    return (
        initial_weights
        if total is None
        else (total[:-1] / total[-1]).astype(np.float32)
    )


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count and train on every word of every text, without truncation and ignoring ASCII case.

    Null and empty texts contribute nothing, duplicate rows are each counted, and frequency ties are
    broken by hash. A corpus without words gives a uniform model. Only ``text`` and the nullable
    ``doc_id`` are read. The weights do not depend on row order or partitioning.
    """
    counts = _count_words(docs)
    lexicon, unit_counts = _build_lexicon(counts, settings)
    weights = settings.network.initial_weights(unit_counts, settings.seed)
    texts = _encode_as_units(docs, lexicon)
    words_per_round = unit_counts.sum() / settings.mixes
    for epoch in range(settings.epochs if words_per_round else 0):
        assigned_round = draw(settings.mixes, settings.seed, f"epoch {epoch}", "key")
        for round_index in range(settings.mixes):
            round_texts = texts.filter(assigned_round == round_index)
            weights = _train_and_mix(
                round_texts, words_per_round, lexicon, weights, settings
            )
    return LanguageModel(lexicon, weights, unit_counts, counts.filter("count > 1"))


def _score_with_counts(
    docs: DataFrame, model: LanguageModel, counts: pa.Table, batch_words: int
) -> DataFrame:
    """Score each row, assuming a count of 1 for each of its ``rare`` words.

    Rare words are those that map to a shared unit and are missing from ``counts``.
    """
    lexicon = model.lexicon
    network = model.lexicon.network
    counts = counts.sort_by("word")
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.weights, counts["word"].to_numpy(), np.log(counts["count"].to_numpy()))
    )
    within_unit_log_probs = -np.log1p(model.unit_counts) * (
        np.arange(network.n_units) < lexicon.shared_units
    )

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, known_hashes, log_counts = broadcast_model.value
        layers = network.layers(weights)
        for batch in bounded(batches):
            words = tokenize_and_hash(batch["text"])
            units = lexicon.units(words)
            lengths = np.diff(words.offsets)
            shares_unit = units < lexicon.shared_units
            corrections = (
                _lookup_sorted(words.hashes, known_hashes, log_counts)[words.codes]
                * shares_unit
            )
            scores = within_unit_log_probs[units] + corrections
            order = np.arange(len(units))
            for masked, context in lexicon.windows(
                units, words.offsets, order, batch_words
            ):
                scores[masked] += network.log_probabilities(
                    layers, context, units[masked]
                )
            rare_positions = np.flatnonzero(shares_unit & (corrections == 0))
            totals = np.bincount(
                np.repeat(np.arange(len(batch)), lengths), scores, len(batch)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_tokens": lengths,
                    "score": totals.astype(np.float64),
                    "rare": to_hash_list_array(
                        np.searchsorted(rare_positions, words.offsets),
                        words.hashes[words.codes[rare_positions]],
                    ),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), "text")
    return texts.mapInArrow(
        score_batches, "doc_id long, n_tokens long, score double, rare array<long>"
    )


def _lookup_sorted(
    query_keys: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Look up each query key in the sorted ``keys`` and return its value, or 0 if missing."""
    if not len(keys):
        return np.zeros(len(query_keys))
    indices = np.searchsorted(keys, query_keys).clip(max=len(keys) - 1)
    return np.where(keys[indices] == query_keys, values[indices], 0)


def score_documents(
    docs: DataFrame,
    model: LanguageModel,
    batch_words: int = 4096,
    broadcast_words: int = 500_000,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``pseudo_log_likelihood`` and ``pseudo_perplexity`` per row.

    The likelihood is the sum of the natural log probabilities of all words, without truncation.
    Out-of-vocabulary words are given a count of 1. Low perplexity indicates typical text, but also
    repetitive text.

    Counts are broadcast for at most ``broadcast_words`` common words and joined for the rest. This
    does not affect scores, and it limits skew: no join key accounts for much more than
    ``1 / broadcast_words`` of all words.

    Texts that are null or have no words get likelihood 0 and null perplexity. Every row is scored,
    so ids may be null or duplicated, and identical texts get the same score up to rounding. Empty
    input returns no rows, and other columns are ignored.
    """
    counts = model.word_counts
    buckets_over_limit = (
        bucket
        for bucket, n in _build_cumulative_histogram(counts)
        if n > broadcast_words
    )
    is_common = _log_count_bucket() > next(buckets_over_limit, -1)
    partial_scores = _score_with_counts(
        docs, model, counts.filter(is_common).toArrow(), batch_words
    )
    rows = checkpoint(
        partial_scores.withColumn("row_no", monotonically_increasing_id())
    )
    rare_words = rows.select("row_no", explode("rare").alias("word"))
    rare_counts = rare_words.join(counts.filter(~is_common), "word")
    corrections = rare_counts.groupBy("row_no").agg(F.sum(log("count")).alias("bonus"))
    log_likelihood = col("score") + coalesce("bonus", lit(0.0))
    return rows.join(corrections, "row_no", "left").select(
        "doc_id",
        "n_tokens",
        log_likelihood.alias("pseudo_log_likelihood"),
        exp(try_divide(-log_likelihood, "n_tokens")).alias("pseudo_perplexity"),
    )
