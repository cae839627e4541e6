"""Entity tagger: a linear model with per-token tag scores and tag transition scores.

Each token is scored from its context window, and each text gets the highest-scoring valid BIO
sequence. Any number of features and labels are hashed into a weight table of configurable size.
Training uses iterative parameter mixing (McDonald, Hall and Mann, 2010): each task trains the
shared weights on its own partition, and Spark averages the updates per weight.
"""

import math
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import cached_property
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, inline, lit, pmod

from counterhand.functions import text, vectors
from counterhand.functions.arrays import ColumnOrName
from counterhand.functions.draws import DEFAULT_SEED, random_sort_key
from counterhand.functions.spans import MENTION_COLUMNS, OUTSIDE
from counterhand.models import viterbi
from counterhand.models.averaging import compute_mean_updates
from counterhand.models.labels import count_labels
from counterhand.models.weights import load_weights, save_weights
from counterhand.session import run_concurrently
from counterhand.sources.storage import checkpoint

# Number of training epochs, and the feature dropout rate for each step.
PASSES = 20
DROPOUT = 0.2

# Each table row stores a feature's weights for this many tags. Additional tags use other rows.
_TAGS_PER_ROW = 16
_ROW_STRIDE = 7_919
_EPOCHS_PER_SYNC = 5
_WORDS_PER_STEP = 1_024
_WORDS_PER_SEQUENCE_STEP = 4_096
_WORDS_PER_CHUNK = 8_192
_SCORES_PER_CHUNK = 1 << 22
_LEARNING_RATE = 0.15
_TRANSITION_RATE = 0.1
_MARGIN = 1
# The margin cache stores a value per feature and tag. Above this limit, score every token instead.
_MAX_TAGS_WITH_LEADS = 64
_LEADS_PER_CHUNK = 4_096
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)

# Each template combines (extractor, offset) pairs, with offsets relative to the current token.
_FEATURE_TEMPLATES = (
    [("shape", 0)],
    [("ending", 0)],
    [("word", 0)],
    [("word", 0), ("shape", 0)],
    [("word", -1)],
    [("word", 1)],
    [("word", -1), ("word", 0)],
    [("word", 0), ("word", 1)],
    [("ending", -1), ("word", 0)],
    [("word", -2), ("word", -1), ("word", 0)],
    [("word", -1), ("word", 0), ("word", 1)],
    [("word", 0), ("word", 1), ("word", 2)],
)
_FEATURE_EXTRACTORS = {
    "word": lambda word: word,
    "ending": lambda word: word[-2:],
    "shape": lambda word: f"{word.isalpha()} {word[0].isdigit()} {min(len(word), 10)}",
}


def _hash_features(texts: pa.Array, bits: int) -> np.ndarray:
    """Return the hash slot of each feature for every token in lists of tokens or token pieces."""
    tokens = texts.flatten().dictionary_encode()
    vocab = [text.piece_word(piece) for piece in tokens.dictionary.to_pylist()]
    # Texts are separated by a padding token that hashes to 0 for every extractor.
    hashes = {
        name: np.array(
            [*map(zlib.crc32, map(str.encode, map(extractor, vocab))), 0], np.uint64
        )
        for name, extractor in _FEATURE_EXTRACTORS.items()
    }
    parts = {part for template in _FEATURE_TEMPLATES for part in template}
    radius = max(abs(offset) for _, offset in parts)
    positions = np.arange(len(tokens)) + radius * (
        pc.list_parent_indices(texts).to_numpy() + 1
    )
    padded = np.full(len(tokens) + radius * (len(texts) + 1), len(vocab))
    padded[positions] = tokens.indices.to_numpy()

    slots = np.empty((len(tokens), len(_FEATURE_TEMPLATES)), np.int32)
    for start in range(0, len(tokens), _WORDS_PER_CHUNK):
        chunk = slice(start, start + _WORDS_PER_CHUNK)
        window = {
            offset: padded.take(positions[chunk] + offset)
            for offset in range(-radius, radius + 1)
        }
        part_hashes = {
            (name, offset): hashes[name].take(window[offset]) for name, offset in parts
        }
        for template_idx, template in enumerate(_FEATURE_TEMPLATES):
            feature_hash = np.uint64(template_idx << 32)
            for part in template:
                feature_hash = (feature_hash + part_hashes[part]) * _GOLDEN_RATIO_64
            slots[chunk, template_idx] = feature_hash >> np.uint64(64 - bits)
    return slots


def _rows(weights: np.ndarray, slots: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
    """Return the indices of the rows that store these features' weights for a tag."""
    return (slots + tag // _TAGS_PER_ROW * _ROW_STRIDE) & (len(weights) - 1)


def _get_transition_indices(
    weights: np.ndarray, n_tags: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the transition weights' indices. The next tag's kind acts as an extra feature."""
    tags = np.arange(n_tags)
    return _rows(weights, np.c_[1 : viterbi.N_KINDS + 1], tags), tags % _TAGS_PER_ROW


def _leads(weights: np.ndarray) -> np.ndarray:
    """Return each weight's margin (lead) over the largest other weight in its row."""
    sorted_weights = np.sort(weights, axis=1)
    best = sorted_weights[:, -1:]
    second_best = sorted_weights[:, -2:-1]
    return weights - np.where(weights == best, second_best, best)


class _LocalWeights:
    """A task-local copy of the table ``rows`` that store the task's features and the transitions.

    Rows follow the task's token order for memory locality. Each feature is identified by the local
    index of its first row. Row 0 stays zero and is used for dropped-out features.

    The sum of a token's per-feature margins (leads) for its ``gold`` tag is a lower bound on that
    tag's margin. These are cached and kept up to date, so for most tokens one lookup per feature
    proves that the loss is zero.
    """

    def __init__(
        self, table: np.ndarray, slots: np.ndarray, gold: np.ndarray, n_tags: int
    ):
        flat_slots = slots.ravel().astype(np.intp)
        self._row_of = np.zeros(len(table), np.int32)
        self._row_of[flat_slots] = positions = np.arange(
            len(flat_slots), dtype=np.int32
        )
        unique_slots = flat_slots[self._row_of.take(flat_slots) == positions]

        transition_rows, columns = _get_transition_indices(table, n_tags)
        is_extra_row = np.zeros(len(table), bool)
        is_extra_row[transition_rows] = True
        for tag in range(_TAGS_PER_ROW, n_tags, _TAGS_PER_ROW):
            is_extra_row[_rows(table, unique_slots, tag)] = True
        is_extra_row[unique_slots] = False

        self.rows = np.concatenate([[0], unique_slots, np.flatnonzero(is_extra_row)])
        self._row_of[self.rows[1:]] = np.arange(1, len(self.rows))
        self._table, self.weights, self.n_tags = (
            table,
            table.take(self.rows, axis=0),
            n_tags,
        )
        self.weights[0] = 0
        self.features = self._row_of.take(flat_slots).reshape(slots.shape)
        self.transition_places = self._row_of[transition_rows], columns
        self._touched = np.zeros(len(self.rows), bool)
        self._touched[self.transition_places[0]] = True

        self.gold, self._leads = gold, None
        if n_tags <= _MAX_TAGS_WITH_LEADS:
            features = np.arange(len(unique_slots) + 1)
            self._strides = _ROW_STRIDE * np.arange(math.ceil(n_tags / _TAGS_PER_ROW))
            self._own_rows = self._shifted(features, self._strides)
            self._leads = np.zeros((len(features), n_tags), np.float32)
            self._gold_leads = np.add(
                self.features * n_tags, gold[:, None], dtype=np.intp
            )
            for start in range(
                0, len(features) if self.weights.any() else 0, _LEADS_PER_CHUNK
            ):
                self._measure_leads(features[start : start + _LEADS_PER_CHUNK])

    def _locate(self, features: np.ndarray, tag: np.ndarray | int) -> np.ndarray:
        if self.n_tags <= _TAGS_PER_ROW:
            return features
        return self._row_of.take(_rows(self._table, self.rows.take(features), tag))

    def _shifted(self, rows: np.ndarray, strides: np.ndarray) -> np.ndarray:
        return self._row_of.take(
            (self.rows.take(rows)[:, None] + strides) & (len(self._table) - 1)
        )

    def _measure_leads(self, features: np.ndarray) -> None:
        weights = self.weights.take(self._own_rows.take(features, axis=0), axis=0)
        self._leads[features] = _leads(
            weights.reshape(len(features), -1)[:, : self.n_tags]
        )

    def doubtful(self, token_slice: slice, keep_mask: np.ndarray) -> np.ndarray:
        """Return the indices within ``token_slice`` that may violate the margin after dropout."""
        if self._leads is None:
            return np.arange(len(keep_mask))
        margins = self._leads.take(self._gold_leads[token_slice], mode="wrap")
        margins *= keep_mask
        lower_bounds = margins @ np.ones(len(_FEATURE_TEMPLATES), np.float32)
        return (lower_bounds < _MARGIN + viterbi.ROUNDING_TOLERANCE).nonzero()[0]

    def scores(self, features: np.ndarray, keep_mask: np.ndarray) -> np.ndarray:
        """Score every tag for each token, using only the features selected by ``keep_mask``."""
        tags = range(0, self.n_tags, _TAGS_PER_ROW)
        rows = (
            (self._locate(features, tag) if tag else features) * keep_mask
            for tag in tags
        )
        score_blocks = [self.weights.take(idx.T, axis=0).sum(axis=0) for idx in rows]
        return np.concatenate(score_blocks, axis=1)[:, : self.n_tags]

    def add(self, features: np.ndarray, tags: np.ndarray, deltas: np.ndarray) -> None:
        """Add each delta to the weight of the corresponding feature and tag."""
        rows = self._locate(features, tags)
        self._touched[rows] = True
        np.add.at(
            self.weights.reshape(-1),
            tags % _TAGS_PER_ROW + rows * _TAGS_PER_ROW,
            deltas,
        )
        if self._leads is None:
            return
        if self.n_tags > _TAGS_PER_ROW:
            # A row can hold the first tags of one feature and the later tags of another.
            affected = self._shifted(rows, -self._strides)
            features = affected[(affected > 0) & (affected < len(self._leads))]
        self._measure_leads(features)

    def changes(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the flat table indices and deltas of the weights that changed."""
        rows = np.sort(self.rows[self._touched])
        deltas = self.weights.take(self._row_of[rows], axis=0) - self._table.take(
            rows, axis=0
        )
        row, column = np.nonzero(deltas)
        return rows[row] * _TAGS_PER_ROW + column, deltas[row, column].astype(
            np.float64
        )


def _batch_texts(
    lengths: np.ndarray, n_tokens: int
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield ``(token slice, text lengths)`` for batches of whole texts of about ``n_tokens``."""
    offsets = np.append(0, np.cumsum(lengths))
    boundaries = [
        0,
        *np.flatnonzero(np.diff(offsets[1:] // n_tokens)) + 1,
        len(lengths),
    ]
    return (
        (slice(offsets[a], offsets[b]), lengths[a:b]) for a, b in pairwise(boundaries)
    )


def _train_transitions(
    local: _LocalWeights, lengths: np.ndarray, rng: np.random.Generator
) -> None:
    """Train the transition weights for one AdaGrad epoch on the sequence-level hinge loss.

    Transitions to and from the outside tag stay 0. Every training text contains an entity, so
    learning them would bias the model toward predicting entities.
    """
    weights = local.weights
    indices = local.transition_places
    gold = local.gold
    n_tags = local.n_tags
    grad_sq_sum = np.ones((viterbi.N_KINDS, n_tags))
    n_tokens = min(_WORDS_PER_SEQUENCE_STEP, _SCORES_PER_CHUNK // n_tags + 1)
    for token_slice, batch_lengths in _batch_texts(lengths, n_tokens):
        features = local.features[token_slice]
        scores = local.scores(
            features, rng.random(features.shape, np.float32) >= DROPOUT
        )
        scores[np.arange(len(scores)), gold[token_slice]] -= _MARGIN
        predicted = viterbi.best_tags(scores, batch_lengths, weights[indices])
        update = viterbi.count_transitions(gold[token_slice], batch_lengths, n_tags)
        update -= viterbi.count_transitions(predicted, batch_lengths, n_tags)
        update[0] = update[:, 0] = 0
        grad_sq_sum += np.square(update)
        weights[indices] += _TRANSITION_RATE * update / np.sqrt(grad_sq_sum)


def _train_step(
    local: _LocalWeights,
    grad_sq_sum: np.ndarray,
    token_slice: slice,
    rng: np.random.Generator,
) -> float:
    """Run one AdaGrad step on a mini-batch of tokens and return its multi-class hinge loss."""
    features, gold = local.features[token_slice], local.gold[token_slice]
    keep_mask = rng.random(features.shape, np.float32) >= DROPOUT
    candidates = local.doubtful(token_slice, keep_mask)
    all_losses = np.zeros(len(gold), np.float32)
    features, gold, keep_mask = (
        x.take(candidates, axis=0) for x in (features, gold, keep_mask)
    )
    scores = local.scores(features, keep_mask)
    rows = np.arange(len(gold))
    gold_scores = scores[rows, gold]
    scores[rows, gold] = -np.inf
    best_wrong = scores.argmax(axis=1)
    all_losses[candidates] = losses = np.maximum(
        _MARGIN + scores[rows, best_wrong] - gold_scores, 0
    )

    token_idx, template_idx = (keep_mask & (losses > 0)[:, None]).nonzero()
    if not len(token_idx):
        return float(all_losses.sum())
    feature_ids = features[token_idx, template_idx]
    sorted_ids = np.sort(feature_ids)
    counts = sorted_ids.searchsorted(sorted_ids, "right") - sorted_ids.searchsorted(
        sorted_ids
    )
    grad_sq_sum[sorted_ids] += np.square(counts)
    step = _LEARNING_RATE / np.sqrt(grad_sq_sum.take(feature_ids))
    local.add(
        *map(
            np.concatenate,
            (
                [feature_ids, feature_ids],
                [gold[token_idx], best_wrong[token_idx]],
                [step, -step],
            ),
        )
    )
    return float(all_losses.sum())


def _get_lengths(lists: pa.Array) -> np.ndarray:
    return lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)


def _with_tags(examples: pa.RecordBatch) -> pa.RecordBatch:
    """Convert token ``pieces`` and non-overlapping ``spans`` to ``tokens`` and BIO ``tags``."""
    texts = examples["pieces"]
    pieces = examples["pieces"].flatten()
    spans = examples["spans"]
    lengths = _get_lengths(texts)
    text_ids = pc.list_parent_indices(texts).to_numpy().astype(np.int64)
    tokens = pc.utf8_ltrim(pieces, text.WHITE_SPACE)
    offsets = np.append(0, np.cumsum(pc.utf8_length(pieces).to_numpy()))
    ends = offsets[1:] - offsets[np.cumsum(lengths) - lengths][text_ids]
    starts = (text_ids << 32) + ends - pc.utf8_length(tokens).to_numpy()

    flat_spans = spans.flatten()
    base_offsets = np.repeat(np.arange(len(spans)) << 32, _get_lengths(spans))
    # Prepend an empty sentinel span for tokens that have no preceding span.
    span_starts, span_ends = (
        np.append(-1, base_offsets + flat_spans.field(name).to_numpy())
        for name in ("start_char", "end_char")
    )
    sort_order = np.argsort(span_starts, kind="stable")
    span_idx = sort_order[np.searchsorted(span_starts[sort_order], starts, "right") - 1]
    tag_names = [
        pc.utf8_replace_slice(flat_spans.field("label"), 0, 0, f"{kind}-")
        for kind in "BI"
    ]
    tag_idx = pa.array(
        span_idx - 1 + (starts > span_starts[span_idx]) * len(flat_spans),
        mask=starts >= span_ends[span_idx],
    )
    tags = pa.concat_arrays(tag_names).take(tag_idx).fill_null(OUTSIDE)
    return pa.record_batch(
        {
            "tokens": vectors.to_lists(tokens, lengths),
            "tags": vectors.to_lists(tags, lengths),
        }
    )


def _compress_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize each batch's tokens and tags as a compressed Parquet blob, reused across epochs."""
    for batch in batches:
        sink = pa.BufferOutputStream()
        pq.write_table(pa.table(_with_tags(batch)), sink, compression="zstd")
        yield pa.record_batch({"examples": [sink.getvalue().to_pybytes()]})


def _decompress_batches(batches: Iterator[pa.RecordBatch]) -> list[pa.RecordBatch]:
    readers = (
        pa.BufferReader(blob.as_buffer())
        for batch in batches
        for blob in batch["examples"]
    )
    dictionary_columns = ["tokens.list.element", "tags.list.element"]
    files = (
        pq.ParquetFile(reader, read_dictionary=dictionary_columns) for reader in readers
    )
    return [
        batch for file in files for batch in file.read(use_threads=False).to_batches()
    ]


def _find_spans(tags: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the first token, last token and label indices of each entity in valid BIO tags."""
    kinds = viterbi.kinds(tags)
    first = np.flatnonzero(kinds == 1)
    last = np.flatnonzero((kinds > 0) & (np.roll(kinds, -1) != 2))
    return first, last, tags[first] // 2


class TrainingSummary(NamedTuple):
    """Corpus size and the mean per-token loss for each epoch."""

    n_texts: int
    n_spans: int
    losses: list[float]


@dataclass(frozen=True)
class TaggerSettings:
    """Weight table size and training partition size. Both are saved with the model.

    The table has 2 ** ``slot_bits`` rows of 64 bytes. Increase it to reduce hash collisions on a
    corpus with millions of product names. Each local model in parameter mixing is trained on about
    ``texts_per_model`` texts, which one task holds in memory.
    """

    slot_bits: int = 20
    texts_per_model: int = 10_000


@dataclass(frozen=True)
class Tagger:
    """A trained tagger with sparse weights: ``values`` at the flat table indices in ``places``."""

    labels: list[str]
    settings: TaggerSettings
    places: np.ndarray
    values: np.ndarray
    training: TrainingSummary

    @property
    def tags(self) -> list[str]:
        """The outside tag, followed by the begin and inside tags of each label."""
        return [OUTSIDE, *(f"{kind}-{label}" for label in self.labels for kind in "BI")]

    @property
    def transitions(self) -> np.ndarray:
        """Transition scores from each of ``tags`` to an outside, a begin and an inside tag."""
        return self._table[_get_transition_indices(self._table, len(self.tags))]

    @cached_property
    def _table(self) -> np.ndarray:
        weights = np.zeros(_TAGS_PER_ROW << self.settings.slot_bits, np.float32)
        self._fill(weights)
        return weights.reshape(-1, _TAGS_PER_ROW)

    def _fill(self, weights: np.ndarray) -> None:
        weights[self.places] = self.values

    def _broadcast(self, spark: SparkSession) -> Broadcast:
        is_set = np.zeros(_TAGS_PER_ROW << self.settings.slot_bits, bool)
        is_set[self.places] = True
        return spark.sparkContext.broadcast(
            _PackedTagger(
                self.labels,
                self.settings,
                np.packbits(is_set),
                self.values,
                self.training,
            )
        )

    @classmethod
    def fit(
        cls,
        annotated: DataFrame,
        passes: int = PASSES,
        seed: int = DEFAULT_SEED,
        settings: TaggerSettings = TaggerSettings(),
    ) -> "Tagger":
        """Train a tagger on the labels in rows of lowercase ``text`` and disjoint ``spans``."""
        untrained = cls(
            [],
            settings,
            np.empty(0, np.int64),
            np.empty(0, np.float32),
            TrainingSummary(0, 0, []),
        )
        return untrained.resume(annotated, passes, seed)

    def resume(
        self, annotated: DataFrame, passes: int = PASSES, seed: int = DEFAULT_SEED
    ) -> "Tagger":
        """Continue training from the current weights on new texts, adding any new labels.

        Updates are error-driven, so weights that the new texts do not contradict are preserved.
        """
        label_counts, n_texts = run_concurrently(
            annotated.sparkSession,
            lambda: count_labels(
                annotated.selectExpr("explode(spans.label) AS label"), "label"
            ),
            annotated.count,
        )
        labels = list(dict.fromkeys([*self.labels, *label_counts]))
        tagger = replace(
            self,
            labels=labels,
            training=TrainingSummary(n_texts, sum(label_counts.values()), []),
        )
        if not labels or not n_texts:
            return tagger
        # Identical examples add no information, so deduplicate to train on each once per epoch.
        n_models = math.ceil(n_texts / self.settings.texts_per_model)
        examples = (
            annotated.select("text", "spans")
            .distinct()
            .repartitionById(n_models, pmod(F.hash("text"), lit(n_models)))
            .sortWithinPartitions(random_sort_key(seed, "text"))
        )
        tokenized = examples.select(text.token_pieces("text").alias("pieces"), "spans")
        examples = checkpoint(
            tokenized.mapInArrow(_compress_batches, "examples binary")
        )
        for start_epoch in range(0, passes, _EPOCHS_PER_SYNC):
            local_epochs = min(_EPOCHS_PER_SYNC, passes - start_epoch)
            is_last = start_epoch + local_epochs == passes
            tagger = tagger._improve(
                examples, local_epochs, seed + start_epoch, is_last
            )
        return tagger

    def _improve(
        self, examples: DataFrame, passes: int, seed: int, is_last: bool
    ) -> "Tagger":
        """Train on each partition for ``passes`` epochs, then apply the averaged updates."""
        broadcast_model = self._broadcast(examples.sparkSession)
        mean_updates = compute_mean_updates(
            examples,
            lambda batches: broadcast_model.value._study(
                _decompress_batches(batches), passes, seed, is_last
            ),
        )
        broadcast_model.destroy()
        weights = np.zeros(_TAGS_PER_ROW << self.settings.slot_bits, np.float32)
        is_set = np.zeros(len(weights), bool)
        losses = self.training.losses
        weights[self.places], is_set[self.places] = self.values, True
        for updated_indices, mean in mean_updates:
            if updated_indices[0] < 0:
                losses = losses + mean.tolist()
            else:
                weights[updated_indices] += mean
                is_set[updated_indices] = True
        indices = np.flatnonzero(is_set)
        training = self.training._replace(losses=losses)
        return replace(self, places=indices, values=weights[indices], training=training)

    def _study(
        self, batches: list[pa.RecordBatch], passes: int, seed: int, is_last: bool
    ) -> Iterator[pa.RecordBatch]:
        """Train on one partition. Yield the weight deltas, then the losses at negative indices.

        Only the rows for this partition's features are copied from the worker's table, so task
        cost does not depend on how many weights the full corpus has populated.
        """
        if not batches:
            return
        tokens, tags = (
            c.combine_chunks() for c in pa.Table.from_batches(batches).columns
        )
        tags = tags.flatten().dictionary_encode()
        gold = (
            pc.index_in(tags.dictionary, pa.array(self.tags))
            .take(tags.indices)
            .to_numpy()
        )
        chunks = vectors.split_list_batch(tokens)
        slots = np.concatenate(
            [_hash_features(chunk, self.settings.slot_bits) for chunk in chunks]
        )

        local = _LocalWeights(self._table, slots, gold, len(self.tags))
        rng = np.random.default_rng(seed)
        grad_sq_sum = np.zeros(len(local.rows), np.float32)
        losses = np.zeros(passes)
        for epoch in range(passes):
            for start in rng.permutation(range(0, len(gold), _WORDS_PER_STEP)):
                token_slice = slice(start, start + _WORDS_PER_STEP)
                losses[epoch] += _train_step(local, grad_sq_sum, token_slice, rng)
        if is_last:
            _train_transitions(local, _get_lengths(tokens), rng)

        (indices, deltas), column_names = local.changes(), ["place", "amount", "share"]
        yield pa.record_batch([indices, deltas, np.ones(len(indices))], column_names)
        yield pa.record_batch(
            [np.arange(-passes, 0), losses, np.full(passes, len(gold) + 0.0)],
            column_names,
        )

    def spans(self, column: ColumnOrName) -> Column:
        """Extract a text's entities as an array of ``(start_char, end_char, label, value)``.

        The model is broadcast, and each worker builds its weight table once.
        """
        broadcast_model = self._broadcast(SparkSession.active())

        @arrow_udf(
            "array<struct<start_char: int, end_char: int, label: string, value: string>>"
        )
        def extract_spans(pieces: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                map(broadcast_model.value._tag, vectors.split_list_batch(pieces))
            )

        return extract_spans(text.token_pieces(column))

    def mentions(self, texts: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return one row per entity in ``text``, with the ``keys`` of its source row."""
        return texts.select(*keys, inline(self.spans("text"))).select(
            *keys, *MENTION_COLUMNS
        )

    def _best_tags(self, texts: pa.Array) -> np.ndarray:
        weights, n_tags = self._table, len(self.tags)
        slots = _hash_features(texts, self.settings.slot_bits)
        tags = []
        n_tokens = min(_WORDS_PER_CHUNK, _SCORES_PER_CHUNK // n_tags + 1)
        for chunk, lengths in _batch_texts(_get_lengths(texts), n_tokens):
            rows = (
                _rows(weights, slots[chunk].T, tag)
                for tag in range(0, n_tags, _TAGS_PER_ROW)
            )
            scores = np.hstack(
                [sum(weights.take(idx, axis=0) for idx in block) for block in rows]
            )
            # The tagger is not trained on small talk, so require an entity tag to beat the
            # outside tag by the training margin.
            scores[:, 0] += _MARGIN
            tags.append(
                viterbi.best_tags(scores[:, :n_tags], lengths, self.transitions)
            )
        return np.concatenate(tags)

    def _tag(self, texts: pa.Array) -> pa.Array:
        tags = self._best_tags(texts)
        pieces = texts.flatten()
        text_ids = pc.list_parent_indices(texts).to_numpy()
        first, last, label_ids = _find_spans(tags)

        joined = pc.binary_join(
            vectors.to_lists(pieces.filter(tags > 0), last - first + 1), ""
        )
        values = pc.utf8_ltrim(joined, text.WHITE_SPACE)
        offsets = np.append(0, np.cumsum(pc.utf8_length(pieces).to_numpy()))
        ends = offsets[last + 1] - offsets[np.searchsorted(text_ids, text_ids[first])]
        fields = {
            "start_char": pa.array(
                ends - pc.utf8_length(values).to_numpy(), pa.int32()
            ),
            "end_char": pa.array(ends, pa.int32()),
            "label": pa.array(self.labels, pa.string()).take(label_ids),
            "value": values,
        }
        entities = pa.StructArray.from_arrays(fields.values(), list(fields))
        return vectors.to_lists(
            entities, np.bincount(text_ids[first], minlength=len(texts))
        )

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the weights, labels, settings and training summary."""
        arrays = {"places": self.places, "values": self.values}
        details = {
            "settings": asdict(self.settings),
            "training": self.training._asdict(),
        }
        save_weights(spark, folder, arrays, labels=self.labels, **details)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Tagger":
        """Load a tagger from a folder written by ``save``."""
        arrays, details = load_weights(spark, folder)
        indices = arrays["places"].astype(np.int64)
        values = arrays["values"].astype(np.float32)
        settings = TaggerSettings(**details["settings"])
        training = TrainingSummary(**details["training"])
        return cls(details["labels"], settings, indices, values, training)


class _PackedTagger(Tagger):
    """A tagger packed for broadcast: ``places`` is a bitmask, so it is at most about table size."""

    def _fill(self, weights: np.ndarray) -> None:
        """Fill the table and release ``values``, so worker memory does not grow with density."""
        weights[np.unpackbits(self.places).view(bool)] = self.values
        object.__setattr__(self, "values", np.empty(0, np.float32))
