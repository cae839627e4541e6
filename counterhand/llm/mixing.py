"""Mix sources to target weights and split the result into shuffled shards using DataFrames.

Each source is a stream of words: its documents in a seeded random order, repeated if necessary. The
stream is split into as many blocks as its target requires. A splitting tree distributes these
quotas across shards, and each shard samples its own range of the permuted blocks and shuffles them.
The mix contains the parts of each document that the sampled blocks cover. Planning uses only keys
and sizes; texts are joined in at the end.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    sequence,
    when,
    xxhash64,
)

from counterhand.functions.draws import DEFAULT_SEED, draw
from counterhand.llm.columns import (
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
    words,
)
from counterhand.llm.running_sums import add_exclusive_prefix_sum
from counterhand.llm.splitting_tree import split_quotas
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.skew import number_rows
from counterhand.sources.storage import checkpoint

# A prime larger than any quota, so multiplying by it modulo the quota is a permutation.
_STRIDE = 1_000_000_000_000_000_003
_DRAWS_PER_ROW = 1024


@dataclass(frozen=True)
class MixtureSettings:
    """The mix is ``volume`` times the corpus size, with up to ``max_epochs`` uses per document."""

    volume: float = 1.0
    max_epochs: int = 3
    n_shards: int = 16
    block_words: int = 2048
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class MixPlan:
    """The layout of a mix, without texts. Both tables use ``document``, which includes ``doc_id``.

    ``documents`` has each document's ``size`` in words and its source's ``source_size`` and
    ``target``. ``pieces`` has one row per document, ``epoch`` and overlapping block: ``n_words``
    words starting at ``first_word``, assigned to a ``position`` in a ``shard``.
    """

    documents: DataFrame
    pieces: DataFrame


def _source_key() -> Column:
    """Return a non-null join key for the source that sorts by code point, nulls last."""
    return coalesce(concat(lit("0"), col("source").cast("string")), lit("1"))


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sorted sources, nulls last."""
    sources = docs.select("source").distinct().withColumn("key", _source_key())
    weight = get(lit([float(w) for w in cycle]), (col("ord") % len(cycle)).cast("int"))
    return number_rows(sources, None, ["key"]).select("source", weight.alias("weight"))


def _allocate_targets(sources: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Allocate the volume by weight, iteratively redistributing any excess over source capacity."""
    capacity = settings.max_epochs * col("source_size")
    weight = col("weight")
    is_capped, prev_n_capped = lit(False), -1
    while True:
        n_capped, total_words, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum("source_size"),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        share = (
            (settings.volume * (total_words or 0) - (capped_words or 0))
            * weight
            / (uncapped_weight or 1.0)
        )
        if n_capped <= prev_n_capped or not uncapped_weight:
            target = when(is_capped, capacity).otherwise(least(share, capacity))
            return sources.withColumn("target", target)
        is_capped = share > capacity
        prev_n_capped = n_capped


def _compute_source_quotas(
    doc_sizes: DataFrame, weights: DataFrame, settings: MixtureSettings
) -> DataFrame:
    source_sizes = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), count("*").alias("n")
    )
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    max_weights = valid_weights.groupBy(_source_key().alias("source")).agg(
        F.max("weight").alias("weight")
    )
    sources = checkpoint(
        source_sizes.join(max_weights, "source", "left").fillna({"weight": 0})
    )
    quota_expr = (
        f"(length + {settings.block_words - 1}) DIV {settings.block_words} AS quota"
    )
    return _allocate_targets(sources, settings).selectExpr(
        "*", "bigint(round(target)) AS length", quota_expr
    )


def _assign_draws_to_shards(sources: DataFrame, settings: MixtureSettings) -> DataFrame:
    """Return the ``shard`` assigned to each ``draw`` from each ``source``."""
    shard_quotas = split_quotas(sources, settings.n_shards, settings.seed)
    last_draw = col("first_draw") + col("n_draws") - 1
    start = col("start")
    draws = sequence(start, least(start + (_DRAWS_PER_ROW - 1), last_draw))
    return (
        shard_quotas.withColumn(
            "start", explode(sequence("first_draw", last_draw, lit(_DRAWS_PER_ROW)))
        )
        .repartition("source", "start")
        .select("source", "shard", explode(draws).alias("draw"))
    )


def _assign_blocks_to_shards(
    sources: DataFrame, settings: MixtureSettings
) -> DataFrame:
    """Return each sampled ``block`` of a ``source`` with its ``shard`` and word offset in it.

    Draws are mapped to blocks by an affine permutation modulo the source's quota.
    """
    block_words = settings.block_words
    shift = draw(col("quota"), settings.seed, "blocks", "source")
    block = (col("draw").cast("decimal(18, 0)") * _STRIDE + shift) % col("quota")
    quotas = sources.select("source", "quota", "length")
    sampled_blocks = (
        lookup_join(
            _assign_draws_to_shards(sources, settings),
            quotas,
            "source",
            "draw",
            count="quota",
        )
        .select("source", "shard", "length", block.cast("long").alias("block"))
        .withColumn(
            "n_words", expr(f"least({block_words}, length - block * {block_words})")
        )
        .withColumn("place", xxhash64(lit(settings.seed), "shard", "source", "block"))
    )
    block_offsets = add_exclusive_prefix_sum(
        sampled_blocks, "shard", ["place", "source", "block"], "n_words"
    )
    return block_offsets.selectExpr(
        "source", "block", "shard", "n_words", "before AS block_position"
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixtureSettings = MixtureSettings()
) -> MixPlan:
    """Assign document word ranges to shard positions. ``weights`` has ``source`` and ``weight``.

    Every source meets its target word count exactly, and each shard's positions are contiguous
    from 0. A very long text spans multiple blocks.

    A null source is treated like any other. Sources without a positive, finite weight contribute
    nothing; if a source has several weights, the largest is used. Texts that are null or have no
    words are never sampled. Rows are deduplicated on id, source and text, and ids may be null.
    Empty input returns an empty plan, and other columns are ignored. The plan depends on the seed,
    not on row order: hash ties are broken by ascending id or block.
    """
    size = F.size(words(text_or_empty())).cast("long").alias("size")
    keys = document_key("source").alias("document"), _source_key().alias("source")
    doc_sizes = checkpoint(docs.select(*keys, size).distinct())
    sources = _compute_source_quotas(doc_sizes, weights, settings)
    with_sort_key = doc_sizes.withColumn(
        "place", xxhash64(lit(settings.seed), "document")
    )
    doc_offsets = add_exclusive_prefix_sum(
        with_sort_key, "source", ["place", "document"], "size"
    )
    documents = checkpoint(
        lookup_join(doc_offsets, sources, "source", "document", count="n")
    )

    block_words = settings.block_words
    pieces = (
        documents.withColumn("epoch", explode(lit(list(range(settings.max_epochs)))))
        .withColumn("start", expr("epoch * source_size + before"))
        .filter("size > 0 AND start < length")
        .selectExpr(
            "*",
            f"explode(sequence(start DIV {block_words}, (start + size - 1) DIV {block_words})) block",
        )
        .join(
            _assign_blocks_to_shards(sources, settings).hint("merge"),
            ["source", "block"],
        )
        .selectExpr(
            "*",
            f"block * {block_words} - start AS lead",
            "greatest(lead, 0) AS first_word",
        )
        .selectExpr(
            "document",
            "size",
            "epoch",
            "first_word",
            "least(lead + n_words, size) - first_word AS n_words",
            "shard",
            "block_position + first_word - lead AS position",
        )
    )
    return MixPlan(
        documents.select("document", "size", "source_size", "target"), pieces
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixtureSettings = MixtureSettings(),
    annotate: bool = True,
) -> DataFrame:
    """Apply ``plan_mix`` to whole documents: one row per use, placed by the document's middle word.

    Each source is therefore within half a document of its target. With ``annotate``, ``shard`` and
    ``epoch`` are added, overwriting input columns with those names, and rows are sorted in mix
    order. Otherwise rows are left unsorted, for callers that do their own sharding.
    """
    pieces = plan_mix(docs, weights, settings).pieces
    midpoint_pieces = pieces.filter("size DIV 2 - first_word BETWEEN 0 AND n_words - 1")
    unique_docs = pack_columns(docs, document=document_key("source")).dropDuplicates(
        ["document"]
    )
    mixed_docs = unique_docs.join(midpoint_pieces, "document")
    if not annotate:
        return mixed_docs.select("row.*")
    return unpack_columns(
        mixed_docs.orderBy("shard", "position"), shard="shard", epoch="epoch"
    )
