"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Documents with identical shingle sets collapse into one node, so copies add no comparisons.
2. Nodes that share a MinHash band share an LSH bucket. Each member is compared only with the
   bucket's hub, using full shingle sets. This forms a star graph with one edge per member.
3. A star misses pairs that are similar to each other but not to the hub. Members of buckets that
   still span several components are therefore rebucketed by their rarest shingles (prefix
   filtering), which provably loses no edges. Hub comparisons repeat on these buckets until each is
   empty or a single component.
4. Pages generated from the same template have no rare shingles, so they pair with many hubs. Their
   parity bitmaps are compared inside the join, and texts are fetched only for the candidate edges
   that pass this filter.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_xor,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    greatest,
    isnotnull,
    least,
    max_by,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from counterhand.functions.draws import DEFAULT_SEED, draw
from counterhand.llm.batches import bounded, to_hash_list_array
from counterhand.llm.bloom import BloomFilterSettings, might_contain
from counterhand.llm.columns import pack_columns
from counterhand.llm.components import connected_components
from counterhand.llm.minhash import MinHash
from counterhand.llm.parities import min_symmetric_difference, parity_bitmaps
from counterhand.operators.hot_keys import lookup_join, salted_look_up
from counterhand.sources.storage import checkpoint

_HUB_GROWTH = 16
_HUB_SAMPLING_RANGE = 1 << 40


@dataclass(frozen=True)
class SimilaritySettings:
    """Documents are linked if their shingle Jaccard similarity is at least ``min_share`` per cent.

    ``bitmap_longs`` affects only performance. Each long prunes comparisons for about 50 words of a
    template.
    """

    min_share: int = 75
    minhash: MinHash = MinHash()
    filters: BloomFilterSettings = BloomFilterSettings()
    bitmap_longs: int = 32

    def is_reached(
        self, overlap: Column | int, total_size: Column | int
    ) -> Column | bool:
        """Check whether two sets with this overlap and sum of sizes meet the threshold."""
        return (100 + self.min_share) * overlap >= self.min_share * total_size


def _sketch_documents(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            shingle_sets = minhash.shingle_sets(batch["text"])
            buckets = minhash.buckets(minhash.signatures(shingle_sets))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "digest": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "buckets": to_hash_list_array(
                        np.arange(len(shingle_sets) + 1) * minhash.bands,
                        buckets.ravel(),
                    ),
                }
            )

    return docs.mapInArrow(
        sketch_batches,
        "doc_id long, n_shingles long, digest binary, buckets array<long>",
    )


def _assign_node_ids(sketches: DataFrame) -> DataFrame:
    """Add each row's ``node``: the smallest id among the documents with the same shingles."""
    is_linkable = (col("n_shingles") > 0) & isnotnull("doc_id")
    by_digest = sketches.filter(is_linkable).groupBy("digest")
    node_ids = by_digest.agg(F.min("doc_id").alias("node"), F.count("*").alias("n"))
    # Key unlinkable rows by id to avoid skew; otherwise all empty texts land in one partition.
    fallback_key = col("doc_id").cast("string").cast("binary")
    keyed = sketches.withColumn(
        "digest", when(is_linkable, col("digest")).otherwise(fallback_key)
    )
    joined = lookup_join(
        keyed, checkpoint(node_ids.filter("n > 1")), "digest", "doc_id", "left", "n"
    )
    return joined.selectExpr(
        "doc_id", "n_shingles", "buckets", "coalesce(node, doc_id) AS node"
    )


def _find_shared_buckets(nodes: DataFrame) -> DataFrame:
    """Return the members of multi-node buckets, each with its bucket's initial ``hub``."""
    members = nodes.select("node", "n_shingles", explode("buckets").alias("bucket"))
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("hub"), F.count("*").alias("n")
    )
    shared_buckets = checkpoint(buckets.filter("n > 1"))
    return salted_look_up(members, shared_buckets, "bucket", "node", count="n").drop(
        "n"
    )


def _fetch_member_texts(
    docs: DataFrame, members: DataFrame, filters: BloomFilterSettings
) -> DataFrame:
    """Return the members' texts. A Bloom filter drops most other texts before the shuffle."""
    nodes = checkpoint(members.select("node").distinct())
    bloom_filter = filters.seen_once(
        nodes.select(xxhash64("node").alias("hash")), nodes.count()
    )
    broadcast_filter = docs.sparkSession.sparkContext.broadcast(bloom_filter.folded())

    @arrow_udf("boolean")
    def may_be_member(hashes: pa.Array) -> pa.Array:
        return pa.array(might_contain(broadcast_filter.value, hashes.to_numpy()))

    # Mark the UDF nondeterministic so Spark does not copy the filter to the other side of the join.
    candidates = docs.toDF("node", "text").filter(
        may_be_member.asNondeterministic()(xxhash64("node"))
    )
    return candidates.join(nodes, "node", "semi").distinct()


def _confirmed(
    edges: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return the ``hub``-``node`` edges whose full, unhashed shingle sets meet the threshold."""
    shingle_words = similarity.minhash.shingle_words

    def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4)
        def get_shingles(text: bytes) -> set[tuple[bytes, ...]]:
            words = text.lower().split()
            return set(
                zip(*(words[shift:] for shift in range(min(shingle_words, len(words)))))
            )

        def is_similar(text: bytes, hub_text: bytes) -> bool:
            a, b = get_shingles(text), get_shingles(hub_text)
            return bool(a) and similarity.is_reached(len(a & b), len(a) + len(b))

        for batch in bounded(batches):
            mask = map(
                is_similar, batch["text"].to_pylist(), batch["hub_text"].to_pylist()
            )
            yield batch.select(["node", "hub"]).filter(list(mask))

    edges = checkpoint(edges.select("hub", "node").distinct())
    binary_texts = texts.filter(isnotnull("text")).withColumn(
        "text", col("text").cast("binary")
    )
    pairs = lookup_join(
        edges, binary_texts.toDF("hub", "hub_text"), "hub", "node"
    ).join(binary_texts, "node")
    return pairs.mapInArrow(verify_pairs, "node long, hub long")


def _find_unresolved_members(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return the members of buckets that span several components, each with its ``root``.

    ``main`` is the component with the most members in the bucket, ``n_others`` counts the members
    outside it, and ``smallest`` is the member with the fewest shingles.
    """
    joined = members.drop("root", "main", "n", "n_others", "smallest").join(
        roots, "node", "left"
    )
    labelled = checkpoint(joined.withColumn("root", coalesce("root", "node")))
    bucket_stats = (
        labelled.groupBy("bucket", "root")
        .agg(
            F.count("*").alias("in_root"),
            F.min(struct("n_shingles", "node")).alias("least"),
        )
        .groupBy("bucket")
        .agg(
            max_by("root", "in_root").alias("main"),
            F.sum("in_root").alias("n"),
            (F.sum("in_root") - F.max("in_root")).alias("n_others"),
            F.min("least").node.alias("smallest"),
        )
    )
    unresolved_buckets = checkpoint(bucket_stats.filter("n_others > 0"))
    return checkpoint(
        lookup_join(labelled, unresolved_buckets, "bucket", "node", count="n")
    )


def _bucket_by_rare_shingles(
    nodes: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Assign nodes, which must have ``root`` and ``text``, to a ``bucket`` per rare shingle.

    Applies prefix filtering to a node's shingles that also occur in another component, rarest
    first. If a candidate shares none before a given shingle, the overlap is at most ``rest``, the
    number of shingles from that one on. Once this is too small to meet the threshold, later
    shingles need no bucket, so a common passage only buckets texts that contain little else.
    Shingles that occur in the same nodes, such as those of one passage, share a bucket. Each row
    includes its node's ``bitmap``.
    """

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches):
            shingle_sets = similarity.minhash.shingle_sets(batch["text"])
            hashes = to_hash_list_array(
                np.cumsum([0, *map(len, shingle_sets)]), np.concatenate(shingle_sets)
            )
            bitmaps = parity_bitmaps(shingle_sets, similarity.bitmap_longs)
            with_shingles = batch.select(["node", "root"]).append_column(
                "shingles", hashes
            )
            yield with_shingles.append_column("bitmap", bitmaps)

    schema = "node long, root long, shingles array<long>, bitmap array<long>"
    shingled_nodes = checkpoint(nodes.mapInArrow(shingle_batches, schema))
    size_expr = "bigint(size(shingles)) AS n_shingles"
    shingles = shingled_nodes.selectExpr(
        "node", "root", size_expr, "explode(shingles) AS bucket"
    )
    shingle_stats = shingles.groupBy("bucket").agg(
        (F.min("root") != F.max("root")).alias("is_common"),
        F.count("*").alias("n"),
        F.min("n_shingles").alias("fewest"),
        bit_xor(xxhash64("node")).alias("holders"),
    )
    shared_stats = checkpoint(shingle_stats.filter("is_common"))
    shared_shingles = salted_look_up(
        shingles, shared_stats, "bucket", "node", count="n"
    )
    by_frequency_desc = sort_array(
        collect_list(struct("n", "holders", "fewest")), asc=False
    )
    min_total_size = col("n_shingles") + greatest("fewest", "rest")
    return (
        shared_shingles.groupBy("node", "n_shingles")
        .agg(by_frequency_desc.alias("ordered"))
        .join(
            shingled_nodes.selectExpr("node", size_expr, "bitmap"),
            ["node", "n_shingles"],
        )
        .selectExpr(
            "node",
            "n_shingles",
            "bitmap",
            "posexplode(ordered) AS (n_commoner, shingle)",
        )
        .selectExpr(
            "node", "n_shingles", "bitmap", "shingle.*", "n_commoner + 1L AS rest"
        )
        .filter(similarity.is_reached(col("rest"), min_total_size))
        .groupBy("node", "n_shingles", "bitmap", col("holders").alias("bucket"))
        .agg(F.max("rest").alias("rest"))
    )


def _build_candidate_edges(
    members: DataFrame, is_hub: Column, similarity: SimilaritySettings
) -> DataFrame:
    """Pair each hub with the bucket members in other components that could meet the threshold."""
    hubs = members.filter(is_hub).selectExpr(
        "bucket", "n", "node AS hub", "struct(root, n_shingles, rest, bitmap) AS of_hub"
    )
    max_overlap = least("rest", "of_hub.rest")
    total_size = expr("n_shingles + of_hub.n_shingles")
    is_new_pair = expr("root != of_hub.root") & (~is_hub | expr("hub < node"))
    pairs = lookup_join(members.drop("n"), hubs, "bucket", "node", count="n")
    min_difference = min_symmetric_difference("bitmap", "of_hub.bitmap")
    passes_bitmap_filter = similarity.is_reached(
        shiftright(total_size - min_difference, 1), total_size
    )
    return pairs.filter(
        is_new_pair
        & similarity.is_reached(max_overlap, total_size)
        & passes_bitmap_filter
    )


def _cluster_bucket_members(
    members: DataFrame, texts: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Cluster bucket members by comparing them with hubs, removing the hubs after each round."""
    non_hubs = members.filter("node != hub")
    roots = connected_components(_confirmed(non_hubs, texts, similarity))
    unresolved = _find_unresolved_members(non_hubs, roots).select("node", "root")
    if unresolved.isEmpty():
        return roots
    remaining = _bucket_by_rare_shingles(
        unresolved.distinct().join(texts, "node"), similarity
    )
    for step in count(1):
        if (remaining := _find_unresolved_members(remaining, roots)).isEmpty():
            return roots
        is_outside_main = expr("root != main")
        random_value = (
            draw(_HUB_SAMPLING_RANGE, DEFAULT_SEED, f"hubs {step}", "node")
            / _HUB_SAMPLING_RANGE
        )
        is_sampled = is_outside_main & (
            random_value * col("n_others") < _HUB_GROWTH**step
        )
        is_hub = is_sampled | expr("node = smallest")
        edges = _confirmed(
            _build_candidate_edges(remaining, is_hub, similarity), texts, similarity
        )
        roots = connected_components(edges.union(roots))
        remaining = remaining.filter(~is_hub)
        if remaining.filter(is_outside_main).isEmpty():
            return roots


def find_duplicate_clusters(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept.
    Texts are compared in full, split on ASCII whitespace and ignoring ASCII case.

    Texts that are null or have no words are never linked. Neither are rows with a null id, which
    get a null component and are kept. Duplicate rows get identical results, and different texts
    with the same id are linked through that id. The threshold is inclusive. Empty input returns no
    rows, and other columns are ignored.
    """
    docs = docs.select(col("doc_id").cast("long"), "text")
    doc_nodes = checkpoint(
        _assign_node_ids(checkpoint(_sketch_documents(docs, similarity.minhash)))
    )
    members = checkpoint(
        _find_shared_buckets(doc_nodes.filter("n_shingles > 0 AND node = doc_id"))
    )
    texts = checkpoint(_fetch_member_texts(docs, members, similarity.filters))
    roots = _cluster_bucket_members(members, texts, similarity)
    component_id = coalesce("root", "node")
    # All copies of a text share one node, so the join key can be heavily skewed.
    return lookup_join(doc_nodes, roots, "node", "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("doc_id")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one unchanged row per ``find_duplicate_clusters`` cluster and one per null-id text."""
    duplicate_ids = (
        find_duplicate_clusters(docs, similarity).filter("NOT kept").select("doc_id")
    )
    packed_docs = pack_columns(docs, doc_id="doc_id", content=xxhash64("text"))
    return (
        packed_docs.join(duplicate_ids, "doc_id", "anti")
        .dropDuplicates(["doc_id", "content"])
        .select("row.*")
    )
