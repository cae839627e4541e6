"""Detect benchmark items in documents with MinHash containment search, using the DataFrame API.

A short item and a long document that quotes it have a Jaccard similarity near 0, so fixed-length
signatures would almost never match. Sketches are therefore adapted to the input size:

1. Items are partitioned into size classes by shingle count, and an item's sketch is its smallest
   hashes (bottom-k). The size class bounds how many of them a containing document can be missing.
2. Slightly more hashes than that bound are probed, choosing those shared by the fewest items. This
   keeps boilerplate such as "which of the following statements" from generating candidates.
3. A size class's ceiling is its largest probe hash. A document's sketch is its hashes up to the
   ceilings of the classes small enough to fit in it, so the sketch grows with the text.
4. Document-item pairs whose sketches share enough hashes are verified by exact shingle comparison.

An item shorter than the shingle width becomes a single shorter shingle, in a separate partition.
"""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    expr,
    flatten,
    floor,
    get,
    greatest,
    inline,
    isnotnull,
    least,
    length,
    lit,
    log2,
    lower,
    min_by,
    octet_length,
    pmod,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from counterhand.functions.arrays import let
from counterhand.llm.columns import (
    document_key,
    pack_columns,
    unpack_columns,
    text_or_empty,
)
from counterhand.operators.hot_keys import fits_broadcast, lookup_join
from counterhand.sources.storage import checkpoint

# Scripts without spaces, where a character counts as a word: Thai, Lao, Burmese, Khmer, Kana, Han.
_UNSPACED_SCRIPTS = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF"
    r"\x{20000}-\x{3FFFF}"
)
_WORD = r"[\p{L}\p{M}\p{N}]+"
_SIZE_CLASSES = 32
_ITEMS_PER_ROW = 64


@dataclass(frozen=True)
class ContainmentSettings:
    """Settings for containment search.

    A document contains an item if it has at least ``min_share`` percent of the item's distinct
    shingles. A pair is verified once ``min_hits`` probes match. There are no false negatives for
    full quotations or for items with up to ``sketch_size`` shingles. For a longer item exactly at
    the threshold, the false negative probability is at most ``miss_probability``.
    """

    shingle_words: int = 5
    min_share: int = 75
    min_hits: int = 2
    sketch_size: int = 64
    miss_probability: float = 1e-9
    max_broadcast_bytes: int = 64 << 20

    def most_missing(self, n_shingles: int) -> int:
        """Return how many sketch hashes may be missing for a contained item of up to ``n_shingles``."""
        k, share = self.sketch_size, self.min_share / 100
        binomial_pmf = (
            math.comb(k, j) * share**j * (1 - share) ** (k - j) for j in range(k + 1)
        )
        min_matches = sum(
            cdf <= self.miss_probability for cdf in accumulate(binomial_pmf)
        )
        return min(n_shingles * (100 - self.min_share) // 100, k - min_matches)


def _tokenize_text() -> Column:
    """Split the text into lowercase words, dropping punctuation."""
    text = lower(text_or_empty())
    is_ascii = length(text_or_empty()) == octet_length(text_or_empty())
    spaced = when(is_ascii, text).otherwise(
        regexp_replace(text, f"[{_UNSPACED_SCRIPTS}]", " $0 ")
    )
    return regexp_extract_all(spaced, lit(_WORD), 0)


def _build_shingles(
    words: Column, width: int, combine: Callable[..., Column] = partial(concat_ws, " ")
) -> Column:
    """Build shingles of ``width`` words.

    Shorter non-empty input gives one shingle, the same as if ``width`` equalled its length.
    """
    starts = sequence(lit(0), greatest(size(words) - width, lit(0)))
    shingles = transform(
        starts, lambda i: combine(*(get(words, i + k) for k in range(width)))
    )
    return when(size(words) > 0, shingles).otherwise(array())


def _shingle_items(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    tokenized = (
        items.select("item_id", "text").distinct().withColumn("words", _tokenize_text())
    )
    words = col("words")
    width = settings.shingle_words
    shingled = checkpoint(
        tokenized.select(
            struct("item_id", xxhash64("text").alias("content")).alias("item"),
            least(size(words), lit(width)).alias("width"),
            array_distinct(_build_shingles(words, width)).alias("shingles"),
            array_distinct(_build_shingles(words, width, xxhash64)).alias("hashes"),
        )
    )
    n_shingles = size("shingles").cast("long")
    min_shared = ceil(n_shingles * settings.min_share / 100)
    return shingled.filter(n_shingles > 0).withColumns(
        {"n_shingles": n_shingles, "needed": min_shared}
    )


def _build_probes(items: DataFrame, settings: ContainmentSettings) -> DataFrame:
    """Return one row per item and probe ``hash``, with the number of ``hits`` a document needs.

    Size class c holds items with up to 2^c shingles.
    """
    missing_by_class = lit(
        [settings.most_missing(1 << c) for c in range(_SIZE_CLASSES)]
    )
    classified = items.withColumn("size_class", ceil(log2("n_shingles")).cast("int"))
    max_missing = least(
        get(missing_by_class, "size_class"), expr("n_shingles - needed")
    ).alias("missing")
    min_hits = least("needed", lit(settings.min_hits)).alias("hits")
    sketch = explode(F.slice(sort_array("hashes"), 1, settings.sketch_size)).alias(
        "hash"
    )
    sketches = classified.select(
        "item", "width", "size_class", "needed", max_missing, min_hits, sketch
    )
    hash_counts = checkpoint(sketches.groupBy("hash").count())
    rarity_rank = F.row_number().over(
        Window.partitionBy("item").orderBy("count", "hash")
    )
    ranked = lookup_join(
        sketches, hash_counts, "hash", "item", count="count"
    ).withColumn("rarity", rarity_rank)
    return checkpoint(ranked.filter("rarity <= missing + hits"))


def _sketch_documents(docs: DataFrame, classes: Sequence[Row]) -> DataFrame:
    """Return one row per document and sketch hash."""

    def build_sketch(width: int, hashes: Column) -> Column:
        width_classes = (c for c in classes if c.width == width)
        ceilings = array(
            *(when(size(hashes) >= c.needed, c.ceiling) for c in width_classes)
        )
        return let(
            array_max(ceilings),
            lambda max_hash: F.filter(hashes, lambda h: h <= max_hash),
        )

    def sketch_all_widths(words: Column) -> Column:
        widths = {c.width for c in classes}
        sketches = (
            let(_build_shingles(words, w, xxhash64), partial(build_sketch, w))
            for w in widths
        )
        return concat(*sketches) if widths else array().cast("array<long>")

    keyed_docs = docs.select(document_key().alias("document"), "text")
    return keyed_docs.select(
        "document", explode(let(_tokenize_text(), sketch_all_widths)).alias("hash")
    )


def _join_sketches(sketches: DataFrame, index: DataFrame, max_bytes: int) -> DataFrame:
    """Join the document sketches to the probe index.

    If the index is too large to broadcast, a bitmap filters out most hashes before the shuffle.
    """
    if fits_broadcast(index, max_bytes):
        return sketches.join(broadcast(index), "hash")
    word_index = pmod(shiftright("hash", 6), lit(max(max_bytes // 16, 1))).alias("word")
    bit_mask = expr("shiftleft(1L, int(hash & 63))")
    bitmap = index.groupBy(word_index).agg(bit_or(bit_mask).alias("bits"))
    with_bitmap = sketches.select("*", word_index).join(broadcast(bitmap), "word")
    prefiltered = with_bitmap.filter(bit_mask.bitwiseAND(col("bits")) != 0).select(
        "document", "hash"
    )
    return lookup_join(checkpoint(prefiltered), index, "hash", "document")


def _candidates(
    docs: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    probes = _build_probes(items, settings)
    agg_exprs = ("min(needed) AS needed", "max(hash) AS ceiling")
    classes = probes.groupBy("width", "size_class").agg(*map(expr, agg_exprs)).collect()
    index = probes.select("hash", "item", "hits")
    matches = _join_sketches(
        _sketch_documents(docs, classes), index, settings.max_broadcast_bytes
    )
    hit_counts = matches.groupBy("document", "item", "hits").count()
    return checkpoint(hit_counts.filter("count >= hits").select("document", "item"))


def _join_on_document_key(
    docs: DataFrame, lookup: DataFrame, how: str, settings: ContainmentSettings
) -> DataFrame:
    """Join on the document key, broadcasting a small ``lookup`` to avoid shuffling the text."""
    can_broadcast = fits_broadcast(lookup, settings.max_broadcast_bytes)
    return docs.join(broadcast(lookup) if can_broadcast else lookup, "document", how)


def _find_verified_pairs(
    docs: DataFrame, items: DataFrame, settings: ContainmentSettings
) -> DataFrame:
    """Return the verified document-item pairs. Each text is shingled once per batch of items."""
    items = _shingle_items(items, settings)
    candidates = _candidates(docs, items, settings)
    row_number = F.row_number().over(
        Window.partitionBy("document").orderBy("width", "item")
    )
    item_batches = (
        lookup_join(candidates, items.drop("hashes"), "item", "document")
        .withColumn("row_no", floor(row_number / _ITEMS_PER_ROW))
        .groupBy("document", "width", "row_no")
        .agg(expr("collect_list(struct(item, n_shingles, needed, shingles)) AS sought"))
    )

    def shingle_document(words: Column) -> Column:
        widths = range(1, settings.shingle_words + 1)
        return coalesce(
            *(when(col("width") == w, _build_shingles(words, w)) for w in widths)
        )

    texts = docs.select(document_key().alias("document"), "text")
    shared_shingles = array_intersect(
        let(_tokenize_text(), shingle_document), flatten("sought.shingles")
    )
    return checkpoint(
        _join_on_document_key(
            texts, candidates.select("document"), "left_semi", settings
        )
        .dropDuplicates(["document"])
        .join(item_batches, "document")
        .select("document", "sought", shared_shingles.alias("present"))
        .select("document", "present", inline("sought"))
        .withColumn(
            "n_shared", size(array_intersect("present", "shingles")).cast("long")
        )
        .drop("present", "shingles")
        .filter("n_shared >= needed")
        .withColumn("containment", col("n_shared") / col("n_shingles"))
    )


def find_contained_items(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Return one row per document and benchmark item (``item_id``, ``text``) that it contains.

    ``containment`` is exactly ``n_shared`` / ``n_shingles``, counting matches anywhere in the text.

    Documents and items that are null or have no words match nothing; long ones are not truncated.
    An item shorter than a shingle matches wherever its words appear consecutively. Duplicate rows
    count once, but items with the same text and different ids are all reported. Null ids are
    preserved. The result is empty if either input is empty. Other columns are ignored.
    """
    pairs = _find_verified_pairs(docs, items, settings)
    return pairs.select(
        "document.doc_id", "item.item_id", "n_shingles", "n_shared", "containment"
    )


def mark_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Add ``contaminated``, ``n_items``, and the best match's ``item_id`` and ``containment``.

    Ties are broken by the smallest item id. Both best-match columns are null for a clean document.
    Input columns with the same names are replaced. See ``find_contained_items`` for edge cases.
    """
    best_item_id = min_by("item.item_id", struct(-col("containment"), "item.item_id"))
    summary = (
        _find_verified_pairs(docs, items, settings)
        .groupBy("document")
        .agg(
            count("*").alias("n_items"),
            best_item_id.alias("item_id"),
            F.max("containment").alias("highest"),
        )
    )
    return unpack_columns(
        pack_columns(docs, document=document_key()).join(summary, "document", "left"),
        contaminated=isnotnull("n_items"),
        n_items=coalesce("n_items", lit(0)),
        item_id="item_id",
        containment="highest",
    )


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    settings: ContainmentSettings = ContainmentSettings(),
) -> DataFrame:
    """Drop documents matched by ``find_contained_items``. Other rows, even duplicates, are unchanged."""
    contaminated_keys = _find_verified_pairs(docs, items, settings).select("document")
    keyed_docs = pack_columns(docs, document=document_key())
    return _join_on_document_key(
        keyed_docs, contaminated_keys, "left_anti", settings
    ).select("row.*")
