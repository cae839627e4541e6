"""A trie of dictionary phrases, traversed with joins that extend only matching prefixes.

Nodes are stored at depths of 1, 2, 4 and 8 tokens. A node lists the lengths of the phrases that end
at or after its depth but before the next, and traversal stops at the first missing node. A final
join checks whether a full phrase ends at each candidate length.

Each depth's nodes are stored in a blocked Bloom filter with a bounded number of 64-bit buckets, so
the trie can always be broadcast. It has no false negatives, and with a few nodes per bucket its
false positive rate is about 1%.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, explode, expr, lit, size

from counterhand.sources.storage import checkpoint

# Sized for a few million phrases. Beyond that, all are still found but false positives increase.
BUCKETS_PER_DEPTH = 1 << 18

_DEPTHS = (1, 2, 4, 8)
# Sentinel depth under which full phrases are indexed.
_FULL_PHRASE_DEPTH = 0
_BLOOM_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(node, {shift}) & 63))" for shift in (40, 46, 52, 58)
)
_IS_NODE_EXPR = f"({_BLOOM_MASK_EXPR}) & ~bits = 0"


class PhraseTrie:
    """The trie of a normalised dictionary.

    A ``shallow`` trie stops after the first token. That is enough as a prefilter for a broadcast
    dictionary, where a false positive costs one probe and no shuffle.
    """

    def __init__(
        self,
        dictionary: DataFrame,
        shallow: bool = False,
        n_buckets: int = BUCKETS_PER_DEPTH,
    ):
        self._shallow = shallow
        self._n_buckets = n_buckets
        depths = [1] if shallow else [_FULL_PHRASE_DEPTH, *_DEPTHS]
        nodes = (
            dictionary.selectExpr("split(phrase, ' ') AS words")
            .select(
                "words", size("words").alias("n"), explode(lit(depths)).alias("depth")
            )
            .filter("depth <= n")
            .selectExpr(
                "*",
                f"xxhash64(slice(words, 1, IF(depth = {_FULL_PHRASE_DEPTH}, n, depth))) AS node",
            )
        )
        ends_before_next_depth = f"n < 2 * depth OR depth = {depths[-1]}"
        buckets = nodes.groupBy(expr(self._bucket("depth"))).agg(
            expr(f"bit_or({_BLOOM_MASK_EXPR}) AS bits"),
            expr(f"collect_set(IF({ends_before_next_depth}, n, NULL)) AS endings"),
        )
        self._buckets = broadcast(buckets if shallow else checkpoint(buckets))

    def walk(self, tokenised: DataFrame) -> DataFrame:
        """Return one row per candidate phrase in ``words``, with start ``pos`` and length ``n``."""
        input_columns = tokenised.columns
        starts = tokenised.selectExpr("*", "posexplode_outer(words) AS (pos, word)")
        prefixes = self._probe(starts, 1, "xxhash64(word)", "inner").filter(
            _IS_NODE_EXPR
        )
        prefixes = prefixes.selectExpr(
            *input_columns, "pos", "true AS lives", "endings AS lengths"
        )
        for depth in () if self._shallow else _DEPTHS[1:]:
            node_hash = f"IF(lives, xxhash64(slice(words, pos + 1, {depth})), NULL)"
            prefixes = (
                self._probe(prefixes, depth, node_hash, "left")
                .selectExpr(
                    *input_columns,
                    "pos",
                    f"{_IS_NODE_EXPR} AS lives",
                    "lengths",
                    "endings",
                )
                .withColumn(
                    "lengths", expr("IF(lives, concat(lengths, endings), lengths)")
                )
                .drop("endings")
            )
        candidates = prefixes.selectExpr(
            *input_columns, "pos", "explode_outer(lengths) AS n"
        )
        candidates = candidates.filter("pos + n <= size(words)")
        if self._shallow:
            return candidates
        probed = self._probe(
            candidates,
            _FULL_PHRASE_DEPTH,
            "xxhash64(slice(words, pos + 1, n))",
            "inner",
        )
        return probed.filter(_IS_NODE_EXPR).select(*candidates.columns)

    def _bucket(self, depth: int | str) -> str:
        return f"{depth} * {self._n_buckets}L + pmod(node, {self._n_buckets}) AS bucket"

    def _probe(self, df: DataFrame, depth: int, node_hash: str, how: str) -> DataFrame:
        keyed = df.selectExpr("*", f"{node_hash} AS node").selectExpr(
            "*", self._bucket(depth)
        )
        return keyed.join(self._buckets, "bucket", how)
