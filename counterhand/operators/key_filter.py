"""A Bloom filter that drops rows with unmatched keys before a shuffle, for any number of keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

N_BUCKETS = 1 << 18


class KeyBloomFilter:
    """A blocked Bloom filter on a table's ``keys``. Each key sets a few bits of a 64-bit bucket.

    There is at most one row per bucket, so the filter can always be broadcast. It has no false
    negatives, and a false positive rate of about 0.5% at a million keys. Each bucket also stores
    the SQL aggregates ``extra_aggs``, computed over its rows.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], *extra_aggs: str):
        key_hash = f"xxhash64({', '.join(keys)})"
        bit_positions = (
            f"int(shiftright({key_hash}, {shift}) & 63)" for shift in (40, 46, 52, 58)
        )
        self._bits = " | ".join(
            f"shiftleft(1L, {position})" for position in bit_positions
        )
        self._bucket = f"pmod({key_hash}, {N_BUCKETS}) AS bucket"
        aggregates = map(expr, [f"bit_or({self._bits}) AS bits", *extra_aggs])
        self._buckets = broadcast(df.groupBy(expr(self._bucket)).agg(*aggregates))

    def apply(self, df: DataFrame, exempt: str | None = None) -> DataFrame:
        """Keep rows that pass the filter or the SQL predicate ``exempt``; add bucket aggregates."""
        how = "left" if exempt else "inner"
        probed = df.selectExpr("*", self._bucket).join(self._buckets, "bucket", how)
        predicate = f"{exempt or 'false'} OR ({self._bits}) & ~bits = 0"
        return probed.filter(predicate).drop("bucket", "bits")
