"""A Parquet table partitioned by key hash, so point lookups can use partition pruning."""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from counterhand.sources import storage

MAX_BUCKETS = 1 << 15
# Up to this many keys are pushed down to the Parquet reader, which skips pages within a bucket.
MAX_COLLECTED_KEYS = 256

_BUCKET_COLUMN = "key_bucket"
_LAYOUT = "_layout"


def _bucket(key: str, n_buckets: int) -> Column:
    return pmod(xxhash64(key), lit(n_buckets)).cast("int").alias(_BUCKET_COLUMN)


def collect_distinct_if_small(df: DataFrame) -> list | None:
    """Collect the distinct rows, or return None if there are more than ``MAX_COLLECTED_KEYS``."""
    rows = df.distinct().orderBy(*df.columns).limit(MAX_COLLECTED_KEYS + 1).collect()
    return rows if len(rows) <= MAX_COLLECTED_KEYS else None


@dataclass(frozen=True)
class BucketedTable:
    """A table with one partition per hash bucket of ``key``, sorted by key within each file."""

    rows: DataFrame
    key: str
    n_buckets: int

    @staticmethod
    def write(df: DataFrame, folder: str, key: str, n_rows: int) -> None:
        """Write a table of roughly ``n_rows`` rows. Skewed keys are split across tasks and files.

        Both the bucket count and the bucket size scale with the square root of the row count.
        """
        n_buckets = min(math.isqrt(n_rows) // 8 + 1, MAX_BUCKETS)
        (
            df.select("*", _bucket(key, n_buckets))
            .repartitionByRange(_BUCKET_COLUMN, key, xxhash64(*df.columns))
            .sortWithinPartitions(_BUCKET_COLUMN, key)
            .write.partitionBy(_BUCKET_COLUMN)
            .parquet(folder, mode="overwrite", compression="zstd")
        )
        layout = {"key": key, "n_buckets": n_buckets, "schema": df.schema.jsonValue()}
        storage.write_bytes(
            df.sparkSession, f"{folder}/{_LAYOUT}", json.dumps(layout).encode()
        )

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "BucketedTable":
        """Open a table, listing its files once for all subsequent lookups."""
        layout = json.loads(storage.read_bytes(spark, f"{folder}/{_LAYOUT}"))
        schema = StructType.fromJson(layout["schema"]).add(_BUCKET_COLUMN, "integer")
        return cls(
            spark.read.schema(schema).parquet(folder),
            layout["key"],
            layout["n_buckets"],
        )

    def holding(self, lookup_df: DataFrame) -> DataFrame:
        """Return rows for the keys in ``lookup_df``, possibly with others from the same buckets."""
        keys = lookup_df.select(self.key, _bucket(self.key, self.n_buckets)).dropna()
        df, bucket_rows = self.rows, collect_distinct_if_small(keys)
        if bucket_rows is None:
            bucket_rows = keys.select(_BUCKET_COLUMN).distinct().collect()
        else:
            df = df.filter(col(self.key).isin([key for key, _ in bucket_rows]))
        buckets = ", ".join(str(row[_BUCKET_COLUMN]) for row in bucket_rows) or "NULL"
        return df.filter(f"{_BUCKET_COLUMN} IN ({buckets})").drop(_BUCKET_COLUMN)
