"""Lookup joins that handle heavily skewed join keys."""

from collections import defaultdict
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    expr,
    lit,
    octet_length,
    pmod,
    sequence,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from counterhand.functions.arrays import ColumnOrName

_ROWS_PER_SALT = 256


def _estimate_value_sizes(value: Column, data_type: DataType) -> Iterator[Column]:
    yield lit(8).cast("long")
    if isinstance(data_type, StructType):
        for field in data_type:
            yield from _estimate_value_sizes(value[field.name], field.dataType)
    elif isinstance(data_type, (ArrayType, MapType)):
        yield coalesce(octet_length(to_json(value)) + 8 * F.size(value), lit(0))
    elif isinstance(data_type, (StringType, BinaryType)):
        yield coalesce(octet_length(value), lit(0))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def is_auto_broadcastable(df: DataFrame) -> bool:
    """Check whether Spark's size estimate is within the broadcast threshold. Runs no job."""
    estimate = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimate)) <= _get_broadcast_threshold(df)


def fits_broadcast(df: DataFrame, max_bytes: int | None = None) -> bool:
    """Check whether the measured size fits ``max_bytes`` (default: the broadcast threshold)."""
    if max_bytes is None:
        max_bytes = _get_broadcast_threshold(df)
    if max_bytes < 0:
        return False
    sizes = (
        size
        for f in df.schema
        for size in _estimate_value_sizes(col(f.name), f.dataType)
    )
    return (df.agg(F.sum(sum(sizes))).first()[0] or 0) <= max_bytes


def lookup_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join ``rows`` to the lookup table ``facts``, broadcasting it if small and salting if not."""
    return choose_lookup_join(facts)(rows, facts, key, spread_by, how, count)


def choose_lookup_join(facts: DataFrame) -> Callable[..., DataFrame]:
    """Return the join that ``lookup_join`` would use, so reused ``facts`` is measured only once."""
    return _broadcast_lookup_join if fits_broadcast(facts) else salted_look_up


def _broadcast_lookup_join(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    _: ColumnOrName,
    how: str,
    *__: str | None,
) -> DataFrame:
    return rows.join(broadcast(facts), key, how)


def salted_look_up(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    how: str = "inner",
    count: str | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup table with few rows per key, using a salted join.

    Each hot key's rows are distributed across salts by ``spread_by``, and its lookup rows are
    replicated to every salt. ``count`` names a column of ``facts`` holding the key's row count,
    which avoids counting ``rows``. ``facts`` is read more than once and should be checkpointed.
    """
    salted_rows, replicated_facts = salt_join_inputs(rows, facts, key, spread_by, count)
    return salted_rows.join(replicated_facts, [key, "salt"], how).drop("salt")


def salt_join_inputs(
    rows: DataFrame,
    facts: DataFrame,
    key: str,
    spread_by: ColumnOrName,
    count: str | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return both sides of a ``salted_look_up``, ready to join on ``key`` and ``salt``.

    A window whose partition keys include both columns reuses the join's shuffle.
    """
    key_hash = xxhash64(key).alias("key_hash")
    counts = (
        rows.groupBy(key_hash).count()
        if count is None
        else facts.select(key_hash, count)
    )
    n_salts = _salt_count_by_key(counts.toDF("key_hash", "n_rows"), key)
    salted_rows = rows.withColumn("salt", pmod(xxhash64(spread_by), n_salts))
    replicated_facts = facts.withColumn("salt", explode(sequence(lit(0), n_salts - 1)))
    return salted_rows, replicated_facts


def _salt_count_by_key(counts: DataFrame, key: str) -> Column:
    """Return the salt count for a row's key: a power of two that scales with its row count.

    Collects at most four hot keys per shuffle partition. Any other key fills less than a quarter
    of a partition.
    """
    max_hot_keys = 4 * int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_keys = (
        counts.filter(col("n_rows") > _ROWS_PER_SALT)
        .orderBy(desc("n_rows"))
        .limit(max_hot_keys)
    )
    hashes_by_salt_count = defaultdict(list)
    for key_hash, n_rows in hot_keys.collect():
        hashes_by_salt_count[
            1 << min(n_rows // _ROWS_PER_SALT, max_hot_keys).bit_length()
        ].append(f"{key_hash}L")
    cases = (
        when(expr(f"xxhash64({key}) IN ({', '.join(hashes)})"), n_salts)
        for n_salts, hashes in hashes_by_salt_count.items()
    )
    return coalesce(*cases, lit(1)).cast("long")
