"""Spark session helpers: recommended settings, small DataFrames and concurrent job submission."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor, wait
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Streams checkpoint on every micro-batch, so let Spark clean up unreferenced checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Chat text compresses well and is costly to parse, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "256k",
    # Micro-batches and training passes repeat the same plans, so cache their many codegen classes.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column makes plans several times slower to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def get_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings; the library also runs without them."""
    builder = SparkSession.builder.appName("counterhand")
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require Python workers."""
    names = StructType.fromDDL(schema).names
    columns = list(zip(*rows)) or [()] * len(names)
    return spark.createDataFrame(pa.table(dict(zip(names, map(list, columns)))), schema)


def submit_background_job(spark: SparkSession, job: Callable[[], Any]) -> Future:
    """Submit a job on a background thread and return its future without blocking."""
    pool = ThreadPoolExecutor(1)
    future = pool.submit(inheritable_thread_target(spark)(job))
    pool.shutdown(wait=False)
    return future


def run_concurrently(spark: SparkSession, *jobs: Callable[[], Any]) -> list[Any]:
    """Run independent jobs concurrently and return their results in submission order."""
    futures = [submit_background_job(spark, job) for job in jobs]
    wait(futures)
    return [future.result() for future in futures]
