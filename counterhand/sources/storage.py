"""Shared storage utilities for working directories, checkpoints, tables and small files.

I/O uses the Hadoop FileSystem API, so a path may point to any store the cluster can access.
Python tasks cannot use that API, so they use PyArrow when it can access the same store.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow.fs import FileSystem, FileType
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_SETTING = "spark.checkpoint.dir"
COMPLETION_MARKER = "_SUCCESS"

# Stored as a Spark local property so that concurrent jobs inherit it.
_SCRATCH_SETTING = "counterhand.scratch"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="counterhand-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory for a job with no output directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared directory so it survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Like ``checkpoint``, but uses compressed Parquet, for wide DataFrames read several times.

    Partitioning and row order are not preserved. The files are only cleaned up if they are
    written inside a ``scratch`` block.
    """
    spark = rows.sparkSession
    folder = spark.sparkContext.getLocalProperty(_SCRATCH_SETTING) or get_shared_folder(
        spark
    ).rstrip("/")
    path = f"{folder}/staged-{uuid.uuid4().hex}"
    rows.write.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[None]:
    """Redirect ``stage`` output to a temporary directory that is deleted on exit."""
    sc = spark.sparkContext
    folder = new_work_folder(spark, "scratch")
    previous_folder = sc.getLocalProperty(_SCRATCH_SETTING)
    make_folder(spark, folder)
    sc.setLocalProperty(_SCRATCH_SETTING, folder)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCRATCH_SETTING, previous_folder)
        remove(spark, folder)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action on DataFrames created in this block.

    Otherwise the files remain until garbage collection and accumulate in jobs with many steps.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def write_table(rows: DataFrame, path: str) -> None:
    """Write a Parquet table, overwriting any existing data."""
    rows.write.parquet(path, mode="overwrite")


def store(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back with the original schema."""
    write_table(rows, path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _locate(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _locate(spark, path)
    return fs.exists(hadoop_path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether a table or model was fully written, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{folder}/{COMPLETION_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it does not exist."""
    fs, hadoop_path = _locate(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def size_in_bytes(spark: SparkSession, path: str) -> int:
    """Return the size of a file, or the total size of all files under a directory."""
    fs, hadoop_path = _locate(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the names, sizes and modification times of the files at or under ``path``."""
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_hash_expr = (
        "xxhash64(substring_index(path, '/', -1), length, modificationTime)"
    )
    return files_df.selectExpr(
        f"concat_ws('-', count(*), hex(bit_xor({file_hash_expr})))"
    ).first()[0]


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a directory if it does not exist and return its fully qualified URI."""
    fs, hadoop_path = _locate(spark, path)
    fs.mkdirs(hadoop_path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def locate_in_task(uri: str) -> tuple[FileSystem, str]:
    """Resolve a fully qualified URI to a PyArrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def tasks_can_open(spark: SparkSession, path: str) -> bool:
    """Return whether an existing path is accessible through PyArrow as well as Spark's readers."""
    hadoop_fs, hadoop_path = _locate(spark, path)
    try:
        arrow_fs, arrow_path = locate_in_task(
            hadoop_fs.makeQualified(hadoop_path).toUri().toASCIIString()
        )
        return arrow_fs.get_file_info(arrow_path).type != FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on paths the caller wrote earlier in this run."""
    fs, hadoop_path = _locate(spark, path)
    fs.delete(hadoop_path, True)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a file or directory. ``new_path`` must not already exist."""
    fs, hadoop_path = _locate(spark, path)
    if not fs.rename(hadoop_path, _locate(spark, new_path)[1]):
        raise OSError(f"cannot rename {path} to {new_path}")


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write ``content`` to a single small file."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.create(hadoop_path)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a single small file into memory."""
    fs, hadoop_path = _locate(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    finally:
        stream.close()
