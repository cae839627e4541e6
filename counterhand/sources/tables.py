"""Input table schemas and readers. Each table is a file or directory named ``<table>.parquet``."""

from collections.abc import Iterable
from functools import partial
from itertools import chain

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import isnotnull
from pyspark.sql.types import StructType

from counterhand.functions.quantities import AMOUNT
from counterhand.functions.slots import SLOTS
from counterhand.functions.spans import SPANS
from counterhand.session import run_concurrently

_SESSION_COLUMNS = "session_id bigint, sent_at timestamp_ntz, received_at timestamp_ntz"

SCHEMAS = {
    "messages": f"message_id bigint, {_SESSION_COLUMNS}, text string",
    "guided_turns": (
        f"turn_id bigint, {_SESSION_COLUMNS}, intent string, slots {SLOTS}, "
        f"bounds array<struct<attr: string, op: string, amount: {AMOUNT}, amount2: {AMOUNT}>>"
    ),
    "web_requests": "request_id bigint, received_at timestamp_ntz, body string",
    "listings": (
        "listing_id bigint, title string, title_link string, image string, price string, "
        "size string, ram string, weight string, additional_specs string, color string, "
        "scraped_at timestamp_ntz"
    ),
    "gazetteer": "label string, phrase string",
    "comparator_phrases": "phrase string, op string",
    "intent_examples": (
        "example_id bigint, split string, intent string, text string, embedding array<float>"
    ),
    "annotations": (
        f"annotation_id bigint, annotated_at timestamp_ntz, text string, entities {SPANS}"
    ),
    "faq": "faq_id bigint, device string, question string, answer string, embedding array<float>",
    "help_questions": (
        "question_id bigint, asked_at timestamp_ntz, text string, embedding array<float>"
    ),
    "csv_files": "file_id bigint, kind string, content string",
}

# Log rows may be delivered more than once. Duplicates share the ID in the first column.
_LOG_TABLES = ("messages", "guided_turns", "web_requests")
_LOOKUP_TABLES = ("gazetteer", "comparator_phrases", "faq")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, without deduplication."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_table(
    spark: SparkSession, data_dir: str, name: str, predicate: Column | None = None
) -> DataFrame:
    """Read a table, optionally filtered by ``predicate``. Log tables are deduplicated by ID.

    Duplicates are combined map-side before any shuffle, however often a row is repeated.
    """
    df = read_raw_table(spark, data_dir, name)
    if predicate is not None:
        df = df.filter(predicate)
    if name in _LOOKUP_TABLES:
        return df
    # IDs are never null, but an explicit filter stops joins from inferring it on only some
    # branches of a plan, which would prevent the branches from reusing the same scan and shuffle.
    id_column = df.columns[0]
    df = df.filter(isnotnull(id_column))
    return df.dropDuplicates([id_column]) if name in _LOG_TABLES else df


def _find_schema_errors(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    try:
        actual_types = dict(spark.read.parquet(table_path(data_dir, name)).dtypes)
    except AnalysisException:
        return [f"{name} is missing"]
    errors = []
    for field in StructType.fromDDL(SCHEMAS[name]):
        expected = field.dataType.simpleString()
        actual = actual_types.get(field.name, "missing")
        if actual.removesuffix("_ntz") != expected.removesuffix("_ntz"):
            errors.append(f"{name}.{field.name} is {actual}, not {expected}")
    return errors


def validate_tables(
    spark: SparkSession, data_dir: str, table_names: Iterable[str]
) -> None:
    """Raise a ``ValueError`` listing any missing tables, missing columns and type mismatches."""
    errors_per_table = run_concurrently(
        spark,
        *(partial(_find_schema_errors, spark, data_dir, name) for name in table_names),
    )
    if errors := list(chain.from_iterable(errors_per_table)):
        raise ValueError(f"invalid input in {data_dir}: {'; '.join(errors)}")
