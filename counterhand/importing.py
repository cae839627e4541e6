"""Import plain CSV records into the input tables, for shops whose data is in spreadsheets.

CSV files have no ids, timestamps or embeddings. Rows are numbered by file and position within the
file, so breaking ties by smallest id selects the earlier record. Timestamps are file modification
times, and embeddings come from the built-in encoder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when
from pyspark.sql.types import StructType

from counterhand.functions.draws import DEFAULT_SEED, draw
from counterhand.functions.text import phrase
from counterhand.functions.vectors import EMBEDDING_SIZE
from counterhand.models.encoders import hashed_encoder
from counterhand.operators.skew import number_rows
from counterhand.sources import csv_files, storage, tables

# Target input table for each kind of file.
TABLES = {
    "catalog": "listings",
    "faq": "faq",
    "intents": "intent_examples",
    "questions": "messages",
    "dictionary": "gazetteer",
    "comparators": "comparator_phrases",
}

_LAYOUTS = {
    **csv_files.LAYOUTS,
    "dictionary": csv_files.Layout(("label", "phrase"), True),
    "comparators": csv_files.Layout(("phrase", "op"), True),
}
_TEST_SPLIT_MODULUS = 10


def _assign_split() -> Column:
    """Assign rows to train or test by normalised text, to prevent leakage between the splits."""
    is_test = draw(_TEST_SPLIT_MODULUS, DEFAULT_SEED, "split", phrase("text")) == 0
    return when(is_test, "test").otherwise("train")


def _derive_missing_columns(kind: str, n_existing: int) -> dict[str, Column]:
    """Return expressions for the target table's columns that this kind of file lacks."""
    row_id = col("ord") + n_existing
    modified_at = col("origin.modified").cast("timestamp_ntz")
    embed = hashed_encoder(EMBEDDING_SIZE).encode
    message_defaults = {
        "session_id": lit(None).cast("long"),
        "sent_at": modified_at,
        "received_at": modified_at,
    }
    return {
        "catalog": {
            "listing_id": row_id,
            "additional_specs": col("specs"),
            "scraped_at": modified_at,
        },
        "faq": {"faq_id": row_id, "embedding": embed("question")},
        "intents": {
            "example_id": row_id,
            "split": _assign_split(),
            "embedding": embed("text"),
        },
        "questions": {"message_id": row_id, **message_defaults},
    }.get(kind, {})


def import_records(records_df: DataFrame, kind: str, data_dir: str) -> DataFrame:
    """Append well-formed records from new files to their input table and return the full table.

    Each row stores its ``source_file``, so imports are idempotent and can run incrementally.
    Raises ``FileExistsError`` if the table contains rows that were not imported.
    """
    spark = records_df.sparkSession
    table = TABLES[kind]
    path = tables.table_path(data_dir, table)
    n_existing = 0
    if storage.exists(spark, path):
        existing_df = spark.read.schema("source_file string").parquet(path)
        n_existing, n_imported = existing_df.selectExpr(
            "count(*)", "count(source_file)"
        ).first()
        if n_imported < n_existing:
            raise FileExistsError(f"{path} holds rows that were not imported")
        records_df = records_df.join(
            existing_df.distinct(), expr("origin.file = source_file"), "anti"
        )
    enriched_df = number_rows(records_df, None, ["origin"]).withColumns(
        _derive_missing_columns(kind, n_existing)
    )
    columns = StructType.fromDDL(tables.SCHEMAS[table]).names
    enriched_df.selectExpr(*columns, "origin.file AS source_file").write.parquet(
        path, mode="append"
    )
    return tables.read_raw_table(spark, data_dir, table)


def import_files(spark: SparkSession, path: str, kind: str, data_dir: str) -> DataFrame:
    """Import a CSV file or directory. Malformed records go to ``data_dir/quarantine/<kind>``."""
    records_df = csv_files.read_files(spark, path, _LAYOUTS[kind])
    valid_df = csv_files.quarantine_bad_records(
        records_df, f"{data_dir}/quarantine/{kind}"
    )
    return import_records(valid_df, kind, data_dir)
