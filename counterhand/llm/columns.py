"""Shared column expressions for the corpus operators, and helpers to avoid column name collisions."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    regexp_extract_all,
    struct,
    xxhash64,
)

from counterhand.functions.arrays import ColumnOrName, as_column, record

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by an empty string."""
    return coalesce("text", lit(""))


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def document_key(*content_cols: str) -> Column:
    """Build a non-null join key that distinguishes documents with null or duplicate ids by content."""
    return record(doc_id="doc_id", content=xxhash64("text", *content_cols))


def add_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as columns, replacing columns with the same names.

    The struct is evaluated once per row. A plain projection would be inlined into every downstream
    filter that references one of its fields.
    """
    temp_col = f"result_{uuid4().hex}"
    return _flatten_struct(
        df.withColumn(temp_col, explode(array(struct_col))), temp_col
    )


def pack_columns(df: DataFrame, **working_cols: ColumnOrName) -> DataFrame:
    """Nest the input columns in a ``row`` struct so they cannot collide with the working columns."""
    columns = (as_column(value).alias(name) for name, value in working_cols.items())
    return df.select(struct("*").alias("row"), *columns)


def unpack_columns(df: DataFrame, **result_cols: ColumnOrName) -> DataFrame:
    """Reverse ``pack_columns`` and add the result columns, replacing any with the same names."""
    temp_col = f"result_{uuid4().hex}"
    return _flatten_struct(
        df.select("row.*", record(**result_cols).alias(temp_col)), temp_col
    )


def _flatten_struct(df: DataFrame, col_name: str) -> DataFrame:
    return (
        df.drop(*df.schema[col_name].dataType.names)
        .select("*", f"{col_name}.*")
        .drop(col_name)
    )
