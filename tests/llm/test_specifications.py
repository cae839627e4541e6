"""Tests that compare job output with equivalent SQL queries run in DuckDB."""

import duckdb
import pytest

from counterhand.llm import jobs, specifications
from tests.support import assert_same_rows


@pytest.mark.parametrize(
    "job, statement",
    [
        (jobs.near_duplicate_classes, specifications.NEAR_DUPLICATE_CLASSES),
        (jobs.url_verdicts, specifications.URL_VERDICTS),
        (jobs.deduplicated_lines, specifications.DEDUPLICATED_LINES),
        (jobs.phrase_collocations, specifications.PHRASE_COLLOCATIONS),
    ],
    ids=[
        "near_duplicate_classes",
        "url_verdicts",
        "deduplicated_lines",
        "phrase_collocations",
    ],
)
def test_job_output_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for name in ("documents", "pages"):
        connection.execute(f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'")
    actual = job(spark, sample_dir).toArrow()
    expected = connection.sql(statement).to_arrow_table()
    assert (actual.column_names, actual.schema.types) == (
        expected.column_names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)
