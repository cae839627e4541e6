"""Helpers for building small tables and comparing results."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from counterhand.sources.tables import SCHEMAS

TOKEN_PATTERN = regex.compile(
    r"\p{L}[\p{L}\p{N}]*|[0-9]+(?:[.,][0-9]+)*|\P{White_Space}"
)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` after midnight on a fixed date."""
    return datetime(2025, 3, 10) + timedelta(minutes=minutes)


def embedding(*values: float | None) -> list:
    """Zero-pad the given values to a 64-dimensional embedding."""
    return [*values, *[0.0] * (64 - len(values))]


def arrow_table(table_name: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table with an input table's schema. Omitted trailing columns are null."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def write_tables(
    data_dir: Path, rows_by_table: dict[str, list[tuple]], base_dir: Path | None = None
) -> str:
    """Write all input tables as Parquet, prepending the rows from ``base_dir`` if given."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        table = arrow_table(table_name, rows_by_table.get(table_name, []))
        if base_dir is not None:
            base_table = pq.read_table(base_dir / f"{table_name}.parquet").cast(
                table.schema
            )
            table = pa.concat_tables([base_table, table])
        pq.write_table(table, data_dir / f"{table_name}.parquet")
    return str(data_dir)


def query_duckdb(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for table_name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM '{data_dir}/{table_name}.parquet'"
        )
    return connection.sql(query).to_arrow_table()


def collect_sorted_rows(table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as tuples, sorted by all but float and list values."""
    rows = (table if isinstance(table, pa.Table) else table.toArrow()).to_pylist()

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value in row
            if not isinstance(value, (float, list))
        ]

    return sorted((tuple(row.values()) for row in rows), key=sort_key)


def _approx_floats(value):
    is_vector = isinstance(value, list) and value and isinstance(value[0], float)
    return (
        pytest.approx(value, abs=1e-9)
        if is_vector or isinstance(value, float)
        else value
    )


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables have the same rows in any order, within floating-point tolerance."""
    assert collect_sorted_rows(actual) == [
        tuple(map(_approx_floats, row)) for row in collect_sorted_rows(expected)
    ]


def executed_plan(df) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def get_file_scans(df) -> dict[int, tuple[str, int]]:
    """Return the root paths and output row count of each file scan in an executed DataFrame."""
    scans = {}
    nodes = [df._jdf.queryExecution().executedPlan()]
    while nodes:
        node = nodes.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "FileSourceScanExec":
            row_metric = node.metrics().apply("numOutputRows")
            scans[row_metric.id()] = (
                node.relation().location().rootPaths().mkString(" "),
                row_metric.value(),
            )
        elif node_type == "AdaptiveSparkPlanExec":
            nodes.append(node.executedPlan())
        elif node_type.endswith("QueryStageExec"):
            nodes.append(node.plan())
        else:
            children = node.children()
            nodes += [children.apply(i) for i in range(children.size())]
    return scans
