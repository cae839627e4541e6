"""Helpers for array and struct expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    get,
    lit,
    reverse,
    sequence,
    struct,
    transform,
    zip_with,
)

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return col(column) if isinstance(column, str) else column


def record(**fields: ColumnOrName) -> Column:
    """Build a struct from the given named fields."""
    return struct(*(as_column(value).alias(name) for name, value in fields.items()))


def let(value: ColumnOrName, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``.

    Spark re-evaluates an expression inside a lambda for every array element, which would make
    processing a long text quadratic.
    """
    return get(transform(F.array(value), lambda x: body(x)), 0)


def tabulate(
    count: Column, shared: Column, body: Callable[[Column, Column], Column]
) -> Column:
    """Build an array of ``body(i, shared)`` for ``0 <= i < count``; ``count`` must be positive.

    ``shared`` is evaluated once and passed as an argument, because Spark cannot plan a Python UDF
    whose input contains a lambda that references another lambda's variable.
    """
    return zip_with(sequence(lit(0), count - 1), array_repeat(shared, count), body)


def let_sql(name: str, value: str, body: str) -> str:
    """Return the SQL equivalent of ``let``, binding ``value`` to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def last_elements(array: ColumnOrName, count: Column) -> Column:
    """Return the last ``count`` elements, or the whole array if it is shorter."""
    return reverse(F.slice(reverse(array), 1, count))
