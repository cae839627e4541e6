"""Expressions for bounds, the numeric constraints of a request.

Bounds are a struct with one field per numeric attribute. Each field is either null or
``(op, lo, hi)``, where ``lo`` and ``hi`` differ only for a range.
"""

from collections.abc import Callable, Mapping
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import expr, greatest, least, struct

from counterhand.functions.arrays import let_sql, record
from counterhand.functions.quantities import AMOUNT, ATTRIBUTES

OPS = ("above", "below", "around", "equal", "range")
BOUND = f"struct<op: string, lo: {AMOUNT}, hi: {AMOUNT}>"


def build_bounds(bound_fn: Callable[[str], Column]) -> Column:
    """Build a bounds struct by calling ``bound_fn`` for each attribute."""
    return struct(*(bound_fn(attr).alias(attr) for attr in ATTRIBUTES))


def empty_bounds() -> Column:
    """Return a bounds struct with no constraints."""
    return build_bounds(lambda _: expr(f"CAST(NULL AS {BOUND})"))


def bound(op: Column, first: Column, second: Column) -> Column:
    """Build a bound from amounts in either order; ``second`` is null except for ranges."""
    return record(op=op, lo=least(first, second), hi=greatest(first, second))


def bounds_from_entries(entries: str) -> Column:
    """Build bounds from an array of ``(attr, bound)``, using the first entry per attribute."""
    fields = ", ".join(
        f"get(found, int(array_position(found.attr, '{attr}')) - 1).bound AS {attr}"
        for attr in ATTRIBUTES
    )
    return expr(let_sql("found", entries, f"struct({fields})"))


def parse_bounds(raw_bounds: str) -> Column:
    """Parse a front end's ``(attr, op, amount, amount2)`` list, ignoring invalid entries."""
    second = "IF(b.op = 'range', b.amount2, b.amount)"
    is_valid = f"b.op IN {OPS} AND b.amount IS NOT NULL AND {second} IS NOT NULL"
    bound_sql = f"struct(b.op, least(b.amount, {second}) AS lo, greatest(b.amount, {second}) AS hi)"
    return bounds_from_entries(
        f"transform(filter({raw_bounds}, b -> {is_valid}), b -> struct(b.attr, {bound_sql} AS bound))"
    )


def count_bounds(bounds: str) -> Column:
    """Count the attributes that have a bound."""
    return expr(" + ".join(f"int({bounds}.{attr} IS NOT NULL)" for attr in ATTRIBUTES))


def satisfies_bound(value_col: str, bound_col: str) -> Column:
    """Check whether the value in ``value_col`` satisfies the bound in ``bound_col``.

    Above, below and range are exclusive. "around" is used for ranking, so any non-null value
    satisfies it. A null value fails every non-null bound, and a null bound accepts every value.
    """
    return expr(f"""
        CASE WHEN {bound_col} IS NULL THEN true
             WHEN {value_col} IS NULL THEN false
             WHEN {bound_col}.op = 'above' THEN {value_col} > {bound_col}.lo
             WHEN {bound_col}.op = 'below' THEN {value_col} < {bound_col}.hi
             WHEN {bound_col}.op = 'range' THEN {value_col} > {bound_col}.lo AND {value_col} < {bound_col}.hi
             WHEN {bound_col}.op = 'equal' THEN {value_col} = {bound_col}.lo
             ELSE true END
        """)


def satisfies_all_bounds(attr_cols: Mapping[str, str]) -> Column:
    """Check whether a row satisfies its ``bounds``, given an attribute-to-column mapping."""
    return reduce(
        and_,
        (
            satisfies_bound(column, f"bounds.{attr}")
            for attr, column in attr_cols.items()
        ),
    )


def nearness(attr_cols: Mapping[str, str]) -> Column:
    """Build a sort key for "around" ``bounds``: per attribute, distance to target, then value."""

    def build_sort_key(attr: str) -> Column:
        nearest_first = f"struct(abs({attr_cols[attr]} - bounds.{attr}.lo), {attr_cols[attr]} AS value)"
        return expr(f"IF(bounds.{attr}.op = 'around', {nearest_first}, NULL)")

    return build_bounds(build_sort_key).alias("nearness")
