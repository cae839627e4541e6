"""Parse scraped product listings into typed columns and filter them for a single request."""

import re
from collections.abc import Iterable, Mapping, Sequence
from decimal import Decimal
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    inline,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from counterhand.functions import bounds, slots, text
from counterhand.functions.arrays import record
from counterhand.functions.quantities import AMOUNT, ATTRIBUTES, extract_first_number

DERIVED_COLUMNS = ("brand", "product", "title_norm")
AMOUNT_COLUMNS = tuple(ATTRIBUTES.values())

Request = Mapping[str, Sequence[str]]
Amount = Decimal | int | float


def parse_listings(listings: DataFrame) -> DataFrame:
    """Add the columns derived from the title and the four numeric attributes.

    ``brand`` is the lowercased first word of the title, ``product`` is the title up to its first
    hyphen, and ``title_norm`` is the lowercased title. Blank titles and unparseable numbers produce
    nulls; no rows are dropped.
    """
    has_title = text.has_text("title")
    return listings.withColumns(
        {
            "brand": when(
                has_title, lower(regexp_extract("title", r"\P{IsWhite_Space}+", 0))
            ),
            "product": when(
                has_title, text.trim_whitespace(substring_index("title", "-", 1))
            ),
            "title_norm": when(has_title, lower("title")),
            **{
                column: extract_first_number(attr)
                for attr, column in ATTRIBUTES.items()
            },
        }
    )


def _get_first_slot_values(request: Request) -> dict[str, str]:
    return {
        label: non_blank[0]
        for label, values in request.items()
        if (non_blank := [value for value in values if value.strip(text.WHITE_SPACE)])
    }


def _contains_all(title: Column, substrings: Iterable[Column | str]) -> Column:
    return reduce(
        and_, (title.contains(substring) for substring in substrings), lit(True)
    )


def title_has_tokens(request: Request) -> Column:
    """Check that the title contains each slot's first value as whole tokens. False if no slots."""
    values = _get_first_slot_values(request)
    terms = (
        slots.search_term(slots.slot(*map(lit, entry))) for entry in values.items()
    )
    # Any match must contain these substrings, which filters out most titles before tokenization.
    substrings = re.findall("[a-z]+|[0-9]+", " ".join(values.values()).lower())
    return (
        lit(bool(values))
        & _contains_all(lower("title"), substrings)
        & _contains_all(text.padded(text.phrase("title")), map(text.padded, terms))
    )


def title_has_substrings(request: Request) -> Column:
    """Check that the title contains each slot's first value, even inside longer words."""
    substrings = [
        value.lower() + (slots.MEMORY_MARK if label == slots.MEMORY_LABEL else "")
        for label, value in _get_first_slot_values(request).items()
    ]
    return lit(bool(substrings)) & _contains_all(lower("title"), substrings)


def _amount_literal(value: Amount | None) -> Column:
    return lit(value).cast(AMOUNT)


def filter_by_bound(
    catalog: DataFrame,
    attr: str,
    op: str,
    amount: Amount,
    amount2: Amount | None = None,
) -> DataFrame:
    """Return listings strictly above or below an amount, equal to it, or strictly between two."""
    if op not in ("above", "below", "equal", "range") or (op == "range") == (
        amount2 is None
    ):
        raise ValueError(
            "give above, below or equal with one amount, or range with two"
        )
    bound = bounds.bound(lit(op), _amount_literal(amount), _amount_literal(amount2))
    with_bound = catalog.withColumn("bound", bound)
    return with_bound.filter(bounds.satisfies_bound(ATTRIBUTES[attr], "bound")).drop(
        "bound"
    )


def find_nearest_listings(
    catalog: DataFrame, targets: Mapping[str, Amount]
) -> DataFrame:
    """For each attribute, find all listings that have the value closest to its target.

    Ties go to the lower value. Returns ``(attr, listing_id, value, distance)``.
    """

    def build_distance_struct(attr: str, target: Amount) -> Column:
        value = col(ATTRIBUTES[attr])
        distance = F.abs(value - _amount_literal(target)).cast(AMOUNT)
        return record(attr=lit(attr), value=value, distance=distance)

    distances = array(
        *(build_distance_struct(attr, target) for attr, target in targets.items())
    )
    candidates = catalog.select("listing_id", inline(distances)).filter(
        "value IS NOT NULL"
    )
    # One row per attribute, so this is small enough to broadcast.
    nearest = candidates.groupBy("attr").agg(
        expr("min(struct(distance, value)).value AS value")
    )
    matches = candidates.join(broadcast(nearest), ["attr", "value"], "left_semi")
    return matches.select("attr", "listing_id", "value", "distance")
