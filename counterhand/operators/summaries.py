"""Aggregations that a catalog search can compute over a request's matching listings."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, get, lit, lower, row_number, when

from counterhand.functions.text import trim_to_null
from counterhand.operators.skew import partial_top_n


@dataclass(frozen=True)
class Summary:
    """An aggregation over the listings that match a request.

    ``start`` takes listings and grouping keys, and returns partial aggregates with those keys.
    These can be merged in any order: ``sums`` columns are summed, and ``merge`` maps columns to
    SQL aggregates. ``witnesses`` maps SQL sort keys to a row count N; only the top N rows by each
    key can affect the ``merge`` aggregates. ``trim`` nulls out the values of the other rows before
    an aggregate collects them. ``by`` lists extra grouping columns that split a request's result
    into rows; rows with a null in those columns are dropped from the final result.

    ``of_listing`` returns the partial aggregate columns for a single listing, which lets broad
    searches skip building cells. It supports a summary with either ``merge`` or ``by``. The ``by``
    columns are then arrays of the same fixed length, and the listing counts once per array index.
    """

    start: Callable[[DataFrame, Sequence[str]], DataFrame]
    sums: Sequence[str] = ("n_matches",)
    merge: Mapping[str, str] = field(default_factory=dict)
    witnesses: Mapping[str, int] = field(default_factory=dict)
    by: Sequence[str] = ()
    trim: Callable[[DataFrame, Sequence[str]], DataFrame] | None = None
    of_listing: Callable[[], list[Column]] | None = None

    @property
    def columns(self) -> list[str]:
        """The column names of a partial aggregate."""
        return [*self.by, *self.sums, *self.merge]

    @property
    def signature(self) -> tuple:
        """A key shared by equivalent summaries. Assumes column names identify what ``start`` computes."""
        return tuple(self.by), tuple(self.sums), tuple(self.merge.items())

    def roll_up(
        self, partials: DataFrame, keys: Sequence[str], *extra_aggregates: str
    ) -> DataFrame:
        """Merge the partial aggregates of each group."""
        aggregates = {**{name: f"sum({name})" for name in self.sums}, **self.merge}
        agg_exprs = [
            *(f"{expr} AS {name}" for name, expr in aggregates.items()),
            *extra_aggregates,
        ]
        trimmed = self.trim(partials, keys) if self.trim else partials
        return trimmed.groupBy(*keys, *self.by).agg(*map(F.expr, agg_exprs))


def _build_listing_summary(*columns: str, **fields: Any) -> Summary:
    """Build a summary that initialises each listing as a partial aggregate with one match."""

    def build_listing_columns() -> list[Column]:
        return [F.expr(column) for column in ("1L AS n_matches", *columns)]

    def build_partials(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
        return listings.select(*keys, *build_listing_columns())

    return Summary(build_partials, of_listing=build_listing_columns, **fields)


def match_count() -> Summary:
    """Count the matching listings as ``n_matches``."""
    return _build_listing_summary()


def cheapest_offer() -> Summary:
    """Summarise matches as ``n_matches`` and the ``cheapest_id`` with its ``price_amount``."""
    return _build_listing_summary(
        "offer_rank",
        "listing_id AS cheapest_id",
        "price_amount",
        merge={
            "offer_rank": "min(offer_rank)",
            "cheapest_id": "min_by(cheapest_id, offer_rank)",
            "price_amount": "min(price_amount)",
        },
        witnesses={"offer_rank": 1},
    )


def price_range() -> Summary:
    """Summarise matches as ``n_matches``, ``n_priced``, ``min_price`` and ``max_price``."""
    n_priced = "IF(price_amount IS NULL, 0L, 1L) AS n_priced"
    return _build_listing_summary(
        n_priced,
        "price_amount AS min_price",
        "price_amount AS max_price",
        sums=("n_matches", "n_priced"),
        merge={"min_price": "min(min_price)", "max_price": "max(max_price)"},
        witnesses={"min_price": 1, "-max_price": 1},
    )


def cheapest_offers(count: int) -> Summary:
    """Summarise matches as ``n_matches``, an array of the ``count`` cheapest ``offers``, and ``max_price``."""

    def build_partials(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
        offers = listings.select(*keys, "offer_rank", "listing_id", "price_amount")
        top_offers = partial_top_n(offers, keys, "offer_rank", count, "price_amount")
        return top_offers.toDF(*keys, "n_matches", "max_price", "offers")

    def trim_partials(partials: DataFrame, keys: Sequence[str]) -> DataFrame:
        # The overall cheapest offers are all in the ``count`` partials with the cheapest first offer.
        rank = row_number().over(
            Window.partitionBy(*keys).orderBy(get("offers", 0).offer_rank)
        )
        return partials.withColumn("offers", when(rank <= count, col("offers")))

    def build_listing_columns() -> list[Column]:
        offers_expr = "array(struct(offer_rank, listing_id, price_amount)) AS offers"
        return [
            F.expr(expr)
            for expr in ("1L AS n_matches", "price_amount AS max_price", offers_expr)
        ]

    cheapest_expr = f"slice(sort_array(flatten(collect_list(offers))), 1, {count})"
    return Summary(
        build_partials,
        merge={"max_price": "max(max_price)", "offers": cheapest_expr},
        witnesses={"offers[0].offer_rank": count, "-max_price": 1},
        trim=trim_partials,
        of_listing=build_listing_columns,
    )


def available_options() -> Summary:
    """Compute facet counts: ``n_matches`` per ``attr`` (color, size or ram) and ``value``."""

    def build_listing_columns() -> list[Column]:
        amounts = F.expr("string(size_in)"), F.expr("string(ram_gb)")
        return [
            lit(["color", "size", "ram"]).alias("attr"),
            array(lower(trim_to_null("color")), *amounts).alias("value"),
            F.expr("1L AS n_matches"),
        ]

    def build_partials(listings: DataFrame, keys: Sequence[str]) -> DataFrame:
        facets = listings.select(*keys, *build_listing_columns())
        return facets.selectExpr(*keys, "n_matches", "inline(arrays_zip(attr, value))")

    return Summary(
        build_partials, by=["attr", "value"], of_listing=build_listing_columns
    )
