"""Build and run standard, comparison and alternative-brand searches for shopper requests."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    expr,
    isnotnull,
    lit,
    stack,
    struct,
    when,
)

from counterhand.functions import bounds, slots, text
from counterhand.functions.draws import draw, skip_excluded_index
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators import search, summaries
from counterhand.operators.hot_keys import lookup_join, choose_lookup_join
from counterhand.operators.keyword_index import KeywordIndex
from counterhand.operators.skew import number_rows
from counterhand.session import submit_background_job
from counterhand.sources.storage import checkpoint

MODEL_LABEL = "product_name"
SHORTLIST_SIZE = 5


def clean_turns(guided_turns: DataFrame) -> DataFrame:
    """Normalise the intent, drop invalid slots and parse the bounds of menu-driven turns."""
    return guided_turns.withColumns(
        {
            "intent": slots.plain("intent"),
            "slots": slots.filter_valid_slots("slots"),
            "bounds": bounds.parse_bounds("bounds"),
        }
    )


def drop_quantity_slots(parsed_requests: DataFrame) -> DataFrame:
    """Drop quantity slots, since quantities in free text are bounds rather than title keywords."""
    return parsed_requests.withColumn("slots", slots.drop_labels("slots", *ATTRIBUTES))


def has_model_slot() -> Column:
    """Return whether a request's slots include a product name."""
    return slots.has_label("slots", MODEL_LABEL)


def build_searches(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one search per request from its bounds and the first value of each slot."""
    return requests.select(*keys, slots.search_terms("slots").alias("terms"), "bounds")


def build_comparison_searches(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build two searches per request: ``side`` 1 uses each slot's first value, side 2 its second.

    A single-valued slot applies to both sides. Terms may match the title or the additional
    specifications, and bounds are ignored. Requests without a model produce empty searches.
    """
    slots_sql = f"IF(array_contains(slots.label, '{MODEL_LABEL}'), slots, array())"
    first_terms, second_terms = (
        slots.search_terms(slots_sql, position) for position in range(2)
    )
    sides = stack(lit(2), lit(1), first_terms, lit(2), second_terms)
    return requests.select(*keys, sides.alias("side", "terms")).withColumns(
        {"bounds": bounds.empty_bounds(), "in_specs": lit(True)}
    )


def find_cheapest_matches(
    requests: DataFrame,
    keys: Sequence[str],
    index: KeywordIndex,
    limit: int = SHORTLIST_SIZE,
) -> DataFrame:
    """Return each request's ``limit`` cheapest matches, with ``rank`` and the total match count."""
    searches = build_searches(requests, keys)
    return (
        search.summarise(searches, keys, index, summaries.cheapest_offers(limit))
        .selectExpr(*keys, "posexplode(offers) AS (place, offer)", "n_matches")
        .selectExpr(
            *keys,
            "place + 1 rank",
            "offer.listing_id",
            "offer.price_amount",
            "n_matches",
        )
    )


def with_cheapest_match(
    searches: DataFrame, keys: Sequence[str], index: KeywordIndex
) -> DataFrame:
    """Add ``n_matches``, ``cheapest_id`` and that listing's ``price_amount`` to each search."""
    results = search.summarise(searches, keys, index, summaries.cheapest_offer())
    return results.fillna({"n_matches": 0}).drop("offer_rank")


def build_searches_by_side(
    requests: DataFrame, keys: Sequence[str], is_search: Column, is_comparison: Column
) -> DataFrame:
    """Return the union of standard searches (as ``side`` 1) and comparison searches."""
    standard_searches = build_searches(requests.filter(is_search), keys)
    comparisons = build_comparison_searches(requests.filter(is_comparison), keys)
    return standard_searches.withColumns(
        {"side": lit(1), "in_specs": lit(False)}
    ).unionByName(comparisons)


def count_results(
    searches: DataFrame, keys: Sequence[str], index: KeywordIndex
) -> DataFrame:
    """Count ``n_results`` by ``keys`` for ``build_searches_by_side`` output in one catalog pass."""
    match_counts = search.summarise(searches, keys, index, summaries.match_count())
    return match_counts.groupBy(*keys).agg(
        expr("coalesce(sum(n_matches), 0) AS n_results")
    )


def _fetch_listing_details(
    matches: DataFrame, index: KeywordIndex, columns: Sequence[str]
) -> DataFrame:
    """Fetch ``columns`` for the matched listings. The row count scales with the request count."""
    listing_ids = matches.select("listing_id").distinct()
    return checkpoint(
        index.listings_of(listing_ids)
        .select(*columns)
        .join(listing_ids, "listing_id", "semi")
    )


def shortlist_results(
    searches: DataFrame, keys: Sequence[str], index: KeywordIndex
) -> DataFrame:
    """Like ``count_results``, plus ``min_price``, ``max_price`` and cheapest ``products`` per side."""
    results = search.summarise(
        searches, keys, index, summaries.cheapest_offers(SHORTLIST_SIZE)
    )
    explode_sql = "posexplode_outer(offers.listing_id) AS (place, listing_id)"
    offers = checkpoint(
        results.selectExpr(*keys, "side", "n_matches", "max_price", explode_sql)
    )
    details = _fetch_listing_details(
        offers, index, ["listing_id", "title_norm", "price_amount"]
    )
    product_sql = "IF(place IS NULL, NULL, struct(side, place, listing_id, title_norm, price_amount))"
    agg_exprs = [
        "sum(IF(place = 0, n_matches, 0)) AS n_results",
        "min(price_amount) AS min_price",
        "max(max_price) AS max_price",
        f"sort_array(collect_list({product_sql})) AS products",
    ]
    enriched_offers = lookup_join(offers, details, "listing_id", struct(*keys), "left")
    return enriched_offers.groupBy(*keys).agg(*map(expr, agg_exprs))


def list_results(
    requests: DataFrame,
    key: str,
    index: KeywordIndex,
    is_search: Column,
    is_comparison: Column,
) -> DataFrame:
    """Return ``key``, ``side``, ``rank`` and the catalog columns for each request's results.

    Requests that name a model return all their matches; other searches return the cheapest few.
    """
    model_searches = build_searches_by_side(
        requests.filter(has_model_slot()), [key], is_search, is_comparison
    )
    offer_columns = ["offer_rank", "listing_id"]
    matches = search.find_matches(
        model_searches, [key, "side"], index, offer_columns
    ).select(struct(key, "side").alias("asker"), *offer_columns)
    ranked_matches = number_rows(matches, "asker", ["offer_rank"]).selectExpr(
        "asker.*", "int(ord + 1) AS rank", "listing_id"
    )
    cheapest = find_cheapest_matches(
        requests.filter(is_search & ~has_model_slot()), [key], index
    )
    results = checkpoint(
        ranked_matches.unionByName(
            cheapest.selectExpr(key, "1 side", "rank", "listing_id")
        )
    )
    return lookup_join(
        results,
        _fetch_listing_details(results, index, index.catalog.columns),
        "listing_id",
        key,
    )


def summarise_demand(requests: DataFrame, index: KeywordIndex) -> DataFrame:
    """Count requests per brand and model: served, unmatched on keywords and unmatched on bounds."""
    group_keys = ["brand", MODEL_LABEL]
    group_exprs = [
        coalesce(
            text.phrase(slots.get_first_slot_value("slots", label)), lit("")
        ).alias(label)
        for label in group_keys
    ]
    # Search each distinct request twice: with and without its bounds.
    variants = stack(lit(2), lit(True), "bounds", lit(False), bounds.empty_bounds())
    searches = (
        build_searches(requests.select(*group_exprs, "slots", "bounds"), group_keys)
        .filter(search.has_criteria())
        .groupBy(*group_keys, "terms", "bounds")
        .agg(expr("count(*) AS n"))
        .select(*group_keys, "terms", "n", variants.alias("as_given", "bounds"))
    )
    match_counts = search.summarise(
        searches, [*group_keys, "n"], index, summaries.match_count()
    )
    no_keyword_match_sql = "NOT as_given AND size(terms) > 0 AND n_matches IS NULL"
    return (
        match_counts.groupBy(*group_keys)
        .agg(
            expr("sum(IF(as_given, n, 0)) AS n_turns"),
            expr("sum(IF(as_given AND n_matches > 0, n, 0)) AS n_served"),
            expr(f"sum(IF({no_keyword_match_sql}, n, 0)) AS n_no_keywords"),
        )
        .withColumn("n_no_bounds", expr("n_turns - n_served - n_no_keywords"))
    )


def _index_brands(
    catalog: DataFrame,
) -> tuple[DataFrame, int, Callable[..., DataFrame]]:
    distinct_brands = catalog.select("brand").filter("brand IS NOT NULL").distinct()
    brands = checkpoint(number_rows(distinct_brands, None, ["brand"]))
    return brands, brands.count(), choose_lookup_join(brands)


class BrandPool:
    """The distinct brands of a typed catalog, indexed for sampling by position."""

    def __init__(self, catalog: DataFrame):
        self._prepared = submit_background_job(
            catalog.sparkSession, lambda: _index_brands(catalog)
        )

    def draw_other(self, requests: DataFrame, id_column: str, seed: int) -> DataFrame:
        """Add ``asked_brand`` and a ``brand`` sampled uniformly from the other brands, if any."""
        brands, n_brands, join_fn = self._prepared.result()
        brand_lookup = brands.selectExpr("brand AS asked_brand", "ord AS asked_ord")
        n_candidates = expr(f"nullif({n_brands} - IF(asked_ord IS NULL, 0, 1), 0)")
        position = skip_excluded_index(
            draw(n_candidates, seed, "brand", id_column), col("asked_ord")
        )
        with_requested_brand = requests.withColumn(
            "asked_brand", text.phrase(slots.get_first_slot_value("slots", "brand"))
        )
        with_position = join_fn(
            with_requested_brand, brand_lookup, "asked_brand", id_column, "left"
        ).withColumn("ord", position)
        with_sampled_brand = join_fn(with_position, brands, "ord", id_column, "left")
        return with_sampled_brand.select(*requests.columns, "asked_brand", "brand")


def build_alternative_searches(requests: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one search per request for its sampled ``brand``, dropping the requested model.

    Requests without a sampled brand produce an empty search.
    """
    other_slots = slots.drop_labels("slots", "brand", MODEL_LABEL)
    alternative_slots = array_append(
        other_slots, slots.slot(lit("brand"), col("brand"))
    )
    has_brand = isnotnull("brand")
    updated_columns = {
        "slots": when(has_brand, alternative_slots).otherwise(array()),
        "bounds": when(has_brand, col("bounds")).otherwise(bounds.empty_bounds()),
    }
    return build_searches(requests.withColumns(updated_columns), keys)
