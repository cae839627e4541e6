"""Batch jobs that answer requests by searching the catalog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lower, size

from counterhand.functions import bounds, slots
from counterhand.functions.draws import DEFAULT_SEED
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.functions.text import trim_to_null
from counterhand.operators import entities, gazetteer, requests, search, summaries
from counterhand.operators.keyword_index import KeywordIndex
from counterhand.operators.replies import Router
from counterhand.plans.catalog import typed_catalog
from counterhand.sources.tables import read_table

TURN_KEY = ("turn_id",)
OFFER_COLUMNS = ("listing_id", "title", "price_amount")
SPEC_COLUMNS = ("size", "ram", "weight", "color", "additional_specs")


def _build_index(spark: SparkSession, data_dir: str) -> KeywordIndex:
    return KeywordIndex(typed_catalog(spark, data_dir))


def _build_narrow_index(
    spark: SparkSession, data_dir: str, *output_columns: str
) -> KeywordIndex:
    return KeywordIndex(typed_catalog(spark, data_dir), shown=output_columns)


def _read_turns(
    spark: SparkSession, data_dir: str, intent: str | None = None
) -> DataFrame:
    intent_filter = None if intent is None else slots.plain("intent") == intent
    return requests.clean_turns(
        read_table(spark, data_dir, "guided_turns", intent_filter)
    )


def _find_model_matches(
    spark: SparkSession, data_dir: str, intent: str, *columns: str, **aggregates: Column
) -> DataFrame:
    index = _build_narrow_index(spark, data_dir, *columns)
    turns = _read_turns(spark, data_dir, intent).filter(requests.has_model_slot())
    return search.find_matches(
        requests.build_searches(turns, TURN_KEY), TURN_KEY, index, columns, aggregates
    )


def _summarise_matches(
    spark: SparkSession, data_dir: str, intent: str, summary: search.Summary
) -> DataFrame:
    index = _build_narrow_index(spark, data_dir)
    searches = requests.build_searches(_read_turns(spark, data_dir, intent), TURN_KEY)
    return search.summarise(searches, TURN_KEY, index, summary)


def request_criteria(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's search criteria: one term per slot and one bound per attribute."""
    turns = _read_turns(spark, data_dir)
    terms_df = turns.select(
        *TURN_KEY, explode(slots.select_one_per_label("slots")).alias("entry")
    ).select(
        *TURN_KEY,
        expr("'term' kind"),
        "entry.label",
        slots.search_term(col("entry")).alias("term")
    )
    bounds_df = (
        turns.select(*TURN_KEY, "bounds.*")
        .unpivot(list(TURN_KEY), list(ATTRIBUTES), "label", "bound")
        .filter("bound IS NOT NULL")
        .selectExpr(*TURN_KEY, "'bound' AS kind", "label", "bound.*")
    )
    return terms_df.unionByName(bounds_df, allowMissingColumns=True)


def request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five cheapest matches of every purchase request, with the number of all its matches."""
    index = _build_index(spark, data_dir)
    return requests.find_cheapest_matches(
        _read_turns(spark, data_dir, "buy_info"), TURN_KEY, index
    )


def model_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all matches for each purchase request that specifies a model."""
    return _find_model_matches(spark, data_dir, "buy_info", *OFFER_COLUMNS)


def message_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search the catalog with the keywords and constraints extracted by rule from each message."""
    keys = ["message_id"]
    index = _build_narrow_index(spark, data_dir)
    messages = read_table(spark, data_dir, "messages").select(*keys, "text")
    dictionary = gazetteer.normalise(read_table(spark, data_dir, "gazetteer"))
    phrases = read_table(spark, data_dir, "comparator_phrases")
    parsed = entities.extract_slots_with_dictionary(messages, keys, dictionary, phrases)
    searches = requests.build_searches(requests.drop_quantity_slots(parsed), keys)
    # Count the criteria up front to avoid shuffling them in the join with the results.
    criteria_counts = {
        "n_terms": size("terms"),
        "n_bounds": bounds.count_bounds("bounds"),
    }
    results = requests.with_cheapest_match(
        searches.withColumns(criteria_counts), keys, index
    )
    return results.filter("n_terms + n_bounds > 0").select(
        *keys, *criteria_counts, "n_matches", "cheapest_id", "price_amount"
    )


def price_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching titles, prices and the price range for each price question about a model."""
    price_aggs = {
        "min_price": F.min("price_amount"),
        "max_price": F.max("price_amount"),
    }
    matches = _find_model_matches(
        spark, data_dir, "price_info", *OFFER_COLUMNS, **price_aggs
    )
    return matches.withColumn("title", lower("title"))


def price_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the match count and price range for each price question, with or without a model."""
    ranges = _summarise_matches(spark, data_dir, "price_info", summaries.price_range())
    return ranges.drop("terms", "bounds").fillna(0, ["n_matches", "n_priced"])


def spec_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank attributes of each match for specification questions about a model."""
    return (
        _find_model_matches(spark, data_dir, "specs_info", "listing_id", *SPEC_COLUMNS)
        .unpivot([*TURN_KEY, "listing_id"], list(SPEC_COLUMNS), "attr", "value")
        .withColumn("value", trim_to_null("value"))
        .filter("value IS NOT NULL")
    )


def spec_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the available colours, screen sizes and memory sizes for each specification question."""
    options = _summarise_matches(
        spark, data_dir, "specs_info", summaries.available_options()
    )
    return options.filter("n_matches > 0").selectExpr(
        *TURN_KEY, "attr", "value", "n_matches n_listings"
    )


def compare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings for both sides of each comparison request that specifies a model."""
    searches = requests.build_comparison_searches(
        _read_turns(spark, data_dir, "comparison_info"), TURN_KEY
    )
    columns = [*OFFER_COLUMNS, "additional_specs"]
    return search.find_matches(
        searches, [*TURN_KEY, "side"], _build_index(spark, data_dir), columns
    ).selectExpr(
        *TURN_KEY,
        "side",
        "listing_id",
        "title",
        "additional_specs AS specs",
        "price_amount"
    )


def similar_products(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Suggest alternatives by rerunning each search with a different brand and no model filter."""
    catalog = typed_catalog(spark, data_dir)
    index = KeywordIndex(catalog)
    brands = requests.BrandPool(catalog)
    turns_with_brand = brands.draw_other(
        _read_turns(spark, data_dir, "similar_product"), *TURN_KEY, seed
    )
    output_columns = [*TURN_KEY, "asked_brand", "brand"]
    searches = requests.build_alternative_searches(turns_with_brand, output_columns)
    results = requests.with_cheapest_match(searches, TURN_KEY, index)
    return results.select(*output_columns, "n_matches", "cheapest_id")


def unmet_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unmatched purchase requests per requested brand and model, with the reasons."""
    return requests.summarise_demand(
        _read_turns(spark, data_dir, "buy_info"), _build_index(spark, data_dir)
    )


def route_replies(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Route each structured request to its intent handler and generate the reply."""
    router = Router(_build_index(spark, data_dir), seed)
    routed = router.route(
        _read_turns(spark, data_dir).select(*TURN_KEY, "intent", "slots", "bounds"),
        *TURN_KEY
    )
    return routed.select(*TURN_KEY, "action", "n_results", "reply")
