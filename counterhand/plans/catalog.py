"""Jobs that parse, browse and filter the catalog for a single request.

The default requests are examples. Pass others as arguments.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators import catalog, skew
from counterhand.operators.catalog import Amount, Request
from counterhand.sources.tables import read_raw_table, read_table

BRAND_LAPTOPS_REQUEST = {"brand": ["velnor"], "product_type": ["laptop"]}
LAPTOPS_BY_MEMORY_REQUEST = {
    "brand": ["velnor", "quorix"],
    "product_type": ["laptop"],
    "ram": ["8 gb"],
}
COLOUR_AND_MEMORY_REQUEST = {"brand": ["velnor"], "colour": ["red"], "ram": ["6 gb"]}
TARGETS = {"price": 74000, "size": 15, "ram": 10, "weight": 2}

# The id and the text column of each table that can be previewed.
_PREVIEW_COLUMNS = {
    "listings": ("listing_id", "title"),
    "messages": ("message_id", "text"),
    "faq": ("faq_id", "question"),
}


def typed_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listings with their derived and numeric columns."""
    return catalog.parse_listings(read_table(spark, data_dir, "listings"))


def catalog_derive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's brand, product name and lower-cased title."""
    return typed_catalog(spark, data_dir).select("listing_id", *catalog.DERIVED_COLUMNS)


def parse_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each listing's price, screen size, memory and weight into exact numeric values."""
    return typed_catalog(spark, data_dir).select("listing_id", *catalog.AMOUNT_COLUMNS)


def keyword_search(
    spark: SparkSession, data_dir: str, request: Request = LAPTOPS_BY_MEMORY_REQUEST
) -> DataFrame:
    """Find listings whose title contains the first value of every slot, as whole tokens."""
    listings = read_table(spark, data_dir, "listings")
    return listings.filter(catalog.title_has_tokens(request)).select(
        "listing_id", "title", "price"
    )


def keyword_search_substring(
    spark: SparkSession, data_dir: str, request: Request = COLOUR_AND_MEMORY_REQUEST
) -> DataFrame:
    """Find listings that match by substring, flagging those that also match as whole tokens."""
    matches = read_table(spark, data_dir, "listings").filter(
        catalog.title_has_substrings(request)
    )
    is_token_match = catalog.title_has_tokens(request).alias("whole_tokens")
    return matches.select("listing_id", "title", is_token_match)


def _filter_listings(
    spark: SparkSession,
    data_dir: str,
    request: Request,
    attr: str,
    op: str,
    *amounts: Amount
) -> DataFrame:
    within_bounds = catalog.filter_by_bound(
        typed_catalog(spark, data_dir), attr, op, *amounts
    )
    matches = within_bounds.filter(catalog.title_has_tokens(request))
    return matches.select("listing_id", "title", ATTRIBUTES[attr])


def filter_above(
    spark: SparkSession,
    data_dir: str,
    request: Request = BRAND_LAPTOPS_REQUEST,
    attr: str = "ram",
    amount: Amount = 8,
) -> DataFrame:
    """Return matching listings with ``attr`` strictly above ``amount``."""
    return _filter_listings(spark, data_dir, request, attr, "above", amount)


def filter_below(
    spark: SparkSession,
    data_dir: str,
    request: Request = BRAND_LAPTOPS_REQUEST,
    attr: str = "price",
    amount: Amount = 60000,
) -> DataFrame:
    """Return matching listings with ``attr`` strictly below ``amount``."""
    return _filter_listings(spark, data_dir, request, attr, "below", amount)


def filter_between(
    spark: SparkSession,
    data_dir: str,
    request: Request = BRAND_LAPTOPS_REQUEST,
    attr: str = "price",
    amounts: tuple[Amount, Amount] = (70000, 60000),
) -> DataFrame:
    """Return matching listings with ``attr`` strictly between two ``amounts``, in either order."""
    return _filter_listings(spark, data_dir, request, attr, "range", *amounts)


def nearest_value(
    spark: SparkSession,
    data_dir: str,
    request: Request = BRAND_LAPTOPS_REQUEST,
    targets: Mapping[str, Amount] = TARGETS,
) -> DataFrame:
    """Return the matching listings nearest to the target value of each attribute."""
    matches = typed_catalog(spark, data_dir).filter(catalog.title_has_tokens(request))
    return catalog.find_nearest_listings(matches, targets)


def best_per_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest listing and the number of priced listings for each product."""
    offers = (
        typed_catalog(spark, data_dir)
        .selectExpr("lower(product) AS product", "listing_id", "title", "price_amount")
        .dropna(subset=["product", "price_amount"])
    )
    cheapest = skew.min_row_per_group(
        offers, ["product"], ["price_amount", "listing_id"]
    )
    return cheapest.withColumnRenamed("n_rows", "n_listings")


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog brands and training intents, numbered in first-seen order."""
    brands = typed_catalog(spark, data_dir).selectExpr("'brand'", "brand", "listing_id")
    train = read_table(spark, data_dir, "intent_examples").filter("split = 'train'")
    value_counts = (
        brands.union(train.selectExpr("'intent'", "intent", "example_id"))
        .toDF("field", "value", "id")
        .filter("value IS NOT NULL")
        .groupBy("field", "value")
        .agg(expr("min(id) AS first_id"), expr("count(*) AS n_rows"))
    )
    numbered = skew.number_rows(value_counts, "field", ["first_id"])
    return numbered.select("field", "value", "first_id", "ord", "n_rows")


def first_rows(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Preview the rows with the smallest ids in the listings, messages and FAQ tables."""
    previews = [
        skew.first_distinct(
            read_raw_table(spark, data_dir, table).select(*columns), count
        )
        .toDF("ord", "row_id", "text")
        .select(lit(table).alias("source"), "*")
        for table, columns in _PREVIEW_COLUMNS.items()
    ]
    return reduce(DataFrame.unionByName, previews)
