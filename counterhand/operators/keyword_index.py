"""An inverted index that matches keyword sets to listings without a cross join.

A table of keyword sets has a unique ``keywords_id``, the ``terms`` and ``in_specs``, which lets a
term match the additional specifications as well as the title.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from counterhand.functions import text
from counterhand.functions.quantities import ATTRIBUTES
from counterhand.operators.catalog_cells import build_cells
from counterhand.operators.key_filter import KeyBloomFilter
from counterhand.operators.summaries import Summary
from counterhand.session import submit_background_job, run_concurrently
from counterhand.sources.storage import checkpoint

LISTINGS_PER_SHARD = 5_000
# The columns that searches and their summaries need.
SEARCH_COLUMNS = (
    "listing_id",
    "offer_rank",
    "title_words",
    "spec_words",
    "color",
    *ATTRIBUTES.values(),
)

# Listings with more distinct tokens are indexed by single token, not by pair. Affects only cost.
_MAX_PAIRED_TOKENS = 64
# Sentinel partner for an unpaired token. It cannot collide, as tokens never contain spaces.
_UNPAIRED_MARKER = "' '"
# A token is rare if its listing count is at most this fraction of the shard size.
_RARE_TOKEN_FRACTION = 1 / 10


def with_tokens(
    df: DataFrame, words: str = "concat(title_words, spec_words)"
) -> DataFrame:
    """Add the distinct ``tokens`` of space-separated words, by default those of a listing."""
    return df.selectExpr("*", f"array_distinct(split({words}, ' ')) AS tokens")


def postings(listings: DataFrame) -> DataFrame:
    """Return one row per listing and distinct ``token``. Every listing has the empty token."""
    return with_tokens(listings).selectExpr("*", "explode_outer(tokens) AS token")


def with_search_columns(catalog: DataFrame) -> DataFrame:
    """Add ``title_words``, ``spec_words`` and ``offer_rank`` to a typed catalog.

    The rank orders by price, with unparseable prices last, and then by id. As a single number it
    can be aggregated without sorting. Every listing is joined to many searches, so listings are
    repartitioned evenly, regardless of the input file layout.
    """

    def normalise_words(column: str) -> Column:
        return text.padded(coalesce(text.phrase(column), lit("")))

    cents = "CAST(coalesce(price_amount * 100, 1000000000000) AS decimal(13, 0))"
    return catalog.repartition("listing_id").withColumns(
        {
            "offer_rank": expr(f"{cents} * {1 << 64} + listing_id"),
            "title_words": normalise_words("title"),
            "spec_words": normalise_words("additional_specs"),
        }
    )


def count_tokens(listings: DataFrame) -> DataFrame:
    """Count the searchable listings that contain each ``token``, as ``n_listings``."""
    return postings(listings).groupBy("token").agg(expr("count(*) AS n_listings"))


def count_values(listings: DataFrame) -> dict[str, int]:
    """Return the approximate distinct count of each numeric attribute."""
    counts = (
        approx_count_distinct(column).alias(attr) for attr, column in ATTRIBUTES.items()
    )
    return listings.agg(*counts).first().asDict()


class PreparedCatalog(NamedTuple):
    """Searchable listings with their statistics from ``count_tokens`` and ``count_values``."""

    listings: DataFrame
    token_counts: DataFrame
    n_values: dict[str, int]


class KeywordIndex:
    """A typed catalog that is tokenised once and can then be searched any number of times.

    The index is built in the background while the caller prepares its requests. Every search scans
    all listings, which suits large batches of requests; a ``StoredIndex`` also suits small ones.
    If ``shown`` lists the columns to return with matches, other non-search columns are not copied.
    """

    def __init__(
        self,
        catalog: DataFrame,
        listings_per_shard: int = LISTINGS_PER_SHARD,
        shown: Sequence[str] | None = None,
    ):
        self.catalog = catalog
        self._listings_per_shard = listings_per_shard
        self._shown = shown
        self._prepared = submit_background_job(catalog.sparkSession, self._prepare)

    def _prepare(self) -> PreparedCatalog:
        unused_columns = (
            "title_link",
            "image",
            "scraped_at",
            "brand",
            "product",
            "title_norm",
        )
        columns = (
            ["*"]
            if self._shown is None
            else dict.fromkeys([*SEARCH_COLUMNS, *self._shown])
        )
        listings = self.catalog.drop(*unused_columns)
        # A stored catalog already has the search columns and is read in place.
        if not set(SEARCH_COLUMNS) <= set(listings.columns):
            listings = checkpoint(with_search_columns(listings).select(*columns))
        statistics = run_concurrently(
            listings.sparkSession,
            lambda: checkpoint(count_tokens(listings)),
            lambda: count_values(listings),
        )
        return PreparedCatalog(listings, *statistics)

    @property
    def listings(self) -> DataFrame:
        """The searchable listings, with the columns that searches use."""
        return self._prepared.result().listings

    @property
    def n_values(self) -> dict[str, int]:
        """The approximate distinct count of each numeric attribute."""
        return self._prepared.result().n_values

    def listings_of(self, listing_ids: DataFrame) -> DataFrame:
        """Return catalog rows covering at least every ``listing_id`` in ``listing_ids``."""
        return self.catalog

    def _counts_of(self, tokens: DataFrame) -> DataFrame:
        return self._prepared.result().token_counts

    def postings_of(
        self, anchored_sets: DataFrame, **derived_columns: Column
    ) -> DataFrame:
        """Return postings covering at least each anchored set's rarest ``token``.

        ``derived_columns`` are added before listings are exploded by token.
        """
        return postings(self.listings.withColumns(derived_columns))

    def is_rare(self, count_column: str = "n_listings") -> Column:
        """Check whether a token is rare enough to join its keyword sets to all its listings."""
        return col(count_column) <= self._listings_per_shard * _RARE_TOKEN_FRACTION

    def keeps_cells(self) -> Column:
        """Check whether an anchored set's cells may be cached for later batches."""
        return lit(False)

    def anchor(self, keyword_sets: DataFrame) -> DataFrame:
        """Add each set's rarest ``token`` and its ``n_listings``; drop sets that cannot match.

        ``partner`` is the next rarest token, or the same one if the set has no other.
        """
        # Only the first token's row carries the set's columns through the join and aggregation.
        payload = (
            f"IF(place > 0, NULL, struct({', '.join(keyword_sets.columns)})) AS whole"
        )
        tokens = (
            with_tokens(keyword_sets, "array_join(terms, ' ')")
            .selectExpr("*", "posexplode_outer(tokens) AS (place, token)")
            .selectExpr("keywords_id", "token", payload)
        )
        by_rarity = expr(
            "sort_array(collect_list(struct(n_listings, token))) AS by_rarity"
        )
        return checkpoint(
            tokens.join(self._counts_of(tokens), "token", "left")
            .groupBy("keywords_id")
            .agg(expr("first(whole, true) AS whole"), by_rarity)
            .selectExpr(
                "whole.*",
                "by_rarity[0].n_listings AS n_listings",
                "by_rarity[0].token AS token",
                "coalesce(get(by_rarity, 1), by_rarity[0]).token AS partner",
            )
            .filter("n_listings IS NOT NULL")
        )

    def candidates(self, anchored_sets: DataFrame) -> DataFrame:
        """Join each anchored set to the listings with its two rarest tokens, without duplicates.

        Rare tokens are joined unpaired, as are the tokens of long listings, which would generate
        too many pairs. To avoid skew on a common token such as "laptop", its listings are salted
        into shards and its keyword sets are replicated to each shard.
        """
        token_filter = KeyBloomFilter(
            anchored_sets, ["token"], "max(n_listings) AS most"
        )
        n_shards = f"ceil(most / {self._listings_per_shard})"

        def with_partners(df: DataFrame, partners_expr: str) -> DataFrame:
            unpaired_if_rare = when(
                self.is_rare("most"), expr(f"array({_UNPAIRED_MARKER})")
            )
            partner = explode(unpaired_if_rare.otherwise(expr(partners_expr)))
            return token_filter.apply(df).withColumn("partner", partner)

        query_pairs = with_partners(
            anchored_sets, f"array(partner, {_UNPAIRED_MARKER})"
        )
        replicated_queries = query_pairs.selectExpr(
            *anchored_sets.columns, f"explode(sequence(0, {n_shards} - 1)) shard"
        )
        pair_filter = KeyBloomFilter(
            query_pairs.filter(f"partner != {_UNPAIRED_MARKER}"), ["token", "partner"]
        )
        partners_expr = f"IF(size(tokens) <= {_MAX_PAIRED_TOKENS}, tokens, array({_UNPAIRED_MARKER}))"
        listing_pairs = with_partners(self.postings_of(anchored_sets), partners_expr)
        sharded_postings = pair_filter.apply(
            listing_pairs, exempt=f"partner = {_UNPAIRED_MARKER}"
        ).selectExpr(
            *self.listings.columns,
            "token",
            "partner",
            f"pmod(xxhash64(listing_id), {n_shards}) AS shard",
        )
        return sharded_postings.join(replicated_queries, ["token", "partner", "shard"])

    def match(self, anchored_sets: DataFrame) -> DataFrame:
        """Join each anchored set to the listings that contain all its terms, if it has any."""
        contains_all_terms = """
            forall(terms, term -> contains(title_words, concat(' ', term, ' '))
                                  OR in_specs AND contains(spec_words, concat(' ', term, ' ')))
        """
        return self.candidates(anchored_sets).filter(contains_all_terms)

    def cells(self, anchored_sets: DataFrame, summary: Summary) -> DataFrame:
        """Aggregate each anchored set's matches into cells for each of its ``bounded_sets``."""
        return build_cells(self.match(anchored_sets), summary)
