"""A persisted inverted index of the catalog, so that a search reads only the rows for its tokens.

Three tables are bucketed by key: listing counts by token, postings by token, and listings by id.
Postings are denormalised with every column that a search filters on, so a batch of requests reads
its token counts, the postings of each request's rarest token, and finally the listings it returns.

Postings are not stored for tokens that appear in a large fraction of listings, such as "laptop".
They would dominate the index, and a request with no rarer token matches much of the catalog anyway.
Such broad requests recur, so their aggregated cells are cached for later batches.
"""

import json
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_except, col, explode, lit

from counterhand.operators.kept_cells import MAX_GROUPS, CellCache, group_name
from counterhand.operators.keyword_index import (
    LISTINGS_PER_SHARD,
    SEARCH_COLUMNS,
    KeywordIndex,
    PreparedCatalog,
    count_tokens,
    count_values,
    with_tokens,
)
from counterhand.operators.summaries import Summary
from counterhand.session import run_concurrently
from counterhand.sources import storage
from counterhand.sources.bucketed_table import BucketedTable, collect_distinct_if_small

COMMON_TOKEN_FRACTION = 1 / 4

_TABLES = ("tokens", "postings", "listings")
_STATISTICS_FILE = "statistics.json"


def write_index(
    listings: DataFrame, folder: str, common_fraction: float = COMMON_TOKEN_FRACTION
) -> None:
    """Write the inverted index for persisted listings produced by ``with_search_columns``.

    Common tokens are collected to the driver. Their number is bounded by the average token count
    per listing divided by ``common_fraction``.
    """
    spark = listings.sparkSession
    token_counts = storage.checkpoint(count_tokens(listings))
    n_listings, n_values = run_concurrently(
        spark, listings.count, partial(count_values, listings)
    )
    max_postings = int(n_listings * common_fraction)
    common_tokens = [
        row.token
        for row in token_counts.filter(f"n_listings > {max_postings}").collect()
    ]
    n_tokens, n_postings = token_counts.selectExpr(
        "count(*)",
        f"zeroifnull(sum(n_listings) FILTER (WHERE n_listings <= {max_postings}))",
    ).first()

    indexed_token = explode(
        array_except("tokens", lit(common_tokens).cast("array<string>"))
    )
    postings = with_tokens(listings).select(
        indexed_token.alias("token"), *SEARCH_COLUMNS
    )
    run_concurrently(
        spark,
        partial(
            BucketedTable.write, token_counts, f"{folder}/tokens", "token", n_tokens
        ),
        partial(
            BucketedTable.write, postings, f"{folder}/postings", "token", n_postings
        ),
        partial(
            BucketedTable.write,
            listings,
            f"{folder}/listings",
            "listing_id",
            n_listings,
        ),
    )
    statistics = {"most_posted": max_postings, "n_values": n_values}
    storage.write_bytes(
        spark, f"{folder}/{_STATISTICS_FILE}", json.dumps(statistics).encode()
    )
    storage.write_bytes(spark, f"{folder}/{storage.COMPLETION_MARKER}", b"")


class StoredIndex(KeywordIndex):
    """A ``catalog`` index backed by the output of ``write_index``. Opening it reads no rows.

    Caches the cells of up to ``max_kept`` broad groups per summary, which affects only performance.
    """

    def __init__(
        self,
        catalog: DataFrame,
        folder: str,
        listings_per_shard: int = LISTINGS_PER_SHARD,
        max_kept: int = MAX_GROUPS,
    ):
        self._folder, self._max_kept = folder, max_kept
        self._kept: dict[tuple, CellCache] = {}
        super().__init__(catalog, listings_per_shard)

    def _prepare(self) -> PreparedCatalog:
        spark = self.catalog.sparkSession
        folder = self._folder
        open_tasks = (
            partial(BucketedTable.open, spark, f"{folder}/{name}") for name in _TABLES
        )
        self._tokens, self._postings, self._by_id = run_concurrently(spark, *open_tasks)
        statistics = json.loads(
            storage.read_bytes(spark, f"{folder}/{_STATISTICS_FILE}")
        )
        self._most_posted = statistics["most_posted"]
        return PreparedCatalog(
            self.catalog.select(*SEARCH_COLUMNS),
            self._tokens.rows,
            statistics["n_values"],
        )

    def listings_of(self, listing_ids: DataFrame) -> DataFrame:
        self._prepared.result()
        return self._by_id.holding(listing_ids)

    def cells(self, anchored_sets: DataFrame, summary: Summary) -> DataFrame:
        """Compute cells from postings for narrow token sets, and read cached cells for broad ones.

        Caching starts with a summary's second batch, so a job that searches once writes nothing. A
        batch with too many broad groups to collect or to cache falls back to a full catalog scan.
        """
        compute_cells = partial(super().cells, summary=summary)
        if (cache := self._kept.get(summary.signature)) is None:
            self._kept[summary.signature] = CellCache(
                anchored_sets.sparkSession, self._max_kept
            )
            return compute_cells(anchored_sets)
        broad = anchored_sets.filter(self._is_broad())
        narrow = anchored_sets.filter(~self._is_broad())
        exploded = broad.withColumn("bounded", explode("bounded_sets"))
        groups = [
            row.name
            for row in collect_distinct_if_small(
                exploded.select(group_name().alias("name"))
            )
            or ()
        ]
        if not groups or not cache.has_room_for(groups):
            return compute_cells(anchored_sets)

        def compute_missing_cells(missing_groups: list[str]) -> DataFrame:
            uncached_sets = F.filter(
                "bounded_sets", lambda bounded: group_name(bounded).isin(missing_groups)
            )
            return compute_cells(
                broad.withColumn("bounded_sets", uncached_sets).filter(
                    "size(bounded_sets) > 0"
                )
            )

        return compute_cells(narrow).unionByName(
            cache.read(groups, compute_missing_cells)
        )

    def keeps_cells(self) -> Column:
        return self._is_broad()

    def _is_broad(self) -> Column:
        self._prepared.result()
        return col("n_listings") > self._most_posted

    def _counts_of(self, tokens: DataFrame) -> DataFrame:
        self._prepared.result()
        return self._tokens.holding(tokens)

    def postings_of(
        self, anchored_sets: DataFrame, **derived_columns: Column
    ) -> DataFrame:
        if anchored_sets.filter(self._is_broad()).isEmpty():
            return with_tokens(self._postings.holding(anchored_sets)).withColumns(
                derived_columns
            )
        # A common token requires a full catalog scan, which also covers all the other tokens.
        return super().postings_of(anchored_sets, **derived_columns)
