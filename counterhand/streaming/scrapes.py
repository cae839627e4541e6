"""Streaming catalog updates from a feed of scraped listings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import StreamingQuery

from counterhand.functions.text import has_text
from counterhand.operators import catalog
from counterhand.sources.keyed_table import KeyedTable
from counterhand.sources.storage import write_table
from counterhand.streaming.feeds import Feed


class CatalogStream:
    """Upserts scraped listings into a typed catalog, keeping the latest record per product page.

    Pages are keyed by URL without the query string. Records may arrive out of order.
    """

    def __init__(self, spark: SparkSession, sink_dir: str):
        self._pages = KeyedTable(
            spark, f"{sink_dir}/catalog", "page", ["scraped_at", "listing_id"]
        )
        self._quarantine = f"{sink_dir}/quarantine"

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the query, resuming from the feed's checkpoint if one exists."""
        return feed.start("listings", self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        listings_df = batch_df.withColumn("page", substring_index("title_link", "?", 1))
        write_table(
            listings_df.filter(~has_text("page")),
            f"{self._quarantine}/batch_no={batch_id}",
        )
        self._pages.upsert(catalog.parse_listings(listings_df.filter(has_text("page"))))

    def read(self) -> DataFrame:
        """Return the current catalog."""
        return self._pages.read()
