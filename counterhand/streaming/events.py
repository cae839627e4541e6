"""Streaming jobs that process each event independently. Late events are never dropped.

Each job is initialised once, can be restarted on its feed any number of times, and exposes its
output through ``read``.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from counterhand.artifacts import Artifacts
from counterhand.assistant import Assistant
from counterhand.functions.quantities import AMOUNT
from counterhand.operators import entities, faq, requests
from counterhand.session import run_concurrently
from counterhand.sources import web_requests
from counterhand.sources.storage import checkpoint, scratch
from counterhand.streaming.feeds import Feed
from counterhand.streaming.sinks import DAY, Sink


@dataclass(frozen=True)
class EventStream:
    """Applies ``handle`` to the new events in each micro-batch of an input ``table``."""

    table: str
    time: str
    handle: Callable[[DataFrame, int], DataFrame]
    sink: Sink

    def start(self, feed: Feed) -> StreamingQuery:
        """Start the query, resuming from the feed's checkpoint if one exists."""
        return feed.start(self.table, self.process)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch idempotently."""
        if not self.sink.has(batch_id):
            new_events_df = self.sink.unseen(batch_df, self.time, batch_id)
            with scratch(self.sink.spark):
                self.sink.write(self.handle(new_events_df, batch_id), batch_id)

    def read(self) -> DataFrame:
        """Return all results written to the sink so far."""
        return self.sink.read()


def replies(artifacts: Artifacts, sink_dir: str) -> EventStream:
    """Build a stream that answers web requests and also quarantines those it cannot decode."""
    spark = artifacts.spark
    assistant = Assistant.load(artifacts)
    quarantine_sink = Sink(
        spark,
        f"{sink_dir}/quarantine",
        "request_id",
        "request_id long, body string, status string",
    )

    def answer_requests(events_df: DataFrame, batch_id: int) -> DataFrame:
        decoded_df = checkpoint(web_requests.decode_bodies(events_df))
        replies_df, _ = run_concurrently(
            spark,
            lambda: assistant.answer(decoded_df.drop("body")),
            lambda: quarantine_sink.write(web_requests.rejected(decoded_df), batch_id),
        )
        return replies_df

    schema = "request_id long, status string, intent string, action string, n_results long, reply string"
    sink = Sink(spark, f"{sink_dir}/replies", "request_id", schema)
    return EventStream("web_requests", "received_at", answer_requests, sink)


def rule_entities(artifacts: Artifacts, sink_dir: str) -> EventStream:
    """Build a stream that extracts quantities, brands, colours and comparators from messages."""
    gazetteer_df = artifacts.table("gazetteer")
    phrases_df = artifacts.table("comparator_phrases")

    def extract_entities(events_df: DataFrame, _: int) -> DataFrame:
        return entities.extract_rule_entities(
            events_df, ["message_id", DAY], gazetteer_df, phrases_df
        )

    schema = "message_id long, label string, start_char int, end_char int, value string"
    sink = Sink(artifacts.spark, f"{sink_dir}/mentions", "message_id", schema)
    return EventStream("messages", "received_at", extract_entities, sink)


def purchase_searches(artifacts: Artifacts, sink_dir: str) -> EventStream:
    """Build a stream that finds each purchase request's cheapest listings using a static index."""
    index = artifacts.keyword_index()

    def search_catalog(events_df: DataFrame, _: int) -> DataFrame:
        purchases_df = requests.clean_turns(events_df).filter("intent = 'buy_info'")
        return requests.find_cheapest_matches(purchases_df, ["turn_id", DAY], index)

    schema = f"turn_id long, rank int, listing_id long, price_amount {AMOUNT}, n_matches long"
    sink = Sink(artifacts.spark, f"{sink_dir}/matches", "turn_id", schema)
    return EventStream("guided_turns", "received_at", search_catalog, sink)


def help_answers(artifacts: Artifacts, sink_dir: str) -> EventStream:
    """Build a stream that answers help questions from the stored FAQ index."""
    faq_index = faq.HelpSheet.open(artifacts.table("faq_index"))

    def answer_questions(events_df: DataFrame, _: int) -> DataFrame:
        return faq_index.answer(events_df, ["question_id"], faq.normalised_embedding())

    schema = "question_id long, faq_id long, score double, answer string"
    sink = Sink(artifacts.spark, f"{sink_dir}/answers", "question_id", schema)
    return EventStream("help_questions", "asked_at", answer_questions, sink)
