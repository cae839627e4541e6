"""Jobs that process session logs from the menu-driven front end."""

from pyspark.sql import DataFrame, SparkSession

from counterhand.functions.slots import format_slots
from counterhand.operators import dialogue, requests
from counterhand.operators.keyword_index import KeywordIndex
from counterhand.operators.replies import Router
from counterhand.plans.catalog import typed_catalog
from counterhand.sources.tables import read_table


def _read_turns(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    turns = requests.clean_turns(read_table(spark, data_dir, "guided_turns"))
    return turns.select(
        "turn_id", "session_id", "sent_at", "intent", "slots", *extra_columns
    )


def previous_turn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the previous turn's intent and slots to each turn, and flag purchase follow-ups."""
    return (
        dialogue.with_previous_turn(_read_turns(spark, data_dir))
        .withColumn("prev_slots", format_slots("prev_slots"))
        .select(
            "turn_id",
            "session_id",
            "turn_no",
            "prev_intent",
            "prev_slots",
            "follows_buy",
        )
    )


def carry_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each follow-up's slots into those of the immediately preceding purchase request."""
    return dialogue.carry_over_slots(_read_turns(spark, data_dir))


def missing_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the required slots missing from each purchase request, with the question to ask."""
    return dialogue.find_missing_slots(
        _read_turns(spark, data_dir).filter("intent = 'buy_info'")
    )


def dialogue_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay each session and return the assistant's action, mode and slot state at every turn."""
    replayed = dialogue.replay_sessions(_read_turns(spark, data_dir))
    formatted_slots = format_slots("slots").alias("slots")
    return replayed.select("turn_id", "session_id", "action", "mode", formatted_slots)


def refined_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the final search of each purchase dialogue, using its accumulated slots and bounds."""
    index = KeywordIndex(typed_catalog(spark, data_dir))
    output_columns = ["turn_id", "session_id", "opening_turn_id", "n_turns"]
    final_turns = dialogue.replay_sessions(
        _read_turns(spark, data_dir, "bounds")
    ).filter("action = 'refine'")
    searches = requests.build_searches(final_turns, output_columns)
    return requests.with_cheapest_match(searches, ["turn_id"], index).drop(
        "terms", "bounds"
    )


def dialogue_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the assistant's reply and the result count for every turn of every session."""
    router = Router(KeywordIndex(typed_catalog(spark, data_dir)))
    replies = router.respond(
        dialogue.replay_sessions(_read_turns(spark, data_dir, "bounds"))
    )
    return replies.select(
        "turn_id", "session_id", "turn_no", "action", "n_results", "reply"
    )


def session_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each session: searches started, questions asked, refinements completed and final state."""
    return dialogue.summarise_sessions(
        dialogue.replay_sessions(_read_turns(spark, data_dir))
    )
