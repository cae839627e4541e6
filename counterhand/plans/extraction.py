"""Rule-based jobs that extract tokens, entities and numeric constraints from chat messages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import posexplode

from counterhand.functions import slots, text
from counterhand.models.encoders import Encoder, hashed_encoder
from counterhand.operators import entities, gazetteer, quantities
from counterhand.sources import storage
from counterhand.sources.tables import read_table

MESSAGE_KEY = ("message_id",)


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "messages").select(*MESSAGE_KEY, "text")


def _load_gazetteer(spark: SparkSession, data_dir: str) -> DataFrame:
    return gazetteer.normalise(read_table(spark, data_dir, "gazetteer"))


def token_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenise messages into one row per token, with its position and character offsets."""
    tokens = posexplode(text.token_spans("text")).alias("pos", "span")
    return (
        _read_messages(spark, data_dir)
        .select(*MESSAGE_KEY, tokens)
        .select(*MESSAGE_KEY, "pos", "span.*")
    )


def quantity_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract price, screen size, memory size and weight mentions with their amounts."""
    return quantities.find_quantities(_read_messages(spark, data_dir), MESSAGE_KEY)


def dictionary_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract single-word brand and colour mentions from messages."""
    words = _load_gazetteer(spark, data_dir).filter(gazetteer.is_rule_word())
    return gazetteer.find_phrases(_read_messages(spark, data_dir), MESSAGE_KEY, words)


def phrase_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract model, product type and specification mentions, including overlapping ones."""
    vocabulary = _load_gazetteer(spark, data_dir).filter(gazetteer.is_vocabulary())
    return gazetteer.find_phrases(
        _read_messages(spark, data_dir), MESSAGE_KEY, vocabulary
    )


def mention_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mentions per message and numeric attribute, indicating none, a bound or a range."""
    return quantities.count_quantities(_read_messages(spark, data_dir), MESSAGE_KEY)


def comparator_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the context words that determine the comparators for each message's amounts."""
    return quantities.find_contexts(_read_messages(spark, data_dir), MESSAGE_KEY)


def comparator_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each message's constraints (above, below, around, equal or range) and amounts."""
    phrases = read_table(spark, data_dir, "comparator_phrases")
    return quantities.extract_quantities_by_attribute(
        _read_messages(spark, data_dir), MESSAGE_KEY, phrases
    ).drop("spans")


def comparator_similarity(
    spark: SparkSession, data_dir: str, encoder: Encoder | None = None
) -> DataFrame:
    """Match each cue to the nearest comparator phrase by sentence embedding, tolerating typos.

    A cue that is ambiguous between opposite operators, such as "highter than", defaults to equal.
    """
    messages = _read_messages(spark, data_dir)
    phrases = read_table(spark, data_dir, "comparator_phrases")
    constraints = quantities.extract_quantities_by_attribute(
        messages, MESSAGE_KEY, phrases, encoder or hashed_encoder()
    )
    return constraints.select(*MESSAGE_KEY, "attr", "cue", "phrase", "score", "op")


def rule_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all rule-based entities: quantities, brands, colours and comparators."""
    messages = _read_messages(spark, data_dir)
    dictionary = _load_gazetteer(spark, data_dir)
    phrases = read_table(spark, data_dir, "comparator_phrases")
    return entities.extract_rule_entities(messages, MESSAGE_KEY, dictionary, phrases)


def entity_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union dictionary and rule mentions, flagging those kept after overlap resolution."""
    return entities.find_all_mentions(
        _read_messages(spark, data_dir), MESSAGE_KEY, _load_gazetteer(spark, data_dir)
    )


def slot_map(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each message's slots as a map from label to values; return one row per value."""
    folder = output_dir or storage.new_work_folder(spark, "slots")
    messages = _read_messages(spark, data_dir)
    dictionary = _load_gazetteer(spark, data_dir)
    message_slots = entities.extract_slots_with_dictionary(
        messages, MESSAGE_KEY, dictionary
    )
    return (
        storage.store(
            message_slots.withColumn("slots", slots.as_map("slots")), f"{folder}/slots"
        )
        .selectExpr(*MESSAGE_KEY, "explode(slots) AS (label, entries)")
        .selectExpr(
            *MESSAGE_KEY,
            "label",
            "posexplode(entries) AS (ord, value)",
            "size(entries) AS n_values",
        )
    )
