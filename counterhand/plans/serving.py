"""Jobs that build the end-to-end assistant and run inference on raw text.

If ``artifacts`` is provided, a job reuses the stored artifacts and builds only the missing ones.
Otherwise it builds all required artifacts from scratch.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from counterhand.artifacts import Artifacts, TrainingSettings
from counterhand.assistant import (
    TURN_REPLY,
    Assistant,
    Reader,
    list_products,
    replay_conversations,
    suggest_products,
)
from counterhand.functions.slots import format_slots, search_terms
from counterhand.models.tagger import PASSES
from counterhand.operators import (
    classification,
    dialogue,
    examples,
    labelling,
    requests,
    search,
    summaries,
)
from counterhand.operators.replies import Router
from counterhand.plans.ingest import decode_requests
from counterhand.session import run_concurrently, create_small_dataframe
from counterhand.sources import storage
from counterhand.sources.tables import read_table

CORE_TABLES = (
    "catalog",
    "gazetteer",
    "annotated_corpus",
    "faq_index",
    "faq_text_index",
    "comparator_phrases",
)
CORE_MODELS = ("tagger", "projection", "knn", "svc", "text_classifier")


def load_or_build_artifacts(
    spark: SparkSession,
    data_dir: str,
    artifacts: Artifacts | None,
    names: Collection[str],
) -> Artifacts:
    """Load or build the named artifacts. Existing ones are reused without a staleness check."""
    artifacts = artifacts or Artifacts(
        spark, storage.new_work_folder(spark, "artifacts")
    )
    return artifacts.complete(data_dir, names)


def assistant_build(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Build and save the six tables and five models used for inference, and report row counts.

    Models report their training set size. Also builds the catalog index used by streaming queries.
    """
    folder = output_dir or storage.new_work_folder(spark, "artifacts")
    artifacts = Artifacts(spark, folder, training=training).build(
        data_dir, [*CORE_TABLES, *CORE_MODELS, "catalog_index"]
    )
    row_counts = {
        **{table: artifacts.table(table).count() for table in CORE_TABLES},
        "tagger": artifacts.tagger().training.n_texts,
        **dict.fromkeys(("projection", "knn", "svc"), artifacts.table("knn").count()),
        "text_classifier": artifacts.classifier("text_classifier").n_examples,
    }
    return create_small_dataframe(
        spark, row_counts.items(), "artifact string, n_rows long"
    )


def assistant_update(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
    passes: int = PASSES,
) -> DataFrame:
    """Fine-tune the assistant's tagger on manual annotations and report each text's slot changes.

    The assistant is updated in place. All messages and manually annotated texts are parsed before
    and after the update, each time with the models deployed at that point.
    """
    folder = output_dir or storage.new_work_folder(spark, "update")
    keys = list(labelling.TEXT_KEYS)
    artifacts = load_or_build_artifacts(
        spark, data_dir, artifacts, [*CORE_TABLES, *CORE_MODELS]
    )
    annotations = read_table(spark, data_dir, "annotations")
    manual_annotations = labelling.get_latest_manual_records(annotations)
    texts = storage.checkpoint(
        read_table(spark, data_dir, "messages")
        .selectExpr("'message' AS source", "message_id AS source_id", "text")
        .union(manual_annotations.selectExpr("'annotation'", "annotation_id", "text"))
        .repartition(*keys)
    )
    before = Reader.load(artifacts).read(texts, keys)
    artifacts.update_tagger(annotations, passes)
    after = Reader.load(artifacts).read(texts, keys)
    changes = before.select(
        *keys, "intent", format_slots("slots").alias("slots_before")
    ).join(after.select(*keys, format_slots("slots").alias("slots_after")), keys)
    return storage.store(changes, f"{folder}/changes")


def understand(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Write each message's intent, slots and comparators, parsed with saved models and rules."""
    folder = output_dir or storage.new_work_folder(spark, "understood")
    reader = Reader.load(
        load_or_build_artifacts(spark, data_dir, artifacts, Reader.ARTIFACTS)
    )
    messages = read_table(spark, data_dir, "messages").select("message_id", "text")
    phrases = read_table(spark, data_dir, "comparator_phrases")
    parsed = reader.read(messages, ["message_id"], phrases).select(
        "message_id", "intent", format_slots("slots").alias("slots"), "comparators"
    )
    return storage.store(parsed, f"{folder}/understood")


def understand_by_encoder(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Parse each message with the encoder, projection and classifier, and count its matches.

    The artifacts' encoder also resolves comparators. The pipeline's test accuracy is written
    alongside the results.
    """
    folder = output_dir or storage.new_work_folder(spark, "understood")
    with storage.short_lived_shuffles(spark), storage.scratch(spark):
        artifact_store = load_or_build_artifacts(
            spark, data_dir, artifacts, [*Reader.ARTIFACTS_BY_MEANING, "catalog"]
        )
        return _parse_and_count(spark, data_dir, folder, artifact_store)


def _parse_and_count(
    spark: SparkSession, data_dir: str, folder: str, artifacts: Artifacts
) -> DataFrame:
    keys = ["message_id"]
    reader = Reader.load_by_meaning(artifacts)
    index = artifacts.keyword_index()
    test = examples.filter_with_text(
        read_table(spark, data_dir, "intent_examples"), "test"
    )
    predictions = test.withColumn("prediction", reader.classify("text"))
    accuracy = classification.accuracy(predictions, {"text_svc": "prediction"})
    storage.write_table(accuracy, f"{folder}/reports/accuracy")

    messages = read_table(spark, data_dir, "messages").select(*keys, "text")
    parsed = reader.read(
        messages, keys, read_table(spark, data_dir, "comparator_phrases")
    )
    requests_df = requests.drop_quantity_slots(
        parsed.withColumn("written", format_slots("slots"))
    )
    searches = requests_df.withColumn("terms", search_terms("slots")).drop(
        "text", "slots"
    )
    match_counts = search.summarise(
        searches, keys, index, summaries.match_count(), keep=storage.stage
    )
    results = match_counts.selectExpr(
        *keys,
        "intent",
        "written AS slots",
        "comparators",
        "coalesce(n_matches, 0) AS n_matches",
    )
    return storage.store(results, f"{folder}/understood")


def answer_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Answer web requests from the catalog or the FAQ, and write one reply per request.

    Requests that cannot be decoded are rejected and quarantined. A rerun overwrites the replies.
    """
    folder = output_dir or storage.new_work_folder(spark, "replies")
    assistant, decoded = run_concurrently(
        spark,
        lambda: Assistant.load(
            load_or_build_artifacts(spark, data_dir, artifacts, Assistant.ARTIFACTS)
        ),
        lambda: decode_requests(spark, data_dir, folder),
    )
    return storage.store(assistant.answer(decoded), f"{folder}/replies")


def answer_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Write the products matching each web request, with title, image, price and specifications.

    Requests that specify a model return all matches; others return the five cheapest. A rerun
    overwrites the output.
    """
    folder = output_dir or storage.new_work_folder(spark, "products")
    required_artifacts = [*Reader.ARTIFACTS, "catalog", "comparator_phrases"]
    artifact_store, decoded = run_concurrently(
        spark,
        lambda: load_or_build_artifacts(spark, data_dir, artifacts, required_artifacts),
        lambda: decode_requests(spark, data_dir, folder).filter("status = 'ok'"),
    )
    requests_df = Reader.load(artifact_store).as_requests(
        decoded, "request_id", artifact_store.table("comparator_phrases")
    )
    products = list_products(requests_df, "request_id", artifact_store.keyword_index())
    return storage.store(products, f"{folder}/products")


def conversation_replay(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Write a transcript of each chat session with its parsed turns, actions and search results."""
    folder = output_dir or storage.new_work_folder(spark, "conversations")
    artifacts = load_or_build_artifacts(
        spark, data_dir, artifacts, [*Reader.ARTIFACTS, "catalog"]
    )
    messages = read_table(spark, data_dir, "messages").drop("received_at")
    phrases = read_table(spark, data_dir, "comparator_phrases")
    index = artifacts.keyword_index()
    turns = Reader.load(artifacts).as_turns(messages, phrases)
    return storage.store(replay_conversations(turns, index), f"{folder}/transcript")


def conversation_replies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Write a context-aware reply to each chat message: a question, products or an FAQ answer.

    Search replies list the five cheapest matches with their prices, plus the count and price range
    of all matches. A rerun overwrites the replies.
    """
    folder = output_dir or storage.new_work_folder(spark, "conversations")
    assistant = Assistant.load(
        load_or_build_artifacts(spark, data_dir, artifacts, Assistant.ARTIFACTS)
    )
    turns = assistant.as_turns(
        read_table(spark, data_dir, "messages").drop("received_at")
    )
    replies = (
        assistant.converse(dialogue.replay_sessions(turns))
        .drop("intent")
        .withColumnsRenamed({"turn_id": "message_id", "own_intent": "intent"})
        .withColumn("slots", format_slots("slots"))
        .select("message_id", "session_id", *StructType.fromDDL(TURN_REPLY).names)
    )
    return storage.store(replies, f"{folder}/replies")


def conversation_suggestions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    artifacts: Artifacts | None = None,
) -> DataFrame:
    """Write suggestions from another brand for similar-product requests and goodbye messages.

    A suggestion reuses the original request's keywords and bounds, excluding the model, and lists
    the five cheapest matches with their prices. Other messages get a row with no suggestion.
    """
    folder = output_dir or storage.new_work_folder(spark, "suggestions")
    required_artifacts = [*Reader.ARTIFACTS, "catalog", "comparator_phrases"]
    artifact_store = load_or_build_artifacts(
        spark, data_dir, artifacts, required_artifacts
    )
    router = Router(artifact_store.keyword_index(), artifact_store.seed)
    messages = read_table(spark, data_dir, "messages").drop("received_at")
    turns = Reader.load(artifact_store).as_turns(
        messages, artifact_store.table("comparator_phrases")
    )
    return storage.store(suggest_products(turns, router), f"{folder}/suggestions")
