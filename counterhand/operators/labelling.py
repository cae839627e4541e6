"""Training data for the tagger: dictionary-labelled texts and manual annotations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, expr, lit, lower, struct

from counterhand.functions import spans, text
from counterhand.functions.arrays import let
from counterhand.operators import gazetteer

TEXT_KEYS = ("source", "source_id")
ALL_LABELS = "(all)"
# When deduplicating by text, the record with the greatest values in these columns is kept.
RECENCY_ORDER = ("annotated_at", "annotation_id")


def get_message_texts(messages: DataFrame) -> DataFrame:
    """Return the lower-cased messages as ``(source, source_id, text)``."""
    return messages.selectExpr(
        "'message' source", "message_id source_id", "lower(text) text"
    )


def _get_source_texts(
    messages: DataFrame, listings: DataFrame
) -> tuple[DataFrame, DataFrame]:
    return (
        get_message_texts(messages),
        listings.selectExpr(
            "'listing' source", "listing_id source_id", "lower(title) text"
        ),
    )


def corpus(messages: DataFrame, listings: DataFrame) -> DataFrame:
    """Return the lower-cased messages and listing titles as ``(source, source_id, text)``."""
    return DataFrame.unionByName(*_get_source_texts(messages, listings))


def annotate(texts: DataFrame, key: str, dictionary: DataFrame) -> DataFrame:
    """Return texts containing a vocabulary phrase, with disjoint ``spans`` sorted by start."""
    matched_spans = (
        gazetteer.find_phrases(
            texts, [key], dictionary.filter(gazetteer.is_vocabulary())
        )
        .groupBy(key)
        .agg(expr("collect_list(struct(start_char, end_char, label)) AS spans"))
        .withColumn("spans", spans.split_overlapping("spans").kept)
    )
    return texts.join(matched_spans.hint("merge"), key).select(*texts.columns, "spans")


def annotated_corpus(
    messages: DataFrame, listings: DataFrame, dictionary: DataFrame
) -> DataFrame:
    """Return the corpus texts that the dictionary can label, with their ``spans``.

    Each source is labelled separately, so messages keep their partitioning from deduplication.
    """
    labelled = [
        annotate(texts, "source_id", dictionary)
        for texts in _get_source_texts(messages, listings)
    ]
    return DataFrame.unionByName(*labelled)


def tag_tokens(annotated: DataFrame) -> DataFrame:
    """Add each annotated text's ``tokens`` and their BIO ``tags``."""
    tags = spans.token_tags("located.start_char", "spans")
    return annotated.withColumn("located", text.token_spans("text")).select(
        *annotated.columns, expr("located.token AS tokens"), tags.alias("tags")
    )


def compute_coverage(texts: DataFrame, annotated: DataFrame) -> DataFrame:
    """Count mentions and annotated texts per label and in total, and add the corpus size."""
    counts_per_text = """
        inline(array_append(
            transform(array_distinct(spans.label),
                      name -> struct(name AS label,
                                     size(filter(spans, span -> span.label = name)) AS n)),
            struct(string(NULL) AS label, size(spans) AS n)))
    """
    # Keeps the total row when nothing is annotated.
    zero_row = texts.sparkSession.sql("SELECT string(NULL) AS label, 0 AS n")
    return (
        annotated.selectExpr(counts_per_text)
        .unionByName(zero_row)
        .groupBy("label")
        .agg(expr("sum(n) AS n_mentions"), expr("count_if(n > 0) AS n_annotated"))
        .fillna({"label": ALL_LABELS})
        .withColumn("n_texts", lit(texts.count()).cast("long"))
    )


def check_alignment(annotations: DataFrame) -> DataFrame:
    """Return ``(annotation_id, ord, label, status, value)`` for each manually annotated span."""
    value_expr = """
        IF(status IN ('aligned', 'misaligned'),
           substring(text, span.start_char + 1, span.end_char - span.start_char),
           NULL)
    """
    return (
        annotations.withColumn("tokens", text.token_spans("text"))
        .selectExpr(
            "annotation_id", "text", "tokens", "posexplode(entities) AS (ord, span)"
        )
        .withColumn(
            "status", spans.classify_alignment(col("span"), "text", col("tokens"))
        )
        .selectExpr(
            "annotation_id", "ord", "span.label", "status", f"{value_expr} AS value"
        )
    )


def build_manual_records(annotations: DataFrame) -> DataFrame:
    """Convert annotations to training records: lower-cased text with aligned, disjoint spans."""
    aligned_spans = let(
        text.token_spans("text"),
        lambda tokens: F.filter(
            coalesce("entities", array()),
            lambda span: spans.classify_alignment(span, "text", tokens) == "aligned",
        ),
    )
    disjoint_spans = spans.split_overlapping("array_distinct(aligned)").kept
    return (
        annotations.filter(text.has_text("text"))
        .withColumn("text", lower("text"))
        .withColumn("aligned", aligned_spans)
        .select("text", "annotation_id", "annotated_at", disjoint_spans.alias("spans"))
    )


def get_latest_manual_records(annotations: DataFrame) -> DataFrame:
    """Return the latest record from ``build_manual_records`` for each text."""
    latest = F.max(struct(*RECENCY_ORDER, "spans")).alias("newest")
    return (
        build_manual_records(annotations)
        .groupBy("text")
        .agg(latest)
        .select("text", "newest.*")
    )


def build_dictionary_records(annotated: DataFrame) -> DataFrame:
    """Convert dictionary-labelled texts to training records that sort as older than manual ones."""
    return annotated.selectExpr(
        "text",
        "bigint(NULL) AS annotation_id",
        "CAST(NULL AS timestamp_ntz) AS annotated_at",
        "spans",
    )


def score_spans(records: DataFrame, predictions: DataFrame, key: str) -> DataFrame:
    """Compute ``n_gold``, ``n_predicted`` and ``n_correct`` for each label in the gold spans."""
    gold_spans = records.selectExpr(key, "inline(spans)", "true AS gold")
    predicted_spans = predictions.withColumn("guessed", lit(True))
    counts = [
        "count(gold) AS n_gold",
        "count(guessed) AS n_predicted",
        "count(gold AND guessed) AS n_correct",
    ]
    return (
        gold_spans.join(
            predicted_spans, [key, "start_char", "end_char", "label"], "full"
        )
        .groupBy("label")
        .agg(*map(expr, counts))
        .filter("n_gold > 0")
    )
