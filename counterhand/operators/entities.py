"""Extract entity mentions from texts and convert them to slots and bounds.

Mentions come from rules (quantities, brands and colours) or from the vocabulary (the dictionary or
a tagger). Rules take precedence where mentions overlap. Every function takes a DataFrame with a
``text`` column and the ``keys`` that identify a text.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    collect_list,
    concat_ws,
    expr,
    lower,
    struct,
    transform,
)

from counterhand.functions import bounds, slots
from counterhand.functions.spans import MENTION_COLUMNS, split_overlapping
from counterhand.models.encoders import Encoder
from counterhand.operators.gazetteer import (
    RULE_LABELS,
    find_phrases,
    is_rule_word,
    is_vocabulary,
)
from counterhand.operators.quantities import extract_quantities_by_attribute

# Maps each span column to the SQL expression for the source of a span ``s`` in it.
_SOURCE_EXPRS = {
    "looked_up": f"IF(s.label IN {RULE_LABELS}, 'rule', 'phrase')",
    "measured": "'rule'",
    "tagged": "'tagger'",
}


def extract_rule_entities(
    texts: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    comparator_phrases: DataFrame,
) -> DataFrame:
    """Return all rule mentions, plus a marker such as ``price_below`` per numeric attribute."""
    marker = """
        struct(0 AS start_char, 0 AS end_char,
               concat(attr, '_category') AS label, concat(attr, '_', op) AS value)
    """
    quantities = extract_quantities_by_attribute(texts, keys, comparator_phrases)
    quantity_mentions = quantities.selectExpr(
        *keys, f"inline(array_append(spans, {marker}))"
    )
    return find_phrases(texts, keys, dictionary.filter(is_rule_word())).unionByName(
        quantity_mentions
    )


def _find_candidate_spans(
    texts: DataFrame,
    keys: Sequence[str],
    entries: DataFrame,
    comparator_phrases: DataFrame | None = None,
    cue_encoder: Encoder | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Return each text's dictionary spans (``looked_up``) and quantity spans (``measured``).

    If comparator phrases are given, the second DataFrame also has the text's ``constraints``. The
    two are aggregated separately and then joined, because Spark 4.1 can infer the wrong
    partitioning for a union of two branches of one shuffle and skip a shuffle that grouping needs.
    """
    span = struct("start_char", "end_char", "label", "value")
    aggregations = ["flatten(collect_list(spans)) AS measured"]
    if comparator_phrases is not None:
        aggregations.append(
            "collect_list(struct(attr, struct(op, lo, hi) AS bound)) AS constraints"
        )
    phrases = find_phrases(texts, keys, entries).groupBy(*keys)
    quantities = extract_quantities_by_attribute(
        texts, keys, comparator_phrases, cue_encoder
    ).groupBy(*keys)
    return (
        phrases.agg(collect_list(span).alias("looked_up")),
        quantities.agg(*map(expr, aggregations)),
    )


def _find_dictionary_spans(
    texts: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    comparator_phrases: DataFrame | None = None,
) -> DataFrame:
    entries = dictionary.filter(is_vocabulary() | is_rule_word())
    phrases, quantities = _find_candidate_spans(
        texts, keys, entries, comparator_phrases
    )
    return phrases.join(quantities, list(keys), "full")


def _resolve_span_overlaps(candidates: DataFrame) -> Column:
    """Label a text's spans with their ``source`` and split them into kept and dropped."""
    mentions = ", ".join(
        f"coalesce(transform({column}, s -> struct("
        f"s.start_char, s.end_char, s.label, s.value, {source} AS source)), array())"
        for column, source in _SOURCE_EXPRS.items()
        if column in candidates.columns
    )
    return split_overlapping(f"concat({mentions})", precedence="span.source != 'rule'")


def _build_slots_and_bounds(candidates: DataFrame) -> DataFrame:
    """Convert spans to ``slots``, and any constraints to ``bounds`` and ``comparators``."""
    resolved_spans = _resolve_span_overlaps(candidates).kept
    result_columns = {
        "slots": transform(
            resolved_spans, lambda span: slots.slot(span.label, lower(span.value))
        )
    }
    if "constraints" in candidates.columns:
        valid_constraints = "filter(constraints, c -> c.bound.lo IS NOT NULL)"
        names = expr(
            "sort_array(transform(constraints, c -> concat(c.attr, '_', c.bound.op)))"
        )
        result_columns |= {
            "bounds": bounds.bounds_from_entries(valid_constraints),
            "comparators": concat_ws(";", names),
        }
    return candidates.withColumns(result_columns).drop(*_SOURCE_EXPRS, "constraints")


def find_all_mentions(
    texts: DataFrame, keys: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Return every phrase and rule mention with its ``source``.

    ``kept`` is false for mentions dropped in favour of a higher-priority overlapping one.
    """
    flagged_spans = """
        inline(concat(transform(settled.kept, span -> struct(span, true AS kept)),
                      transform(settled.dropped, span -> struct(span, false AS kept))))
    """
    candidates = _find_dictionary_spans(texts, keys, dictionary)
    return (
        candidates.select(*keys, _resolve_span_overlaps(candidates).alias("settled"))
        .selectExpr(*keys, flagged_spans)
        .select(
            *keys, "span.source", *(f"span.{name}" for name in MENTION_COLUMNS), "kept"
        )
    )


def extract_slots_with_dictionary(
    texts: DataFrame,
    keys: Sequence[str],
    dictionary: DataFrame,
    comparator_phrases: DataFrame | None = None,
) -> DataFrame:
    """Return ``keys`` and ``slots`` for each text that has mentions.

    Slots are the mentions left after overlap resolution, in order and lowercased. If comparator
    phrases are given, also returns the ``bounds`` with parseable amounts and all ``comparators``,
    formatted like ``price_below;ram_equal``.
    """
    return _build_slots_and_bounds(
        _find_dictionary_spans(texts, keys, dictionary, comparator_phrases)
    )


def extract_slots_with_tags(
    texts: DataFrame,
    keys: Sequence[str],
    tagged_spans: Column,
    dictionary: DataFrame,
    comparator_phrases: DataFrame | None = None,
    cue_encoder: Encoder | None = None,
) -> DataFrame:
    """Like ``extract_slots_with_dictionary``, but take vocabulary mentions from ``tagged_spans``.

    Preserves every text and its other columns. A ``cue_encoder`` selects comparators by semantic
    similarity.
    """
    entries = dictionary.filter(is_rule_word())
    words, quantities = _find_candidate_spans(
        texts, keys, entries, comparator_phrases, cue_encoder
    )
    joined = texts.join(words, list(keys), "left").join(quantities, list(keys), "left")
    return _build_slots_and_bounds(joined.withColumn("tagged", tagged_spans))
