"""Labelled spans of a text: arrays of structs starting with ``(start_char, end_char, label)``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    array_join,
    concat_ws,
    expr,
    isnull,
    length,
    transform,
    when,
)

from counterhand.functions.arrays import ColumnOrName, let_sql

SPANS = "array<struct<start_char: int, end_char: int, label: string>>"
MENTION_COLUMNS = ("label", "start_char", "end_char", "value")
OUTSIDE = "O"

# Each span in ``ranked`` (highest priority first) emits the key ``offset * n + rank`` for every
# character it covers. After sorting, every key but the first at an offset marks a span to drop.
# This avoids comparing spans pairwise.
_N = "bigint(size(ranked))"
_CHAR_RANK_KEYS = f"""
    sort_array(flatten(transform(ranked, (span, rank) ->
        sequence(span.start_char * {_N} + rank, span.end_char * {_N} - 1, {_N}))))
"""
_DROPPED_RANKS = f"""
    array_distinct(transform(
        filter(claims, (claim, i) -> claim DIV {_N} = get(claims, i - 1) DIV {_N}),
        claim -> int(claim % {_N})))
"""
_KEPT_AND_DROPPED = """
    struct(
        sort_array(transform(array_except(sequence(0, size(ranked) - 1), losers),
                             rank -> ranked[rank])) AS kept,
        sort_array(transform(losers, rank -> ranked[rank])) AS dropped)
"""
_OVERLAPPING = (
    "filter(sorted, (span, i) -> span.start_char < get(sorted, i - 1).end_char)"
)


def split_overlapping(spans: str, precedence: str = "0") -> Column:
    """Resolve overlaps, returning a struct of sorted ``kept`` and ``dropped`` spans.

    A span is dropped if it overlaps a higher-priority span, even one that is itself dropped.
    Spans are prioritised by lowest ``precedence`` (a SQL expression over ``span``), then greatest
    length, then earliest start, then smallest label.
    """
    ranked_spans = f"""
        sort_array(transform(sorted, span ->
            struct({precedence}, span.start_char - span.end_char, span AS span))).span
    """
    dropped_ranks = let_sql("claims", _CHAR_RANK_KEYS, _DROPPED_RANKS)
    resolved = let_sql(
        "ranked", ranked_spans, let_sql("losers", dropped_ranks, _KEPT_AND_DROPPED)
    )
    all_kept = "struct(sorted AS kept, slice(sorted, 1, 0) AS dropped)"
    result = f"IF(size({_OVERLAPPING}) > 0, {resolved}, {all_kept})"
    return expr(let_sql("sorted", f"sort_array({spans})", result))


def token_tags(token_starts: str, spans: str) -> Column:
    """Return one BIO tag (``B-label``, ``I-label`` or ``O``) per token.

    Spans must be disjoint and sorted by start offset.
    """
    character_tags = f"""
        flatten(transform({spans}, (span, i) -> concat(
            array_repeat('{OUTSIDE}', span.start_char - coalesce(get({spans}, i - 1).end_char, 0)),
            array('B-' || span.label),
            array_repeat('I-' || span.label, span.end_char - span.start_char - 1))))
    """
    tag_lookup = (
        f"transform({token_starts}, start -> coalesce(get(tags, start), '{OUTSIDE}'))"
    )
    return expr(let_sql("tags", character_tags, tag_lookup))


def classify_alignment(span: Column, text: ColumnOrName, text_tokens: Column) -> Column:
    """Classify a manually annotated span as incomplete, out_of_range, misaligned or aligned."""
    start, end = span.start_char, span.end_char
    incomplete = isnull(text) | isnull(start) | isnull(end) | isnull(span.label)
    in_range = (start >= 0) & (start < end) & (end <= length(text))
    starts_token = array_contains(text_tokens.start_char, start)
    ends_token = array_contains(text_tokens.end_char, end)
    return (
        when(incomplete, "incomplete")
        .when(~in_range, "out_of_range")
        .when(starts_token & ends_token, "aligned")
        .otherwise("misaligned")
    )


def format_spans(spans: ColumnOrName) -> Column:
    """Format spans as semicolon-separated ``start:end:label`` entries."""
    formatted = transform(
        spans, lambda s: concat_ws(":", s.start_char, s.end_char, s.label)
    )
    return array_join(formatted, ";")
