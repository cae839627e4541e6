"""Build the entity dictionary and match its phrases in texts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, isnotnull, size, struct, when

from counterhand.functions import text
from counterhand.operators.hot_keys import (
    fits_broadcast,
    is_auto_broadcastable,
    lookup_join,
)
from counterhand.operators.phrase_trie import PhraseTrie
from counterhand.sources.storage import checkpoint

# Labels that rules look up word by word. The tagger learns all others.
RULE_LABELS = ("brand", "colour")

# Up to this many tokens, computing an offset per match is cheaper than precomputing all offsets.
_SHORT_TEXT_TOKENS = 64


def normalise(gazetteer: DataFrame) -> DataFrame:
    """Return ``(label, phrase, n_tokens, n_entries)`` per label and normalised phrase."""
    return (
        gazetteer.filter(isnotnull("label") & text.has_text("phrase"))
        .groupBy("label", text.phrase("phrase").alias("phrase"))
        .count()
        .selectExpr(
            "label",
            "phrase",
            "size(split(phrase, ' ')) AS n_tokens",
            "count AS n_entries",
        )
    )


def is_rule_word() -> Column:
    """Return a predicate for a dictionary's single-word brands and colours."""
    return col("label").isin(*RULE_LABELS) & expr("n_tokens = 1")


def is_vocabulary() -> Column:
    """Return a predicate for the dictionary phrases the tagger learns: models, types and specs."""
    return ~col("label").isin(*RULE_LABELS)


def find_phrases(
    texts: DataFrame, keys: Sequence[str], dictionary: DataFrame
) -> DataFrame:
    """Find every occurrence of a dictionary phrase in ``text``, including overlapping matches.

    Returns ``keys`` with ``label``, ``start_char``, ``end_char`` and the ``value`` as written.

    The dictionary can be as large as the catalog, so texts are prefiltered with a size-bounded
    trie. Only token sequences that reach the end of a phrase in the trie are joined to the
    dictionary, using a broadcast join if it is small and a salted join otherwise.
    """
    tokenised = texts.withColumn("pieces", text.token_pieces("text")).select(
        *keys,
        "pieces",
        text.piece_words("pieces", "text").alias("words"),
        when(
            size("pieces") > _SHORT_TEXT_TOKENS, expr(text.piece_ends_sql("pieces"))
        ).alias("ends"),
    )
    entries = dictionary.select("phrase", "label")
    can_broadcast = is_auto_broadcastable(entries) or fits_broadcast(entries)
    trie_matches = PhraseTrie(entries, shallow=can_broadcast).walk(tokenised)
    end_offset = "length(concat_ws('', slice(pieces, 1, pos + n)))"
    candidates = trie_matches.select(
        *keys,
        expr("concat_ws(' ', slice(words, pos + 1, n)) AS phrase"),
        expr(f"coalesce(ends[pos + n - 1], {end_offset}) AS end_char"),
        text.piece_text(expr("array_join(slice(pieces, pos + 1, n), '')")).alias(
            "value"
        ),
    )
    if can_broadcast:
        matches = candidates.join(broadcast(entries), "phrase")
    else:
        matches = lookup_join(
            checkpoint(candidates), checkpoint(entries), "phrase", struct(*keys)
        )
    return matches.selectExpr(
        *keys, "label", "end_char - length(value) AS start_char", "end_char", "value"
    )
