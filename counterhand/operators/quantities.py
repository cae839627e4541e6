"""Extract quantity mentions from text and infer their comparison operators from context.

Each public function takes a DataFrame with a ``text`` column and the ``keys`` that identify a row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    get,
    inline,
    inline_outer,
    left,
    length,
    lit,
    lower,
    size,
    struct,
    transform,
    when,
)

from counterhand.functions import text
from counterhand.functions.arrays import last_elements, record
from counterhand.functions.quantities import MENTION_PATTERNS, mention_amount
from counterhand.functions.spans import MENTION_COLUMNS
from counterhand.models.encoders import Encoder
from counterhand.operators.cues import CUE_OPS, choose_ops, precedence
from counterhand.operators.hot_keys import is_auto_broadcastable, lookup_join
from counterhand.sources.storage import checkpoint, stage

CUE_TOKENS = 2
MIN_CUE_SCORE = 0.6

_RANGE_SEPARATOR_PATTERN = rf"(?i)\A{text.SPACES}(?:to|and|-){text.SPACES}\z"


def _extract_mentions_by_attribute(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return four rows per text, one for each ``attr``, with an array of its ``mentions``."""
    searchable_text = expr("IF(text RLIKE '[0-9]', text, '') AS text")
    mention_structs = [
        record(attr=lit(attr), mentions=text.find_all("text", pattern))
        for attr, pattern in MENTION_PATTERNS.items()
    ]
    return df.select(*keys, searchable_text).select(
        *keys, "text", inline(array(*mention_structs))
    )


def _find_mentioned_attributes(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mentioned attributes, with the text split after each mention in ``pieces``."""
    pieces = [
        when(col("attr") == attr, text.find_all("text", rf"(?s)\G.*?{pattern}"))
        for attr, pattern in MENTION_PATTERNS.items()
    ]
    mentions = _extract_mentions_by_attribute(df, keys).filter("size(mentions) > 0")
    return mentions.select(*keys, "attr", "mentions", coalesce(*pieces).alias("pieces"))


def _text_before_mention(position: Column | int) -> Column:
    """Return the text between the mention at ``position`` and the previous mention."""
    piece = get("pieces", position)
    return left(piece, length(piece) - length(get("mentions", position)))


def _extract_cue() -> Column:
    """Return the lowercased tokens immediately before an attribute's first mention."""
    return transform(
        last_elements(text.tokens(_text_before_mention(0)), lit(CUE_TOKENS)), lower
    )


def count_quantities(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the mention count ``n`` and ``arity`` (none, bound, range) per text and ``attr``."""
    counts = _extract_mentions_by_attribute(df, keys).selectExpr(
        *keys, "attr", "bigint(size(mentions)) AS n"
    )
    arity = expr("CASE n WHEN 0 THEN 'none' WHEN 1 THEN 'bound' ELSE 'range' END")
    return counts.withColumn("arity", arity)


def find_contexts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the ``context`` that qualifies the amounts, per text and mentioned ``attr``.

    For a single mention, the context is the mention and its cue, e.g. "less than 2 kg". For
    multiple mentions, it is the first pair linked by "to", "and" or a hyphen, or null if none is.
    """
    n_tokens = size(text.tokens(get("mentions", 0))) + CUE_TOKENS
    context_tokens = last_elements(text.token_pieces(get("pieces", 0)), n_tokens)
    range_contexts = transform(
        expr("sequence(1, size(mentions) - 1)"),
        lambda i: when(
            _text_before_mention(i).rlike(_RANGE_SEPARATOR_PATTERN),
            concat(get("mentions", i - 1), get("pieces", i)),
        ),
    )
    context = when(
        size("mentions") == 1, text.piece_text(array_join(context_tokens, ""))
    ).otherwise(get(array_compact(range_contexts), 0))
    return _find_mentioned_attributes(df, keys).select(
        *keys, "attr", expr("bigint(size(mentions)) AS n"), context.alias("context")
    )


def _index_phrases_by_word(comparator_phrases: DataFrame) -> DataFrame:
    """Build an inverted index from each ``word`` to the comparator ``phrases`` containing it."""
    tokenised_phrases = comparator_phrases.filter(col("op").isin(*CUE_OPS)).select(
        array_distinct(text.words("phrase")).alias("words"),
        precedence(),
        "op",
    )
    return (
        tokenised_phrases.selectExpr(
            "explode(words) AS word", "struct(words, precedence, op) AS wording"
        )
        .groupBy("word")
        .agg(collect_set("wording").alias("phrases"))
    )


def _match_op_by_word_overlap(
    mentions: DataFrame, keys: Sequence[str], phrases: DataFrame, min_score: float
) -> DataFrame:
    """Add the ``op`` of the phrase whose word set has the highest cosine similarity to the cue."""
    with_cues = mentions.withColumn("cue", array_distinct(_extract_cue()))
    # Only phrases that share a word with the cue can have a non-zero score.
    phrase_index = _index_phrases_by_word(phrases)
    for i in range(CUE_TOKENS):
        phrase_lookup = phrase_index.toDF("word", f"phrases_{i}")
        with_cues = with_cues.withColumn("word", get("cue", i))
        if is_auto_broadcastable(phrases):
            with_cues = with_cues.join(broadcast(phrase_lookup), "word", "left")
        else:
            with_cues = lookup_join(
                checkpoint(with_cues), phrase_lookup, "word", struct(*keys), "left"
            )
    candidates_sql = ", ".join(
        f"coalesce(phrases_{i}, array())" for i in range(CUE_TOKENS)
    )
    # The squared cosine is a single division of integers, so tied scores compare exactly equal.
    scores_sql = f"""
        transform(concat({candidates_sql}), p -> struct(
            sqrt(pow(size(array_intersect(cue, p.words)), 2) / (size(cue) * size(p.words))) score,
            -p.precedence,
            p.op AS op))
    """
    best_op_sql = f"array_max(filter({scores_sql}, p -> p.score >= {min_score}D)).op"
    return with_cues.selectExpr(*mentions.columns, f"{best_op_sql} AS op")


def _match_op_by_embedding(
    mentions: DataFrame,
    keys: Sequence[str],
    phrases: DataFrame,
    encoder: Encoder,
    min_score: float,
) -> DataFrame:
    """Add the ``cue`` and its ``choose_ops`` result, scoring each distinct cue only once."""
    with_cues = stage(mentions.withColumn("cue", array_join(_extract_cue(), " ")))
    ops_by_cue = checkpoint(choose_ops(with_cues, phrases, encoder, min_score))
    return lookup_join(with_cues, ops_by_cue, "cue", struct(*keys), "left")


def _with_constraint(mentions: DataFrame) -> DataFrame:
    """Resolve the final ``op`` (null on input if no phrase matched) and add ``lo`` and ``hi``."""
    all_parsed_sql = "forall(amounts, amount -> amount IS NOT NULL)"
    amounts = transform(F.slice("mentions", 1, 2), mention_amount)
    return mentions.withColumn("amounts", amounts).selectExpr(
        "* EXCEPT (op, amounts)",
        "IF(size(amounts) > 1, 'range', coalesce(op, 'equal')) AS op",
        f"IF({all_parsed_sql}, array_min(amounts), NULL) AS lo",
        f"IF({all_parsed_sql}, array_max(amounts), NULL) AS hi",
    )


def extract_quantities_by_attribute(
    df: DataFrame,
    keys: Sequence[str],
    comparator_phrases: DataFrame | None = None,
    encoder: Encoder | None = None,
    min_score: float = MIN_CUE_SCORE,
) -> DataFrame:
    """Return one row per text and mentioned ``attr``, with the ``spans`` of its mentions.

    If ``comparator_phrases`` is given, also add the constraint ``(op, lo, hi)`` stated in the text.
    Multiple mentions form a range from the first two amounts. For a single mention, the cue is
    compared with each phrase by cosine similarity of their word sets, or of their embeddings if an
    ``encoder`` is given. The best match determines the op, which defaults to ``equal`` if no phrase
    reaches ``min_score``. Both amounts are null if either cannot be parsed.
    """
    mentions = _find_mentioned_attributes(df, keys)
    if comparator_phrases is not None and encoder is None:
        mentions = _with_constraint(
            _match_op_by_word_overlap(mentions, keys, comparator_phrases, min_score)
        )
    elif comparator_phrases is not None:
        with_ops = _match_op_by_embedding(
            mentions, keys, comparator_phrases, encoder, min_score
        )
        mentions = _with_constraint(with_ops)
    spans_sql = f"""
        zip_with(mentions, {text.piece_ends_sql("pieces")}, (value, stop) -> struct(
            stop - length(value) AS start_char, stop AS end_char, attr AS label, value AS value))
    """
    return mentions.selectExpr("* EXCEPT (mentions, pieces)", f"{spans_sql} AS spans")


def find_quantities(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return a row per mention: ``label``, ``start_char``, ``end_char``, ``value``, ``amount``."""
    mentions = extract_quantities_by_attribute(df, keys).select(
        *keys, inline_outer("spans")
    )
    return mentions.select(
        *keys, *MENTION_COLUMNS, mention_amount("value").alias("amount")
    )
