"""Map cues to comparison operators using fuzzy matching and a sentence encoder.

Applying the opposite filter is worse than applying none, and encoders embed antonyms close
together. A misspelled cue is therefore also scored as each of its candidate corrections, and
"above" or "below" is accepted only if it is clearly closer than the other.
"""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, lit, struct

from counterhand.functions import text
from counterhand.functions.spelling import blocking_keys_sql, edit_distance_sql
from counterhand.models.encoders import Encoder
from counterhand.operators.hot_keys import lookup_join
from counterhand.operators.neighbours import Nearest, exact_index
from counterhand.session import run_concurrently
from counterhand.sources.storage import checkpoint

# The comparison operators that a cue can express, in tie-breaking order.
CUE_OPS = ("above", "below", "around")
# An operator's distance must be below this fraction of the opposite operator's distance.
MIN_SCORE_MARGIN = 0.6

# Allow one typo per word and per this many letters. Each typo lowers the cosine by the penalty.
_LETTERS_PER_TYPO = 4
_TYPO_PENALTY = 0.05


def precedence() -> Column:
    """Return the position of a phrase's ``op`` in ``CUE_OPS``."""
    return array_position(lit(list(CUE_OPS)), col("op")).alias("precedence")


def find_typo_corrections(cues: DataFrame, phrases: DataFrame) -> DataFrame:
    """Fuzzy-match the end of each ``cue`` to phrase ``words``, counting errors in ``n_typos``.

    Words are compared pairwise, and omitting a phrase's spaces also counts as a typo. The shortest
    phrases must match on the first letter, or "cover" would match "over" and "year" "near".
    """
    spellings = (
        "array_distinct(array(split(words, ' '), array(replace(words, ' ', ''))))"
    )
    keyed_phrases = (
        phrases.select("words")
        .distinct()
        .selectExpr("words", f"posexplode({spellings}) AS (n_gaps, meant)")
        .selectExpr(
            "*", f"explode({blocking_keys_sql('element_at(meant, -1)')}) AS near_key"
        )
    )
    keyed_cues = cues.selectExpr("cue", "split(cue, ' ') AS typed").selectExpr(
        "*", f"explode({blocking_keys_sql('element_at(typed, -1)')}) AS near_key"
    )
    edit_distances = f"""
        transform(reverse(meant), (word, back) -> {edit_distance_sql("get(reverse(typed), back)", "word")})
    """
    n_letters = "length(replace(words, ' ', ''))"
    return (
        lookup_join(keyed_cues, checkpoint(keyed_phrases), "near_key", "cue")
        .selectExpr(
            "*",
            f"aggregate({edit_distances}, n_gaps, (total, n) -> total + n) AS n_typos",
        )
        .filter(f"n_typos BETWEEN 1 AND {n_letters} DIV {_LETTERS_PER_TYPO}")
        .filter(
            f"{n_letters} > {_LETTERS_PER_TYPO} OR ascii(element_at(typed, -1)) = ascii(words)"
        )
        .select("cue", "words", "n_typos")
    )


def choose_ops(
    cues: DataFrame,
    comparator_phrases: DataFrame,
    encoder: Encoder,
    min_score: float,
    margin: float = MIN_SCORE_MARGIN,
) -> DataFrame:
    """Return the nearest ``phrase``, its ``score`` and the ``op`` for each distinct ``cue``.

    A cue is scored as written, by its last word alone (the preceding word may be unrelated), and
    as each result of ``find_typo_corrections``. The score is the best cosine similarity of any
    variant after the typo penalty. The op is null if the score is below ``min_score`` or the
    opposite op is almost as close.
    """
    valid_phrases = comparator_phrases.filter(
        col("op").isin(*CUE_OPS) & text.has_text("phrase")
    )
    phrases = valid_phrases.distinct().withColumn("words", text.phrase("phrase"))
    points = phrases.select(
        struct(precedence(), "phrase", "op").alias("point_id"),
        encoder.encode_in_batches("words").alias("vector"),
    )
    points, nearest = checkpoint(points).dropna(), Nearest.by_cosine(1, encoder.width)
    points_by_op = (points.filter(col("point_id.op") == op) for op in CUE_OPS)
    cues, *indexes = run_concurrently(
        cues.sparkSession,
        partial(checkpoint, cues.select("cue").distinct()),
        *(partial(exact_index, op_points, nearest) for op_points in points_by_op),
    )

    uncorrected = "explode(array(cue, substring_index(cue, ' ', -1))) AS words"
    variants = cues.selectExpr("cue", uncorrected, "0 AS n_typos").union(
        find_typo_corrections(cues, phrases)
    )
    keys = variants.columns
    scored = (
        variants.repartition(*keys)
        .distinct()
        .withColumn("vector", encoder.encode_in_batches("words"))
    )
    scored = checkpoint(scored)
    for op, index in zip(CUE_OPS, indexes):
        scored = index.join(scored, keys).withColumnRenamed("neighbours", op)

    penalised_distance = f"distance / 2 + n_typos * {_TYPO_PENALTY}D AS gap"
    min_distances = (
        f"min(IF(point_id.op = '{op}', gap, NULL)) AS {op}" for op in ("above", "below")
    )
    opposite_distance = (
        "CASE best.point_id.op WHEN 'above' THEN below WHEN 'below' THEN above END"
    )
    is_unambiguous = f"coalesce(best.gap < {margin}D * {opposite_distance}, true)"
    return (
        scored.selectExpr("cue", "n_typos", f"inline(concat({', '.join(CUE_OPS)}))")
        .selectExpr("cue", "point_id", penalised_distance)
        .groupBy("cue")
        .agg(expr("min(struct(gap, point_id)) AS best"), *map(expr, min_distances))
        .selectExpr(
            "cue",
            "best.point_id.phrase",
            "1 - best.gap AS score",
            f"IF(score >= {min_score}D AND {is_unambiguous}, best.point_id.op, NULL) AS op",
        )
    )
