"""Find collocations per language: phrases far more frequent than their parts would predict.

Only maximum-length n-grams are generated: each word plus the following words from ``lead``, padded
at the end of its run. Every occurrence of a shorter phrase is a prefix of exactly one n-gram, so a
single ``ROLLUP`` over the word columns counts phrases of every length and the total number of words.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    grouping_id,
    isnotnull,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from counterhand.llm.bloom import BloomFilterSettings
from counterhand.llm.columns import text_or_empty
from counterhand.llm.phrase_runs import count_runs
from counterhand.operators.hot_keys import lookup_join
from counterhand.sources.storage import checkpoint

UNKNOWN_LANGUAGE = "und"

# Pad with an empty string: words are never empty, and ``ROLLUP`` uses null for rolled-up columns.
_PADDING = ""


@dataclass(frozen=True)
class PhraseRules:
    """Thresholds for candidate phrases: 2 to ``max_words`` words, at least ``min_count`` occurrences.

    A candidate is dropped if a longer one containing it reaches ``nested_share`` percent of its count.
    """

    max_words: int = 5
    min_count: int = 100
    nested_share: int = 100
    filters: BloomFilterSettings = BloomFilterSettings()

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1:
            raise ValueError("a phrase has at least two words and occurs at least once")


def _build_padded_windows(runs: DataFrame, word_cols: list[str]) -> DataFrame:
    """Build one padded n-gram per word. The runs are already partitioned, so there is no shuffle."""
    words = runs.selectExpr(
        "*", "xxhash64(run) AS hash", "posexplode(split(run, ' ')) AS (at, word)"
    )
    run_window = Window.partitionBy("hash", "run", "lang", "n_own").orderBy("at")
    lead_cols = {
        name: lead("word", offset, _PADDING).over(run_window)
        for offset, name in enumerate(word_cols[1:], 1)
    }
    ngrams = words.withColumns({word_cols[0]: col("word"), **lead_cols})
    return ngrams.filter("at < n_own").select("lang", *word_cols, "count")


def frequent_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Count the words and phrases that occur at least ``min_count`` times.

    Returns ``lang``, ``phrase``, ``n_words`` and ``count``. The empty phrase holds the total word
    count for its language. See ``score_phrases`` for the tokenization rules.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE))
    texts = docs.select(lang.alias("lang"), text_or_empty().alias("text"))
    word_cols = [f"word_{i}" for i in range(rules.max_words)]
    runs = count_runs(texts, rules.min_count, rules.max_words - 1, rules.filters)
    n_words = rules.max_words - bit_count(grouping_id())
    # The first filter only references grouping keys, so Spark pushes it below the aggregation.
    ends_in_padding = coalesce(*reversed(word_cols)).eqNullSafe(_PADDING)
    return (
        _build_padded_windows(runs, word_cols)
        .rollup("lang", *word_cols)
        .agg(F.sum("count").alias("count"), n_words.alias("n_words"))
        .filter(isnotnull("lang") & ~ends_in_padding)
        .filter(f"count >= {rules.min_count}")
        .select("lang", concat_ws(" ", *word_cols).alias("phrase"), "n_words", "count")
    )


def _drop_nested_phrases(candidates: DataFrame, nested_share: int) -> DataFrame:
    """Drop candidates subsumed by a longer candidate.

    Counts never increase as a phrase grows, so checking candidates one word longer is sufficient.
    """
    subphrases = "substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)"
    longer_counts = (
        candidates.filter("n_words > 2")
        .selectExpr("lang", f"explode(array({subphrases})) AS phrase", "a")
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    not_nested = f"longer IS NULL OR 100 * longer < {nested_share} * a"
    return (
        candidates.join(longer_counts, ["lang", "phrase"], "left")
        .filter(not_nested)
        .drop("longer")
    )


def score_phrases(docs: DataFrame, rules: PhraseRules = PhraseRules()) -> DataFrame:
    """Return counts and a ``score`` for each non-nested candidate, keyed by ``lang`` and ``phrase``.

    Text is lowercased (ASCII only), split into segments on ``.,;:!?`` and line breaks, then into
    words on spaces and tabs. Phrases never cross segments, and overlapping occurrences all count.
    For a phrase that occurs ``a`` times in ``n`` words, each split gives two parts that occur ``l``
    and ``r`` times. The score is the minimum of floor(1000 a n / (l r)) over all splits, computed
    exactly. Ties are broken by the earliest split position, ``cut``.

    A null language becomes "und". Null or empty text has no words, and long text is not truncated.
    Duplicate rows are counted each time. Empty input gives empty output. Other columns are ignored.
    """
    counts = checkpoint(frequent_phrases(docs, rules))
    candidates = counts.filter("n_words > 1").withColumnRenamed("count", "a")
    splits = _drop_nested_phrases(candidates, rules.nested_share).withColumn(
        "cut", expr("explode(sequence(1, n_words - 1))")
    )
    part_lengths = {"l": "cut", "r": "cut - n_words", "n": "0"}
    for name, n_words in part_lengths.items():
        # The join key is skewed: common words are part of many phrases, and the empty phrase of all.
        join_key = expr(
            f"struct(lang, substring_index(phrase, ' ', {n_words}) AS phrase)"
        )
        part_counts = counts.filter("n_words = 0" if name == "n" else "n_words > 0")
        lookup = part_counts.select(
            struct("lang", "phrase").alias("part"), col("count").alias(name)
        )
        splits = lookup_join(
            checkpoint(splits.withColumn("part", join_key)), lookup, "part", "phrase"
        )
    score_sql = (
        "CAST(a AS decimal(19)) * n * 1000 DIV (CAST(l AS decimal(19)) * r) AS score"
    )
    return (
        splits.groupBy("lang", "phrase", "a", "n")
        .agg(expr(f"min(struct({score_sql}, cut, l, r)) AS lowest"))
        .select(
            "lang",
            "phrase",
            "a",
            "lowest.l",
            "lowest.r",
            "n",
            "lowest.score",
            "lowest.cut",
        )
    )


def select_top_phrases(scored: DataFrame, count: int) -> DataFrame:
    """Return the top ``count`` rows of ``score_phrases`` per language, with a 1-based ``rank``.

    Score ties are broken by descending frequency, then by UTF-8 order. Phrases are first ranked
    within hash buckets, so only each bucket's top rows are shuffled to the language's single task.
    """
    n_buckets = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranked = scored
    for partition_cols in (
        ["lang", pmod(xxhash64("phrase"), lit(n_buckets))],
        ["lang"],
    ):
        window = Window.partitionBy(*partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        ranked = ranked.withColumn("rank", row_number().over(window)).filter(
            f"rank <= {count}"
        )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")
