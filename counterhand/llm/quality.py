"""Line-level quality filtering: drop failing lines and reject documents that lose too much text.

A first pass learns each source's boilerplate from line hashes. Everything else is a row-level
column expression, so no Python runs on the executors.
"""

import re
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    lower,
    regexp_count,
    regexp_replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from counterhand.functions.arrays import let, record
from counterhand.llm.boilerplate import (
    BoilerplateSettings,
    learn_boilerplate,
    line_key,
    site_key,
)
from counterhand.llm.columns import (
    pack_columns,
    unpack_columns,
    add_struct_fields,
    words,
)
from counterhand.operators.hot_keys import lookup_join

# Prefixes of legal notices, consent banners and placeholders, for sources too small to learn from.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "cookie policy",
    "licensed under",
    "lorem ipsum",
    "please enable javascript",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "this site uses cookies",
    "this website uses cookies",
    "todos los derechos reservados",
    "tous droits réservés",
    "we use cookies to",
)
# Link and button labels, matched only when they make up the whole line.
NAVIGATION_PHRASES = (
    "back to top",
    "contact us",
    "home",
    "log in",
    "menu",
    "next page",
    "previous page",
    "read more",
    "sign in",
    "skip to content",
)

_SYMBOLS = r"[#*$%&|<>]+"
_PUNCTUATION_RUN = r"[!?#*$%&~^]{2,}"
_SEPARATOR = r"[|>»›·•](?<!\S.)[|>]?(?!\S)"
_SENTENCE_END = r"""[.!?…。！？؟।]["'”’»)\]]{0,3}\s*\z"""
_CLAUSE_END = r"[.!?,;:…]\s|[。！？，、؟।]"
_COPYRIGHT = r"\A\s*+©|(?:©|\(c\)|copyright)\s*+(?:19|20)\d\d\b|\d{4} ?©"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityRules:
    """Rules for removing lines and rejecting documents. ``*_share`` values are percentages."""

    min_words: int = 50
    max_repeated_share: int = 50
    max_lost_share: int = 30
    max_mark_run_share: int = 30
    max_menu_item_words: int = 3
    max_notice_words: int = 30
    min_prose_words: int = 10
    boilerplate: tuple[str, ...] = BOILERPLATE_PHRASES
    navigation: tuple[str, ...] = NAVIGATION_PHRASES
    recurrence: BoilerplateSettings = BoilerplateSettings()


def _is_navigation(line: Column, n_words: Column, rules: QualityRules) -> Column:
    def has_short_items(n_separators: Column) -> Column:
        max_words = rules.max_menu_item_words * (n_separators + 1)
        return (n_separators > 0) & (n_words - n_separators <= max_words)

    label_pattern = "|".join(map(re.escape, rules.navigation)) or "(?!)"
    is_link_label = line.rlike(rf"\A\P{{L}}*+(?iu:{label_pattern})\P{{L}}*\z")
    return let(regexp_count(line, lit(_SEPARATOR)), has_short_items) | is_link_label


def _is_boilerplate(line: Column, n_words: Column, rules: QualityRules) -> Column:
    prefix_pattern = (
        "|".join(re.escape(phrase.lower()) for phrase in rules.boilerplate) or "(?!)"
    )
    is_notice = lower(line).rlike(
        rf"(?:\A|[^\p{{L}}\s])\s*+(?:{prefix_pattern})|{_COPYRIGHT}"
    )
    is_recurring = array_contains("recurring", line_key(line, rules.recurrence))
    return ((n_words <= rules.max_notice_words) & is_notice) | is_recurring


def _has_bad_punctuation(line: Column, n_words: Column, rules: QualityRules) -> Column:
    has_excess_punctuation = (
        100 * regexp_count(line, lit(_PUNCTUATION_RUN))
        > rules.max_mark_run_share * n_words
    )
    is_prose = (n_words >= rules.min_prose_words) & line.rlike(_CLAUSE_END)
    return has_excess_punctuation | ~(is_prose | line.rlike(_SENTENCE_END))


def _first_failed_rule(line: Column, n_words: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes or is blank."""
    return (
        when(n_words == 0, None)
        .when(_is_navigation(line, n_words, rules), "navigation")
        .when(_is_boilerplate(line, n_words, rules), "boilerplate")
        .when(_has_bad_punctuation(line, n_words, rules), "punctuation")
    )


def _evaluate_lines(text: Column, rules: QualityRules) -> Column:
    def evaluate_line(line: Column, line_no: Column) -> Column:
        def build_result(line_words: Column) -> Column:
            rule = _first_failed_rule(line, size(line_words).cast("long"), rules)
            return record(line_no=line_no, line=line, words=line_words, rule=rule)

        return let(words(line), build_result)

    return transform(split(text, "\n"), evaluate_line)


def _find_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return all values with a duplicate key. Sorting the values must also sort them by key."""

    def filter_adjacent_duplicates(sorted_values: Column, keys: Column) -> Column:
        return F.filter(
            sorted_values, lambda _, i: keys[i].isin(get(keys, i - 1), get(keys, i + 1))
        )

    return let(
        sort_array(values),
        lambda sorted_values: let(
            transform(sorted_values, key),
            lambda keys: filter_adjacent_duplicates(sorted_values, keys),
        ),
    )


def _count_repeated_words(text_words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Integers sort several times faster than strings, so each n-gram is first packed into a long with
    its hash in the high 32 bits and its start index in the low 32. Only n-grams with matching
    hashes are then compared as strings.
    """

    def ngram_indices(start: Column) -> list[Column]:
        return [start + offset for offset in range(_WINDOW_WORDS)]

    def encode_ngram(start: Column) -> Column:
        return (
            shiftleft(xxhash64(*(text_words[i] for i in ngram_indices(start))), 32)
            + start
        )

    def decode_ngram(encoded: Column) -> Column:
        start = encoded.bitwiseAND(0x7FFFFFFF).cast("int")
        return record(
            words=concat_ws(" ", *(text_words[i] for i in ngram_indices(start))),
            start=start,
        )

    starts = sequence(lit(0), size(text_words) - _WINDOW_WORDS)
    candidates = _find_duplicates_by_key(
        transform(starts, encode_ngram), lambda n: shiftright(n, 32)
    )
    duplicates = _find_duplicates_by_key(
        transform(candidates, decode_ngram), lambda ngram: ngram.words
    )
    covered_indices = flatten(
        transform(duplicates, lambda ngram: array(*ngram_indices(ngram.start)))
    )
    n_covered = size(array_distinct(covered_indices))
    return when(size(text_words) > _WINDOW_WORDS, n_covered).otherwise(0)


def _count_word_chars(text_words: Column) -> Column:
    return length(concat_ws("", text_words)).cast("long")


def _compute_metrics(text: Column, lines: Column, text_words: Column) -> Column:
    nonblank_lines = F.filter(lines, lambda line: size(line.words) > 0).line
    failed_lines = F.filter(lines, lambda line: line.rule.isNotNull())
    return record(
        n_words=size(text_words).cast("long"),
        word_chars=_count_word_chars(text_words),
        n_symbols=(length(text) - length(regexp_replace(text, _SYMBOLS, ""))).cast(
            "long"
        ),
        n_dup_lines=(size(nonblank_lines) - size(array_distinct(nonblank_lines))).cast(
            "long"
        ),
        n_repeat_words=_count_repeated_words(text_words).cast("long"),
        removed_lines=transform(
            failed_lines, lambda line: line.dropFields("line", "words")
        ),
        lost_chars=_count_word_chars(flatten(failed_lines.words)),
        clean_text=array_join(
            F.filter(lines, lambda line: line.rule.isNull()).line, "\n"
        ),
    )


def _repartition_key(docs: DataFrame) -> Column:
    """Build a key that spreads a large source's packed rows across tasks, even for equal texts."""
    return struct(
        *(f"row.{name}" for name in ("doc_id", "text") if name in docs.columns)
    )


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    learned: DataFrame | None = None,
) -> DataFrame:
    """Add quality metrics, ``clean_text`` and a ``kept`` flag to each document.

    A line is removed and listed in ``removed_lines`` if it fails one of these rules:

    - navigation: short items between separators, or only a link label;
    - boilerplate: a short line that recurs in many unrelated documents of its ``source``, contains
      a copyright mark, or has a clause that starts with a boilerplate phrase;
    - punctuation: too many punctuation runs per word, or no terminal punctuation on a line that
      does not qualify as longer prose.

    The metrics describe the text before cleaning: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words`` (words
    in repeated trigrams). ``base_failed`` flags documents that are too short or too repetitive.
    Other documents are kept unless ``lost_chars`` exceeds ``max_lost_share`` percent of
    ``word_chars``. A document exactly at a threshold passes.

    Recurring lines are learned from ``docs`` unless ``learned`` provides a precomputed result of
    ``learn_boilerplate``. IDs do not affect the result, a null source is treated as its own source,
    and duplicate rows get identical results. Null or empty text has no words and fails. Blank lines
    are preserved, and a long text costs one sort of its words. Empty input produces empty output.
    Output columns overwrite input columns with the same names.
    """
    learned = learn_boilerplate(docs, rules.recurrence) if learned is None else learned
    joined_df = lookup_join(
        pack_columns(docs, site=site_key(docs)),
        learned,
        "site",
        _repartition_key(docs),
        "left",
    )
    text = coalesce("row.text", lit(""))
    metrics = let(
        _evaluate_lines(text, rules),
        lambda lines: let(
            flatten(lines.words),
            lambda text_words: _compute_metrics(text, lines, text_words),
        ),
    )
    n_words = col("n_words")
    is_repetitive = 100 * col("n_repeat_words") > rules.max_repeated_share * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    exceeds_loss_limit = 100 * col("lost_chars") > rules.max_lost_share * col(
        "word_chars"
    )
    flag_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & ~exceeds_loss_limit,
    }
    evaluated_df = add_struct_fields(joined_df, metrics).withColumns(flag_columns)
    return unpack_columns(
        evaluated_df,
        **{name: name for name in evaluated_df.drop(*joined_df.columns).columns},
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with cleaned text and all other columns."""
    required_columns = {
        name: name for name in ("doc_id", "text", "source") if name in docs.columns
    }
    passed_df = evaluate_quality(pack_columns(docs, **required_columns), rules).filter(
        "kept"
    )
    cleaned_row = col("row").withField("text", col("clean_text"))
    return passed_df.select(cleaned_row.alias("row")).select("row.*")
