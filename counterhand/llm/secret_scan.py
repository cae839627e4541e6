"""Detect credentials in text using known patterns and randomness tests on long tokens.

Everything is a row-level column expression, so there are no shuffles or Python UDFs.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    flatten,
    get,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zip_with,
)

from counterhand.functions.arrays import let, record
from counterhand.llm import randomness
from counterhand.llm.columns import (
    pack_columns,
    unpack_columns,
    text_or_empty,
    add_struct_fields,
)

RANDOM_KIND = "random"
# Character classes for a whole token, a path segment and an identifier part.
_TOKEN = "[A-Za-z0-9+/_-]"
_SEGMENT = "[A-Za-z0-9+_-]"
_PART = "[A-Za-z0-9+]"


@dataclass(frozen=True)
class SecretPattern:
    """Regex for one kind of secret.

    The full match is reported if capture group ``group`` has at least ``min_length`` characters.
    """

    kind: str
    regex: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, cloud access key IDs, and long hexadecimal strings.
PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{16,}"),
    SecretPattern("hex", "[0-9a-f]{24,}"),
)


@dataclass(frozen=True)
class RandomnessTestSettings:
    """Thresholds for selecting tokens and flagging random ones; see ``randomness.text_p_value``."""

    min_length: int = 20
    min_bits: int = 80
    text_effect: float = 0.8
    max_score: float = 3.5
    false_discovery_rate: float = 0.05


def _prefix_sums(values: Column) -> Column:
    """Compute prefix sums by stride doubling. Appending one sum at a time would be quadratic."""
    return aggregate(
        sequence(lit(0), log2(size(values) + 1).cast("int")),
        values,
        lambda sums, step: transform(
            sums,
            lambda x, i: x
            + coalesce(get(sums, i - F.pow(2, step).cast("int")), lit(0)),
        ),
    )


def _find_match_spans(text: Column, pattern: SecretPattern) -> Column:
    """Return ``start``, ``end`` and the captured ``value`` of each leftmost non-overlapping match.

    Spark does not return match offsets, so they are derived from cumulative gap and match lengths.
    """
    regex = lit(pattern.regex)

    def build_spans(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern.regex), 1, size(matches))
        offset_deltas = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = zip_with(
            matches,
            let(offset_deltas, _prefix_sums),
            lambda match, end: record(
                start=end - F.length(match), end=end, value=match
            ),
        )
        if pattern.group:
            spans = zip_with(
                spans,
                regexp_extract_all(text, regex, pattern.group),
                lambda span, value: record(start=span.start, end=span.end, value=value),
            )
        valid_spans = F.filter(
            spans, lambda span: F.length(span.value) >= pattern.min_length
        )
        return when(size(matches) > 0, valid_spans).otherwise(array())

    return let(regexp_extract_all(text, regex, 0), build_spans)


def _build_finding(
    span: Column, rank: int, kind: str, encoding: Column, p_value: Column
) -> Column:
    return record(
        start=span.start,
        rank=lit(rank),
        end=span.end,
        kind=lit(kind),
        encoding=encoding.cast("string"),
        p_value=p_value.cast("double"),
    )


def _find_pattern_secrets(text: Column, pattern: SecretPattern, rank: int) -> Column:
    null_value = lit(None)
    spans = _find_match_spans(text, pattern)
    return transform(
        spans,
        lambda span: _build_finding(span, rank, pattern.kind, null_value, null_value),
    )


def _score_tokens(
    parent_span: Column, char_class: str, settings: RandomnessTestSettings
) -> Column:
    """Return the long runs of ``char_class`` in a span, each with its ``encoding`` and ``p_value``.

    The p-value is null if a run has too few bits or was already tested as the parent span.
    """

    def score_token(span: Column, inferred: Column) -> Column:
        length = span.end - span.start
        p_value = let(
            randomness.compute_randomness_scores(span.value, inferred.alphabet),
            lambda z: randomness.text_p_value(
                z, length, settings.text_effect, settings.max_score
            ),
        )
        has_min_bits = length * log2(F.length(inferred.alphabet)) >= settings.min_bits
        is_untested = ~length.eqNullSafe(parent_span.end - parent_span.start)
        return record(
            start=parent_span.start + span.start,
            end=parent_span.start + span.end,
            value=span.value,
            encoding=inferred.encoding,
            p_value=when(has_min_bits & is_untested, p_value),
        )

    tokens = _find_match_spans(
        parent_span.value,
        SecretPattern(RANDOM_KIND, f"{char_class}{{{settings.min_length},}}"),
    )
    return transform(
        tokens,
        lambda span: let(
            randomness.infer_encoding(span.value),
            lambda inferred: score_token(span, inferred),
        ),
    )


def _score_token_parts(
    tokens: Column, char_class: str, settings: RandomnessTestSettings
) -> Column:
    """Split the scored tokens that cannot be keys as a whole, and score their parts."""
    fdr = settings.false_discovery_rate
    tokens_to_split = F.filter(
        tokens, lambda token: coalesce(token.p_value > fdr, lit(True))
    )
    return flatten(
        transform(
            tokens_to_split, lambda token: _score_tokens(token, char_class, settings)
        )
    )


def _find_random_secrets(
    scored_tokens: Column, settings: RandomnessTestSettings, rank: int
) -> Column:
    """Return findings for the tokens that pass false discovery rate control.

    A token with a p-value of 1 is counted only through its parts, if it has any.
    """

    def counts_toward_fdr(token: Column) -> Column:
        has_parts = token.value.rlike("[/_-]") & token.value.rlike(
            f"{_PART}{{{settings.min_length}}}"
        )
        return (token.p_value < 1) | (token.p_value.isNotNull() & ~has_parts)

    candidates = F.filter(scored_tokens, counts_toward_fdr)
    significant = randomness.filter_by_fdr(candidates, settings.false_discovery_rate)
    return transform(
        significant,
        lambda token: _build_finding(
            token, rank, RANDOM_KIND, token.encoding, token.p_value
        ),
    )


def find_secrets(
    docs: DataFrame,
    patterns: tuple[SecretPattern, ...] = PATTERNS,
    settings: RandomnessTestSettings = RandomnessTestSettings(),
) -> DataFrame:
    """Add ``secrets``: the ``start``, ``end`` and ``kind`` of each finding, but never its value.

    Offsets are zero-based code point positions, and ``end`` is exclusive. In addition to matching
    ``patterns``, every long token is tested for randomness over the alphabet of its inferred
    ``encoding``. A token that cannot be a key is split on ``/``, then on ``_`` and ``-``, and its
    parts are tested to catch keys inside URLs or after a prefix. Tokens whose ``p_value`` passes
    per-document false discovery rate control are reported with kind ``random``. Findings of
    different kinds may overlap; those with the same start follow pattern order, ``random`` last.

    Each row is scanned independently and in full, so IDs may be null and duplicate rows get
    identical findings. Null or empty text has no findings, and empty input produces empty output.
    An existing ``secrets`` column is overwritten.
    """
    root_span = record(start=lit(0), end=lit(None).cast("int"), value=text_or_empty())
    scored_df = (
        pack_columns(
            docs,
            text=text_or_empty(),
            tokens=_score_tokens(root_span, _TOKEN, settings),
        )
        .withColumn("segments", _score_token_parts(col("tokens"), _SEGMENT, settings))
        .withColumn("parts", _score_token_parts(col("segments"), _PART, settings))
    )
    pattern_findings = (
        _find_pattern_secrets(scored_df.text, pattern, rank)
        for rank, pattern in enumerate(patterns)
    )
    random_findings = _find_random_secrets(
        concat("tokens", "segments", "parts"), settings, len(patterns)
    )
    findings = transform(
        sort_array(concat(*pattern_findings, random_findings)),
        lambda x: x.dropFields("rank"),
    )
    return unpack_columns(
        add_struct_fields(scored_df, record(secrets=findings)), secrets="secrets"
    )
