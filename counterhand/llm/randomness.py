"""Statistical randomness tests for short strings, implemented as column expressions.

A secret key is drawn uniformly from its encoding's alphabet, unlike a word, path or identifier.
Each test returns a score that is roughly standard normal for a key and grows for structured text.
"""

import math
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_max,
    array_remove,
    btrim,
    cbrt,
    coalesce,
    exp,
    get,
    greatest,
    instr,
    lit,
    regexp_count,
    signum,
    size,
    sort_array,
    split,
    sqrt,
    transform,
    when,
)

from counterhand.functions.arrays import let, record

# Key encodings and their alphabets, smallest alphabet first.
ENCODINGS = (
    ("decimal", digits),
    ("hex", digits + "abcdef"),
    ("hex", digits + "ABCDEF"),
    ("base32", "234567" + ascii_uppercase),
    ("base36", digits + ascii_lowercase),
    ("base36", digits + ascii_uppercase),
    ("base62", digits + ascii_uppercase + ascii_lowercase),
    ("base64", "+/" + digits + ascii_uppercase + ascii_lowercase),
    ("base64url", "_-" + digits + ascii_uppercase + ascii_lowercase),
    ("base64mixed", "+/_-" + digits + ascii_uppercase + ascii_lowercase),
)

_CHAR_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[^0-9A-Za-z]")
# The four scores have variance 1, and the runs and serial correlation scores have covariance 3/4.
_SCORE_SUM_STDDEV = math.sqrt(4 + 2 * 0.75)


def infer_encoding(token: Column) -> Column:
    """Return the ``encoding`` and ``alphabet`` of the narrowest encoding that fits the token."""
    candidates = (
        when(
            btrim(token, lit(alphabet)) == "",
            record(encoding=lit(name), alphabet=lit(alphabet)),
        )
        for name, alphabet in ENCODINGS
    )
    return coalesce(*candidates)


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)


def _chi_squared_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to an approximate z-score (Wilson-Hilferty transform)."""
    variance = 2 / (9 * dof)
    score = (cbrt(statistic / dof) - 1 + variance) / sqrt(variance)
    return when(dof > 0, score).otherwise(0.0)


def _symbol_uniformity(values: Column, base: Column) -> Column:
    n = size(values)
    counts = transform(
        array_distinct(values), lambda v: n - size(array_remove(values, v))
    )
    sum_squares = _array_sum(transform(counts, lambda count: F.pow(count, 2)))
    return _chi_squared_score(sum_squares * base / n - n, base - 1)


def _char_class_uniformity(token: Column, alphabet: Column) -> Column:
    """Test uniformity by character class, which has more statistical power on short tokens."""
    n, base = F.length(token), F.length(alphabet)
    class_sizes = [
        regexp_count(alphabet, lit(char_class)) for char_class in _CHAR_CLASSES
    ]
    sum_squares = sum(
        F.pow(regexp_count(token, lit(char_class)), 2) / greatest(class_size, lit(1))
        for char_class, class_size in zip(_CHAR_CLASSES, class_sizes)
    )
    return _chi_squared_score(
        sum_squares * base / n - n, sum(map(signum, class_sizes)) - 1
    )


def _serial_correlation(standardised: Column) -> Column:
    """Compute the lag-1 autocorrelation z-score of values with mean 0 and variance 1."""

    def compute_score(series: Column) -> Column:
        shifted = F.slice(series, 2, size(series))
        products = transform(shifted, lambda value, i: value * get(series, i))
        return _array_sum(products) / sqrt(greatest(size(series) - 1, lit(1)))

    return let(standardised, compute_score)


def compute_randomness_scores(token: Column, alphabet: Column) -> Column:
    """Compute the randomness test scores of a token over the given alphabet.

    ``symbols`` and ``kinds`` are chi-squared uniformity tests over characters and character
    classes. ``runs`` is a runs test over the lower and upper halves of the alphabet, positive when
    there are too few runs. ``serial`` measures the correlation between adjacent characters.
    """

    def compute_scores(values: Column, base: Column) -> Column:
        mean = (base - 1) / 2
        stddev = sqrt((base * base - 1) / 12)
        return record(
            symbols=_symbol_uniformity(values, base),
            kinds=_char_class_uniformity(token, alphabet),
            runs=_serial_correlation(transform(values, lambda v: signum(v - mean))),
            serial=_serial_correlation(
                transform(values, lambda v: (v - mean) / stddev)
            ),
        )

    symbol_values = transform(
        split(token, ""), lambda symbol: instr(alphabet, symbol) - 1
    )
    return let(
        symbol_values,
        lambda values: let(F.length(alphabet), lambda n: compute_scores(values, n)),
    )


def _normal_cdf(z: Column) -> Column:
    """Approximate the normal CDF to within 0.00015 with a logistic fit (Bowling et al., 2009)."""
    return 1 / (1 + exp(-1.5976 * z - 0.07056 * F.pow(z, 3)))


def text_p_value(
    scores: Column, length: Column, text_effect: float, max_score: float
) -> Column:
    """Return the probability that ordinary text of this length would look at least this random.

    Passing a randomness test is weak evidence for a short token, so the null hypothesis is that the
    token is text, with a combined score of at least ``text_effect * sqrt(length)``. The p-value is
    1 if the token deviates from randomness by more than ``max_score`` in any single test.
    """
    worst_score = greatest(
        scores.symbols, scores.kinds, F.abs(scores.runs), F.abs(scores.serial)
    )
    combined_score = (
        scores.symbols + scores.kinds + scores.runs + scores.serial
    ) / _SCORE_SUM_STDDEV
    p_value = _normal_cdf(combined_score - text_effect * sqrt(length))
    return when(worst_score > max_score, 1.0).otherwise(p_value)


def filter_by_fdr(test_results: Column, fdr: float) -> Column:
    """Keep the elements whose ``p_value`` passes the Benjamini-Hochberg procedure at ``fdr``."""

    def filter_significant(results: Column) -> Column:
        below_threshold = F.filter(
            sort_array(results.p_value), lambda p, i: p <= fdr * (i + 1) / size(results)
        )
        return let(
            array_max(below_threshold),
            lambda cutoff: F.filter(results, lambda x: x.p_value <= cutoff),
        )

    return let(test_results, filter_significant)
