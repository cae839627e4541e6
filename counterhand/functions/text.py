"""Whitespace handling and tokenization.

A token is a letter followed by letters and numbers, a run of digits with single inner periods or
commas, or any other single character. Offsets are zero-based, end-exclusive code point positions.
All functions run in time linear in the length of the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    concat,
    expr,
    lit,
    lower,
    ltrim,
    regexp_extract_all,
    rlike,
    transform,
    when,
)

from counterhand.functions.arrays import ColumnOrName, as_column, let_sql

# The characters with the Unicode property White_Space.
WHITE_SPACE = "\t\n\v\f\r \x85\xa0            " "    　"

SPACES = r"\p{IsWhite_Space}*+"
LETTER_OR_NUMBER = r"[\p{L}\p{N}]"
NUMBER = r"[0-9]++(?:[.,][0-9]++)*+"
TOKEN = rf"(?:\p{{L}}{LETTER_OR_NUMBER}*+|{NUMBER}|\P{{IsWhite_Space}})"

_PIECE = rf"\G{SPACES}{TOKEN}"
_SMALL_PIECE_COUNT = 24
# Trimming a set of characters is slow in Spark. These patterns detect when it can be skipped.
_PLAIN_ENDS = r"(?s)\A[!-~].*[!-~]\z"
_PLAIN_SPACES_ONLY = r"\A[ -~\P{IsWhite_Space}]*+\z"


def trim_whitespace(text: ColumnOrName) -> Column:
    """Remove leading and trailing whitespace."""
    is_trimmed = rlike(text, lit(_PLAIN_ENDS))
    return when(is_trimmed, as_column(text)).otherwise(btrim(text, lit(WHITE_SPACE)))


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim the text, returning null if the result is empty."""
    return when(has_text(text), trim_whitespace(text))


def has_text(text: ColumnOrName) -> Column:
    """Return true unless the text is null, empty or only whitespace."""
    return coalesce(rlike(text, lit(r"\P{IsWhite_Space}")), lit(False))


def find_all(text: ColumnOrName, pattern: str) -> Column:
    """Return all matches of a regular expression, from left to right."""
    return regexp_extract_all(text, lit(pattern), 0)


def tokens(text: ColumnOrName) -> Column:
    """Split the text into tokens, preserving case."""
    return find_all(text, TOKEN)


def words(text: ColumnOrName) -> Column:
    """Split the text into lowercase tokens."""
    return transform(tokens(text), lower)


def phrase(text: ColumnOrName) -> Column:
    """Normalise the text for comparison by joining its lowercase tokens with single spaces."""
    return lower(array_join(tokens(text), " "))


def padded(wording: ColumnOrName) -> Column:
    """Pad a phrase with spaces so that substring checks match whole tokens only."""
    space = lit(" ")
    return concat(space, wording, space)


def token_pieces(text: ColumnOrName) -> Column:
    """Split the text into pieces, each consisting of a token and its leading whitespace."""
    return find_all(text, _PIECE)


def piece_text(piece: ColumnOrName) -> Column:
    """Strip the leading whitespace from a piece."""
    return ltrim(piece, lit(WHITE_SPACE))


def piece_words(pieces: ColumnOrName, text: ColumnOrName) -> Column:
    """Convert a text's pieces to lowercase tokens."""
    return when(
        rlike(text, lit(_PLAIN_SPACES_ONLY)),
        transform(pieces, lambda piece: lower(ltrim(piece))),
    ).otherwise(transform(pieces, lambda piece: lower(piece_text(piece))))


def piece_word(piece: str) -> str:
    """Return a piece's lowercase token, for models that process pieces within a task."""
    return piece.lstrip(WHITE_SPACE).lower()


def piece_ends_sql(pieces: str) -> str:
    """Build SQL for the end offsets of a text's consecutive, non-empty pieces.

    Spark has no cumulative sum over an array, and building one by appending is quadratic. Large
    arrays use a single pass instead: expand each piece into a countdown from its length and keep
    the positions where the count reaches one.
    """
    append_sql = f"""
        slice(aggregate({pieces}, array(0),
                        (ends, piece) -> array_append(ends, element_at(ends, -1) + length(piece))),
              2, size({pieces}))
    """
    countdown_sql = f"""
        array_compact(transform(flatten(transform({pieces}, piece -> sequence(length(piece), 1))),
                                (remaining, i) -> IF(remaining = 1, i + 1, NULL)))
    """
    return f"IF(size({pieces}) <= {_SMALL_PIECE_COUNT}, {append_sql}, {countdown_sql})"


def token_spans(text: str) -> Column:
    """Return the tokens as ``(token, start_char, end_char)`` structs."""
    token_sql = f"trim(LEADING '{WHITE_SPACE}' FROM piece)"
    spans_sql = f"""
        zip_with(pieces, {piece_ends_sql("pieces")}, (piece, stop) ->
            struct({token_sql} AS token, stop - length({token_sql}) AS start_char, stop AS end_char))
    """
    return expr(
        let_sql("pieces", f"regexp_extract_all({text}, r'{_PIECE}', 0)", spans_sql)
    )
