"""Fuzzy matching for typos: a single insertion, deletion, substitution or adjacent transposition."""

_KEY_PREFIX_LENGTH = 8


def edit_distance_sql(word: str, candidate: str) -> str:
    """Return SQL for the Damerau-Levenshtein distance of two words, or null if it exceeds 1."""
    transposed = (
        f"overlay({candidate} PLACING reverse(substring({candidate}, at, 2)) FROM at)"
    )
    return f"""
        CASE WHEN {word} = {candidate} THEN 0
             WHEN levenshtein({word}, {candidate}, 1) = 1 THEN 1
             WHEN exists(sequence(1, length({candidate})), at -> {word} = {transposed}) THEN 1 END
    """


def blocking_keys_sql(word: str) -> str:
    """Return SQL for blocking keys such that words one edit apart share at least one key.

    The keys are the word's prefix and its single-character deletions, so candidate matches can be
    found with an equi-join.
    """
    deletion_key = f"concat(left({word}, at), substring(left({word}, {_KEY_PREFIX_LENGTH}), at + 2))"
    return f"array_distinct(transform(sequence(0, {_KEY_PREFIX_LENGTH}), at -> {deletion_key}))"
