"""Synthetic test documents and edge-case rows that every operator must handle."""

import random
import re

import pyarrow.parquet as pq

from counterhand.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Column names that collide with the operators' intermediate columns or require quoting.
CLASHING_COLUMNS = (
    "row",
    "document",
    "key",
    "salt",
    "count",
    "n",
    "hash",
    "node",
    "size",
    "rank",
    "a.b",
)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def generate_words(seed, count: int) -> list[str]:
    rng = random.Random(seed)
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstv" for vowel in "aeiou"
    ]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 3))) for _ in range(count)]


def generate_prose(seed, n_words: int, words_per_line: int = 20) -> str:
    """Generate lines of synthetic words, ending each line with a full stop."""
    words = generate_words(seed, n_words)
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


EDGE_CASE_TEXTS = [
    (-5, None),
    (-4, ""),
    (-3, " \t\r\n\x0b\x0c"),
    (-2, "Ünï cödé 🙂 \x1c İ.\r\n\n"),
    (1 << 40, generate_prose("long", 40_000)),
    (900, generate_prose("repeated", 80)),
    (900, generate_prose("repeated", 80)),
    (None, generate_prose("nameless", 80)),
    (None, None),
]


def documents(spark, rows):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang, source)`` tuples."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    return create_small_dataframe(
        spark,
        [(*row, row[1] and len(row[1]) or None) for row in padded_rows],
        DOCUMENTS_SCHEMA,
    )


def with_clashing_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CLASHING_COLUMNS))


def preserves_clashing_columns(rows) -> bool:
    return all(row[name] == "mine" for row in rows for name in CLASHING_COLUMNS)


def as_dicts(df) -> list[dict]:
    return df.toArrow().to_pylist()


def read_parquet_rows(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
