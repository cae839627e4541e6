"""Detect each source's boilerplate in any language: short lines shared by many unrelated pages.

Document frequency alone would flag every line of a heavily duplicated article as boilerplate. Each
document is therefore assigned a family, a MinHash key shared by its exact duplicates and most of
its near-duplicates. A line qualifies only if it occurs in many distinct families.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    array_min,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    get,
    inline,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    split,
    transform,
    when,
    xxhash64,
)

from counterhand.functions.arrays import let, record
from counterhand.llm.columns import text_or_empty, words
from counterhand.operators.hot_keys import lookup_join
from counterhand.sources.storage import checkpoint

_SHINGLE_WORDS = 3


@dataclass(frozen=True)
class BoilerplateSettings:
    """Thresholds for classifying a line of at most ``max_chars`` characters as boilerplate.

    The line must occur in at least ``min_share`` percent of its source's documents. These must span
    at least ``min_families`` families, averaging at most ``max_family_size`` documents per family.
    """

    max_chars: int = 200
    min_share: int = 2
    min_families: int = 5
    max_family_size: int = 2


def site_key(docs_df: DataFrame) -> Column:
    """Hash ``source`` into a site key. Rows with a null or missing source share one key."""
    return xxhash64(
        "source" if "source" in docs_df.columns else lit(None).cast("string")
    )


def line_key(line: Column, settings: BoilerplateSettings) -> Column:
    """Hash a line ignoring case, whitespace and digits. Return null if it exceeds ``max_chars``."""
    key = xxhash64(regexp_replace(lower(line), r"[\s\d]+", ""))
    return when(length(line) <= settings.max_chars, key)


def _family_key(lines: Column) -> Column:
    """Return the MinHash of the longest line, which is the most likely to be page-specific."""

    def compute_minhash(tokens: Column) -> Column:
        def hash_shingle(_: Column, start: Column) -> Column:
            return xxhash64(
                *(get(tokens, start + offset) for offset in range(_SHINGLE_WORDS))
            )

        return array_min(transform(tokens, hash_shingle))

    lines_with_length = transform(
        lines, lambda line: record(n=octet_length(line), line=line)
    )
    return let(words(array_max(lines_with_length).line), compute_minhash)


def learn_boilerplate(
    docs_df: DataFrame, settings: BoilerplateSettings = BoilerplateSettings()
) -> DataFrame:
    """Return each ``site`` that has boilerplate, with its ``line_key`` hashes in ``recurring``.

    All documents are counted, with map-side aggregation before the hashes are shuffled. Each list
    has at most ``100 / min_share`` times the site's average number of lines per document. Null and
    empty texts count as documents, and duplicate rows count as one family.
    """

    def extract_keys(lines: Column) -> Column:
        keys = transform(lines, lambda line: line_key(line, settings))
        return record(
            family=_family_key(lines), lines=array_distinct(array_compact(keys))
        )

    site = site_key(docs_df).alias("site")
    doc_keys_df = docs_df.select(
        site, inline(array(let(split(text_or_empty(), "\n"), extract_keys)))
    )
    doc_frequency = col("n_holders")
    n_families = col("n_families")
    candidate_lines_df = (
        doc_keys_df.select("site", "family", explode("lines").alias("line"))
        .groupBy("site", "line")
        .agg(
            count("*").alias("n_holders"), count_distinct("family").alias("n_families")
        )
        .filter(n_families >= settings.min_families)
        .filter(doc_frequency <= settings.max_family_size * n_families)
    )
    site_counts_df = checkpoint(
        docs_df.groupBy(site).agg(count("*").alias("n_documents"))
    )
    return checkpoint(
        lookup_join(checkpoint(candidate_lines_df), site_counts_df, "site", "line")
        .filter(100 * doc_frequency >= settings.min_share * col("n_documents"))
        .groupBy("site")
        .agg(collect_list("line").alias("recurring"))
    )
