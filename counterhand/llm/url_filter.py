"""Allow or block URLs using host and path rules.

Rules are indexed as a sorted array of digests that every executor memory-maps, so pages are
evaluated without a shuffle. Matching first looks up the suffixes of a URL's host. Each host entry
lists the path lengths of its rules, and only path prefixes of those lengths are then looked up.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    expr,
    inline,
    isnotnull,
    lit,
    octet_length,
    pmod,
    regexp_extract,
    size,
    split,
    substring_index,
    to_json,
    translate,
    xxhash64,
)

from counterhand.functions.arrays import record
from counterhand.llm.columns import pack_columns, unpack_columns
from counterhand.llm.digest_index import DigestIndex, serialise_index
from counterhand.operators.hot_keys import lookup_join
from counterhand.sources import storage

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_BYTES_PER_ENTRY = 32
_DECISION_TYPE = pa.struct([("rule", pa.string()), ("verdict", pa.string())])


@dataclass(frozen=True)
class UrlIndex:
    """Index of URL rules: its entries, the maximum host label count, and the index file names.

    ``files`` is None if the entries are too large to distribute to every executor.
    """

    entries: DataFrame
    max_labels: int
    files: tuple[str, ...] | None


def _ascii_lower(text: Column) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _entries(rules: DataFrame) -> DataFrame:
    """Build one entry per rule with its ``verdict``, and one per host with its ``path_lengths``."""
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    is_valid_address = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    is_valid_rule = is_valid_address & col("verdict").isin(ALLOW, BLOCK)
    entry_pair = array(
        record(key=concat(host, path), verdict="verdict", length=lit(None).cast("int")),
        record(key=host, verdict=lit(None).cast("string"), length=F.length(path)),
    )
    grouped = rules.filter(is_valid_rule).select(inline(entry_pair)).groupBy("key")
    return grouped.agg(
        F.max("verdict").alias("verdict"), collect_set("length").alias("path_lengths")
    )


def build_url_index(
    rules: DataFrame, file_bytes: int = 64 << 20, max_bytes: int = 4 << 30
) -> UrlIndex:
    """Index rules (``host``, ``path``, ``verdict``) and distribute the files to all executors.

    Entries are hash-partitioned into files of about ``file_bytes``, which bounds the memory needed
    to build the index. Files are written to the shared folder so that executors added later can
    fetch them. If the estimated size exceeds ``max_bytes``, no files are written and matching falls
    back to joining URLs to the entries.

    A null path matches every path. A rule is ignored if it has no host, a path that does not start
    with a slash, or a verdict other than allow or block. If a rule appears with both verdicts,
    block takes precedence.
    """
    spark = rules.sparkSession
    entries = storage.checkpoint(_entries(rules))
    n_bytes, max_labels = entries.agg(
        F.sum(octet_length("key") + 4 * size("path_lengths") + _BYTES_PER_ENTRY),
        F.max(size(split(substring_index("key", "/", 1), r"\."))),
    ).first()
    n_bytes = n_bytes or 0
    max_labels = max_labels or 0
    if n_bytes > max_bytes:
        return UrlIndex(entries, max_labels, None)
    stem = storage.new_work_folder(spark, "url-index")
    n_files = -(-n_bytes // file_bytes)
    paths = [f"{stem}-{partition_id}.arrow" for partition_id in range(n_files)]
    for partition_id, path in enumerate(paths):
        partition = entries.filter(pmod(xxhash64("key"), lit(n_files)) == partition_id)
        storage.write_bytes(spark, path, serialise_index(partition))
        spark.sparkContext.addFile(path)
    return UrlIndex(
        entries, max_labels, tuple(path.rpartition("/")[2] for path in paths)
    )


def _probe_index(
    partitions: list[DigestIndex], probes: list[tuple], column: str
) -> Iterator[tuple]:
    """Look up each probe's last element and yield ``(*probe, value)`` if ``column`` has a value."""
    keys = [probe[-1] for probe in probes]
    for partition in partitions:
        yield from (
            (*probe, value)
            for probe, value in zip(probes, partition.get(keys, column))
            if value
        )


def _match_rules(
    partitions: list[DigestIndex], max_labels: int, hosts: list[str], paths: list[str]
) -> pa.Array:
    suffixes = [
        (row, ".".join(labels[-n:]))
        for row, labels in enumerate(host.rsplit(".", max_labels) for host in hosts)
        for n in range(1, min(len(labels), max_labels) + 1)
    ]
    prefixes = [
        (row, host, host + paths[row][:length])
        for row, host, lengths in _probe_index(partitions, suffixes, "path_lengths")
        for length in lengths
        if length <= len(paths[row])
    ]
    matches = sorted(
        _probe_index(partitions, prefixes, "verdict"),
        key=lambda hit: (len(hit[2]), len(hit[1])),
    )
    best_matches = {row: (rule, verdict) for row, _, rule, verdict in matches}
    return pa.array(
        [best_matches.get(row, (None, None)) for row in range(len(hosts))],
        _DECISION_TYPE,
    )


def _match_rules_locally(
    df: DataFrame, files: tuple[str, ...], max_labels: int
) -> DataFrame:
    @arrow_udf("rule string, verdict string")
    def match_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        partitions = [DigestIndex(SparkFiles.get(name)) for name in files]
        for hosts, paths in batches:
            yield _match_rules(
                partitions, max_labels, hosts.to_pylist(), paths.to_pylist()
            )

    return df.withColumn("decision", match_batches("address.host", "address.path"))


def _match_rules_by_join(
    df: DataFrame, entries: DataFrame, max_labels: int
) -> DataFrame:
    """Run the host suffix and path prefix lookups as joins, once per distinct address."""
    suffixes = f"transform(sequence(1, {max_labels}), n -> substring_index(address.host, '.', -n))"
    addresses = df.select("address").distinct()
    host_probes = addresses.selectExpr(
        "address", f"explode(array_distinct({suffixes})) AS key"
    )
    path_probes = (
        lookup_join(host_probes, entries, "key", "address")
        .selectExpr("address", "key AS host", "explode(path_lengths) AS n")
        .selectExpr("address", "host", "concat(host, left(address.path, n)) AS key")
    )
    best_match = "max_by(struct(key AS rule, verdict), struct(length(key), length(host))) AS decision"
    matches = lookup_join(
        path_probes, entries.filter(isnotnull("verdict")), "key", "address"
    )
    decisions = storage.checkpoint(matches.groupBy("address").agg(expr(best_match)))
    return lookup_join(df, decisions, "address", to_json("row"), "left")


def evaluate_urls(pages: DataFrame, index: UrlIndex, default: str = ALLOW) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matched ``rule`` and the ``verdict``.

    The host follows the first ``://``, includes any port, and is ASCII-lowercased. A rule matches
    its host and all subdomains when its path is a prefix of the URL's path. The longest rule takes
    precedence, with ties broken by the longer host. If no rule matches, ``rule`` is null and the
    verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path and matches no rule. Each row is
    evaluated independently, regardless of URL length or duplicates. Empty input produces empty
    output, and the result columns replace input columns with the same names.
    """
    host, path = (
        regexp_extract(coalesce("url", lit("")), _HOST_AND_PATH, n) for n in (1, 2)
    )
    packed = pack_columns(pages, address=record(host=_ascii_lower(host), path=path))
    if index.files is None:
        evaluated = _match_rules_by_join(packed, index.entries, index.max_labels)
    else:
        evaluated = _match_rules_locally(packed, index.files, index.max_labels)
    verdict = coalesce("decision.verdict", lit(default))
    return unpack_columns(
        evaluated,
        host="address.host",
        path="address.path",
        rule="decision.rule",
        verdict=verdict,
    )
