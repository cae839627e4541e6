"""Tests for near-duplicate detection against a brute-force reference, using synthetic text."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, count, count_if, spark_partition_id

from counterhand.llm import near_duplicates
from counterhand.llm.minhash import MinHash
from counterhand.llm.near_duplicates import (
    drop_near_duplicates,
    find_duplicate_clusters,
)
from counterhand.llm.parities import min_symmetric_difference, parity_bitmaps
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    ascii_lower,
    documents,
    preserves_clashing_columns,
    generate_words,
    with_clashing_columns,
    split_words,
)


def get_shingles(text):
    words = split_words(ascii_lower(text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))}


def brute_force(rows):
    shingle_sets = [(doc_id, get_shingles(text)) for doc_id, text in rows]
    clusters = {doc_id: {doc_id} for doc_id, _ in rows}
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and None not in (id_a, id_b) and 7 * len(a & b) >= 3 * (len(a) + len(b)):
            merged = clusters[id_a] | clusters[id_b]
            clusters.update(dict.fromkeys(merged, merged))
    return Counter(
        (n, len(s), min(clusters[n]), n == min(clusters[n])) for n, s in shingle_sets
    )


def apply_random_edits(words, seed, n_edits):
    words, rng = list(words), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{seed}x{i}"
    return words


def templated_pages(n_pages):
    """Generate pages of 100 fixed words followed by 14 slots, each with one of four passages."""
    rng = random.Random(0)
    prefix = generate_words("template", 100)
    slots = [
        [" ".join(generate_words(f"{slot} {n}", 8)) for n in range(4)]
        for slot in range(14)
    ]
    return [(n, " ".join([*prefix, *map(rng.choice, slots)])) for n in range(n_pages)]


@pytest.fixture
def compared(monkeypatch):
    """Record the number of full-text comparisons in each verification step."""
    counts = []
    original_confirmed = near_duplicates._confirmed

    def count_comparisons(edges, *args):
        counts.append(edges.select("hub", "node").distinct().count())
        return original_confirmed(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", count_comparisons)
    return counts


@pytest.mark.parametrize("n_shared, n_own", [(3, 1), (30, 10), (3_000, 1_000)])
def test_minhash_estimates_jaccard_similarity(n_shared, n_own):
    rng, estimates = np.random.default_rng(0), []
    for _ in range(60):
        values = rng.integers(0, 1 << 63, n_shared + n_own).astype(np.uint64)
        full_signature, subset_signature = MinHash().signatures(
            [values, values[:n_shared]]
        )
        assert set(full_signature) <= set(values)
        estimates.append((full_signature == subset_signature).mean())
    assert np.mean(estimates) == pytest.approx(0.75, abs=0.02)


def test_shingles_are_independent_of_other_texts_in_batch():
    texts = ["a b", None, "A\tb ", "", "a b c d e f a b c d e", "b a"]
    shingle_sets = MinHash().shingle_sets(pa.array(texts))
    assert [len(shingles) for shingles in shingle_sets] == [
        len(get_shingles(text)) for text in texts
    ]
    assert shingle_sets[0] == shingle_sets[2] != shingle_sets[5]


def test_clusters_match_brute_force(spark, like_a_cluster):
    base, long_doc, passage = (
        generate_words(seed, n) for seed, n in enumerate((120, 400, 100))
    )
    texts = [
        *(apply_random_edits(base, seed, seed % 5) for seed in range(150)),
        *(long_doc[start : start + 100] for start in range(0, 300, 10)),
        *(passage + generate_words(seed, 5 + seed % 50) for seed in range(100, 200)),
        *(generate_words("limit", n) for n in (79, 104, 138)),
        *(
            text.split()
            for text in ("Só SO", "só so", "SÓ so", "a b c d e f g", "a b c d e f g h")
        ),
    ]
    ids = random.Random(0).sample(range(1_000, 9_000), len(texts))
    rows = [*zip(ids, map(" ".join, texts)), *EDGE_CASE_TEXTS]
    clusters_df = find_duplicate_clusters(with_clashing_columns(documents(spark, rows)))
    assert Counter(map(tuple, clusters_df.collect())) == brute_force(rows)


def test_duplicates_and_shared_passages_require_few_comparisons(spark, compared):
    base = generate_words("base", 200)
    passage = generate_words("passage", 100)
    texts = [
        *(apply_random_edits(base, seed, seed % 2) for seed in range(3_000)),
        *(passage + generate_words(seed, 25) for seed in range(3_000)),
    ]
    clusters_df = find_duplicate_clusters(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert sorted(row.doc_id for row in clusters_df.collect() if row.kept) == [
        0,
        *range(3_000, 6_000),
    ]
    assert sum(compared) < 10 * len(texts)


def test_parity_bitmaps_give_lower_bound_on_symmetric_difference(spark):
    rng = np.random.default_rng(0)
    sizes = [(0, 0), (1, 1), (200, 0), (200, 50), (9_000, 50), (9_000, 5_000)]
    full_sets = [rng.integers(0, 1 << 64, size, np.uint64) for size, _ in sizes]
    subsets = [
        full_set[n_removed:] for full_set, (_, n_removed) in zip(full_sets, sizes)
    ]
    bitmaps = pa.table(
        {"a": parity_bitmaps(full_sets, 32), "b": parity_bitmaps(subsets, 32)}
    )
    bounds_df = spark.createDataFrame(bitmaps).select(
        min_symmetric_difference("a", "b")
    )
    for (bound,), (_, n_removed) in zip(bounds_df.collect(), sizes):
        assert min(0.85 * n_removed, 900) <= bound <= n_removed


def test_templated_pages_avoid_quadratic_comparisons(spark, compared):
    totals = []
    for pages in map(templated_pages, (2_000, 1_000)):
        results = find_duplicate_clusters(documents(spark, pages)).collect()
        totals.append(sum(compared))
        compared.clear()
    assert Counter(map(tuple, results)) == brute_force(pages) and not all(
        row.kept for row in results
    )
    assert totals[0] <= 2.5 * totals[1] and totals[0] < MinHash().bands * 2_000


def test_large_duplicate_cluster_does_not_skew_partitions(spark, like_a_cluster):
    base = generate_words("base", 60)
    texts = [base if n % 3 == 0 else generate_words(n, 6) for n in range(30_000)]
    rows = enumerate(map(" ".join, [*texts, apply_random_edits(base, 0, 1)]))
    clusters_df = find_duplicate_clusters(documents(spark, rows))
    partition_counts_df = clusters_df.groupBy(spark_partition_id()).agg(
        count("*").alias("n_rows"), count_if(col("component_id") == 0).alias("n_copies")
    )
    partitions = partition_counts_df.collect()
    assert sum(partition.n_copies for partition in partitions) == 10_001
    assert max(partition.n_rows for partition in partitions) < len(texts) / 5


def test_keeps_one_row_per_cluster_and_preserves_columns(spark):
    rows = [*EDGE_CASE_TEXTS, (7, "same text"), (8, "Same  text"), (None, "same text")]
    docs = with_clashing_columns(documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    results = as_dicts(deduplicated_df)
    assert deduplicated_df.columns == docs.columns and preserves_clashing_columns(
        results
    )
    assert Counter(row["doc_id"] for row in results) == Counter(
        [-5, -4, -3, -2, 7, 900, 1 << 40, None, None, None]
    )
