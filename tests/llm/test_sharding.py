"""Tests for Hilbert curve indexing, shard assignment and file pruning."""

import random
from collections import Counter

import numpy as np
import pytest

from counterhand.llm.sharding import (
    prune_files,
    hilbert_index,
    shard_by_curve,
    write_shards,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    with_clashing_columns,
)


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(n_axes, bits):
    cells = np.indices([1 << bits] * n_axes).reshape(n_axes, -1)
    index = hilbert_index(cells, bits)
    assert sorted(index) == list(range(cells.shape[1]))
    assert (np.abs(np.diff(cells[:, np.argsort(index)])).sum(axis=0) == 1).all()


@pytest.mark.parametrize("n_plain", [0, 500])
def test_shards_are_balanced_and_contiguous_with_skew_and_edge_cases(
    spark, like_a_cluster, n_plain
):
    regular_rows = [
        (n, "x" * (n % 3 and n), "en", "hot" if n % 3 < 2 else f"é{n}")
        for n in range(n_plain)
    ]
    docs = with_clashing_columns(documents(spark, [*EDGE_CASE_TEXTS, *regular_rows]))
    sharded_df = shard_by_curve(
        docs.selectExpr("*", "'stale' AS shard"), ["lang", "source", "n_chars"], 16
    )
    rows = as_dicts(sharded_df)
    assert Counter(row["doc_id"] for row in rows) == Counter(
        row[0] for row in [*EDGE_CASE_TEXTS, *regular_rows]
    )
    assert preserves_clashing_columns(rows)
    sizes = np.bincount([row["shard"] for row in rows], minlength=16)
    assert len(sizes) == 16 and np.ptp(sizes) <= 1
    expected_slots = [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]
    assert [(row["shard"], row["slot"]) for row in rows] == expected_slots
    assert (np.diff([row["curve_index"] for row in rows]) >= 0).all()


def test_shard_assignments_match_global_sort_in_python(spark, like_a_cluster):
    rng = random.Random(0)
    dimensions = ["lang", "source", "n_chars"]
    input_rows = [
        (
            n,
            "x" * rng.randrange(40),
            rng.choice([None, "de", "en"]),
            rng.choice("aaabcé"),
        )
        for n in rng.sample(range(10_000), 333)
    ]
    rows = as_dicts(shard_by_curve(documents(spark, input_rows), dimensions, 16))

    def get_quantile_bucket(row, column):
        if row[column] is None:
            return 0
        n_below = sum(
            other[column] is None or other[column] < row[column] for other in rows
        )
        return (
            (2 * n_below + sum(other[column] == row[column] for other in rows))
            * 512
            // len(rows)
        )

    index = hilbert_index(
        np.array(
            [
                [get_quantile_bucket(row, column) for row in rows]
                for column in dimensions
            ]
        ),
        10,
    )
    shard_sizes, expected = Counter(), {}
    for rank, (curve_index, doc_id) in enumerate(
        sorted(zip(index, (r["doc_id"] for r in rows)))
    ):
        shard = rank * 16 // len(input_rows)
        expected[doc_id] = curve_index, shard, shard_sizes[shard]
        shard_sizes[shard] += 1
    assert {
        r["doc_id"]: (r["curve_index"], r["shard"], r["slot"]) for r in rows
    } == expected


def test_filter_on_any_dimension_prunes_most_files(spark, tmp_path):
    docs = spark.range(8_000).selectExpr(
        "id AS doc_id",
        "string(id) AS text",
        "exp(pmod(hash(id), 1000) / 50) AS score",
        "date_add(DATE '2030-01-01', pmod(hash(-id), 1000)) AS day",
    )
    output_dir = str(tmp_path / "shards")
    dimensions = ["score", "day"]
    manifest_df = write_shards(
        shard_by_curve(docs, dimensions, 64), output_dir, dimensions
    ).cache()
    output_df = spark.read.parquet(output_dir).selectExpr(
        "*", "_metadata.file_path AS file"
    )
    assert output_df.count() == 8_000
    for column, (low, high) in {
        "score": (10, 70),
        "day": ("2031-06-01", "2031-09-01"),
    }.items():
        selected_files = {
            row.file
            for row in prune_files(manifest_df, {column: (low, high)}).collect()
        }
        assert {
            row.file
            for row in output_df.filter(output_df[column].between(low, high)).collect()
        } <= selected_files
        assert len(selected_files) < 0.4 * manifest_df.count()
