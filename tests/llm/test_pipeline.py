"""End-to-end pipeline tests on synthetic text, and empty-input tests for the jobs."""

import inspect
import zlib
from collections import Counter
from itertools import pairwise

import pytest

import corpus_pipeline
from counterhand.llm import jobs
from counterhand.session import create_small_dataframe
from counterhand.sources.storage import store
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "pages": "page_id long, url string, html string",
    "benchmark": "item_id long, text string",
}
JOBS = [
    job
    for _, job in inspect.getmembers(jobs, inspect.isfunction)
    if job.__module__ == jobs.__name__
    if job not in (jobs.read_corpus_table, jobs.training_triplets)
]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for name, schema in SCHEMAS.items():
        create_small_dataframe(spark, [], schema).write.parquet(
            f"{input_dir}/{name}.parquet"
        )
    return str(input_dir)


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_output(spark, empty_dir, job):
    assert job(spark, empty_dir).collect() == []


@pytest.mark.parametrize("job", [jobs.source_mixture, jobs.deduplicated_lines])
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, sample_dir, like_a_cluster, job
):
    result_df = job(spark, sample_dir)
    expected = sorted(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert sorted(result_df.collect()) == expected


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    question = generate_prose("question", 20)
    create_small_dataframe(spark, [(0, question)], SCHEMAS["benchmark"]).write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    rows = [
        *((n, generate_prose(n, 100), "en", "ab"[n % 4 > 0]) for n in range(40)),
        (40, f"Home | Shop | Help\n{generate_prose(40, 100)}", "en", "b"),
        (41, generate_prose(41, 100).replace(" ", "!! "), "en", "b"),
        (42, generate_prose(1, 100), "en", "b"),
        (43, generate_prose(2, 110), "en", "b"),
        (44, f"{generate_prose(44, 500)} {question}", "en", "b"),
        *EDGE_CASE_TEXTS,
    ]
    docs = with_clashing_columns(documents(spark, rows))
    outputs = []
    input_dtypes = docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, str(tmp_path)), f"{tmp_path}/{name}")
        outputs.append(as_dicts(docs))
        assert preserves_clashing_columns(outputs[-1])

    cleaned, deduplicated, decontaminated, mixed, sharded = (
        Counter(r["doc_id"] for r in rows) for rows in outputs
    )
    assert cleaned == Counter([*range(41), 42, 43, 44, 900, 900, 1 << 40, None])
    assert [(r["text"], r["n_chars"]) for r in outputs[0] if r["doc_id"] == 40] == [
        (generate_prose(40, 100), len(generate_prose(40, 100)))
    ]
    assert deduplicated == cleaned - Counter(
        [42, 43, 900]
    ) and decontaminated == deduplicated - Counter([44])
    assert mixed.keys() <= decontaminated.keys() and all(
        mixed[n] == 3 for n in range(41)
    )
    assert sharded == mixed


def test_writes_shards_with_manifest_and_no_adjacent_duplicates(
    spark, tmp_path, monkeypatch
):
    rows = [(n, generate_prose(n, 5 + n % 40), "en", "ab"[n % 2]) for n in range(300)]
    documents(spark, rows * 3).write.parquet(f"{tmp_path}/documents.parquet")
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    output_df = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")
    assignments = sorted(output_df.select("shard", "slot", "doc_id").collect())
    shard_sizes_df = (
        spark.read.parquet(f"{tmp_path}/out/manifest").groupBy("shard").sum("n_rows")
    )
    sizes = sorted(shard_sizes_df.collect())
    assert [row[:2] for row in assignments] == [
        (shard, k) for shard, n in sizes for k in range(n)
    ]
    assert (
        len(assignments) == 900
        and len(list(tmp_path.glob("out/sharding/shard=*"))) == 16
    )
    assert not [
        a
        for a, b in pairwise(assignments)
        if (a.shard, a.doc_id) == (b.shard, b.doc_id)
    ]


def test_shard_audit_reports_byte_counts_and_checksums(spark, tmp_path):
    documents(spark, EDGE_CASE_TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = jobs.hilbert_shards(spark, str(tmp_path)).collect()
    contents = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_TEXTS]
    assert Counter(row[:4] for row in rows) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows")
        for doc_id, content in contents
    )
