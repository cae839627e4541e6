"""Build training shards from raw documents: clean, deduplicate, decontaminate, mix and shard.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
stages except the last preserve their input columns, including any extra ones, and return an empty
DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from counterhand.llm import (
    decontamination,
    jobs,
    mixing,
    near_duplicates,
    quality,
    sharding,
)
from counterhand.sources.storage import store, new_work_folder


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop lines and documents that fail the quality rules, including null and empty texts.

    Every line is checked, even in long texts. Duplicate rows get the same result, documents exactly
    at a threshold are kept, and ``n_chars`` is recomputed from the cleaned text.
    """
    return quality.filter_by_quality(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per group of near-duplicates, choosing the smallest id.

    Rows with no words or no id are kept. Long texts are compared without truncation.
    """
    return near_duplicates.drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that contain a benchmark item. Null and empty texts never match.

    Items are matched anywhere in a long text, and the threshold is inclusive. Duplicate rows are
    kept or dropped together.
    """
    benchmark_df = jobs.read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark_df)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including the null source, to its target weight.

    Duplicate rows count as one document, texts without words are dropped, and long texts are not
    truncated. Documents are sampled within a source by seeded hash, with ties broken by smaller id.
    """
    weights = mixing.assign_cyclic_weights(docs, jobs.SOURCE_WEIGHTS)
    return mixing.mix_sources(docs, weights, annotate=False)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot`` to all rows, even those with nulls or long texts.

    Ties on the curve are broken by id. Copies of a document are assigned widely spaced slots.
    """
    sharded_df = sharding.shard_by_curve(
        docs, jobs.SHARD_DIMENSIONS, jobs.N_SHARDS, scatter=True
    )
    return sharded_df.sortWithinPartitions("shard", "slot")


STAGES = [
    ("quality_rules", clean),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("source_mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the pipeline on ``documents``, writing each stage's output to a new directory.

    The final output has one subdirectory per shard. A sibling ``manifest`` table lists the shard
    files and their metadata ranges, for use by ``sharding.prune_files``.
    """
    base_dir = output_dir or new_work_folder(spark, "corpus")
    docs = jobs.read_corpus_table(spark, sf_dir)
    *filter_stages, (last_name, last_stage) = STAGES
    for name, stage in filter_stages:
        docs = store(stage(spark, docs, sf_dir), f"{base_dir}/{name}")
    sharded_df = last_stage(spark, docs, sf_dir)
    shards_dir = f"{base_dir}/{last_name}"
    store(
        sharding.write_shards(sharded_df, shards_dir, jobs.SHARD_DIMENSIONS),
        f"{base_dir}/manifest",
    )
    return spark.read.schema(sharded_df.schema).parquet(shards_dir)
