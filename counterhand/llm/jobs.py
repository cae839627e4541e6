"""Jobs that run the corpus operators on stored tables. Most take a session and a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from counterhand.llm import (
    byte_pairs,
    collocations,
    decontamination,
    hard_negatives,
    mixing,
    near_duplicates,
    pseudo_likelihood,
    quality,
    repeated_lines,
    secret_scan,
    sharding,
    url_filter,
    warc_captures,
    warc_files,
)
from counterhand.llm.columns import text_or_empty
from counterhand.session import create_small_dataframe
from counterhand.sources.storage import new_work_folder
from counterhand.sources.tables import table_path

URL_RULES = (
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
)
SOURCE_WEIGHTS = (5, 2, 1)
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
N_SHARDS = 16
ANCHOR_INTERVAL = 100
PHRASES_PER_LANGUAGE = 2_000
TOKENIZER_FILE = "byte_bpe_50k.json"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``embeddings`` table."""
    return spark.read.parquet(table_path(data_dir, name))


def pseudo_likelihood_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's pseudo-likelihood under a masked language model fitted on the corpus."""
    docs = read_corpus_table(spark, data_dir)
    return pseudo_likelihood.score_documents(
        docs, pseudo_likelihood.fit_language_model(docs)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster and flag the one to keep."""
    return near_duplicates.find_duplicate_clusters(read_corpus_table(spark, data_dir))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each page's URL is allowed or blocked, and which rule matched."""
    rules = create_small_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filter.evaluate_urls(pages, url_filter.build_url_index(rules)).drop(
        "url"
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot, with a size and checksum for auditing.

    Shards are balanced by row count. Adding a shard moves every boundary, so ``grown_shard`` is
    always null.
    """
    text_bytes = text_or_empty().cast("binary")
    doc_metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        *SHARD_DIMENSIONS,
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    sharded = sharding.shard_by_curve(
        doc_metadata, SHARD_DIMENSIONS, N_SHARDS, content="text_crc32"
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC files, read them back, and summarise the records for each page."""
    archive_dir = output_dir or new_work_folder(spark, "archives")
    warc_files.write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    records = warc_files.read_records(spark, archive_dir).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        when(col("record_type") == "metadata", col("payload")).alias("payload"),
    )
    captures = warc_captures.resolve_revisits(warc_captures.assemble_captures(records))
    resolved_response = coalesce("original.response", "response")

    def get_page_id(metadata_col: str) -> Column:
        return warc_captures.get_metadata_field(col(metadata_col), "page-id").cast(
            "long"
        )

    return captures.select(
        get_page_id("metadata").alias("page_id"),
        resolved_response.payload_bytes.alias("payload_bytes"),
        resolved_response.payload_digest.alias("payload_digest"),
        "response.record_type",
        get_page_id("original.metadata").alias("refers_to"),
        (1 + size("requests") + size("metadata")).alias("n_records"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics, how much cleaning removes, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text", "source")
    return quality.evaluate_quality(docs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        size("removed_lines").cast("long").alias("n_removed_lines"),
        "lost_chars",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate line count dropped from each document and a digest of the remaining text."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    cleaned = repeated_lines.drop_repeated_lines(
        docs, repeated_lines.LineDedupRules(keep_last=True)
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words a weighted source mix samples from each document, and their placement."""
    docs = read_corpus_table(spark, data_dir)
    plan = mixing.plan_mix(docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    segment = struct("epoch", "first_word", "n_words", "shard", "position")
    allocations = plan.pieces.groupBy("document").agg(
        F.sum("n_words").alias("taken"),
        sort_array(collect_list(segment)).alias("pieces"),
    )
    return plan.documents.join(allocations, "document", "left").select(
        "document.doc_id",
        "size",
        "source_size",
        "target",
        zeroifnull("taken").alias("taken"),
        coalesce("pieces", array()).alias("pieces"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the spans of secrets in each document, with counts and a digest of pattern matches."""
    all_secrets = col("secrets")
    patterns = secret_scan.PATTERNS

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(all_secrets, lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s.start, s.end)), ","
        )

    return secret_scan.find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(p.kind)).cast("long").alias(f"n_{p.kind}")
            for p in patterns
        ),
        sha2(format_spans(filter_by_kind(*(p.kind for p in patterns))), 256).alias(
            "base_sha256"
        ),
        format_spans(all_secrets).alias("spans"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark items, with the item count and the best match."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    items = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.mark_contaminated(docs, items).drop("text")


def training_triplets(
    embeddings: DataFrame, anchor_every: int = ANCHOR_INTERVAL
) -> DataFrame:
    """Mine positives and hard negatives for rows whose id is a multiple of ``anchor_every``."""
    is_anchor = col("vec_id") % anchor_every == 0
    return hard_negatives.mine_negatives(
        hard_negatives.index_embeddings(embeddings, is_anchor)
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-scoring collocations per language, with the counts used to score them."""
    scored = collocations.score_phrases(read_corpus_table(spark, data_dir))
    return collocations.select_top_phrases(scored, PHRASES_PER_LANGUAGE)


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Encode and decode each document, and report its token count and a digest of each output.

    ``tokenizer`` defaults to ``TOKENIZER_FILE`` in the local directory set by ``TOKENIZER_DIR``.
    """
    path = (
        tokenizer
        or f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/{TOKENIZER_FILE}"
    )
    vocabulary = byte_pairs.Vocabulary.load(spark, path)
    encoded = byte_pairs.encode_texts(read_corpus_table(spark, data_dir), vocabulary)
    return byte_pairs.decode_tokens(encoded, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(byte_pairs.pack_token_ids("token_ids"), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
