"""Tests that physical plans scale to large tables."""

import re
import shutil
from collections import Counter

import pytest
from counterhand.cli import get_batch_jobs
from counterhand.plans import catalog, embedding, extraction, intents
from counterhand.sources.tables import read_table
from tests.support import executed_plan, write_tables

UNSCALABLE_PLAN_PATTERNS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "SinglePartition",
)


def final_plan(df) -> str:
    return executed_plan(df).partition("== Initial Plan ==")[0]


@pytest.fixture
def earlier_plans(spark, monkeypatch):
    """Capture the plan at each checkpoint, since truncated lineage hides it from the final plan."""
    df_class, plans = type(spark.range(0)), []
    original_checkpoint = df_class.checkpoint

    def checkpoint_spy(df):
        checkpointed_df = original_checkpoint(df)
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpointed_df

    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "job", ["request_search", "message_search", "dialogue_replay", "faq_answer_approx"]
)
def test_plans_contain_no_unscalable_operators(spark, odd_dir, earlier_plans, job):
    plans = [final_plan(get_batch_jobs()[job](spark, odd_dir)), *earlier_plans]
    assert len(plans) > 1
    assert not [
        operator
        for operator in UNSCALABLE_PLAN_PATTERNS
        for plan in plans
        if operator in plan
    ]


def test_text_encoding_avoids_python_udfs_and_shuffles(spark, sample_dir):
    plan = final_plan(embedding.embed_text(spark, sample_dir))
    assert not re.search("Python|Arrow|Exchange", plan)


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("job", ["request_search", "dialogue_replay"])
def test_results_are_unchanged_after_shuffle_output_loss(spark, odd_dir, job):
    result_df = get_batch_jobs()[job](spark, odd_dir)
    expected = Counter(result_df.collect())
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert Counter(result_df.collect()) == expected


def test_extraction_stays_in_jvm_and_shuffles_messages_once(
    spark, sample_dir, tmp_path
):
    messages_df = spark.read.parquet(f"{sample_dir}/messages.parquet")
    messages_df.repartition(8).write.parquet(f"{tmp_path}/messages.parquet")
    shutil.copy(f"{sample_dir}/gazetteer.parquet", tmp_path)
    plan = final_plan(extraction.entity_union(spark, str(tmp_path)))
    assert "Python" not in plan
    assert len(re.findall(r"- Exchange hashpartitioning\(message_id", plan)) == 1


def test_deduplication_uses_partial_aggregation_before_first_shuffle(spark, sample_dir):
    plan = final_plan(read_table(spark, sample_dir, "messages"))
    assert "partial_first" in plan.rpartition("Exchange")[2]


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    pruned_schema = "ReadSchema: struct<listing_id:bigint,title:string,price:string>"
    assert pruned_schema in final_plan(catalog.filter_below(spark, odd_dir))
    assert "EqualTo(split,test)" in final_plan(intents.knn_classify(spark, odd_dir))


@pytest.mark.parametrize(
    "job", ["faq_answer_approx", "intent_model_train", "conversation_replay"]
)
def test_empty_tables_give_empty_results(spark, tmp_path, job):
    assert get_batch_jobs()[job](spark, write_tables(tmp_path, {})).isEmpty()
