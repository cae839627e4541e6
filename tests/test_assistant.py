"""Tests for building and serving the assistant. Hand-written chat turns are synthetic."""

import json
import shutil
from pathlib import Path

import pytest

from counterhand.artifacts import Artifacts, TrainingSettings
from counterhand.models.tagger import TaggerSettings
from counterhand.plans import help_desk, serving
from counterhand.plans.sql import render_job_sql
from counterhand.sources import storage
from counterhand.sources.tables import read_raw_table
from tests.support import (
    query_duckdb,
    assert_same_rows,
    at,
    collect_sorted_rows,
    write_tables,
)


def count_expected_rows(data_dir: str, job_name: str) -> int:
    return len(query_duckdb(data_dir, render_job_sql(job_name)))


def test_build_writes_nothing_on_invalid_input(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/listings.parquet", tmp_path)
    with pytest.raises(ValueError, match="messages is missing"):
        serving.assistant_build(spark, str(tmp_path), f"{tmp_path}/built")
    assert not (tmp_path / "built").exists()


def test_build_uses_training_settings(spark, sample_dir, artifacts, tmp_path):
    shutil.copytree(artifacts.folder, tmp_path / "built")
    settings = TrainingSettings(3, TaggerSettings(slot_bits=16), projection_epochs=2)
    new_artifacts = Artifacts(spark, f"{tmp_path}/built", training=settings)
    new_artifacts.update_tagger(
        read_raw_table(spark, sample_dir, "annotations"), passes=1
    )
    new_artifacts.build(sample_dir, ["tagger", "projection"])
    tagger = new_artifacts.tagger()
    weights = new_artifacts.projection().parameters
    assert len(tagger.training.losses) == 3 and tagger.settings == settings.tagger
    assert tagger.labels == artifacts.tagger().labels
    assert (weights != artifacts.projection().parameters).any()


def test_model_update_is_served_only_when_complete(
    spark, sample_dir, artifacts, tmp_path, monkeypatch
):
    def fail_on_completion_marker(spark, path: str, content: bytes) -> None:
        if path.endswith(storage.COMPLETION_MARKER):
            raise OSError("made-up failure")
        original_write_bytes(spark, path, content)

    def get_parquet_mtimes() -> dict[Path, int]:
        return {
            path: path.stat().st_mtime_ns
            for path in (tmp_path / "built").rglob("*.parquet")
        }

    shutil.copytree(artifacts.folder, tmp_path / "built")
    new_artifacts = Artifacts(spark, f"{tmp_path}/built")
    original_write_bytes = storage.write_bytes
    mtimes_before = get_parquet_mtimes()
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(storage, "write_bytes", fail_on_completion_marker)
        new_artifacts.update_tagger(
            read_raw_table(spark, sample_dir, "annotations"), passes=1
        )
    assert new_artifacts.tagger().labels == artifacts.tagger().labels

    changes_df = serving.assistant_update(
        spark, sample_dir, None, new_artifacts, passes=12
    )
    assert (
        mtimes_before.items() <= get_parquet_mtimes().items()
        and len(new_artifacts.tagger().training.losses) == 12
    )
    assert "port_spec" in new_artifacts.build(sample_dir, ["tagger"]).tagger().labels
    annotation_changes_df = changes_df.filter(
        "source = 'annotation'"
    ).withColumnRenamed("source_id", "annotation_id")
    ports_df = annotation_changes_df.join(
        read_raw_table(spark, sample_dir, "annotations"), "annotation_id"
    ).filter("array_contains(entities.label, 'port_spec')")
    assert changes_df.filter("slots_before LIKE '%port_spec=%'").isEmpty()
    assert (
        ports_df.filter("slots_after LIKE '%port_spec=%'").count()
        > 0.9 * ports_df.count()
        > 20
    )
    for served_artifacts, column in (
        (artifacts, "slots_before"),
        (new_artifacts, "slots_after"),
    ):
        assert_same_rows(
            changes_df.filter("source = 'message'").select(
                "source_id", "intent", column
            ),
            serving.understand(spark, sample_dir, None, served_artifacts).drop(
                "comparators"
            ),
        )


def test_extracts_intents_slots_and_comparators(spark, artifacts, tmp_path):
    request = "Help me order a grey Velnor laptop, 15.6 inch, under Rs. 60,000"
    texts = [request, request.upper(), "hello shop", " ", None]
    messages = [
        (message_id, None, at(0), at(0), text) for message_id, text in enumerate(texts)
    ]
    data_dir = write_tables(
        tmp_path, {"messages": messages * 2, "comparator_phrases": [("under", "below")]}
    )
    slots = (
        "brand=velnor;colour=grey;price=rs. 60,000;product_type=laptop;size=15.6 inch"
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(
            serving.understand(spark, data_dir, None, artifacts)
        )
    ] == [
        *[("Buy_info", slots, "price_below;size_equal")] * 2,
        ("Greetings", "", ""),
        *[(None, "", "")] * 2,
    ]


@pytest.mark.parametrize("job", [serving.understand, serving.understand_by_encoder])
def test_messages_matching_an_example_get_its_label(spark, sample_dir, artifacts, job):
    labels_query = """
        SELECT message_id, list(intent) FROM messages m JOIN intent_examples e
        ON lower(m.text) = lower(e.text) AND trim(e.text) != '' AND intent IS NOT NULL GROUP BY ALL
    """
    predictions = dict(
        job(spark, sample_dir, None, artifacts).select("message_id", "intent").collect()
    )
    is_correct = [
        predictions[message_id] in labels
        for message_id, labels in collect_sorted_rows(
            query_duckdb(sample_dir, labels_query)
        )
    ]
    assert sum(is_correct) > 0.9 * len(is_correct) > 100


def test_encoder_predicts_intents_and_comparators(
    spark, sample_dir, artifacts, tmp_path
):
    cues = ["roughly under", "ROUGHLY UNDER", "lesss than", "with"]
    texts = [
        *(f"Help me order a Velnor laptop {cue} Rs. 60,000" for cue in cues),
        "2 kg to 3 kg",
        None,
    ]
    messages = [
        (-9 + index, None, at(0), at(0), text) for index, text in enumerate(texts)
    ]
    data_dir = write_tables(tmp_path / "in", {"messages": messages}, Path(sample_dir))
    predictions_df = serving.understand_by_encoder(
        spark, data_dir, f"{tmp_path}/out", artifacts
    )
    *below_rows, equal_row, range_row, null_text_row = (
        row[1:] for row in collect_sorted_rows(predictions_df.filter("message_id < 0"))
    )
    slots = "brand=velnor;price=rs. 60,000;product_type=laptop"
    assert (
        below_rows
        == [
            (
                "Buy_info",
                slots,
                "price_below",
                count_expected_rows(sample_dir, "filter_below"),
            )
        ]
        * 3
    )
    assert (equal_row[2], range_row[2], null_text_row) == (
        "price_equal",
        "weight_range",
        (None, "", "", 0),
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out/reports/accuracy").first().accuracy > 0.85
    )


def test_requests_are_answered_from_saved_artifacts(
    spark, sample_dir, artifacts, tmp_path
):
    question = "Can I clean the stand on a webcam myself?"
    texts = ["Help me order a Velnor laptop under Rs. 60,000", question, " "]
    bodies = [*(json.dumps({"input_string": text}) for text in texts), "{"]
    data_dir = write_tables(
        tmp_path / "input",
        {
            "web_requests": [
                (request_id, at(0), body) for request_id, body in enumerate(bodies)
            ]
            * 2,
            "help_questions": [(1, at(0), question)],
        },
    )
    shutil.copyfile(f"{sample_dir}/faq.parquet", f"{data_dir}/faq.parquet")
    for _ in range(2):
        replies = collect_sorted_rows(
            serving.answer_requests(spark, data_dir, f"{tmp_path}/output", artifacts)
        )
        assert [row[1:5] for row in replies] == [
            (
                "ok",
                "Buy_info",
                "search",
                count_expected_rows(sample_dir, "filter_below"),
            ),
            ("ok", "Q_A", "faq", None),
            ("no_text", None, "reject", None),
            ("bad_json", None, "reject", None),
        ]
    assert "velnor laptop" in replies[0][5] and replies[2][5] is None
    assert (
        replies[1][5] == help_desk.faq_answer_from_text(spark, data_dir).first().answer
    )


def test_conversation_search_uses_accumulated_slots_and_bounds(
    spark, sample_dir, artifacts, tmp_path
):
    texts = [
        "Help me order a laptop under Rs. 60,000",
        "make it velnor",
        *["no preference"] * 2,
    ]
    messages = [(index, 1, at(index), at(9), text) for index, text in enumerate(texts)]
    data_dir = write_tables(
        tmp_path,
        {"messages": messages[::-1], "comparator_phrases": [("under", "below")]},
    )
    transcript_df = serving.conversation_replay(spark, data_dir, None, artifacts)
    first_turn, *later_turns = collect_sorted_rows(
        transcript_df.select("turn_no", "action", "n_results")
    )
    refined_count = count_expected_rows(sample_dir, "filter_below")
    assert later_turns == [
        (2, "ask_product_name", None),
        (3, "ask_colour", None),
        (4, "refine", refined_count),
    ]
    assert first_turn[:2] == (1, "search") and first_turn[2] > refined_count


@pytest.fixture(scope="module")
def small_shop(spark, sample_dir, artifacts, tmp_path_factory):
    """Return trained artifacts with an eight-listing catalog, plus its two product names."""
    shop_dir = tmp_path_factory.mktemp("shop")
    spans_df = artifacts.table("annotated_corpus").selectExpr("text", "inline(spans)")
    names_df = spans_df.filter("label = 'product_name'").selectExpr(
        "substring(text, start_char + 1, end_char - start_char) AS name"
    )
    product_a, product_b = (
        row.name
        for row in names_df.groupBy("name").count().orderBy("count", "name").tail(2)
    )
    prices = ["70,000", "50,000", None, "10,000", "10,000", "30,000", "90,000.5"]
    listings = [
        (n, f"Velnor {product_a} Laptop", None, f"{n}.png", price)
        for n, price in enumerate(prices)
    ]
    data_dir = write_tables(
        shop_dir / "in",
        {"listings": [*listings, (7, f"{product_b} Laptop", None, None, "5")]},
    )
    shutil.copytree(artifacts.folder, shop_dir / "built")
    return (
        Artifacts(spark, str(shop_dir / "built")).build(data_dir, ["catalog"]),
        product_a,
        product_b,
    )


def test_suggests_alternative_brand_on_request_and_at_goodbye(
    spark, artifacts, tmp_path
):
    offers = [
        ("Velnor", "10"),
        ("Quorix", "70,000"),
        ("Quorix", "30,000"),
        ("Quorix", "20,000"),
    ]
    listings = [
        (n, f"{brand} Laptop", None, None, price)
        for n, (brand, price) in enumerate(offers)
    ]
    budget_request = "Help me order a laptop under Rs. 25,000"
    no_preference = "no preference"
    sessions = {
        100: ["another maker's take on the Velnor laptop at a price under Rs. 60,000"],
        200: [
            budget_request,
            "make it velnor",
            no_preference,
            no_preference,
            *["hello shop"] * 40,
            "bye",
            "no",
        ],
        300: [budget_request, *[no_preference] * 4, "bye", "yes", "no"],
        400: ["bye", "no"],
    }
    messages = [
        (session_id + n, session_id, at(n), at(n), text)
        for session_id, texts in sessions.items()
        for n, text in enumerate(texts)
    ]
    tables = {
        "listings": listings,
        "messages": [*messages * 2, (9, None, at(0), at(0), "bye")],
    }
    data_dir = write_tables(tmp_path / "in", tables)
    shutil.copytree(artifacts.folder, tmp_path / "built")
    shop_artifacts = Artifacts(spark, f"{tmp_path}/built").build(data_dir, ["catalog"])
    rows = collect_sorted_rows(
        serving.conversation_suggestions(spark, data_dir, None, shop_artifacts)
    )
    request_row, goodbye_row = (row for row in rows if row[4:] != (None,) * 5)
    assert len(rows) == len(messages)
    assert (request_row[0], *request_row[4:8]) == (100, 100, "quorix", 2, [3, 2])
    assert (goodbye_row[0], *goodbye_row[4:8]) == (245, 203, "quorix", 1, [3])
    assert "at quorix" in request_row[8] and "quorix laptop: 30000.00" in request_row[8]


def test_requests_return_ranked_products(spark, small_shop, tmp_path):
    shop_artifacts, product_a, product_b = small_shop
    cases = [
        (f"what is the price of the {product_a}?", "price", 7, [[3, 4, 5, 1, 0, 6, 2]]),
        ("Help me order a laptop", "search", 8, [[7, 3, 4, 5, 1]]),
        (
            f"torn between {product_b} versus {product_a}",
            "compare",
            8,
            [[7], [3, 4, 5, 1, 0, 6, 2]],
        ),
        ("Help me order a laptop under Rs. 2", "search", 0, []),
        ("hello shop", "greet", None, []),
    ]
    bodies = [*(json.dumps({"input_string": case[0]}) for case in cases), "{"]
    data_dir = write_tables(
        tmp_path, {"web_requests": [(n, at(0), b) for n, b in enumerate(bodies)] * 2}
    )
    expected = []
    for request_id, (_, action, n_results, sides) in enumerate(cases):
        ranked_listings = [
            (side, rank, n)
            for side, listing_ids in enumerate(sides, 1)
            for rank, n in enumerate(listing_ids, 1)
        ]
        expected += [
            (request_id, action, n_results, *row)
            for row in ranked_listings or [(0, 0, None)]
        ]
    products_df = serving.answer_products(spark, data_dir, None, shop_artifacts)
    assert [(row[0], *row[3:8]) for row in collect_sorted_rows(products_df)] == expected
    assert collect_sorted_rows(products_df)[0][8:13] == (
        f"Velnor {product_a} Laptop",
        "3.png",
        None,
        None,
        10_000,
    )


def write_guided_turn_tables(
    spark, data_dir: str, transcript_df, output_dir: Path
) -> str:
    """Write input tables with ``guided_turns`` built from a transcript's intents and slots."""
    messages_df = spark.read.parquet(f"{data_dir}/messages.parquet").drop("session_id")
    passthrough_columns = (
        "message_id",
        "session_id",
        "sent_at",
        "received_at",
        "intent",
    )
    turns = [
        (
            *(row[name] for name in passthrough_columns),
            [tuple(entry.split("=", 1)) for entry in row.own_slots.split(";") if entry],
        )
        for row in transcript_df.join(messages_df, "message_id").collect()
    ]
    return write_tables(output_dir, {"guided_turns": turns})


@pytest.mark.parametrize(
    ("job", "rules"),
    [
        (serving.conversation_replay, "dialogue_replay"),
    ],
)
def test_conversations_follow_dialogue_rules(
    spark, odd_dir, artifacts, tmp_path, job, rules
):
    transcript_df = job(spark, odd_dir, None, artifacts)
    guided_turns_dir = write_guided_turn_tables(spark, odd_dir, transcript_df, tmp_path)
    expected = query_duckdb(guided_turns_dir, render_job_sql(rules))
    actual_df = transcript_df.select(
        "message_id", "session_id", "action", "mode", "slots"
    )
    assert_same_rows(actual_df, expected)

    session_messages_df = spark.read.parquet(f"{odd_dir}/messages.parquet").filter(
        "session_id IS NOT NULL"
    )
    predictions_df = serving.understand(spark, odd_dir, None, artifacts).drop(
        "comparators"
    )
    assert_same_rows(
        transcript_df.select("message_id", "intent", "own_slots"),
        predictions_df.join(session_messages_df, "message_id", "semi"),
    )
