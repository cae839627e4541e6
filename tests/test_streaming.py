"""Tests for stream restarts, redelivery and expiry. All events are synthetic."""

import json
import random
import shutil
import uuid
from dataclasses import replace

import pyarrow.parquet as pq
import pytest

from counterhand.artifacts import Artifacts
from counterhand.streaming import events
from counterhand.streaming.scrapes import CatalogStream
from tests.support import arrow_table, at, collect_sorted_rows, write_tables

BRAND = ("brand", "velnor")


def make_turn(
    turn_id: int, session: int, sent: int, received: int, intent: str, *slots
) -> tuple:
    return turn_id, session, at(sent), at(received), intent, list(slots)


def simulate_failure(*_):
    raise RuntimeError("made-up failure")


def test_upsert_keeps_latest_scrape_and_batch_replay_is_idempotent(spark, tmp_path):
    def make_scrapes_df(*rows: tuple):
        listings = [
            (listing_id, "Title", link, None, price, *[None] * 5, at(minute))
            for listing_id, link, price, minute in rows
        ]
        return spark.createDataFrame(arrow_table("listings", listings))

    stream = CatalogStream(spark, str(tmp_path))
    first_df = make_scrapes_df(
        (1, "p/1?a", "10", 5), (2, "p/2", "20", 5), (3, "?b", "30", 5)
    )
    second_df = make_scrapes_df((4, "p/1", "11", 4), (5, "p/2?c", None, 5))
    for batch_id, batch_df in [(0, first_df), (1, second_df), (1, second_df)]:
        stream.process(batch_df, batch_id)
    catalog_df = stream.read().select("page", "listing_id", "price_amount")
    assert collect_sorted_rows(catalog_df) == [("p/1", 1, 10), ("p/2", 5, None)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/quarantine").select("listing_id")
    ) == [(3,)]


def test_small_batch_reads_only_postings_for_its_tokens(
    spark, artifacts, tmp_path, rows_read
):
    def make_title(n: int) -> str:
        return (
            f"{'Velnor' if n % 500 == 0 else f'Make{n % 499}'} M{n // 10} X{n} Laptop"
        )

    listings = [(n, make_title(n), None, None, str(n)) for n in range(20_000)]
    shutil.copytree(artifacts.folder, tmp_path / "shop")
    shop_artifacts = Artifacts(spark, f"{tmp_path}/shop")
    shop_artifacts.build(
        write_tables(tmp_path / "in", {"listings": listings}), ["catalog_index"]
    )
    stream = events.replies(shop_artifacts, f"{tmp_path}/sink")

    def count_results(text: str, batch_id: int) -> int:
        request = batch_id, at(0), json.dumps({"input_string": f"Help me order {text}"})
        batch_df = spark.createDataFrame(arrow_table("web_requests", [request]))
        replies_df = stream.handle(
            stream.sink.unseen(batch_df, stream.time, batch_id), batch_id
        )
        return replies_df.collect()[0].n_results

    assert count_results("a laptop under Rs. 10,000", 0) == 10_000
    assert rows_read("shop/catalog")[0] >= len(listings)
    assert count_results("a Velnor laptop under Rs. 10,000", 1) == 20
    total_rows_read, postings_read = rows_read("shop/catalog", "_index/postings")
    postings_df = spark.read.parquet(
        f"{shop_artifacts.path('catalog')}/_index/postings"
    )
    token_bucket_df = postings_df.join(
        postings_df.filter("token = 'velnor'"), "key_bucket", "semi"
    )
    assert 40 <= postings_read <= token_bucket_df.count() < postings_df.count() / 20
    assert total_rows_read < len(listings) / 4


def numbers(spark, start: int, count: int):
    return spark.range(start, start + count, numPartitions=1).selectExpr(
        "id", "date_add(DATE '2025-03-01', int(id / 1000)) AS day"
    )
