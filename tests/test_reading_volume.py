"""Tests for the shuffle volume of entity extraction. All texts and phrases are synthetic."""

from counterhand.operators import gazetteer
from counterhand.sources.storage import store
from tests.support import collect_sorted_rows


def test_small_subset_of_large_dictionary_uses_broadcast_lookup(
    spark, tmp_path, configure, monkeypatch
):
    entries_df = spark.range(20_000).selectExpr(
        "IF(id = 0, 'brand', 'product_name') AS label", "concat('name', id) AS phrase"
    )
    dictionary_df = store(gazetteer.normalise(entries_df), f"{tmp_path}/dictionary")
    texts_df = spark.range(60, 70).selectExpr(
        "id", "concat(repeat('🙂 ', int(id)), ' Name0') AS text"
    )
    configure({"spark.sql.autoBroadcastJoinThreshold": "2k"})
    monkeypatch.delattr(gazetteer, "checkpoint")
    matches_df = gazetteer.find_phrases(
        texts_df, ["id"], dictionary_df.filter(gazetteer.is_rule_word())
    )
    assert collect_sorted_rows(matches_df) == [
        (n, "brand", 2 * n + 1, 2 * n + 6, "Name0") for n in range(60, 70)
    ]
