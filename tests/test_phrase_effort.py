"""Tests for the cost of phrase lookups. All texts are synthetic."""

from counterhand.functions import text
from counterhand.operators import gazetteer
from tests.support import collect_sorted_rows


def test_find_phrases_matches_across_any_whitespace_and_builds_ngrams_once(spark):
    samples = [f"₹{space}Orbo {space}OS" for space in text.WHITE_SPACE]
    texts_df = spark.createDataFrame(
        enumerate([*samples, None, ""]), "id long, text string"
    )
    entries_df = spark.createDataFrame(
        [("os", "orbo os")], "label string, phrase string"
    )
    matches_df = gazetteer.find_phrases(
        texts_df, ["id"], gazetteer.normalise(entries_df)
    )
    assert collect_sorted_rows(matches_df) == [
        (i, "os", 2, 10, sample[2:]) for i, sample in enumerate(samples)
    ]
    plan_lines = (
        matches_df._jdf.queryExecution().optimizedPlan().toString().splitlines()
    )
    assert sum("slice(words" in line and "pos#" in line for line in plan_lines) == 1
