"""Tests for fuzzy and encoder comparator matching, on synthetic messages with deliberate typos."""

from collections import defaultdict
from string import ascii_lowercase

import pyarrow.parquet as pq
import pytest

from counterhand.functions.spelling import blocking_keys_sql, edit_distance_sql
from counterhand.plans import extraction
from counterhand.session import create_small_dataframe
from tests.support import at, collect_sorted_rows, write_tables

OPPOSITE = {"above": "below", "below": "above"}


def generate_typos(word: str, alphabet: str = ascii_lowercase) -> set[str]:
    splits = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    inserts = {head + letter + tail for head, tail in splits for letter in alphabet}
    replaces_and_deletes = {
        head + letter + tail[1:] for head, tail in splits for letter in ["", *alphabet]
    }
    transposes = {head + tail[:2][::-1] + tail[2:] for head, tail in splits}
    return (inserts | replaces_and_deletes | transposes) - {word}


@pytest.fixture(scope="module")
def phrases(sample_dir) -> list[tuple]:
    return collect_sorted_rows(
        pq.read_table(f"{sample_dir}/comparator_phrases.parquet")
    )


def classify_cues(spark, tmp_dir, phrases, cues: list[str]) -> dict[str, str]:
    messages = [
        (n, 1, at(0), at(0), f"a laptop {cue} 2 kg") for n, cue in enumerate(cues)
    ]
    data_dir = write_tables(
        tmp_dir, {"messages": messages, "comparator_phrases": phrases}
    )
    predictions_df = extraction.comparator_similarity(spark, data_dir).select(
        "message_id", "op"
    )
    return {
        cues[message_id]: op for message_id, op in collect_sorted_rows(predictions_df)
    }


def test_edit_distance_and_blocking_keys_identify_words_within_one_edit(spark):
    pairs = [
        (
            typed,
            word,
            0 if typed == word else 1 if typed in generate_typos(word, "ab") else None,
        )
        for word in ("a", "abab", "abbabaab", "aababbabba")
        for typed in {
            variant
            for typo in generate_typos(word, "ab")
            for variant in {typo, *generate_typos(typo, "ab")}
        }
    ]
    pairs_df = create_small_dataframe(
        spark, pairs, "typed string, word string, expected int"
    )
    keys_overlap = (
        f"arrays_overlap({blocking_keys_sql('typed')}, {blocking_keys_sql('word')})"
    )
    assert (
        pairs_df.filter(
            f"NOT ({edit_distance_sql('typed', 'word')} <=> expected)"
        ).collect()
        == []
    )
    assert (
        pairs_df.filter(f"expected IS NOT NULL AND NOT {keys_overlap}").collect() == []
    )


def test_single_typo_never_inverts_comparator(spark, phrases, tmp_path):
    ops_by_cue = defaultdict(set)
    for phrase, op in phrases:
        for cue in generate_typos(phrase, ascii_lowercase + " "):
            ops_by_cue[cue].add(op)
    predictions = classify_cues(spark, tmp_path, phrases, [*ops_by_cue, *dict(phrases)])
    assert all(predictions[phrase] == op for phrase, op in phrases)
    assert [
        cue for cue, ops in ops_by_cue.items() if OPPOSITE.get(predictions[cue]) in ops
    ] == []
    n_correct = sum({predictions[cue]} == ops for cue, ops in ops_by_cue.items())
    assert n_correct > 0.9 * len(ops_by_cue) > 9_000


@pytest.mark.usefixtures("like_a_cluster")
def test_ambiguous_cues_and_unrelated_words_default_to_equal(spark, phrases, tmp_path):
    expected = {
        **dict.fromkeys(
            ["biger than", "moe than", "mmore than", "biger thn", "morethan"], "above"
        ),
        **dict.fromkeys(["udner", "over under", "lover than"], "below"),
        **dict.fromkeys(
            ["than", "rather than", "highter than", "cover", "year"], "equal"
        ),
        "aproximately": "around",
        "x" * 20_000: "equal",
    }
    assert classify_cues(spark, tmp_path, phrases, list(expected)) == expected
