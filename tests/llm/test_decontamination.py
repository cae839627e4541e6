"""Test containment search against a brute-force comparison of all document-item pairs."""

from collections import Counter
from functools import cache

import pytest
import regex

from counterhand.llm import decontamination, jobs
from counterhand.llm.decontamination import (
    ContainmentSettings,
    find_contained_items,
    drop_contaminated,
    mark_contaminated,
)
from counterhand.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_words,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


@cache
def shingles_of(text, width=5):
    unspaced_pattern = r"[\p{Han}\p{Hiragana}\p{Thai}]"
    word_pattern = (
        rf"{unspaced_pattern}|(?:(?!{unspaced_pattern})[\p{{L}}\p{{M}}\p{{N}}])+"
    )
    words = regex.findall(word_pattern, (text or "").lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force(docs, items):
    shingled_items = [
        (item_id, shingles, len(min(shingles)))
        for item_id, item_text in set(items)
        if (shingles := shingles_of(item_text))
    ]
    return Counter(
        (doc_id, item_id, len(shingles), n_shared, n_shared / len(shingles))
        for doc_id, text in set(docs)
        for item_id, shingles, width in shingled_items
        if 100 * (n_shared := len(shingles & shingles_of(text, width)))
        >= 75 * len(shingles)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [64 << 20, 512])
def test_finds_items_of_all_sizes(spark, like_a_cluster, max_broadcast_bytes):
    questions = [generate_words(n, n) for n in (2, 5, 6, 8, 12, 24, 44, 104, 1_004)]
    items = [
        *enumerate(map(" ".join, questions)),
        (20, None),
        (21, "?!"),
        (None, generate_prose("long", 9)),
    ]
    items += [items[5], (22, items[5][1])]
    texts_with_quotes = [
        f"{generate_prose(n, 300)} “{' , '.join(words[:n]).upper()}” {generate_prose(-n, 30)}"
        for words in questions
        for n in {
            len(words),
            3 * len(words) // 4 + 1,
            3 * len(words) // 4,
            len(words) // 2,
        }
    ]
    docs = [
        *enumerate([*texts_with_quotes, " ".join(texts_with_quotes), items[0][1]]),
        (None, texts_with_quotes[-1]),
        *EDGE_CASE_TEXTS,
    ]
    docs += docs[20:24]
    matches_df = find_contained_items(
        with_clashing_columns(documents(spark, docs)),
        with_clashing_columns(create_small_dataframe(spark, items, ITEMS_SCHEMA)),
        ContainmentSettings(max_broadcast_bytes=max_broadcast_bytes),
    )
    expected = brute_force(docs, items)
    assert Counter(map(tuple, matches_df.collect())) == expected
    assert {0.75, 1.0} <= {pair[-1] for pair in expected}


def test_probe_count_is_bounded_for_large_items():
    max_missing = [
        ContainmentSettings().most_missing(1 << size_class) for size_class in range(32)
    ]
    assert (
        max_missing == sorted(max_missing)
        and max_missing[4] == 4
        and max_missing[10] == max_missing[31] < 42
    )


def test_finds_short_items_and_unspaced_scripts_in_long_documents(spark):
    questions = ["Ishmael", "Moby Dick", "Name the whale.", "Who wrote Moby Dick?"]
    questions += ["中国的首都是哪里？", "你好", "これはなんですか", "เมืองหลวงของไทย"]
    docs = [
        (n, f"{generate_prose(n, 2_000)} 他问{text}我不知道 {generate_prose(-n, 50)}")
        for n, text in enumerate(questions)
    ]
    docs.append((9, "Who wrote it? Dick Moby, name a whale. 好你"))
    matches_df = find_contained_items(
        documents(spark, docs),
        create_small_dataframe(spark, enumerate(questions), ITEMS_SCHEMA),
    )
    pairs = Counter(map(tuple, matches_df.collect()))
    assert pairs == brute_force(docs, list(enumerate(questions)))
    assert {pair[:2] for pair in pairs} == {(3, 1), *zip(range(8), range(8))}


def test_common_question_prefix_adds_no_candidates(spark, monkeypatch):
    def check_candidate_count(*args):
        candidates_df = original_candidates(*args)
        assert candidates_df.count() == 20
        return candidates_df

    prefix = "which of the following statements best describes the"
    original_candidates = decontamination._candidates
    items = [
        (n, f"{prefix} {generate_prose(n + 2_000, 8 + n % 150)}") for n in range(2_000)
    ]
    docs = [
        (n, f"{generate_prose(n, 30)} {prefix if n % 100 else items[n][1]} {n}")
        for n in range(2_000)
    ]
    monkeypatch.setattr(decontamination, "_candidates", check_candidate_count)
    matches_df = find_contained_items(
        documents(spark, docs), create_small_dataframe(spark, items, ITEMS_SCHEMA)
    )
    assert sorted(row[:2] for row in matches_df.collect()) == [
        (n, n) for n in range(0, 2_000, 100)
    ]


def test_marks_and_drops_only_contaminated_rows(spark):
    question = generate_prose("question", 12)
    rows = [
        *EDGE_CASE_TEXTS,
        (1, question),
        (1, question),
        (1, "another text"),
        (None, f"So {question}"),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    items_df = create_small_dataframe(
        spark, [(8, question), (3, question)], ITEMS_SCHEMA
    )
    marked_rows = as_dicts(
        mark_contaminated(docs_df.selectExpr("*", "'stale' AS item_id"), items_df)
    )
    outcomes = Counter(
        (row["contaminated"], row["n_items"], row["item_id"]) for row in marked_rows
    )
    assert outcomes == {(True, 2, 3): 3, (False, 0, None): len(rows) - 3}
    clean_rows = as_dicts(drop_contaminated(docs_df, items_df))
    assert len(clean_rows) == len(rows) - 3 and preserves_clashing_columns(
        [*marked_rows, *clean_rows]
    )
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == len(rows)


def test_contamination_job_matches_brute_force(spark, sample_dir):
    docs = [(row["doc_id"], row["text"]) for row in read_parquet_rows(sample_dir)]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(sample_dir, "benchmark")
    ]
    expected = Counter(doc_id for doc_id, *_ in brute_force(docs, items))
    actual = {
        row.doc_id: row.n_items
        for row in jobs.benchmark_contamination(spark, sample_dir).collect()
    }
    assert expected and actual == {doc_id: expected[doc_id] for doc_id, _ in docs}
