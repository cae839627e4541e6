"""Test collocation mining against brute-force n-gram counts, using synthetic text."""

import random
import re
from collections import Counter

import pytest

from counterhand.llm import collocations
from counterhand.llm.bloom import BloomFilterSettings
from counterhand.llm.collocations import (
    PhraseRules,
    select_top_phrases,
    frequent_phrases,
    score_phrases,
)
from counterhand.session import create_small_dataframe
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    generate_words,
    with_clashing_columns,
)
from tests.support import executed_plan, collect_sorted_rows


def reference_counts(rows, max_words: int) -> Counter:
    counts = Counter()
    for _, text, lang in ((*row, None)[:3] for row in rows):
        lang = "und" if lang is None else lang
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts[lang, ()] += len(words)
            for size in range(1, max_words + 1):
                counts.update(
                    (lang, words[i : i + size]) for i in range(len(words) - size + 1)
                )
    return counts


def reference_ranking(rows, rules: PhraseRules, top_k: int) -> list[tuple]:
    counts = reference_counts(rows, rules.max_words)
    candidates = {
        key: freq
        for key, freq in counts.items()
        if len(key[1]) > 1 and freq >= rules.min_count
    }
    nested_phrases = {
        (lang, words[start:end])
        for (lang, words), freq in candidates.items()
        for start in range(len(words))
        for end in range(start, len(words) + (start > 0))
        if 100 * freq >= rules.nested_share * counts[lang, words[start:end]]
    }
    scored = []
    for lang, words in candidates.keys() - nested_phrases:
        freq, total_words = counts[lang, words], counts[lang, ()]
        splits = [
            (k, counts[lang, words[:k]], counts[lang, words[k:]])
            for k in range(1, len(words))
        ]
        score, split_index, left_freq, right_freq = min(
            (1000 * freq * total_words // (x * y), k, x, y) for k, x, y in splits
        )
        scored.append(
            (
                lang,
                " ".join(words),
                freq,
                left_freq,
                right_freq,
                total_words,
                score,
                split_index,
            )
        )
    ranked, ranks = [], Counter()
    for lang, *rest in sorted(
        scored, key=lambda row: (-row[6], -row[2], row[1].encode())
    ):
        ranks[lang] += 1
        ranked += [(lang, ranks[lang], *rest)] * (ranks[lang] <= top_k)
    return sorted(ranked)


def corpus() -> list[tuple]:
    rng = random.Random(1)
    words = [
        *generate_words(1, 12),
        "The",
        "the",
        "Ünï",
        "ünï",
        "🙂",
        "\uffee",
        "a\x1cb",
        "x\xa0y",
    ]
    phrases = [" ".join(generate_words(size, size)) for size in range(2, 8)]
    separators = [" "] * 20 + [
        "\t",
        "  ",
        ". ",
        ",",
        ";",
        ":",
        "!",
        "?",
        "\n",
        "\r\n",
        "\x0b",
        "\x0c",
    ]
    rows = [
        (
            doc_id,
            "".join(
                term + rng.choice(separators)
                for term in rng.choices(words + phrases, k=60)
            ),
            rng.choice(["en", "en", "fr", "", None, "und"]),
        )
        for doc_id in range(200)
    ]
    unpunctuated_text = " ".join(generate_words("unbroken", 300))
    return [
        *rows,
        *[(7, unpunctuated_text, "de")] * 6,
        (8, "ha " * 500, "de"),
        *EDGE_CASE_TEXTS,
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    "rules, count",
    [
        (PhraseRules(5, 5), 10_000),
        (PhraseRules(3, 2, 60, BloomFilterSettings(1, 8)), 25),
    ],
    ids=["with cuts", "with a filter too crowded to cut"],
)
def test_ranking_matches_brute_force(spark, rules, count):
    docs_df = with_clashing_columns(documents(spark, corpus())).selectExpr(
        "*", "1 run", "2 phrase"
    )
    ranked_df = select_top_phrases(score_phrases(docs_df.repartition(5), rules), count)
    assert ranked_df.columns == [
        "lang",
        "rank",
        "phrase",
        "a",
        "l",
        "r",
        "n",
        "score",
        "cut",
    ]
    assert (
        collect_sorted_rows(ranked_df)
        == reference_ranking(corpus(), rules, count)
        != []
    )


def test_counts_all_ngram_lengths_in_single_rollup(spark):
    counts_df = frequent_phrases(documents(spark, corpus()), PhraseRules(4, 3))
    assert collect_sorted_rows(counts_df) == sorted(
        (lang, " ".join(words), len(words), count)
        for (lang, words), count in reference_counts(corpus(), 4).items()
        if count >= 3
    )
    plan = executed_plan(counts_df).partition("== Initial Plan ==")[0]
    operator_counts = Counter(re.findall(r"\b(Expand|Window|Generate|Exchange) ", plan))
    assert operator_counts == {"Expand": 1, "Window": 1, "Generate": 1, "Exchange": 2}


def test_scores_are_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 10**16 + 1
    freq = 3 * 10**14 - 1
    left_freq = 10**15 + 1
    right_freq = 3 * 10**14 + 7
    rows = [
        ("en", "", 0, total_words),
        ("en", "x", 1, left_freq),
        ("en", "y", 1, right_freq),
        ("en", "x y", 2, freq),
    ]
    counts_df = create_small_dataframe(
        spark, rows, "lang string, phrase string, n_words int, count long"
    )
    monkeypatch.setattr(collocations, "frequent_phrases", lambda *_: counts_df)
    scored_df = score_phrases(documents(spark, []))
    assert collect_sorted_rows(scored_df) == [
        ("en", "x y", freq, left_freq, right_freq, total_words, 9_999, 1)
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (3, " .,\n")], [(1, "word")]]
)
def test_corpus_without_phrases_returns_no_rows(spark, rows):
    assert (
        select_top_phrases(
            score_phrases(documents(spark, rows), PhraseRules(2, 1)), 5
        ).collect()
        == []
    )
