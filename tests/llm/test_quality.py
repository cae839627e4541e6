"""Tests for line-level quality filtering against hand-written cases, a Python reference and labels."""

import random
import re
from collections import Counter

from counterhand.llm import jobs
from counterhand.llm.boilerplate import learn_boilerplate
from counterhand.llm.quality import (
    BOILERPLATE_PHRASES,
    NAVIGATION_PHRASES,
    QualityRules,
    evaluate_quality,
    filter_by_quality,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_prose,
    read_parquet_rows,
    with_clashing_columns,
    split_words,
)

# Synthetic lines mapped to the rule each violates, or None if the line is kept.
LINES = {
    "Home | Products | About us | Contact": "navigation",
    "Shop > Laptops > Gaming.": "navigation",
    "[ Back to top ]": "navigation",
    "© 2031 Nobody. All Rights Reserved.": "boilerplate",
    "Copyright 2031 Niemand GmbH.": "boilerplate",
    "Alle Rechte vorbehalten.": "boilerplate",
    "Personne SARL. Tous droits réservés.": "boilerplate",
    "Many bakers use cookies as the base of a cheesecake.": None,
    "The court found the privacy policy and the copyright of 1990 void.": None,
    "BUY!! NOW!! and save$$$ today.": "punctuation",
    "a heading without an end": "punctuation",
    "cheap laptops best laptops buy laptops new laptops used laptops top laptops": "punctuation",
    'She said "stop."\r': None,
    "We went home.": None,
    "It holds whenever the first number > the second one of the pair.": None,
    "This long line, which was cut off by the crawler, is still prose and": None,
    "这是一个句子。": None,
    "  ": None,
}


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + k
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for k in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 50
        or 100 * len(repeated_positions) > 50 * len(words),
    }


def apply_reference_line_rules(line, is_recurring):
    """Return whether the default rules drop the line (pure Python reference)."""
    words = split_words(line)
    lowercased = line.lower()
    n_separators = sum(bool(re.fullmatch("[|>»›·•][|>]?", word)) for word in words)
    is_menu = n_separators and len(words) - n_separators <= 3 * (n_separators + 1)
    is_nav_phrase = re.sub(r"^[\W\d_]+|[\W\d_]+$", "", lowercased) in NAVIGATION_PHRASES
    has_boilerplate_prefix = any(
        part.strip().startswith(BOILERPLATE_PHRASES)
        for part in re.split(r"[^\w\s]", lowercased)
    )
    is_boilerplate = len(words) <= 30 and (
        has_boilerplate_prefix or re.search(r"(©|copyright) \d{4}", lowercased)
    )
    is_symbol_heavy = 100 * len(re.findall("[!?#*$%&~^]{2,}", line)) > 30 * len(words)
    is_prose = len(words) >= 10 and re.search(r"[.!?,;:]\s", line)
    has_terminal_punct = line.rstrip().rstrip("\"')]").endswith(tuple(".!?。"))
    violations = (
        is_menu,
        is_nav_phrase,
        is_boilerplate,
        is_recurring,
        is_symbol_heavy,
        not (is_prose or has_terminal_punct),
    )
    return bool(words) and any(violations)


def test_quality_results_match_python_reference(spark, like_a_cluster):
    rng = random.Random(0)
    footer = "Strona {} z 9. Wszelkie prawa zastrzeżone."
    rows = []
    for n in range(300):
        lines = [
            *generate_prose(n, 20 * rng.randint(1, 6)).split("\n"),
            footer.format(n % 9),
        ]
        lines += rng.sample([line for line, rule in LINES.items() if rule], n % 8)
        rows.append(
            (n, "\n".join(rng.sample(lines, len(lines))), "pl", ["a", "a", None][n % 3])
        )
    rows.append(
        (
            300,
            "\n".join([generate_prose(300, 200), footer.format(1), *LINES]),
            "pl",
            "tiny",
        )
    )
    results = {
        row["doc_id"]: row for row in as_dicts(evaluate_quality(documents(spark, rows)))
    }
    for n, text, _, source in rows:
        clean_lines = [
            line
            for line in text.split("\n")
            if not apply_reference_line_rules(
                line, "Strona" in line and source != "tiny"
            )
        ]
        before = reference_quality_metrics(text)
        after = reference_quality_metrics("\n".join(clean_lines))
        should_keep = (
            not before["base_failed"]
            and 100 * after["word_chars"] >= 70 * before["word_chars"]
        )
        assert (results[n]["clean_text"], results[n]["kept"]) == (
            "\n".join(clean_lines),
            should_keep,
        )
    assert 50 < sum(row["kept"] for row in results.values()) < 200


def test_duplicates_and_rare_quotations_are_not_boilerplate(spark):
    article = generate_prose("article", 200).split(" ")
    quotation = "\nA saying that few pages quote."
    texts = [
        *[generate_prose("copied", 100)] * 200,
        *(" ".join([*article[:n], f"edit{n}", *article[n:]]) for n in range(190)),
        *(generate_prose(n, 60) + quotation * (n < 8) for n in range(100)),
    ]
    assert learn_boilerplate(documents(spark, enumerate(texts))).isEmpty()


def test_learned_boilerplate_is_removed_from_new_documents(spark):
    training_docs = documents(
        spark, [(n, f"{generate_prose(n, 60)}\n第{n}页，版权所有。") for n in range(5)]
    )
    new_docs = documents(
        spark, [(9, f"{generate_prose(9, 60)}\n 第 99 页，版权所有。")]
    ).drop("source")
    (row,) = evaluate_quality(
        new_docs, learned=learn_boilerplate(training_docs)
    ).collect()
    assert row.clean_text == generate_prose(9, 60)


def test_removed_lines_report_violated_rule(spark):
    (row,) = evaluate_quality(documents(spark, [(1, "\n".join(LINES))])).collect()
    rule_by_line = dict(map(tuple, row.removed_lines))
    assert [rule_by_line.get(line_no) for line_no in range(len(LINES))] == list(
        LINES.values()
    )
    assert row.clean_text == "\n".join(
        line for line, rule in LINES.items() if rule is None
    )


def test_edge_case_metrics_match_python_reference(spark):
    repetition_cases = [
        "a a a",
        "a a a a",
        "x a b c y a b c",
        "p q\n\n\np q\n p q\np q",
        generate_prose(0, 50),
    ]
    docs = with_clashing_columns(
        documents(spark, [*EDGE_CASE_TEXTS, *enumerate(repetition_cases)])
    )
    rows = as_dicts(
        evaluate_quality(docs.selectExpr("*", "'stale' AS KEPT", "0 AS n_words"))
    )
    assert len(rows) == docs.count() and preserves_clashing_columns(rows)
    for row in rows:
        assert reference_quality_metrics(row["text"]).items() <= row.items()
        assert row["kept"] is not row["base_failed"]


def test_max_lost_share_threshold_is_inclusive(spark):
    rules = QualityRules(min_words=1, max_lost_share=30)
    docs = documents(
        spark, [(1, "abc\nabc de f."), (2, "abcd\nabc de f."), (3, "abc def.\n\n")]
    )
    filtered_df = filter_by_quality(
        with_clashing_columns(docs).selectExpr("*", "false AS kept"), rules
    )
    rows = as_dicts(filtered_df)
    assert {row["doc_id"]: row["text"] for row in rows} == {
        1: "abc de f.",
        3: "abc def.\n\n",
    }
    assert preserves_clashing_columns(rows) and not any(row["kept"] for row in rows)


def test_quality_results_agree_with_labels(spark, sample_dir):
    rows = {
        row["doc_id"]: row for row in as_dicts(jobs.quality_verdicts(spark, sample_dir))
    }
    for doc in read_parquet_rows(sample_dir):
        assert (
            reference_quality_metrics(doc["text"]).items()
            <= rows[doc["doc_id"]].items()
        )
    labelled = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_parquet_rows(sample_dir, "labels")
    ]
    positives_kept = [
        row["kept"] for quality, row in labelled if quality and not row["base_failed"]
    ]
    negatives_kept = [row["kept"] for quality, row in labelled if not quality]
    assert sum(positives_kept) >= 0.99 * len(positives_kept) and sum(
        negatives_kept
    ) <= 0.02 * len(negatives_kept)
