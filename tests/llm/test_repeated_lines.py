"""Tests for line deduplication on hand-written and synthetic text."""

import random
from collections import Counter, defaultdict

import pytest

from counterhand.llm.bloom import BloomFilterSettings
from counterhand.llm.repeated_lines import LineDedupRules, drop_repeated_lines
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    as_dicts,
    documents,
    preserves_clashing_columns,
    generate_prose,
    with_clashing_columns,
)

NOTICE = "é" * 19 + "x"
PAIR = "this line is in two documents only"
SHORT = "é" * 19


@pytest.mark.parametrize(
    "filter_bytes", [1 << 20, 1024, 8], ids=["whole", "folded", "joined"]
)
def test_keeps_duplicate_line_only_in_last_document(
    spark, like_a_cluster, filter_bytes
):
    cases = [
        (
            1,
            f"{SHORT}\n \t{NOTICE[:-1]}X\r\n{PAIR}\n\n{NOTICE}",
            f"{SHORT}\n{PAIR}\n",
            2,
        ),
        (2, f"{PAIR}\n{PAIR}\n{SHORT}\n{NOTICE.upper()}", None, 0),
        (2, f"{PAIR}\n{PAIR}\n{SHORT}\n{NOTICE.upper()}", None, 0),
        (3, NOTICE, "", 1),
        (3, NOTICE, "", 1),
        (None, f"{NOTICE}\n{SHORT}", SHORT, 1),
        (5_000, f"{NOTICE}\n{SHORT}\n{NOTICE}", None, 0),
        *(
            (n, f"{generate_prose(n, 30)}\n{NOTICE}", generate_prose(n, 30), 1)
            for n in range(1_000, 1_600)
        ),
        *((doc_id, text, None, 0) for doc_id, text in EDGE_CASE_TEXTS),
    ]
    docs = with_clashing_columns(documents(spark, [case[:2] for case in cases]))
    rules = LineDedupRules(
        keep_last=True, filters=BloomFilterSettings(max_broadcast_bytes=filter_bytes)
    )
    rows = as_dicts(
        drop_repeated_lines(docs.selectExpr("*", "'stale' AS n_lines"), rules)
    )
    assert preserves_clashing_columns(rows)
    assert Counter(
        (r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in rows
    ) == Counter(
        (
            doc_id,
            expected_text if n_dropped else text or "",
            (text or "").count("\n") + 1,
            n_dropped,
        )
        for doc_id, text, expected_text, n_dropped in cases
    )


def test_deduplicated_lines_match_python_reference(spark):
    def normalize(line):
        return line.encode().strip().lower().decode()

    rng = random.Random(0)
    line_pool = [generate_prose(n, 2 + n % 4) for n in range(600)]
    transforms = [str, str.upper, " {}\r".format, "\xa0{}".format]
    texts = [
        "\n".join(
            rng.choice(transforms)(line) for line in rng.choices(line_pool, k=n % 12)
        )
        for n in range(400)
    ]
    doc_ids_by_line = defaultdict(set)
    for n, text in enumerate(texts):
        for line in text.split("\n"):
            doc_ids_by_line[normalize(line)].add(n)
    last_doc_ids = {
        line: max(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 20 and len(ids) >= 3
    }
    deduplicated_df = drop_repeated_lines(
        documents(spark, enumerate(texts)), LineDedupRules(keep_last=True)
    )
    assert len(last_doc_ids) > 100
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == {
        n: "\n".join(
            line
            for line in text.split("\n")
            if last_doc_ids.get(normalize(line), n) == n
        )
        for n, text in enumerate(texts)
    }


def test_keeps_duplicate_line_in_first_document_by_default(spark):
    docs = documents(spark, [(None, NOTICE), (9, NOTICE), (4, NOTICE)])
    text_by_id = dict(drop_repeated_lines(docs).select("doc_id", "text").collect())
    assert text_by_id == {None: "", 9: "", 4: NOTICE}


def test_rejects_min_documents_below_two():
    with pytest.raises(ValueError, match="two documents"):
        LineDedupRules(min_documents=1)
