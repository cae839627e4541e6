"""Tests for tokenisation, spans and quantity extraction. All texts are synthetic."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from counterhand.functions import spans, text
from counterhand.functions.quantities import extract_first_number
from counterhand.models.encoders import hashed_encoder
from counterhand.operators import gazetteer, quantities
from counterhand.operators.phrase_trie import PhraseTrie
from tests.support import TOKEN_PATTERN, collect_sorted_rows

PHRASES = [
    ("more than", "above"),
    ("over", "above"),
    ("less than", "below"),
    ("under", "below"),
    ("close to", "around"),
]


def make_text_df(spark, *texts):
    return spark.createDataFrame(list(enumerate(texts)), "id long, text string")


def test_tokens_and_offsets_match_reference_regex(spark):
    rng = random.Random(1)
    alphabet = "aZ9.,/ \n\xa0　\x1c​éİ́²٣🙂𝐀"
    samples = ["".join(rng.choices(alphabet, k=rng.randrange(30))) for _ in range(500)]
    rows = (
        make_text_df(spark, *samples).select("text", text.token_spans("text")).collect()
    )
    for sample, tokens in rows:
        assert list(map(tuple, tokens)) == [
            (m[0], *m.span()) for m in TOKEN_PATTERN.finditer(sample)
        ]


def test_tokens_are_lowercased_individually(spark):
    row = (
        make_text_df(spark, "İz ΟΔΟΣ.Α")
        .select(text.phrase("text"), text.words("text"))
        .first()
    )
    assert row[0].split(" ") == row[1] == ["i̇z", "οδος", ".", "α"]


def test_long_text_is_processed_without_truncation(spark):
    long_text = "a red laptop under 2 kg, " * 20_000 + "1." * 20_000 + " " * 50_000
    texts_df = make_text_df(spark, long_text)
    dictionary_df = gazetteer.normalise(
        spark.createDataFrame([("colour", "Red")], ["label", "phrase"])
    )
    aggregations = count("*"), F.max("start_char")
    colours = (
        gazetteer.find_phrases(texts_df, ["id"], dictionary_df)
        .agg(*aggregations)
        .first()
    )
    weights = quantities.find_quantities(texts_df, ["id"]).agg(*aggregations).first()
    assert tuple(colours) == (20_000, long_text.rindex("red"))
    assert tuple(weights) == (20_000, long_text.rindex("2 kg"))


def test_overlap_resolution_matches_brute_force(spark):
    rng = random.Random(2)

    def random_spans():
        starts = rng.choices(range(25), k=rng.randrange(8))
        return list(
            {(start, start + rng.randint(1, 5), rng.choice("ab")) for start in starts}
        )

    def priority_key(span):
        return span[0] - span[1], span[0], span[2]

    df = spark.createDataFrame(
        [(random_spans(),) for _ in range(400)], f"spans {spans.SPANS}"
    )
    for input_spans, resolved in df.select(
        "spans", spans.split_overlapping("spans")
    ).collect():
        expected_dropped = {
            span
            for span in input_spans
            for other in input_spans
            if other[0] < span[1]
            and span[0] < other[1]
            and priority_key(other) < priority_key(span)
        }
        assert resolved.dropped == sorted(expected_dropped)
        assert resolved.kept == sorted(set(input_spans) - expected_dropped)


def test_extracts_first_number_from_catalog_values(spark):
    expected = {
        "Rs. 1,21,990.50": "121990.50",
        "2.4 KG": "2.40",
        "-1.005 or 7": "1.01",
        ".5": "5.00",
        "9999999999.994": "9999999999.99",
        "9999999999.995": None,
        "0" * 50 + "7": "7.00",
        "9" * 50: None,
        "٣ kg": None,
        None: None,
    }
    result_df = make_text_df(spark, *expected).select(
        "text", extract_first_number("text").cast("string")
    )
    assert dict(result_df.collect()) == expected


def test_extracts_quantity_mentions(spark):
    expected = {
        "RS.1,20,000.505!": [("price", "RS.1,20,000.505", Decimal("120000.51"))],
        "₹\xa01.234567 Lakhs": [("price", "₹\xa01.234567 Lakhs", Decimal("123456.70"))],
        "rs 5 lakhsy": [("price", "rs 5", 5)],
        "rs 1.2.3": [("price", "rs 1.2.3", None)],
        "rs 16 gb": [("price", "rs 16", 16), ("ram", "16 gb", 16)],
        "8 gb ssdx": [("ram", "8 gb", 8)],
        "2kilograms,14 INCHES": [
            ("size", "14 INCHES", 14),
            ("weight", "2kilograms", 2),
        ],
        "mrs 5, rs 5.5k, k5.5 kg, 𝐀2 kg, 2 kg2, 8 gb\nSSD, 70000": [],
    }
    actual = {sample: [] for sample in expected}
    samples_df = make_text_df(spark, *expected).withColumn("sample", col("text"))
    for row in sorted(quantities.find_quantities(samples_df, ["sample"]).collect()):
        assert row.sample[row.start_char : row.end_char] == row.value
        actual[row.sample].append((row.label, row.value, row.amount))
    assert actual == expected


@pytest.mark.usefixtures("like_a_cluster")
def test_cue_phrases_determine_comparison_operator(spark):
    expected = {
        "a bit LESS\nthan 2 kg": ("below", 2, 2),
        "just under 2 kg": ("below", 2, 2),
        "under over 2 kg": ("above", 2, 2),
        "to close 2 kg": ("around", 2, 2),
        "other than 2 kg": ("equal", 2, 2),
        "under a mere 2 kg": ("equal", 2, 2),
        "2 kg": ("equal", 2, 2),
        "under 3 kg, 2 kg or 9 kg": ("range", 2, 3),
        "1.2.3 kg to 2 kg": ("range", None, None),
    }
    phrases_df = spark.createDataFrame(PHRASES, ["phrase", "op"])
    result_df = quantities.extract_quantities_by_attribute(
        make_text_df(spark, *expected), ["id"], phrases_df
    )
    constraints = [
        row[1:] for row in collect_sorted_rows(result_df.select("id", "op", "lo", "hi"))
    ]
    assert constraints == list(expected.values())


def test_encoder_recognises_misspelled_cue_phrases(spark):
    expected = {
        "lesss than 2 kg": "below",
        "clos to 2 kg": "around",
        "weighing 2 kg": "equal",
        "2 kg": "equal",
        "1 kg-2 kg": "range",
        "roughly under 2 kg": "below",
    }
    phrases = [*PHRASES, ("roughly", "around"), ("under", "below")]
    phrases_df = spark.createDataFrame(phrases, ["phrase", "op"])
    texts_df = make_text_df(spark, *expected)
    result_df = quantities.extract_quantities_by_attribute(
        texts_df, ["id"], phrases_df, hashed_encoder()
    )
    assert collect_sorted_rows(result_df.select("id", "op")) == [
        *enumerate(expected.values())
    ]


@pytest.mark.parametrize(
    "layout", [(False, 1), (), (True,)], ids=["crowded", "roomy", "shallow"]
)
def test_find_phrases_matches_brute_force_for_any_phrase_length(
    spark, monkeypatch, layout
):
    monkeypatch.setattr(
        gazetteer, "PhraseTrie", lambda entries, **_: PhraseTrie(entries, *layout)
    )
    rng = random.Random(5)
    samples = [" ".join(rng.choices("abc", k=rng.randrange(40))) for _ in range(60)]
    entries = {
        (rng.choice("xy"), sample[6 : 7 + 2 * rng.randrange(20)])
        for sample in samples * 2
    }
    dictionary_df = gazetteer.normalise(
        spark.createDataFrame(list(entries), ["label", "phrase"])
    )
    assert collect_sorted_rows(
        gazetteer.find_phrases(make_text_df(spark, *samples), ["id"], dictionary_df)
    ) == sorted(
        (text_id, label, start, start + len(phrase), phrase)
        for text_id, sample in enumerate(samples)
        for label, phrase in entries
        for start in range(len(sample))
        if phrase and sample.startswith(phrase, start)
    )


def test_trie_yields_few_false_positives_with_a_million_phrases(spark):
    def build_phrase_expr(id_expr: str) -> str:
        word_expr = f"concat('w', pmod(xxhash64({id_expr}, at), 300000))"
        return f"transform(sequence(0, 1 + {id_expr} % 4), at -> {word_expr})"

    dictionary_df = spark.range(1_000_000).selectExpr(
        f"array_join({build_phrase_expr('id')}, ' ') AS phrase"
    )
    noise_exprs = ", ".join(build_phrase_expr(f"(id + {n}000000)") for n in range(1, 7))
    texts_df = spark.range(10_000).selectExpr(
        f"concat({noise_exprs}, {build_phrase_expr('id')}) AS words"
    )
    n_candidates = PhraseTrie(dictionary_df).walk(texts_df).count()
    assert 10_000 <= n_candidates < 10_200
