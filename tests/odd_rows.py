"""Edge-case rows for every input table. Chat turns, products and malformed texts are synthetic."""

from decimal import Decimal

from tests.support import at, embedding

BASE_ID = 9_000_000_000
NAN, INFINITY = float("nan"), float("inf")

_TEXTS = [
    None,
    "",
    " \xa0\n ",
    "🙂🙏 VELNOR laptop under Rs.60,000.505 ",
    "café k5/16GB (Orbo\n OS) Écavo écavoo red-red Care+Plan c ++ kit",
    "rs 1.2.3 or ₹ 2 lakhs, Rs500 - rs 400, not rs 5k, mrs 7, rs 99999999999",
    "between ₹70000 AND ₹ 50000 and ₹1",
    "8 gb ssd, 4 gb graphics, 8gb ssdx, x16 gb, k5.5 kg, 2 kgsx, rs 16 gb",
    "15.6 inch studio",
    "17.3 inches to 14 inch",
    "than than 2 kilos, more less 8 gigs, over under 14 inch",
    "a gaming laptop close to rs 70000 about 2 kg near 15 inch roughly 12 gb",
    "under rs 1.2.3",
    "corva k9 vexora px sea green " * 300,
]

_SLOTS = [
    None,
    [None, (None, "velnor"), ("brand", None), ("brand", " \t")],
    [("brand", " VELNOR\xa0"), ("brand", "quorix"), ("ram", "8GB")],
    [("product_name", ".*"), ("other_spec", "c++ kit")],
    [
        ("product_name", "Oddbook"),
        ("product_name", "evenbook"),
        ("other_spec", "care+ plan"),
    ],
    [("Brand", "velnor"), ("product_type", " Laptop "), ("colour", "red")],
    [("product_name", "oddbook")],
]
_BOUNDS = [
    None,
    [
        None,
        ("price", "unsure", Decimal(1), None),
        ("battery", "above", Decimal(1), None),
    ],
    [
        ("price", "range", Decimal(9), None),
        ("price", "range", Decimal(70000), Decimal(50000)),
    ],
    [
        ("price", "around", Decimal(55000), Decimal(1)),
        ("size", "around", Decimal(15), None),
    ],
    [("ram", "equal", Decimal(8), None), ("weight", "below", Decimal(2), None)],
]
_INTENTS = [
    " BUY_INFO\n",
    "Price_info",
    "Specs_info",
    "Comparison_info",
    "Buy_info",
    "no",
    "no",
    "yes",
    "no",
    None,
    "similar_product",
    "Track_order",
]

_BODIES = [
    None,
    "",
    "null",
    '[{"input_string": "hello"}]',
    '{"input_string": "hello"} trailing',
    '{"input_string": "hello"}{"input_string": "again"}',
    '{"input_string": "hello"}]',
    '{"input_string": "hello"},1',
    "{'input_string': 'hello'}",
    '{"input_string": 7}',
    '{"input_string": {"input_string": "nested"}}',
    '{"INPUT_STRING": "hello"}',
    '{"input_string": "\\u00a0\\n"}',
    ' \n{"extra": [1, {}], "input\\u005fstring": " \\ud83d\\ude42 \\"Red\\" laptop "}\n',
]

_ODDBOOK = "Velnor Oddbook - (8 GB/512 GB SSD) Laptop (Red)"
_LISTINGS = [
    (None, None, "₹55,000", "15 inch", "8 GB", "1 kg", None, None),
    (" \xa0", " ?a=1", "free", None, None, None, "With Care+ Plan", " "),
    (
        "- velnor\nLAPTOP 16 GB/ Tempered",
        "p/1?x",
        "99999999999",
        "-14.005",
        "6",
        "1,5",
        "",
        "Red",
    ),
    (
        _ODDBOOK,
        "p/1?y",
        "Rs. 50,000",
        "14",
        "8 GB",
        "1.5 kg",
        "With Care+ Plan",
        " RED\xa0",
    ),
    (_ODDBOOK, "p/1", "₹60,000", "16", "8 GB", "2 kg", None, "red"),
    (_ODDBOOK, "p/2", "₹50,000", "16", "8 GB", None, None, "Red & Blue"),
    (_ODDBOOK, "p/3", "₹55,000", None, "8 GB", "1.9", None, None),
    (_ODDBOOK, "p/4", None, "15", "8 GB", "1.9", None, None),
    (
        "\xa0Velnor Evenbook (6 gb/red) laptop care +",
        "p/5",
        "70000",
        "15",
        "16",
        "2",
        "plan",
        None,
    ),
]

_VECTORS = [
    None,
    [],
    [1.0] * 63,
    [1.0] * 65,
    embedding(),
    embedding(1.0, NAN),
    embedding(1.0, INFINITY),
    embedding(1.0, -INFINITY),
    embedding(1.0, None),
    embedding(-1.0),
    embedding(-4.0),
    *[embedding(1.0, 2.0, 2.0)] * 7,
]

_ANNOTATED_TEXTS = [
    (None, [(0, 1, "port_spec")]),
    (" ", [(0, 1, "port_spec")]),
    ("A Laptop", None),
    (
        "🙂 54 Wh cell",
        [None, (None, 4, "a"), (2, 7, None), (7, 2, "a"), (-1, 1, "a"), (2, 99, "a")],
    ),
    (
        "🙂 54 WH CELL",
        [(2, 12, "battery_spec"), (2, 12, "battery_spec"), (2, 7, "a"), (3, 7, "a")],
    ),
    ("a b c d e", [(0, 5, "b"), (0, 5, "a"), (4, 7, "a"), (6, 9, "a")]),
    ("15.6 Inch Studio", []),
]

_FILES = [
    ("catalog", None),
    ("catalog", "title,price\r\n"),
    (
        "catalog",
        'h\n"Velnor, ""Odd"" - 1",,,"₹1,000",x,8 GB,,"a\r\nb", Red \r\n,,,,,,,,\n1,2\n',
    ),
    (
        "faq",
        '\n\nd,q,a\r\n Mouse ,"why\n\nnot?\r\n",\\\n\r\n" ",\xa0,""\nd,q,a\na,b,c,',
    ),
    ("intents", 'intent,text\n,\n#yes,"a,b"\n \nyes,"  "'),
    ("questions", 'first\r\n""\n  \n"a,b"\nc,d\n'),
    ("questions", ""),
    ("other", "a,b\nc,d"),
]


def _add_ids(rows) -> list[tuple]:
    return [(BASE_ID + index, *row) for index, row in enumerate(rows)]


def _add_duplicates(rows: list[tuple]) -> list[tuple]:
    return rows + rows[::2]


def _make_turn(number: int) -> tuple:
    session_id = None if number % 17 == 0 else -1 - number % 2
    sent_at = at(number // 3 + 45 * (number // 60))
    received_at = at(500) if number % 23 == 0 else sent_at
    intent = _INTENTS[number // 2 % len(_INTENTS)]
    return (
        session_id,
        sent_at,
        received_at,
        intent,
        _SLOTS[number % 7],
        _BOUNDS[number % 5],
    )


EDGE_CASE_ROWS = {
    "messages": _add_duplicates(_add_ids((-1, at(0), at(1), text) for text in _TEXTS)),
    "guided_turns": _add_duplicates(_add_ids(map(_make_turn, range(420)))),
    "web_requests": _add_duplicates(_add_ids((at(0), body) for body in _BODIES)),
    "listings": _add_ids(
        (title, link, None, *rest, at(0)) for title, link, *rest in _LISTINGS
    ),
    "gazetteer": [
        (None, "laptop"),
        ("brand", " \xa0"),
        ("brand", "Red"),
        ("Colour", "red"),
        ("product_name", "ODDBOOK"),
        ("product_name", "k9 vexora"),
    ],
    "comparator_phrases": [(" ", "above"), ("than", "unsure"), ("Over", "above")],
    "intent_examples": _add_ids(
        (split, intent, text, vector)
        for vector in _VECTORS
        for split, intent, text in [
            ("train", "yes", " "),
            ("train", "Yes ", None),
            ("train", None, "yes"),
            ("test", "unseen", "?"),
            ("spare", "no", "no"),
        ]
    ),
    "annotations": _add_ids((at(0), *annotation) for annotation in _ANNOTATED_TEXTS),
    "faq": _add_ids((None, " Why?\r\n", "\xa0", vector) for vector in _VECTORS),
    "help_questions": _add_ids((at(0), text, v) for text, v in zip(_TEXTS, _VECTORS)),
    "csv_files": _add_ids(_FILES),
}
