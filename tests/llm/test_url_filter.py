"""Tests for URL filtering against a brute-force reference. All hosts are synthetic."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from counterhand.llm.digest_index import DigestIndex
from counterhand.llm.jobs import URL_RULES
from counterhand.llm.url_filter import build_url_index, evaluate_urls
from counterhand.session import create_small_dataframe
from tests.llm.support import (
    as_dicts,
    ascii_lower,
    preserves_clashing_columns,
    with_clashing_columns,
)

RULES_SCHEMA = "host string, path string, verdict string"


def get_url_verdicts(spark, urls, rules, **options):
    pages_df = with_clashing_columns(
        create_small_dataframe(
            spark, [(url, "old") for url in urls], "url string, host string"
        )
    )
    rows = as_dicts(
        evaluate_urls(
            pages_df,
            build_url_index(
                create_small_dataframe(spark, rules, RULES_SCHEMA), **options
            ),
        )
    )
    assert len(rows) == len(urls) and preserves_clashing_columns(rows)
    return {
        row["url"]: (row["host"], row["path"], row["rule"], row["verdict"])
        for row in rows
    }


def test_handles_edge_case_urls_and_rules(spark):
    expected = {
        None: ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        "example.org/es/1": ("", "", None, "allow"),
        "http://example.org": ("example.org", "", None, "allow"),
        "http://example.org?x=/es/": ("example.org", "", None, "allow"),
        "HTTP://É.Example.ORG/es/ü#top": (
            "É.example.org",
            "/es/ü",
            "example.org/es/",
            "block",
        ),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org/en/15?a": (
            "example.org",
            "/en/15",
            "example.org/en/1",
            "block",
        ),
        "http://a.com:80/de/": ("a.com:80", "/de/", None, "allow"),
        "://com/de/\nhttp://x.org/": ("com", "/de/\nhttp://x.org/", "com/de/", "block"),
        "ftp://any.test": ("any.test", "", "test", "block"),
        f"http://{'a.' * 50_000}com/de/": (
            "a." * 50_000 + "com",
            "/de/",
            "com/de/",
            "block",
        ),
    }
    edge_case_rules = [
        ("TEST", None, "allow"),
        ("test", "", "block"),
        (None, "/", "block"),
        ("", "", "block"),
    ]
    assert (
        get_url_verdicts(
            spark, [*expected] * 2, [*URL_RULES, *edge_case_rules, ("org", "/E", None)]
        )
        == expected
    )
    assert get_url_verdicts(spark, ["http://a.org/"], []) == {
        "http://a.org/": ("a.org", "/", None, "allow")
    }


@pytest.mark.parametrize(
    "limit", ["file_bytes", "max_bytes"], ids=["several files", "joined"]
)
def test_large_rule_set_matches_brute_force(spark, like_a_cluster, limit):
    rng = random.Random(0)

    def generate_host_and_path():
        host = ".".join(rng.choices(["a", "b", "cc", "dd", "e"], k=rng.randint(1, 4)))
        return host, "/" + "".join(rng.choices("xy/", k=rng.randint(0, 5)))

    rules = {
        generate_host_and_path(): rng.choice(["allow", "block"]) for _ in range(400)
    }
    urls = [f"https://{''.join(generate_host_and_path())}?q" for _ in range(2_000)]
    actual = get_url_verdicts(
        spark,
        urls,
        [(*key, verdict) for key, verdict in rules.items()],
        **{limit: 8_000},
    )
    for url in urls:
        host, path = re.search("://([^/?#]*)([^?#]*)", ascii_lower(url)).groups()
        matching_rules = [
            (len(h + p), len(h), h + p, verdict)
            for (h, p), verdict in rules.items()
            if f".{host}".endswith(f".{h}") and path.startswith(p)
        ]
        assert actual[url] == (
            host,
            path,
            *max(matching_rules, default=(0, 0, None, "allow"))[2:],
        )


def test_digest_collisions_are_resolved_by_key(tmp_path):
    table = pa.table({"key": ["a", "b", "c", "dd"], "digest": [1, 1, 1, 2]})
    with pa.ipc.new_file(tmp_path / "index", table.schema) as writer:
        writer.write_table(table)
    allocated_before = pa.total_allocated_bytes()
    index = DigestIndex(
        str(tmp_path / "index"), lambda keys: np.array([len(key) for key in keys])
    )
    assert pa.total_allocated_bytes() <= allocated_before
    assert list(index.find(["c", "x", "a", "dd", "ee", "", "long"])) == [
        2,
        -1,
        0,
        3,
        -1,
        -1,
        -1,
    ]
