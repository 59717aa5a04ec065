"""Tests for URL filtering by site rules and the term blocklist. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.corpora import with_conflicting_columns
from tradeledger.llm.queries import SITE_RULES
from tradeledger.llm.url_filter import TermBlocklist, classify_urls


def run_url_filter(spark, urls, *columns: str, **options) -> dict:
    pages = with_conflicting_columns(
        spark.createDataFrame([(url,) for url in urls] * 2, "url string")
    )
    rows = classify_urls(pages, **options).select("url", *columns).collect()
    assert len(rows) == 2 * len(urls)
    return {row.url: tuple(row[1:]) for row in rows}


def test_parses_host_and_path_and_applies_longest_matching_rule(spark):
    expected = {
        "https://A.Example.ORG/es/x?y#z": (
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://casino.myexample.org/es/": (
            "casino.myexample.org",
            "/es/",
            "org/",
            "allow",
        ),
        "https://casino.org": ("casino.org", "", None, "block"),
        "https://x.com:80/de/": ("x.com:80", "/de/", None, "allow"),
        "ftp://com/de/a://b": ("com", "/de/a://b", "com/de/", "block"),
        "x://É.com?/de/": ("É.com", "", None, "allow"),
        "x://a\n.com/de/\n": ("a\n.com", "/de/\n", "com/de/", "block"),
        "example.org/es/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert (
        run_url_filter(
            spark, expected, "host", "path", "rule", "verdict", rules=SITE_RULES
        )
        == expected
    )


def test_blocks_on_one_strict_term_or_multiple_distinct_soft_terms(spark):
    blocked = [
        "x://best-CASINO24.example",
        "x://a.example/%63asino",
        "x://cheap-pills.example",
    ]
    blocked += ["x://a.example/link_farm", f"x://a.example/{'page/' * 200_000}xxx"]
    allowed = [
        "x://essex.example/occasinos",
        "x://sex.example/sex/sex",
        "x://free.example/win",
        "x://a.example/links",
    ]
    expected = {
        **dict.fromkeys(blocked, ("block",)),
        **dict.fromkeys(allowed, ("allow",)),
    }
    assert run_url_filter(spark, expected, "verdict") == expected


def test_blocklist_hits_match_per_term_regex_search(spark):
    rng = random.Random(6)
    blocklist = TermBlocklist(
        strict=["abab", "b a b"], soft={"a": 1, "ab": 0.5, "ba": 1.5, "a b": 1}
    )
    patterns = {
        t: f"(?<![ab]){t.replace(' ', '[^ab]+')}(?![ab])"
        for t in [*blocklist.strict, *blocklist.soft]
    }
    expected = {}
    for url in {
        "".join(rng.choices("aAb-/1", k=rng.randint(0, 14))) for _ in range(1500)
    }:
        terms = sorted(
            term
            for term, pattern in patterns.items()
            if re.search(pattern, url.lower())
        )
        is_blocked = (
            set(terms) & set(blocklist.strict)
            or sum(blocklist.soft.get(term, 0) for term in terms) >= 2
        )
        expected[url] = (terms, "block" if is_blocked else "allow")
    assert (
        run_url_filter(spark, expected, "hits.terms", "verdict", vocabulary=blocklist)
        == expected
    )


def test_handles_rule_ties_empty_inputs_and_invalid_verdicts(spark):
    rules = {"a.com/": "allow", "com/xy": "block"}
    actual = run_url_filter(
        spark,
        ["x://a.com/xy"],
        "verdict",
        rules=rules,
        vocabulary=TermBlocklist([], {}),
    )
    assert actual == {"x://a.com/xy": ("block",)}
    assert run_url_filter(spark, [], "verdict") == {}
    with pytest.raises(ValueError):
        run_url_filter(spark, [], rules={"com/": "maybe"})
