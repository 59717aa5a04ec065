"""URL filtering using site rules and a weighted blocklist of suspicious terms."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from urllib.parse import unquote

import ahocorasick
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    pandas_udf,
    regexp_extract,
    struct,
    translate,
    when,
)

ALLOW, BLOCK = "allow", "block"
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_NON_LETTERS = re.compile(r"[\W\d_]+")
_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight double, terms array<string>"


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks a URL with any ``strict`` term, or with distinct ``soft`` terms whose total weight reaches ``soft_limit``.

    Terms match whole words only: ``sex`` matches ``/sex-2`` but not ``/essex``. Matching ignores case and
    percent-encoding, and a space in a term matches any sequence of non-letter characters.
    """

    strict: Collection[str]
    soft: Mapping[str, float]
    soft_limit: float = 2.0


# Terms typical of adult, gambling, pharma spam, piracy and advertising sites. Soft terms also have legitimate uses.
SUSPICIOUS_TERMS = TermBlocklist(
    strict=(
        *(
            "porn",
            "porno",
            "xxx",
            "hentai",
            "camgirls",
            "adult x",
            "adult video",
            "adult videos",
            "x rated",
        ),
        *(
            "casino",
            "casinos",
            "sportsbook",
            "viagra",
            "cialis",
            "warez",
            "keygen",
            "link farm",
            "spam farm",
        ),
    ),
    soft={
        **dict.fromkeys(
            (
                "adult",
                "sex",
                "sexy",
                "nude",
                "nudes",
                "escort",
                "escorts",
                "webcam",
                "dating",
            ),
            1.5,
        ),
        **dict.fromkeys(
            (
                "bet",
                "bets",
                "betting",
                "poker",
                "slots",
                "roulette",
                "jackpot",
                "lottery",
            ),
            1.5,
        ),
        **dict.fromkeys(
            ("pills", "steroids", "payday", "replica", "crack", "torrent", "spam"), 1.5
        ),
        **dict.fromkeys(
            (
                "ads",
                "adserver",
                "affiliate",
                "popup",
                "track",
                "tracker",
                "pharmacy",
                "loans",
            ),
            1.0,
        ),
        **dict.fromkeys(
            ("free", "cheap", "win", "bonus", "prize", "hot", "click", "buy"), 0.5
        ),
    },
)


def _normalize_url_text(text: str) -> str:
    return _NON_LETTERS.sub(" ", unquote(text).lower()).strip()


def _match_terms(url: Column, vocabulary: TermBlocklist) -> Column:
    strict = {_normalize_url_text(term) for term in vocabulary.strict}
    soft = {
        _normalize_url_text(term): weight
        for term, weight in vocabulary.soft.items()
        if _normalize_url_text(term) not in strict
    }

    def score_url(automaton: ahocorasick.Automaton, raw_url: str) -> tuple:
        text = f" {_normalize_url_text(raw_url)} "
        matches = automaton.iter(text) if len(automaton) else ()
        terms = sorted(
            {
                term
                for end, term in matches
                if text[end - len(term)] == text[end + 1] == " "
            }
        )
        weights = [soft[term] for term in terms if term in soft]
        return len(terms) - len(weights), len(weights), float(sum(weights)), terms

    @pandas_udf(_HITS_SCHEMA)
    def score_batches(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        automaton = ahocorasick.Automaton()
        for term in (*strict, *soft):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for raw_urls in batches:
            hits = [score_url(automaton, raw_url) for raw_url in raw_urls]
            yield pd.DataFrame(
                hits, columns=["strict_hits", "soft_hits", "soft_weight", "terms"]
            )

    return score_batches(url)


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``, or null if no rule matches."""
    cases = []
    for rule in sorted(
        rules, key=lambda rule: (-len(rule), rules[rule] != BLOCK, rule)
    ):
        domain, slash, path_prefix = rule.partition("/")
        is_match = concat(lit("."), host).endswith(
            f".{domain.lower()}"
        ) & path.startswith(slash + path_prefix)
        cases.append(
            when(
                is_match,
                struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict")),
            )
        )
    return coalesce(*cases, lit(None).cast("struct<rule: string, verdict: string>"))


def classify_urls(
    pages: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: TermBlocklist = SUSPICIOUS_TERMS,
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and blocklist ``hits`` to each row, without a shuffle.

    ``rules`` maps a host and path prefix, such as ``example.org/es/``, to ``allow`` or ``block``.
    Rules also match subdomains. The longest match takes precedence, with ties resolved to ``block``.
    If no rule matches, the verdict comes from an Aho-Corasick search of the full URL for ``vocabulary`` terms.

    A null URL, or one without ``://``, has an empty host and path; its text is still searched, with no
    length limit. Rows are classified independently, including duplicates, and empty input returns no rows.
    The added columns overwrite existing columns of the same name.
    """
    rules = rules or {}
    if not {ALLOW, BLOCK}.issuperset(rules.values()):
        raise ValueError(f"A rule must say {ALLOW} or {BLOCK}.")
    url = coalesce(col(url_col).cast("string"), lit(""))
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    path = regexp_extract(url, _HOST_AND_PATH, 2)
    parsed = pages.withColumns(
        {"host": host, "path": path, "hits": _match_terms(url, vocabulary)}
    )
    with_rule = parsed.withColumn(
        "rule", _match_longest_rule(col("host"), col("path"), rules)
    )
    is_suspicious = (col("hits.strict_hits") > 0) | (
        col("hits.soft_weight") >= vocabulary.soft_limit
    )
    verdict = coalesce("rule.verdict", when(is_suspicious, BLOCK).otherwise(ALLOW))
    return with_rule.withColumns({"rule": col("rule.rule"), "verdict": verdict})
