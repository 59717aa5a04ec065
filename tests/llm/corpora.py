"""Helpers for building small test corpora. All texts, languages, addresses and vectors are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ("ka", "ri", "to", "mu", "sen", "na", "ko"),
    "bb": ("sch", "ung", "ber", "ei", "ü", "ten", "ko"),
    "cc": ("ши", "ро", "ка", "вет", "на", "дом", "ли"),
}
LONG_TEXT = " ".join(f"w{n % 50_021}" for n in range(700_000))
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "X\x00y \u00a0 É😀",
    "x" * 100_000,
    LONG_TEXT,
]
# Column names that collide with the operators' intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "id",
        "row",
        "count",
        "size",
        "length",
        "content",
        "digest",
        "salt",
        "keep_id",
        "kept",
        "component_id",
    ),
    *(
        "offset",
        "slice",
        "place",
        "draw",
        "rank",
        "score",
        "entropy",
        "lang_pred",
        "name",
        "uses",
        "taken",
    ),
    *(
        "shard",
        "slot",
        "position",
        "host",
        "path",
        "rule",
        "verdict",
        "hits",
        "vector",
        "payload",
        "a.b c",
    ),
)
_TO_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(_TO_LOWER))


def generate_text(rng: random.Random, lang: str, n_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def create_documents_df(spark, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame, padding short rows with nulls and adding ``CONFLICTING_COLUMNS``."""
    return with_conflicting_columns(
        spark.createDataFrame(
            [(*row, None, None, None)[:5] for row in rows], DOCUMENTS_SCHEMA
        )
    )


def collect_by_id(df: DataFrame) -> dict:
    """Collect a dict that maps the first column, which must be unique, to a tuple of the remaining values."""
    rows = df.collect()
    rows_by_id = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id
