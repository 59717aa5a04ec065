"""Exact deduplication by three-stage aggregation, using only built-in Spark functions.

1. Each scan task combines its own identical texts (Spark's partial aggregation).
2. The partial results are aggregated by digest and salt, to spread large groups across tasks.
3. The per-salt results are merged for each digest.

Texts are compared in full in all three stages, so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    regexp_replace,
    sha2,
    when,
    xxhash64,
)

from tradeledger.functions.expressions import aliased_columns
from tradeledger.llm.rows import (
    select_id_and_text,
    top_k_by_count,
    deduplicate_by_id,
    exclude_ids,
)
from tradeledger.scratch import materialize

# Matches any run of whitespace other than a single space. Java's \s matches ASCII whitespace only.
# The alternation follows the first character so that non-whitespace is rejected with a single check.
_UNEVEN_SPACE = r"\s(?:\s+|(?<! ))"


def sha256(content: Column) -> Column:
    """Return the SHA-256 of the UTF-8 encoded ``content`` as lowercase hex."""
    return sha2(content, 256)


def _aggregate_by_content(
    contents: DataFrame, skewed_digests: DataFrame, salts: int
) -> DataFrame:
    """Return one row per distinct content, with its ``digest``, ``keep_id`` and ``group_size``."""
    salt_flags = broadcast(skewed_digests.withColumn("is_salted", lit(True)))
    salted = contents.join(salt_flags, "digest", "left").withColumn(
        "salt", when(col("is_salted"), pmod(xxhash64("id"), lit(salts)))
    )
    partial_groups = salted.groupBy("digest", "salt", "content").agg(
        *aliased_columns(keep_id="min(id)", group_size="count(*)")
    )
    # Unsalted groups are already fully aggregated, so avoid shuffling their text a second time.
    merge_keys = aliased_columns(
        content="if(salt IS NULL, NULL, content)",
        settled_id="if(salt IS NULL, keep_id, NULL)",
    )
    groups = partial_groups.groupBy("digest", *merge_keys).agg(
        *aliased_columns(keep_id="min(keep_id)", group_size="sum(group_size)")
    )
    return groups.select("digest", "keep_id", "group_size")


def _assign_groups(
    digests: DataFrame, groups: DataFrame, contents: DataFrame
) -> DataFrame:
    """Join each document to its group by digest, adding content to the join key when digests collide."""
    colliding_digests = materialize(
        groups.groupBy("digest").count().where("count > 1").select("digest")
    )
    if colliding_digests.isEmpty():
        return digests.join(groups, "digest")
    colliding_docs = materialize(
        contents.join(colliding_digests, "digest", "left_semi")
    )
    group_contents = groups.join(
        colliding_docs.selectExpr("id AS keep_id", "content"), "keep_id"
    )
    matched_by_content = colliding_docs.join(
        materialize(group_contents), ["digest", "content"]
    ).drop("content")
    return digests.join(
        materialize(groups.join(colliding_digests, "digest", "left_anti")), "digest"
    ).unionByName(matched_by_content)


def group_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    salts: int = 64,
    salted_digests: int = 10_000,
    digest: Callable[[Column], Column] = sha256,
) -> DataFrame:
    """Return each document's id, ``keep_id``, ``group_size``, ``kept`` flag and text ``digest``.

    Texts are duplicates if they match after each run of ASCII whitespace is collapsed to one space.
    The lowest id in each group is kept. Only the ``salted_digests`` most frequent digests are split
    into ``salts`` buckets: any other covers less than ``1 / salted_digests`` of the rows, and the list
    is small enough to broadcast. Neither setting affects the result.

    Null text is treated as empty, and texts are never truncated. Rows are deduplicated by id, and
    rows with a null id are dropped. Other columns are ignored regardless of their names. Empty
    input returns no rows.
    """
    content = regexp_replace(coalesce("text", lit("")), _UNEVEN_SPACE, " ")
    contents = select_id_and_text(docs, id_col, text_col).select(
        "id", content.alias("content")
    )
    contents = contents.withColumn("digest", digest(col("content")))
    digests = materialize(contents.select("id", "digest"))
    duplicate_counts = digests.groupBy("digest").count().where("count > 1")
    skewed_digests = top_k_by_count(
        duplicate_counts, "count", salted_digests, "digest"
    ).select("digest")
    groups = materialize(_aggregate_by_content(contents, skewed_digests, salts))
    return _assign_groups(digests, groups, contents).select(
        col("id").alias(id_col),
        "keep_id",
        "group_size",
        *aliased_columns(kept="id = keep_id"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Keep the lowest-id row of each group from ``group_exact_duplicates``, with all columns unchanged."""
    docs = deduplicate_by_id(docs, id_col)
    return exclude_ids(
        docs,
        id_col,
        group_exact_duplicates(docs, id_col, text_col).where("NOT kept").select(id_col),
    )
