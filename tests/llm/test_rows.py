"""Tests for the DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import coalesce, lit

from tradeledger.llm import rows


@pytest.mark.parametrize("k", [1, 57, 5000])
def test_top_k_by_count_matches_full_sort(spark, k):
    counts = spark.range(1000).selectExpr(
        "id", "100000 DIV (1 + id * 7 % 400) AS count"
    )
    expected = sorted(counts.collect(), key=lambda row: (-row["count"], row.id))[:k]
    assert rows.top_k_by_count(counts, "count", k, "id").collect() == expected


@pytest.mark.parametrize("limit, is_broadcast", [(5, True), (4, False)])
def test_ids_are_broadcast_only_up_to_the_limit(
    strained, monkeypatch, limit, is_broadcast
):
    monkeypatch.setattr(rows, "MAX_BROADCAST_ROWS", limit)
    filtered_df = rows.exclude_ids(strained.range(8), "id", strained.range(5))
    assert sorted(row.id for row in filtered_df.collect()) == [5, 6, 7]
    assert (
        "Broadcast" in filtered_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_deduplicate_by_id_is_independent_of_input_order(spark):
    records = [(1, "a"), (1, "b"), (1, None), (2, "c"), (None, "d")]
    forward_df, reversed_df = (
        spark.createDataFrame(ordered, "id long, text string")
        for ordered in (records, records[::-1])
    )
    deduplicated = sorted(rows.deduplicate_by_id(forward_df).collect())
    assert deduplicated == sorted(rows.deduplicate_by_id(reversed_df).collect()) and [
        row.id for row in deduplicated
    ] == [1, 2]


@pytest.mark.parametrize("hot_key", ["1500L", "NULL"])
def test_row_numbering_spreads_skewed_key_across_tasks(spark, hot_key):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = rows.with_row_numbers(
        session.range(3000).selectExpr(f"if(id % 2 = 0, {hot_key}, id) AS key"), ["key"]
    )
    actual = sorted(
        numbered_df.select("row_number", coalesce("key", lit(-1))).collect()
    )
    row_numbers, keys = map(list, zip(*actual))
    assert row_numbers == list(range(3000)) and keys == sorted(keys)
    rows_per_task = (
        session.read.parquet(*numbered_df.inputFiles())
        .groupBy("slice")
        .count()
        .collect()
    )
    assert max(row["count"] for row in rows_per_task) < 750
