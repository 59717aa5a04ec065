"""Tests for linked accounts, connected components and swap chains."""

from __future__ import annotations

import random

import pytest

from tests.comparison import assert_same_rows
from tradeledger.operators.components import connected_components
from tradeledger.operators.linking import find_linked_groups
from tradeledger.operators.trades import find_cyclic_rules, resolve_swap_chains
from tradeledger.scratch import materialize

TRADE_COLUMNS = (
    "TIMESTAMP_NTZ'2023-01-01 00:00:00' AS ts",
    *(
        "'ETHUSDT' AS pair",
        "'BUY' AS side",
        "double(fingerprint) AS qty",
        "1D AS price",
    ),
)


def create_trades_df(spark, held: dict[int, set[int]]):
    """For each account, create two identical trades per fingerprint and one trade with a null quantity."""
    rows = [
        (account, fingerprint)
        for account, fingerprints in held.items()
        for fingerprint in [*fingerprints, *fingerprints, None]
    ]
    return spark.createDataFrame(rows, "account_id long, fingerprint long").selectExpr(
        "account_id", *TRADE_COLUMNS
    )


def brute_force_groups(held: dict[int, set[int]]) -> list[dict]:
    adjacency = {
        a: {b for b in held if a != b and len(held[a] & held[b]) >= 3} for a in held
    }
    rows = []
    for account_id, neighbors in adjacency.items():
        group = {account_id}
        while (
            expanded := group.union(*(adjacency[member] for member in group))
        ) != group:
            group = expanded
        if neighbors:
            rows.append(
                {
                    "account_id": account_id,
                    "group_id": min(group),
                    "group_size": len(group),
                    "n_links": len(neighbors),
                }
            )
    return rows


@pytest.mark.parametrize("crowd, classes_per_block", [(1000, 512), (4, 5), (1, 512)])
def test_linked_groups_are_independent_of_skew_threshold_and_block_size(
    spark, crowd, classes_per_block
):
    rng = random.Random(11)
    fingerprints = {
        account: {0, *rng.sample(range(1, 30), 2), *rng.sample(range(100, 260), 4)}
        for account in range(90)
    }
    for account in range(80, 110):
        fingerprints.setdefault(account, set()).update(
            range(1000 + account % 4, 1005 + account % 4)
        )
    fingerprints |= {account: {2000, 2001} for account in range(200, 215)}
    fingerprints |= {
        account: set(range(3000 + 3 * account, 3006 + 3 * account))
        for account in range(300, 310)
    }
    actual = find_linked_groups(
        create_trades_df(spark, fingerprints),
        crowd=crowd,
        classes_per_block=classes_per_block,
    )
    assert_same_rows(actual, brute_force_groups(fingerprints))


def test_links_accounts_with_different_subsets_of_one_export(spark):
    rng = random.Random(12)
    fingerprints = {
        account: set(rng.sample(range(14), rng.randint(2, 10)))
        for account in range(120)
    }
    assert_same_rows(
        find_linked_groups(create_trades_df(spark, fingerprints), classes_per_block=16),
        brute_force_groups(fingerprints),
    )


def test_links_classes_whose_fingerprints_exceed_arrow_batch_size(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    rng = random.Random(13)
    fingerprints = {
        account: set(rng.sample(range(150), 60 if account < 3 else 8))
        for account in range(25)
    }
    actual = find_linked_groups(
        create_trades_df(session, fingerprints), crowd=1, classes_per_block=16
    )
    assert_same_rows(actual, brute_force_groups(fingerprints))


def test_export_shared_by_many_accounts_avoids_pairwise_join(spark):
    trades = spark.range(400_000).selectExpr(
        "id DIV 4 AS account_id", "id % 4 AS fingerprint"
    )
    groups = find_linked_groups(
        trades.selectExpr("account_id", *TRADE_COLUMNS)
    ).groupBy("group_id", "group_size", "n_links")
    assert [tuple(row) for row in groups.count().collect()] == [
        (0, 100_000, 99_999, 100_000)
    ]


def test_connected_components_of_long_paths(spark):
    nodes = random.Random(3).sample(range(10_000), 300)
    paths = [nodes[:200], nodes[200:298], nodes[298:]]
    edges = [edge for path in paths for edge in zip(path, path[1:])] + [(-1, -1)]
    expected = [
        {"node": node, "component": min(path)} for path in paths for node in path
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_resolves_long_swap_chains_and_detects_cycles(spark):
    chain_rules = [(f"C{n}", f"C{n + 1}", 2.0) for n in range(120)]
    cyclic_rules = [
        ("IN", "A", 1.0),
        ("A", "B", 1.0),
        ("B", "C", 1.0),
        ("C", "A", 1.0),
        ("SELF", "SELF", 3.0),
    ]
    rules = materialize(
        spark.createDataFrame(
            chain_rules + cyclic_rules, "old_coin string, new_coin string, ratio double"
        )
    )
    chains = resolve_swap_chains(rules)
    chains_by_coin = {row.old_coin: row for row in chains.collect()}
    assert [tuple(chains_by_coin[f"C{n}"])[1:] for n in range(120)] == [
        ("C120", 2.0**n, n, False) for n in range(120, 0, -1)
    ]
    assert all(chains_by_coin[old_coin].is_cyclic for old_coin, _, _ in cyclic_rules)
    assert {row.old_coin for row in find_cyclic_rules(rules, chains).collect()} == {
        "A",
        "B",
        "C",
        "SELF",
    }
