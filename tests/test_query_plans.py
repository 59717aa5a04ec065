"""Tests for the physical plan properties that the jobs rely on to scale."""

from __future__ import annotations

import re
from types import SimpleNamespace
from unittest import mock

import pytest

from tests.comparison import assert_same_rows
from tests.scans import capture_scan_metrics
from tradeledger import files
from tradeledger.functions.expressions import aliased_columns
from tradeledger.jobs import JOBS
from tradeledger.operators import timeline
from tradeledger.operators.correlations import return_correlations
from tradeledger.operators.costing import fifo_gains
from tradeledger.operators.ledger import build_ledger
from tradeledger.operators.legs import trade_legs
from tradeledger.operators.prices import build_price_table
from tradeledger.operators.rolling import rolling_ledger
from tradeledger.plans import portfolio
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import (
    is_broadcastable,
    prepare_lookup,
    materialize,
    scratch_scope,
    ensure_materialized,
    get_checkpoint_folder,
)


def get_executed_plan(df) -> str:
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def shuffle_keys(df) -> list[str]:
    """Return the first partitioning column of each shuffle, sorted by name."""
    return sorted(re.findall(r"Exchange \w+partitioning\((\w+)", get_executed_plan(df)))


def test_ordered_ledger_uses_three_shuffles_and_no_python_udfs(spark, messy):
    ledger = build_ledger(LedgerTables(spark, messy).legs, ordered=True)
    assert shuffle_keys(ledger) == ["account_id", "line_id", "ts"]
    assert not re.search(
        "Python|SinglePartition|Cartesian|NestedLoop", get_executed_plan(ledger)
    )


@pytest.fixture(scope="module")
def verbose(spark):
    """Return a session whose plans show scan filters and columns without truncation."""
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 2000)
    return session


def get_orders_scan(df) -> str:
    (scan,) = re.findall("FileScan.*order_exports.*", get_executed_plan(df))
    return scan


def test_orders_scan_uses_predicate_pushdown_and_column_pruning(verbose, messy):
    tables = LedgerTables(verbose, messy)
    job_results = (
        JOBS[name](verbose, messy)
        for name in ("executed_trades", "filter_executed_orders")
    )
    for scan in map(
        get_orders_scan,
        [tables.executed, tables.ledger_quarantine()["order_rejects"], *job_results],
    ):
        assert "EqualTo(status,Filled)" in scan
        assert "order_price" not in scan


def test_pair_directory_prunes_numeric_and_status_columns(verbose, messy):
    assert not re.search(
        "amount|price|filled|total|status",
        get_orders_scan(JOBS["pair_directory"](verbose, messy)),
    )


@pytest.mark.parametrize("name", ["transaction_ledger", "gain_ranking_report"])
def test_large_orders_table_is_scanned_once(strained, messy, name):
    n_rows = LedgerTables(strained, messy).raw("order_exports").count()
    with capture_scan_metrics(strained) as scans:
        JOBS[name](strained, messy)
    assert scans.of("order_exports") == [n_rows]


def test_settings_impact_report_scans_orders_once(spark, strained, messy):
    n_rows = LedgerTables(strained, messy).raw("order_exports").count()
    with capture_scan_metrics(strained) as scans:
        impact = JOBS["report_settings_impact"](strained, messy)
    assert scans.of("order_exports") == [n_rows]
    assert "json" not in get_executed_plan(impact).lower()
    assert_same_rows(impact, JOBS["report_settings_impact"](spark, messy))


def test_rolling_ledger_checks_skew_once_and_shuffles_unskewed_accounts_once(
    spark, strained, messy
):
    assert shuffle_keys(
        rolling_ledger(materialize(LedgerTables(spark, messy).legs), ordered=True)
    ) == ["account_id"]
    with mock.patch.object(
        timeline, "_census", wraps=timeline._census
    ) as skew_check_spy:
        rolling_ledger(LedgerTables(strained, messy).legs, ordered=True)
    assert skew_check_spy.call_count == 1


def test_fifo_gains_sorts_once_by_time_and_once_by_lot(spark, messy):
    gains = fifo_gains(materialize(LedgerTables(spark, messy).legs))
    assert len(re.findall(r"\bSort \[", get_executed_plan(gains))) == 2


def test_correlations_are_computed_across_multiple_partitions(spark):
    returns = spark.range(1000).selectExpr(
        "string(id % 100) AS coin",
        "DATE'2024-01-01' + int(id DIV 100) AS price_date",
        "sin(id * id) AS return_pct",
    )
    correlations = return_correlations(returns)
    assert correlations.selectExpr("spark_partition_id()").distinct().count() >= 4
    pairs = (
        returns.toDF("coin_a", "day", "a")
        .join(returns.toDF("coin_b", "day", "b"), "day")
        .where("coin_a < coin_b")
    )
    expected = pairs.groupBy("coin_a", "coin_b").agg(
        *aliased_columns(n_days="count(*)", correlation="corr(a, b)")
    )
    assert_same_rows(correlations, expected)


def test_payloads_are_parsed_once_and_flattened_without_a_shuffle(strained, messy):
    ticker = LedgerTables(strained, messy).ticker.where(
        "current_price > 0 AND quote = 'USDT'"
    )
    assert get_executed_plan(ticker).count("from_json") == 1
    assert shuffle_keys(ticker) == []


def test_large_inputs_are_not_broadcast(strained, messy):
    assert "Broadcast" not in get_executed_plan(LedgerTables(strained, messy).legs)


def test_top_holders_applies_window_group_limit_before_shuffle(spark, messy):
    assert re.search(
        "WindowGroupLimit .* Partial",
        get_executed_plan(portfolio.top_holders(spark, messy)),
    )


def test_aqe_splits_skewed_partition_in_price_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", 32)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "100k"
    )
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "100k")
    ts_template = "TIMESTAMP_NTZ'2023-01-01 00:00:00' + INTERVAL 1 SECOND * ({})"
    traded_at = ts_template.format("if(id % 3 = 0, 0, id % 5000)")
    trades = session.range(0, 300_000, 1, 8).selectExpr(
        *(
            "xxhash64(id) AS seq",
            f"{traded_at} AS ts",
            "'ABTC' AS pair",
            "'A' AS coin",
            "'BTC' AS quote",
        ),
        *(
            "'BUY' AS side",
            "sqrt(id) AS qty",
            "cbrt(id) AS price",
            "log1p(id) AS total",
        ),
    )
    raw_prices = session.range(-1, 5000).selectExpr(
        f"string({ts_template.format('id')}) AS date_utc",
        "'BTC' AS transaction_coin",
        "'2' AS usd_price",
    )
    leg_stats = trade_legs(trades, build_price_table(raw_prices)).selectExpr(
        "count(usd_total)", "max(seq)"
    )
    assert leg_stats.collect()[0][0] == 600_000
    assert "skew=true" in get_executed_plan(leg_stats)


def test_broadcast_size_checks_and_materialization(spark, strained, messy):
    rules = LedgerTables(spark, messy).raw("swap_rules")
    assert is_broadcastable(rules)
    assert not is_broadcastable(
        rules.join(spark.range(10**9).selectExpr("string(id) AS old_coin"), "old_coin")
    )
    assert (
        ensure_materialized(rules.where("ratio > 1")).inputFiles() == rules.inputFiles()
    )
    rule_counts = (
        LedgerTables(strained, messy).raw("swap_rules").groupBy("new_coin").count()
    )
    assert "Aggregate" not in get_executed_plan(prepare_lookup(rule_counts))


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_folder(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


def test_scratch_scope_deletes_only_files_created_in_scope(spark):
    (outer_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    with scratch_scope(spark):
        (scoped_file,) = materialize(spark.range(0, 3, 1, 1)).inputFiles()
    assert (files.exists(spark, outer_file), files.exists(spark, scoped_file)) == (
        True,
        False,
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(conf={}, sparkContext=context))
