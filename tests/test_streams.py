"""Tests for streaming jobs: late data, duplicates and recovery from a failure between a micro-batch's commits."""

from __future__ import annotations

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tests.stops import Stopped, fail_at_commit
from tradeledger.plans.sql import build_query
from tradeledger.sources.landing import LandingZone
from tradeledger.sources.stored import StoredTable
from tradeledger.streaming import market, orders, valuation

NOON = datetime(2024, 6, 10, 12)


def at(minutes: float) -> datetime:
    return NOON + timedelta(minutes=minutes)


def as_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


@pytest.fixture
def interrupted(spark, land, tmp_path):
    """Provide a runner that processes one batch, fails during the second and returns the result after a restart."""

    def run_with_restart(
        job, first_batch: dict, second_batch: dict, failing_commit: int = 2
    ):
        landing_dir = land(**first_batch)
        job(spark, landing_dir, str(tmp_path))
        for name, rows in second_batch.items():
            inputs.deliver(landing_dir, name, rows)
        with fail_at_commit(failing_commit), pytest.raises(
            StreamingQueryException, match="Stopped"
        ):
            job(spark, landing_dir, str(tmp_path))
        return job(spark, landing_dir, str(tmp_path))

    return run_with_restart


@pytest.fixture(scope="module")
def overlapping() -> tuple[dict, dict]:
    """Return the messy tables with order lines split into two overlapping batches."""
    tables = inputs.generate_messy_tables()
    lines = tables["order_exports"]
    return {**tables, "order_exports": lines[:600]}, {"order_exports": lines[500:]}


def test_intake_writes_trades_and_rejects_exactly_once(
    spark, interrupted, overlapping, messy, tmp_path
):
    trades_df = interrupted(orders.stream_trade_intake, *overlapping)
    assert_same_rows(
        trades_df.drop("landed_at", "delay_s"),
        run_sql(build_query("executed_trades"), messy),
    )
    assert all(
        row.delay_s == (row.landed_at - row.ts) // timedelta(seconds=1)
        for row in trades_df.collect()
    )
    rejects_df = StoredTable(spark, str(tmp_path / "rejected_orders")).read()
    assert_same_rows(
        rejects_df.drop("landed_at"), run_sql(build_query("order_rejects"), messy)
    )


def test_order_history_keeps_latest_landed_version(interrupted, overlapping, messy):
    history_df = interrupted(orders.order_history_upsert, *overlapping)
    assert_same_rows(history_df, run_sql(build_query("latest_order_states"), messy))


@pytest.mark.parametrize(
    "by_date", [False, True], ids=["back-dated", "mostly in order"]
)
def test_holdings_match_ledger_closing_positions(interrupted, messy, by_date):
    tables = inputs.generate_messy_tables()
    lines = sorted(
        tables["order_exports"], key=lambda line: by_date and (line["date_utc"] or "")
    )
    df = interrupted(
        orders.stream_holdings,
        {**tables, "order_exports": lines[:600]},
        {"order_exports": lines[500:]},
    )
    assert_same_rows(df, expected_closing_holdings(messy, df.columns))


def expected_closing_holdings(landing_dir: str, columns: list[str]):
    return (
        run_sql(build_query("latest_per_coin"), landing_dir)
        .rename_columns({"ts": "last_ts"})
        .select(columns)
    )


def test_holdings_reflect_price_manual_trade_and_swap_changes_after_restart(
    spark, land, tmp_path
):
    tables = inputs.generate_messy_tables()
    changes = {
        "price_history": tables["price_history"][::2],
        "manual_trades": tables["manual_trades"][::2],
        "swap_rules": [("AAA", "RENAMED", 2.0)],
    }
    old_dir = land(**tables)
    new_dir = land(**{**tables, **changes})
    old_df = orders.stream_holdings(spark, old_dir, str(tmp_path))
    source = LandingZone(
        new_dir, paths={"order_exports": f"{old_dir}/order_exports.parquet"}
    )
    with fail_at_commit(2), pytest.raises(Stopped):
        orders.stream_holdings(spark, source, str(tmp_path))
    new_df = orders.stream_holdings(spark, source, str(tmp_path))
    assert_same_rows(new_df, expected_closing_holdings(new_dir, new_df.columns))
    assert {row.coin for row in old_df.collect()} - {
        row.coin for row in new_df.collect()
    }

    for landing_dir in (old_dir, new_dir):
        inputs.deliver(
            landing_dir,
            "order_exports",
            [inputs.order(-1, NOON, "AAAUSDT", "BUY", 1, 1)],
        )
    assert_same_rows(
        orders.stream_holdings(spark, source, str(tmp_path)),
        expected_closing_holdings(new_dir, new_df.columns),
    )
    with fail_at_commit(1):
        orders.stream_holdings(spark, source, str(tmp_path))


def test_holding_reverts_to_previous_trade_when_swap_rule_is_removed(
    spark, land, tmp_path
):
    lines = [
        inputs.order(1, at(0), "BUSDT", "BUY", 1, 4),
        inputs.order(2, at(1), "AUSDT", "BUY", 2, 3),
    ]
    with_swap = land(order_exports=lines, swap_rules=[("A", "B", 1.0)])
    without_swap = LandingZone(
        with_swap, paths={"swap_rules": f"{land()}/swap_rules.parquet"}
    )
    for source, expected in (
        (with_swap, [("B", 3, at(1))]),
        (without_swap, [("A", 2, at(1)), ("B", 1, at(0))]),
    ):
        holdings_df = orders.stream_holdings(spark, source, str(tmp_path))
        assert as_tuples(holdings_df.select("coin", "position", "last_ts")) == expected


def test_late_trades_extend_and_merge_sessions(interrupted):
    def make_trades(coin: str, side: str, *minutes: int) -> list[dict]:
        return [
            inputs.order(1000 + minute, at(minute), f"{coin}USDT", side, 1, 1)
            for minute in minutes
        ]

    early = make_trades("A", "BUY", 0, 50, 80, 200, 300)
    late = make_trades("B", "SELL", 25, 171, 330)
    sessions_df = interrupted(
        orders.stream_trading_sessions,
        {"order_exports": early},
        {"order_exports": late + early},
    )
    assert as_tuples(sessions_df) == [
        (1, at(0), at(50), 3, 2, 2),
        (1, at(80), at(80), 1, 1, 1),
        (1, at(171), at(200), 2, 1, 2),
        (1, at(300), at(300), 1, 1, 1),
        (1, at(330), at(330), 1, 0, 1),
    ]


def test_late_trade_updates_all_seven_sliding_windows(interrupted):
    on_time = inputs.order(1, datetime(2024, 6, 14), "AUSDT", "BUY", 1, 10)
    late = [
        inputs.order(2, datetime(2024, 6, 8, 23, 59, 59), "AUSD", "BUY", 3, 2),
        inputs.order(3, NOON, "ABTC", "BUY", 1, 1),
        inputs.order(4, NOON, "AUSDT", "buy", 1, 1),
    ]
    df = interrupted(
        orders.stream_rolling_volume,
        {"order_exports": [on_time]},
        {"order_exports": [*late, on_time]},
    )
    expected = {
        day: (1, 3, 6, 2) if day < 8 else (2, 4, 16, 4) if day == 8 else (1, 1, 10, 10)
        for day in range(2, 15)
    }
    assert as_tuples(df) == [
        ("A", "BUY", datetime(2024, 6, day), *metrics)
        for day, metrics in expected.items()
    ]


def test_late_spot_prices_update_matching_candle(interrupted):
    def make_batch(*ticks: tuple) -> dict:
        return {
            "spot_payloads": [
                (n, at(minute), inputs.spot_json("AUSDT", price))
                for n, minute, price in ticks
            ]
        }

    early = make_batch((5, 10, 3), (6, 59, 4), (7, 60, 9))
    late = make_batch((4, 10, 2), (6, 59, 4), (8, 30, 7), (9, 1, 0))
    assert as_tuples(interrupted(market.stream_spot_candles, early, late)) == [
        ("AUSDT", at(0), 2, 7, 2, 4, 4),
        ("AUSDT", at(60), 9, 9, 9, 9, 1),
    ]


def test_stale_snapshot_or_trading_halt_does_not_overwrite_latest_price(interrupted):
    first = [(2, at(10), inputs.ticker_json(AUSDT=(2, 1), BUSDT=(5, 0)))]
    second = [
        (3, at(0), inputs.ticker_json(AUSDT=(1, 1), ODD=(4, 2))),
        (1, at(20), inputs.ticker_json(BUSDT=(0, 0))),
    ]
    latest_df = interrupted(
        market.stream_latest_ticker,
        {"ticker_payloads": first},
        {"ticker_payloads": second},
    )
    assert as_tuples(latest_df) == [
        ("AUSDT", "A", "USDT", 2, 1, 2, at(10), 2),
        ("BUSDT", "B", "USDT", 5, 0, 2, at(10), 1),
        ("ODD", None, None, 4, 2, 3, at(0), 1),
    ]


def test_alerts_report_first_threshold_breach_per_day_and_direction(interrupted):
    def make_snapshots(*ticks: tuple) -> list[tuple]:
        return [
            (minute, at(minute), inputs.ticker_json(AUSDT=(price, change)))
            for minute, price, change in ticks
        ]

    first_batch = {
        "order_exports": [inputs.order(1, NOON, "AUSDT", "BUY", 10, 1)],
        "ticker_payloads": make_snapshots((30, 3, 6), (40, 4, -5), (5, 9, 4.9)),
    }
    second_batch = {
        "ticker_payloads": make_snapshots(
            (10, 2, 5), (50, 5, -8), (1, 0, 20), (900, 6, 7)
        )
    }
    assert as_tuples(
        interrupted(
            market.stream_price_alerts, first_batch, second_batch, failing_commit=1
        )
    ) == [
        (1, "A", "down", date(2024, 6, 10), at(40), -5, 40),
        (1, "A", "up", date(2024, 6, 10), at(10), 5, 20),
        (1, "A", "up", date(2024, 6, 11), at(900), 7, 60),
    ]


def test_alerts_update_when_holdings_cross_dust_threshold_between_runs(
    spark, land, tmp_path
):
    buys = [
        inputs.order(n, NOON, f"{coin}USDT", "BUY", 1, 1)
        for n, coin in enumerate("ABC")
    ]
    volatile_payload = inputs.ticker_json(AUSDT=(0.5, 6), BUSDT=(3, -7), CUSDT=(2, 8))
    landing_dir = land(
        order_exports=buys, ticker_payloads=[(1, at(0), volatile_payload)]
    )
    assert sorted(
        row.coin
        for row in market.stream_price_alerts(
            spark, landing_dir, str(tmp_path)
        ).collect()
    ) == ["B", "C"]

    stable_payload = inputs.ticker_json(AUSDT=(2, 0), BUSDT=(0.1, 0), CUSDT=(2, 0))
    inputs.deliver(landing_dir, "ticker_payloads", [(2, at(60), stable_payload)])
    inputs.deliver(
        landing_dir, "order_exports", [inputs.order(9, NOON, "CUSDT", "BUY", 4, 1)]
    )
    expected = [
        (1, "A", "up", NOON.date(), at(0), 6, 0.5),
        (1, "C", "up", NOON.date(), at(0), 8, 10),
    ]
    assert (
        as_tuples(market.stream_price_alerts(spark, landing_dir, str(tmp_path)))
        == expected
    )
    assert as_tuples(market.stream_price_alerts(spark, landing_dir)) == expected


def test_trades_join_quotes_regardless_of_arrival_order(interrupted):
    def make_trades(*line_ids: int) -> list[dict]:
        return [
            inputs.order(n, at(n), "ABTC", "BUY", 3, 2, landed_at=NOON)
            for n in line_ids
        ]

    def make_quotes(*responses: tuple) -> list[tuple]:
        return [
            (
                request_id,
                "BTC",
                inputs.epoch(at(minute)),
                NOON + timedelta(days=days),
                f'{{"USD":{{"BTC":{rate}}}}}',
            )
            for request_id, minute, days, rate in responses
        ]

    first = {
        "order_exports": make_trades(1, 3, 4),
        "quote_payloads": make_quotes((20, 2, -7, 0.5), (31, 3, 2, 1)),
    }
    late_quotes = make_quotes(
        (10, 1, 7, 0.25),
        (30, 3, 1, 0.1),
        (40, 4, 7.001, 1),
        (41, 4, -7.001, 1),
        (42, 4, 0, 0),
    )
    valued_df = interrupted(
        valuation.stream_trade_valuation,
        first,
        {"order_exports": make_trades(1, 2), "quote_payloads": late_quotes},
        3,
    )
    assert as_tuples(
        valued_df.select("line_id", "request_id", "usd_unit_price", "usd_total")
    ) == [
        (1, 10, 8, 24),
        (2, 20, 4, 12),
        (3, 30, 20, 60),
        (4, None, None, None),
    ]


def test_stream_source_supports_single_file_and_empty_directory(
    spark, data_dir, tmp_path
):
    sample_dir = data_dir / "sf0.001"
    n_trades = run_sql(build_query("executed_trades"), sample_dir).num_rows
    assert orders.stream_trade_intake(spark, str(sample_dir)).count() == n_trades
    (tmp_path / "order_exports.parquet").mkdir()
    assert orders.stream_trade_intake(spark, str(tmp_path)).count() == 0


def test_running_stream_picks_up_new_files(spark, land, tmp_path):
    landing_dir = land(order_exports=[inputs.order(1, NOON, "AUSDT", "BUY", 1, 1)])

    def wait_for_batch(batch_id: int) -> None:
        deadline = time.monotonic() + 120
        while (
            StoredTable(spark, str(tmp_path / "rejected_orders")).notes.get("batch")
            != batch_id
        ):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(
            orders.stream_trade_intake,
            spark,
            landing_dir,
            str(tmp_path),
            every=timedelta(seconds=0.5),
        )
        try:
            wait_for_batch(0)
            staging_dir = land(
                order_exports=[inputs.order(2, NOON, "AUSDT", "BUY", 1, 1)]
            )
            (file,) = Path(staging_dir, "order_exports.parquet").iterdir()
            Path(landing_dir, "order_exports.parquet", file.name).hardlink_to(file)
            wait_for_batch(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert sorted(row.line_id for row in future.result().collect()) == [1, 2]
