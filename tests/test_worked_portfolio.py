"""Check a small portfolio against hand-calculated results to catch bugs shared by the jobs and their SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from tests import inputs
from tests.comparison import assert_same_rows
from tradeledger.functions.pairs import KNOWN_QUOTES
from tradeledger.operators.orders import BookingConfig
from tradeledger.plans import ledger, market, orders, portfolio, repairs, reports


def day(number: int) -> datetime:
    return datetime(2021, 1, number, 10)


TICKER = inputs.ticker_json(
    ETHUSDT=(2000, 1),
    ADAUSDT=(3, -2),
    BNBUSDT=(400, 0.5),
    NEWUSDT=(1.5, 4),
    FANUSDT=(0.5, 0),
    TINYBTC=(0.000001, 10),
    BTCUSDT=(50000, 5),
)
TABLES = {
    "order_exports": [
        inputs.order(1, day(1), "ETHUSDT", "BUY", 2, 1000),
        inputs.order(2, day(2), "ETHUSDT", "BUY", 2, 2000),
        inputs.order(3, day(3), "ADAETH", "BUY", 1000, 0.001),
        inputs.order(4, day(4), "ADAETH", "SELL", 500, 0.002),
        inputs.order(5, day(5), "ETHUSDT", "SELL", 1, 3000),
        inputs.order(6, day(6), "OLDUSDT", "BUY", 10000, 0.002),
        inputs.order(7, day(7), "FANBNB", "SELL", 50, 0.002),
        inputs.order(8, day(8), "TINYUSDT", "BUY", 10, 0.04),
        inputs.order(9, day(9), "XYZUSDT", "BUY", 5, 2),
        inputs.order(10, day(10), "EURUSDT", "SELL", 100, 1.2),
        inputs.order(
            11, day(11), "ETHUSDT", "BUY", 9, 1000, filled="1", status="Canceled"
        ),
        inputs.order(12, None, "ETHUSDT", "BUY", 1, 1000),
        inputs.order(13, day(13), "ETHTRY", "BUY", 1, 9000),
    ],
    "price_history": [
        ("2021-01-03 09:59:59", "ETH", "1800"),
        ("2021-01-03 10:00:00", "ETH", "2000"),
        ("2021-01-04 09:59:59", "ETH", "2500"),
        ("2021-01-04 10:00:00", "ETH", "2500.0"),
        ("2021-01-07 09:59:59", "BNB", "300"),
        ("2021-01-20 00:00:00", "BTC", "1"),
        ("2021-01-20 00:00:00", "BTC", "2"),
    ],
    "ticker_payloads": [(1, day(14), TICKER), (2, day(15), TICKER[:-1])],
    "spot_payloads": [(1, day(14), inputs.spot_json("EURUSDT", 1.25))],
    "deposit_exports": [(1, 1, day(1), str(day(1)), "100")],
    "swap_rules": [("OLD", "NEW", 1000.0)],
    "cross_routes": [("TINY", "BTC", "USDT")],
}


@pytest.fixture(scope="module")
def worked(tmp_path_factory) -> str:
    return inputs.write_tables(tmp_path_factory.mktemp("worked"), TABLES)


def assert_table(df, columns: str, expected_rows: list[tuple]) -> None:
    assert_same_rows(
        df.select(*columns.split()),
        [dict(zip(columns.split(), row, strict=True)) for row in expected_rows],
    )


def test_transaction_ledger(spark, worked):
    assert_table(
        ledger.transaction_ledger(spark, worked),
        "coin seq leg_rank side n_buys n_sells position avg_buy_price avg_sell_price realized_pnl",
        [
            ("ADA", 3, 1, "BUY", 1, 0, 1000, 2, None, 0),
            ("ADA", 4, 1, "SELL", 1, 1, 500, 2, 5, 1500),
            ("BNB", 7, 2, "BUY", 1, 0, 0.1, 300, None, 0),
            ("FAN", 7, 1, "SELL", 0, 1, None, None, 0, 0),
            ("ETH", 1, 0, "BUY", 1, 0, 2, 1000, None, 0),
            ("ETH", 2, 0, "BUY", 2, 0, 4, 1500, None, 0),
            ("ETH", 3, 2, "SELL", 2, 1, 3, 1500, 1800, 300),
            ("ETH", 4, 2, "BUY", 3, 1, 4, 1700, 1800, 300),
            ("ETH", 5, 0, "SELL", 3, 2, 3, 1700, 2400, 1600),
            ("TINY", 8, 0, "BUY", 1, 0, 10, 0.04, None, 0),
            ("NEW", 6, 0, "BUY", 1, 0, 10, 2, None, 0),
            ("XYZ", 9, 0, "BUY", 1, 0, 5, 2, None, 0),
        ],
    )


def test_portfolio_summary(spark, worked):
    assert_table(
        portfolio.portfolio_summary(spark, worked),
        "value_rank coin position current_price market_value cost_basis unrealized_pct realized_pnl last_ts",
        [
            (1, "ETH", 3, 2000, 6000, 5100, 100 * 900 / 5100, 1600, day(5)),
            (2, "ADA", 500, 3, 1500, 1000, 50, 1500, day(4)),
            (3, "BNB", 0.1, 400, 40, 30, 100 / 3, 0, datetime(2021, 1, 7, 9, 59, 59)),
            (4, "NEW", 10, 1.5, 15, 20, -25, 0, day(6)),
            (5, "TINY", 10, 0.05, 0.5, 0.4, 25, 0, day(8)),
            (6, "FAN", None, 0.5, None, None, None, 0, day(7)),
            (7, "XYZ", None, None, None, None, None, None, day(9)),
        ],
    )


def test_active_holdings_filters_by_min_value(spark, worked):
    assert_table(
        portfolio.active_holdings(spark, worked, min_value=40),
        "coin",
        [("ETH",), ("ADA",), ("BNB",)],
    )


def test_deposit_conversion_falls_back_to_stale_euro_rate(spark, land):
    payloads = [
        (1, day(1), inputs.spot_json("EURUSDT", 1.5)),
        (2, day(30), inputs.spot_json("EURUSDT", 0)),
    ]
    converted_df = orders.deposit_conversion(
        spark, land(**{**TABLES, "spot_payloads": payloads})
    )
    assert_table(converted_df, "eur_amount usdt_amount", [(100, 150)])


def test_cross_rate(spark, worked):
    derived_df = market.market_prices(spark, worked).where("is_derived")
    assert_table(
        derived_df,
        "pair current_price change_24h_pct compound_change_pct",
        [("TINYUSDT", 0.05, 50, 15.5)],
    )


def test_moving_average_differs_from_all_time_average(spark, worked):
    eth_df = ledger.moving_average_cost(spark, worked).where("coin = 'ETH'")
    assert_table(eth_df, "held_qty avg_cost realized_gain", [(3, 1750, 300 + 1250)])


def test_executed_trade_filters_are_configurable(spark, worked):
    trades_df = orders.executed_trades(
        spark, worked, ["USDT", "TRY"], excluded=["XYZ"], require_status=False
    )
    assert sorted(row.line_id for row in trades_df.collect()) == [
        1,
        2,
        5,
        6,
        8,
        10,
        11,
        13,
    ]


def test_rolling_window_keys_aggregates_and_duration_are_configurable(spark, worked):
    rolling_df = ledger.rolling_price_range(
        spark, worked, timedelta(days=2), ["side"], ["most=max(usd_total)"]
    )
    sales_df = rolling_df.where("side = 'SELL'")
    assert_table(
        sales_df,
        "seq leg_rank most",
        [(3, 2, 1800), (4, 1, 2500), (5, 0, 3000), (7, 1, None)],
    )


def test_daily_report(spark, worked):
    assert_table(
        reports.daily_report(spark, worked),
        "report_date table_name n_rows n_accounts control_total",
        [
            (date(2021, 1, 14), "market_prices", 8, 0, 52405.050001),
            (date(2021, 1, 14), "deposit_conversion", 1, 1, 125),
            (date(2021, 1, 14), "transaction_ledger", 12, 1, 3700),
            (date(2021, 1, 14), "portfolio_summary", 7, 1, 7555.5),
            (date(2021, 1, 14), "active_holdings", 4, 1, 7555),
        ],
    )


def test_daily_report_books_configured_quote_coins(spark, land, tmp_path):
    lines = [
        inputs.order(1, day(1), "ETHVXUSD", "BUY", 2, 1000),
        inputs.order(2, day(2), "ADAUSDT", "BUY", 1, 1),
    ]
    booking = BookingConfig(
        quotes=[*KNOWN_QUOTES, "VXUSD"], excluded=["ADA"], usd_quotes=["USDT", "VXUSD"]
    )
    reports.daily_report(
        spark,
        land(**{**TABLES, "order_exports": lines}),
        str(tmp_path),
        booking=booking,
    )
    ledger_df = spark.read.parquet(str(tmp_path / "daily_report/transaction_ledger"))
    assert_table(
        ledger_df,
        "coin leg_rank buy_amount sell_qty",
        [("ETH", 0, 2000, None), ("VXUSD", 2, None, 2000)],
    )


def test_settings_impact_reports_changes_from_extra_quote_coins(spark, land, tmp_path):
    lines = [
        inputs.order(1, day(1), "ETHUSDT", "BUY", 1, 1000),
        inputs.order(2, day(2), "ETHVXUSD", "BUY", 1, 3000),
        inputs.order(3, day(3), "ADAUSDT", "BUY", 10, 1),
        inputs.order(4, day(4), "ADATRY", "BUY", 1, 1),
    ]
    impact_df = reports.report_settings_impact(
        spark, land(**{**TABLES, "order_exports": lines}), str(tmp_path)
    )
    assert_table(
        impact_df,
        "coin effect old_n_legs new_n_legs old_avg_buy_price new_avg_buy_price old_market_value new_market_value",
        [
            ("ADA", "same", 1, 1, 1, 1, 30, 30),
            ("ETH", "changed", 1, 2, 1000, 2000, 2000, 4000),
            ("ETHVX", "removed", 1, 0, 3000, None, None, None),
            ("USD", "removed", 1, 0, None, None, None, None),
            ("VXUSD", "added", 0, 1, None, None, None, None),
        ],
    )
    assert_table(
        spark.read.parquet(
            str(tmp_path / "settings_impact/daily_report/order_rejects")
        ),
        "line_id",
        [(4,)],
    )


def test_gain_ranking_books_partial_fills_in_full_and_ignores_swaps(spark, worked):
    assert_table(
        reports.gain_ranking_report(spark, worked),
        "gain_rank coin position avg_buy_price unrealized_pnl",
        [
            (1, "ETH", 12, 17500 / 14, 9000),
            (2, "ADA", 500, 2, 500),
            (3, "BNB", 0.1, 300, 10),
            (4, "TINY", 10, 0.04, 0.1),
            (5, "FAN", None, None, None),
        ],
    )


def test_valued_history_excludes_only_undated_lines_and_euro_conversions(spark, worked):
    expected_usd = {
        1: 2000,
        2: 4000,
        3: 2000,
        4: 2500,
        5: 3000,
        6: 20,
        7: None,
        8: 0.4,
        9: 10,
        11: 9000,
        13: None,
    }
    assert_table(
        orders.valued_trade_history(spark, worked),
        "line_id usd_total",
        list(expected_usd.items()),
    )


@pytest.fixture(scope="module")
def year_apart(tmp_path_factory) -> str:
    """Write an initial buy, another one second before it leaves the rolling window, and two at the exact boundary."""
    boundary = day(1) + timedelta(days=360)
    lines = [
        inputs.order(1, day(1), "ETHUSDT", "BUY", 1, 100),
        inputs.order(2, day(2), "ETHUSDT", "SELL", 0.5, 150),
        inputs.order(3, boundary - timedelta(seconds=1), "ETHUSDT", "BUY", 1, 300),
        inputs.order(4, boundary, "ETHUSDT", "SELL", 1.5, 350),
        inputs.order(5, boundary, "ETHUSDT", "BUY", 3, 500),
        inputs.order(6, boundary, "ETHUSDT", "BUY", 4, 550),
    ]
    return inputs.write_tables(
        tmp_path_factory.mktemp("year_apart"), {**TABLES, "order_exports": lines}
    )


def test_rolling_ledger_at_window_boundary(spark, year_apart):
    before_boundary = day(1) + timedelta(days=360, seconds=-1)
    assert_table(
        ledger.rolling_ledger(spark, year_apart),
        "seq roll_buy_qty roll_avg_buy_price first_buy_ts roll_sell_qty roll_avg_sell_price",
        [
            (1, 1, 100, day(1), None, None),
            (2, 1, 100, day(1), 0.5, 150),
            (3, 2, 200, day(1), 0.5, 150),
            (5, 4, 450, before_boundary, 0.5, 150),
            (6, 8, 500, before_boundary, 0.5, 150),
            (4, 8, 500, before_boundary, 2, 300),
        ],
    )


def test_rolling_report(spark, year_apart):
    assert_table(
        reports.rolling_report(spark, year_apart),
        "coin balance invested usd_sold bought_qty_value balance_value",
        [("ETH", 6, 4000, 600, 16000, 12000)],
    )


def test_repair_worklists(spark, land):
    duplicate_trade = (
        7,
        1,
        "01/01/2021 10:00:00",
        "ETHUSDT",
        "BUY",
        2.0,
        1000.0,
        2.0,
        None,
        "ETH",
        "USDT",
    )
    folder = land(**{**TABLES, "manual_trades": [duplicate_trade], "cross_routes": []})
    duplicates_df = repairs.double_booked_trades(spark, folder)
    assert_table(
        duplicates_df,
        "origin seq first_origin first_seq n_bookings",
        [("manual", 7, "export", 1, 2)],
    )
    lookups_df = repairs.price_lookup_worklist(spark, folder)
    assert_table(lookups_df, "ts coin n_legs unvalued_qty", [(day(7), "BNB", 1, 0.1)])
    routes_df = repairs.missing_cross_routes(spark, folder)
    assert_table(
        routes_df, "coin via market_value", [("TINY", "BTC", 0.5), ("XYZ", None, None)]
    )


def test_benchmark_uses_latest_price_as_of_each_leg(spark, land):
    ticks = [(1, day(2), 10_000), (2, day(2), 20_000), (3, day(4), 25_000)]
    spot = [
        (fetch_id, ts, inputs.spot_json("BTCUSDT", price))
        for fetch_id, ts, price in ticks
    ]
    lines = [
        line for line in TABLES["order_exports"] if line["line_id"] in (1, 2, 5, 9)
    ]
    assert_table(
        portfolio.benchmark_coin_comparison(
            spark, land(**{**TABLES, "order_exports": lines, "spot_payloads": spot})
        ),
        "n_legs n_skipped net_invested actual_value benchmark_qty benchmark_value excess_gain",
        [(2, 2, 1000, 2000, 4000 / 20_000 - 3000 / 25_000, 4000, -2000)],
    )


def test_fills_match_preceding_order_in_same_export(spark, land, tmp_path):
    lines = [
        inputs.order(1, day(1), "ETHUSDT", "BUY", 2, 5),
        inputs.fill(2, "Date(UTC)", "Filled", 0, "Fee"),
        *[inputs.fill(3, day(1), 0.5, 5, "0.25 BNB")] * 2,
        inputs.fill(4, day(2), 1.5, 5, " 0.5"),
        inputs.order(5, day(3), "ETHUSDT", "BUY", 2, 5, status="Canceled"),
        inputs.fill(6, day(3), 1, 5, "0.1", account_id=2),
        inputs.fill(7, day(3), "--", 5, None),
    ]
    assert_table(
        orders.order_fill_breakdown(spark, land(order_exports=lines), str(tmp_path)),
        "line_id n_fills last_fill_ts fill_qty fill_total fee_total is_reconciled",
        [(1, 2, day(2), 2, 20, 0.75, True), (5, 1, day(3), None, 10, None, False)],
    )
    assert_table(
        spark.read.parquet(str(tmp_path / "order_fills")),
        "line_id order_line_id",
        [(3, 1), (4, 1), (7, 5)],
    )
    assert_table(spark.read.parquet(str(tmp_path / "fill_rejects")), "line_id", [(6,)])
