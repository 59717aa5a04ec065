"""Standalone entry points for each report step, for tracing how a metric is computed."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import (
    holdings,
    ledger,
    legs,
    listings,
    market,
    orders,
    prices,
    rolling,
    series,
)
from tradeledger.operators.ledger import HOLDING_KEY
from tradeledger.operators.legs import LEG_COLUMNS, LEG_ID, LEG_ORDER
from tradeledger.operators.trades import TRADE_ID
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import repartition_payloads
from tradeledger.sources import exports, reports
from tradeledger.sources.landing import Source
from tradeledger.sources.published import resolve_output_folder


def normalize_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines with their fields cast to the target types."""
    return LedgerTables(spark, source).orders


def filter_executed_orders(spark: SparkSession, source: Source) -> DataFrame:
    """Return order lines that have a timestamp, the status Filled and a fill."""
    filled_df = orders.filter_filled_lines(
        LedgerTables(spark, source).raw("order_exports")
    )
    return orders.filter_executed_orders(orders.normalize_orders(filled_df))


def split_pairs(spark: SparkSession, source: Source) -> DataFrame:
    """Split each order's trading pair into its base and quote coin."""
    return orders.split_pairs(LedgerTables(spark, source).orders)


def exclude_coins(
    spark: SparkSession, source: Source, coins: Sequence[str] = orders.EXCLUDED_COINS
) -> DataFrame:
    """Return order lines with their pairs split, excluding currency conversions."""
    return orders.exclude_coins(split_pairs(spark, source), coins)


def append_manual_trades(spark: SparkSession, source: Source) -> DataFrame:
    """Return executed and manual trades before token swaps are applied."""
    return LedgerTables(spark, source).unswapped.select(
        *TRADE_ID, *orders.TRADE_VALUE_COLUMNS
    )


def redenominate(spark: SparkSession, source: Source) -> DataFrame:
    """Return executed and manual trades after token swaps are applied."""
    return LedgerTables(spark, source).booked.select(
        *TRADE_ID, *orders.TRADE_VALUE_COLUMNS
    )


def mirror_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Return the implied quote-coin trades before valuation."""
    return legs.mirror_legs(redenominate(spark, source)).drop("price")


def value_trades_usd(spark: SparkSession, source: Source) -> DataFrame:
    """Value each trade's primary leg in USD."""
    tables = LedgerTables(spark, source)
    return legs.value_trades_usd(tables.booked, tables.prices).select(*LEG_COLUMNS)


def value_mirror_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Value the mirror legs in USD."""
    tables = LedgerTables(spark, source)
    return legs.value_mirror_legs(
        legs.mirror_legs(tables.booked), tables.prices
    ).select(*LEG_COLUMNS)


def union_legs(spark: SparkSession, source: Source) -> DataFrame:
    """Union the primary and mirror legs, tagged by leg type."""
    return legs.union_legs(
        value_trades_usd(spark, source), value_mirror_legs(spark, source)
    )


def split_by_side(spark: SparkSession, source: Source) -> DataFrame:
    """Return legs with separate buy and sell columns."""
    return ledger.split_by_side(LedgerTables(spark, source).legs.select(*LEG_COLUMNS))


def running_trade_counts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative buy and sell counts at each leg."""
    return ledger.running_trade_counts(LedgerTables(spark, source).legs)


def running_quantities(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative quantities bought and sold at each leg."""
    return ledger.running_quantities(LedgerTables(spark, source).legs)


def running_position(spark: SparkSession, source: Source) -> DataFrame:
    """Return the position after each leg."""
    return ledger.running_position(LedgerTables(spark, source).legs)


def running_amounts(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative USD spent and received at each leg."""
    return ledger.running_amounts(LedgerTables(spark, source).legs)


def running_avg_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the running average buy and sell prices at each leg."""
    return ledger.running_avg_prices(LedgerTables(spark, source).legs)


def realized_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Return the cumulative realized PnL at each leg."""
    return ledger.realized_pnl(LedgerTables(spark, source).legs)


def sort_ledger(spark: SparkSession, source: Source) -> DataFrame:
    """Return the ledger sorted in output order."""
    return ledger.sort_ledger(LedgerTables(spark, source).ledger)


def latest_per_coin(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest ledger row for each holding."""
    return ledger.latest_per_coin(LedgerTables(spark, source).ledger)


def activity_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last activity timestamps for each holding."""
    return holdings.activity_dates(LedgerTables(spark, source).unvalued_legs)


def attach_ticker(spark: SparkSession, source: Source) -> DataFrame:
    """Return holdings whose coin has a USDT pair, with that pair's price and price change."""
    tables = LedgerTables(spark, source)
    holdings_df = tables.holdings.select(*HOLDING_KEY, "position", "avg_buy_price")
    return holdings.attach_ticker(holdings_df, tables.market).drop("is_listed")


def attach_activity_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Join priced holdings with activity dates, which adds the unpriced holdings back."""
    return holdings.attach_activity_dates(
        attach_ticker(spark, source), activity_dates(spark, source)
    )


def unrealized_pnl(spark: SparkSession, source: Source) -> DataFrame:
    """Return priced holdings with their market value, cost and unrealized PnL."""
    return holdings.unrealized_pnl(attach_ticker(spark, source))


def sort_holdings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the portfolio summary sorted in output order."""
    return holdings.sort_holdings(LedgerTables(spark, source).summary)


def drop_dust(spark: SparkSession, source: Source) -> DataFrame:
    """Return the portfolio summary, excluding positions worth less than one USDT."""
    return LedgerTables(spark, source).active


def forward_fill(spark: SparkSession, source: Source) -> DataFrame:
    """Forward-fill the buy and sell prices across each holding's legs."""
    price_columns = ["buy_price", "sell_price"]
    side_prices_df = split_by_side(spark, source).select(
        *LEG_ID, "ts", "coin", *price_columns
    )
    return series.forward_fill(side_prices_df, HOLDING_KEY, LEG_ORDER, price_columns)


def rolling_agg(
    spark: SparkSession,
    source: Source,
    keys: Sequence[str] = ("account_id",),
    agg: str = "sum",
    col: str = "usd_total",
    duration: timedelta = rolling.ROLLING_PERIOD,
) -> DataFrame:
    """Return each leg with a rolling aggregate partitioned by ``keys``, by default its account's turnover."""
    columns = dict.fromkeys([*LEG_ID, "ts", *keys, col])
    legs_df = LedgerTables(spark, source).legs.select(*columns)
    return series.rolling_agg(legs_df, "ts", keys, agg, duration, col, LEG_ORDER[1:])


def rolling_avg_price(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rolling average price at each leg, per holding and side."""
    return rolling.rolling_avg_price(LedgerTables(spark, source).legs)


def rolling_quantity(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rolling quantity at each leg, per holding and side."""
    return rolling.rolling_quantity(LedgerTables(spark, source).legs)


def rolling_date_bounds(spark: SparkSession, source: Source) -> DataFrame:
    """Return the first and last timestamps in each leg's rolling window, per holding and side."""
    return rolling.rolling_date_bounds(LedgerTables(spark, source).legs)


def merge_side_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the rolling ledger before each side's metrics are forward-filled into the other side's rows."""
    return rolling.merge_side_metrics(
        rolling.rolling_metrics(LedgerTables(spark, source).legs)
    )


def investment_metrics(spark: SparkSession, source: Source) -> DataFrame:
    """Return the balance, investment and value from each holding's latest rolling state."""
    tables = LedgerTables(spark, source)
    return rolling.rolling_report(rolling.rolling_ledger(tables.legs), tables.market)


def convert_deposits(spark: SparkSession, source: Source) -> DataFrame:
    """Return deposits in EUR and USDT."""
    return LedgerTables(spark, source).deposits


def parse_ticker_snapshots(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listed pairs in each market snapshot."""
    return LedgerTables(spark, source).ticker


def cross_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Return the listed pairs and derived cross rates for each market snapshot."""
    tables = LedgerTables(spark, source)
    return market.cross_rates(
        tables.ticker, tables.raw("cross_routes"), per=["snapshot_id"]
    )


def parse_spot_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Return the valid single-pair price responses."""
    return LedgerTables(spark, source).spot


def extract_listing_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Extract coins and prices from the listing pages."""
    return listings.extract_listing_prices(
        repartition_payloads(LedgerTables(spark, source).raw("listing_pages"))
    )


def parse_historical_quotes(spark: SparkSession, source: Source) -> DataFrame:
    """Return each price service response with its USD price, if any."""
    return prices.parse_historical_quotes(
        LedgerTables(spark, source).raw("quote_payloads")
    ).drop("payload")


def price_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Build a price service request (coin and time to the second) for each trade not quoted in USD."""
    return prices.price_requests(
        LedgerTables(spark, source).executed.select(
            "line_id", "account_id", "ts", "quote"
        )
    )


def backfill_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Join the price requests with the prices returned by the price service."""
    return prices.backfill_prices(
        price_requests(spark, source), LedgerTables(spark, source).quotes
    )


def append_price_requests(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price history with a placeholder row for each missing mirror leg price."""
    tables = LedgerTables(spark, source)
    return prices.append_price_requests(
        tables.raw("price_history"), legs.mirror_legs(tables.unswapped)
    )


def export_table(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    name: str = "trade_legs.csv",
) -> DataFrame:
    """Export the valued legs in the format inferred from ``name``, and read the export back."""
    valued_legs_df = LedgerTables(spark, source).legs.select(*LEG_COLUMNS)
    (exported,) = exports.export_table(
        valued_legs_df, resolve_output_folder(spark, output), name
    ).values()
    return exported.read()


def write_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date | None = None,
) -> DataFrame:
    """Publish a dated report containing only the portfolio summary, and read it back."""
    tables = LedgerTables(spark, source)
    day = tables.report_date(report_date)
    report_tables = {"portfolio_summary": holdings.sort_holdings(tables.summary)}
    return reports.write_report(
        report_tables, resolve_output_folder(spark, output), day
    ).read("portfolio_summary", day)
