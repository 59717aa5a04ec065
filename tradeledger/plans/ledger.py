"""Jobs that build the ledger and derive statements from it."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import costing, restatements, rolling, statements
from tradeledger.operators.ledger import build_ledger
from tradeledger.operators.legs import LEG_COLUMNS
from tradeledger.operators.orders import BookingConfig
from tradeledger.operators.rolling import ROLLING_PERIOD
from tradeledger.plans.books import LedgerTables
from tradeledger.sources.landing import Source
from tradeledger.sources.published import publish_tables


def trade_legs(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Return each trade valued in USD, along with the mirror leg it implies in its quote coin."""
    return LedgerTables(spark, source, booking).legs.select(*LEG_COLUMNS)


def transaction_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish each leg with its running position, average prices and realized P&L, plus the quarantine tables."""
    tables = LedgerTables(spark, source, booking)
    ledger = build_ledger(tables.legs, ordered=True)
    return publish_tables(
        spark, output, {"transaction_ledger": ledger, **tables.ledger_quarantine()}
    )


def rolling_ledger(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    duration: timedelta = ROLLING_PERIOD,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish each buy and sell with the rolling average price, quantity and time bounds of both sides."""
    ledger = rolling.rolling_ledger(
        LedgerTables(spark, source, booking).legs, duration, ordered=True
    )
    return publish_tables(spark, output, {"rolling_ledger": ledger})


def rolling_price_range(
    spark: SparkSession,
    source: Source,
    duration: timedelta = ROLLING_PERIOD,
    keys: Sequence[str] = ("coin",),
    aggregates: Sequence[str] = rolling.PRICE_RANGE_AGGREGATES,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Compute the rolling price range and turnover for each leg, by default per coin across all accounts."""
    return rolling.rolling_price_range(
        LedgerTables(spark, source, booking).legs, duration, keys, aggregates
    )


def realized_pnl_by_period(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Aggregate sale proceeds and realized gains by account, month and coin, with yearly subtotals."""
    return statements.gains_by_period(LedgerTables(spark, source, booking).legs)


def month_end_positions(
    spark: SparkSession,
    source: Source,
    last_month: date = date(2024, 6, 1),
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Return the month-end position, average cost and realized P&L of each holding."""
    return statements.month_end_positions(
        LedgerTables(spark, source, booking).legs, last_month
    )


def year_end_restatements(
    spark: SparkSession,
    source: Source,
    close: datetime = datetime(2024, 1, 1),
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Compute the changes to reported year-end positions and P&L caused by orders arriving after ``close``."""
    return restatements.restatements_at(
        LedgerTables(spark, source, booking).legs, close
    )


def holding_episodes(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Split each holding's history into round trips, from opening a position to closing it."""
    return statements.holding_episodes(LedgerTables(spark, source, booking).legs)


def oversold_positions(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Find positions where sales exceed purchases, with the shortfall that a manual trade must cover."""
    return statements.oversold_positions(LedgerTables(spark, source, booking).legs)


def fifo_realized_gains(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Compute the realized gain and holding period of each sale using FIFO costing."""
    return costing.fifo_gains(LedgerTables(spark, source, booking).legs)


def moving_average_cost(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Compute holdings and realized gains using moving-average costing, where sales reduce the cost pool."""
    return costing.moving_average_costs(LedgerTables(spark, source, booking).legs)
