"""Jobs that analyze trading activity across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import activity
from tradeledger.operators.linking import find_linked_groups
from tradeledger.plans.books import LedgerTables
from tradeledger.sources.landing import Source


def daily_trade_candles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily candles, volume and volume-weighted average price per pair across all accounts."""
    return activity.daily_trade_candles(LedgerTables(spark, source).executed)


def trade_price_outliers(
    spark: SparkSession, source: Source, factor: float = 2.0, min_trades: int = 5
) -> DataFrame:
    """Find trades with outlier prices for their pair across all accounts, which could distort average costs."""
    return activity.find_price_outliers(
        LedgerTables(spark, source).executed, factor, min_trades
    )


def approx_active_traders(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate the number of distinct accounts that traded each coin per month, per year and over all time."""
    return activity.estimate_active_traders(LedgerTables(spark, source).executed)


def approx_trade_size_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute approximate quantiles of USD trade size per coin and side."""
    return activity.trade_size_quantiles(LedgerTables(spark, source).legs)


def approx_busiest_traders(
    spark: SparkSession, source: Source, one_line_in: int = 500
) -> DataFrame:
    """Find heavy hitters: (account, pair) combinations with a large share of all orders, such as trading bots."""
    return activity.find_heavy_hitters(
        LedgerTables(spark, source).ordered_pairs, one_line_in
    )


def linked_account_groups(
    spark: SparkSession, source: Source, min_shared: int = 3
) -> DataFrame:
    """Find groups of accounts that contain parts of the same export, to avoid double-counting trades."""
    return find_linked_groups(LedgerTables(spark, source).executed, min_shared)
