"""Portfolio valuation jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import comparisons, history, portfolios
from tradeledger.operators.growth import money_weighted_returns
from tradeledger.operators.holdings import MIN_ACTIVE_VALUE, drop_dust, sort_holdings
from tradeledger.operators.market_history import daily_coin_prices
from tradeledger.operators.orders import BookingConfig
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import materialize
from tradeledger.sources.landing import Source
from tradeledger.sources.published import publish_tables


def portfolio_summary(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish the position, cost and gain at current prices for each account and coin."""
    return publish_tables(
        spark,
        output,
        {
            "portfolio_summary": sort_holdings(
                LedgerTables(spark, source, booking).summary
            )
        },
    )


def active_holdings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    min_value: float = MIN_ACTIVE_VALUE,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish the portfolio summary, excluding closed, negative, unpriced and dust positions."""
    active_df = drop_dust(LedgerTables(spark, source, booking).summary, min_value)
    return publish_tables(spark, output, {"active_holdings": sort_holdings(active_df)})


def account_overview(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Return one row per account with deposits, current holdings and total gain as a return on deposits."""
    return LedgerTables(spark, source, booking).overview


def money_weighted_return(
    spark: SparkSession,
    source: Source,
    valued_at: datetime = datetime(2024, 7, 1),
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Compute each account's annualized money-weighted return, which accounts for deposit timing."""
    tables = LedgerTables(spark, source, booking)
    return money_weighted_returns(tables.deposits, tables.overview, valued_at)


def benchmark_coin_comparison(
    spark: SparkSession,
    source: Source,
    pair: str = "BTCUSDT",
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Compare each account's performance with investing the same USD amounts, at the same times, in a benchmark coin."""
    legs, spot, market = LedgerTables(spark, source, booking).together(
        "legs", "spot", "market"
    )
    return comparisons.compare_to_benchmark(legs, spot, materialize(market), pair)


def portfolio_allocation(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Compute holding weights and portfolio concentration for each account."""
    return portfolios.allocation_weights(LedgerTables(spark, source, booking).active)


def coin_exposure(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Aggregate exposure per coin across all accounts, including how many hold it and how many are in profit."""
    return portfolios.coin_exposure(LedgerTables(spark, source, booking).active)


def top_holders(
    spark: SparkSession,
    source: Source,
    count: int = 10,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Return the largest holders of each coin and their share of the total."""
    return portfolios.top_holders(LedgerTables(spark, source, booking).active, count)


def approx_return_percentiles(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Compare each holder's unrealized return with other holders of the coin, using approximate percentiles."""
    return portfolios.return_percentiles(LedgerTables(spark, source, booking).active)


def portfolio_value_at_risk(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Estimate the one-day value at risk of each account's current holdings from historical daily returns."""
    tables = LedgerTables(spark, source, booking)
    return portfolios.value_at_risk(tables.active, daily_coin_prices(tables.ticker))


def _build_full_holdings_history(books: LedgerTables) -> DataFrame:
    dates = sorted(books.daily_snapshots)
    return history.holdings_history(books.legs, books.market_on(dates), dates)


def daily_portfolio_value(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Compute each account's daily portfolio value, running peak and drawdown."""
    return history.value_curves(
        _build_full_holdings_history(LedgerTables(spark, source, booking))
    )


def daily_value_attribution(
    spark: SparkSession, source: Source, booking: BookingConfig = BookingConfig()
) -> DataFrame:
    """Attribute each account's change in value between consecutive report dates to price moves and trading."""
    tables = LedgerTables(spark, source, booking)
    return history.value_attribution(
        _build_full_holdings_history(tables), sorted(tables.daily_snapshots)
    )
