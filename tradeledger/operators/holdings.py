"""Value holdings at current prices. Each account has one row per coin, so per-account windows stay small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradeledger.functions.expressions import derive, literal, aliased_columns
from tradeledger.operators.ledger import HOLDING_KEY, latest_per_coin
from tradeledger.operators.legs import LEG_ID
from tradeledger.scratch import prepare_lookup

MIN_ACTIVE_VALUE = 1.0
# Gains and losses below 1e-6 USD are rounding error and rank as zero.
GAIN_RANK_EXPR = "if(abs(unrealized_pnl) < 1e-6, 0, unrealized_pnl)"

_ACTIVITY_AGGREGATES = {"first_ts": "min(ts)", "last_ts": "max(ts)"}
_LEDGER_METRIC_COLUMNS = (
    "realized_pnl",
    "avg_buy_price",
    "avg_sell_price",
    "position",
    "n_buys",
    "n_sells",
)
_PERFORMANCE_COLUMNS = (
    *HOLDING_KEY,
    *(
        "unrealized_pnl",
        "unrealized_pct",
        "realized_pnl",
        "current_price",
        "change_24h_pct",
    ),
    *("avg_buy_price", "avg_sell_price", "position", "n_buys", "n_sells"),
)


def activity_dates(ledger: DataFrame) -> DataFrame:
    """Return each holding's first and last timestamp, including mirror legs (one second before their trade)."""
    return ledger.groupBy(*HOLDING_KEY).agg(*aliased_columns(**_ACTIVITY_AGGREGATES))


def attach_activity_dates(holdings: DataFrame, dates: DataFrame) -> DataFrame:
    """Full outer join holdings to ``activity_dates``. Holdings found only in ``dates`` have null metrics."""
    return holdings.join(dates, HOLDING_KEY, "full")


def attach_ticker(df: DataFrame, ticker: DataFrame, how: str = "inner") -> DataFrame:
    """Join the price and 24-hour change of each coin's USDT pair, and add an ``is_listed`` flag."""
    ticker_lookup = ticker.selectExpr(
        "pair AS usdt_pair", "current_price", "change_24h_pct", "true AS is_listed"
    )
    priced = derive(df, usdt_pair="coin || 'USDT'").join(
        prepare_lookup(ticker_lookup), "usdt_pair", how
    )
    return derive(priced.drop("usdt_pair"), is_listed="is_listed IS TRUE")


def unrealized_pnl(holdings: DataFrame) -> DataFrame:
    """Add each position's market value, cost basis and unrealized PnL in USD and as a percentage."""
    return derive(
        derive(
            holdings,
            market_value="position * current_price",
            cost_basis="position * avg_buy_price",
        ),
        unrealized_pnl="market_value - cost_basis",
        unrealized_pct="try_divide(100 * (market_value - cost_basis), cost_basis)",
    )


def rank_holdings(
    summary: DataFrame, order_by: str = "market_value", rank_column: str = "value_rank"
) -> DataFrame:
    """Rank each account's holdings by ``order_by`` descending, with nulls last and ties broken by coin."""
    return derive(
        summary,
        **{
            rank_column: f"row_number() OVER (PARTITION BY account_id ORDER BY {order_by} DESC, coin)"
        },
    )


def sort_holdings(summary: DataFrame, order_by: str = "market_value") -> DataFrame:
    """Repartition by account and sort each account's rows in ``rank_holdings`` order."""
    return summary.repartition("account_id").sortWithinPartitions(
        "account_id", expr(order_by).desc(), "coin"
    )


def summarize_holdings(
    holdings: DataFrame, ticker: DataFrame, blank_unlisted: bool = True
) -> DataFrame:
    """Value closing holdings at current prices and rank them by market value.

    If ``blank_unlisted`` is set, coins without a USDT pair keep their activity timestamps but have null metrics.
    """
    priced = attach_ticker(holdings, ticker, "left")
    if blank_unlisted:
        priced = derive(
            priced,
            **{name: f"if(is_listed, {name}, NULL)" for name in _LEDGER_METRIC_COLUMNS},
        )
    summary = unrealized_pnl(priced).select(
        *_PERFORMANCE_COLUMNS, *_ACTIVITY_AGGREGATES, "market_value", "cost_basis"
    )
    return rank_holdings(summary)


def portfolio_summary(
    ledger: DataFrame, ticker: DataFrame, blank_unlisted: bool = True
) -> DataFrame:
    """Apply ``summarize_holdings`` to the latest row of each holding in an existing ledger."""
    holdings = latest_per_coin(
        ledger.select(*LEG_ID, "ts", "coin", *_LEDGER_METRIC_COLUMNS),
        **_ACTIVITY_AGGREGATES,
    )
    return summarize_holdings(holdings, ticker, blank_unlisted)


def drop_dust(summary: DataFrame, min_value: float = MIN_ACTIVE_VALUE) -> DataFrame:
    """Keep holdings worth at least ``min_value``, which excludes closed, negative and unpriced positions."""
    return summary.where(f"market_value >= {literal(float(min_value))}")


def rank_by_gain(holdings: DataFrame, ticker: DataFrame) -> DataFrame:
    """Rank listed holdings by unrealized PnL."""
    valued = unrealized_pnl(attach_ticker(holdings, ticker)).select(
        *_PERFORMANCE_COLUMNS
    )
    return rank_holdings(valued, GAIN_RANK_EXPR, "gain_rank")
