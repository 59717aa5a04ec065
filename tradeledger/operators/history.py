"""Point-in-time holding snapshots per report date, and the portfolio value series derived from them.

Window partitions here hold one row per day, so their size is bounded by the date range.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    is_in,
    total,
)
from tradeledger.operators.holdings import MIN_ACTIVE_VALUE
from tradeledger.operators.ledger import HOLDING_KEY, holdings_by_period
from tradeledger.scratch import prepare_lookup


def holdings_history(
    legs: DataFrame, daily_prices: DataFrame, dates: Sequence[date]
) -> DataFrame:
    """Return end-of-day holdings for each of ``dates``, valued at the market prices of that ``report_date``."""
    start_date = literal(min(dates, default=date.max))
    end_date = literal(max(dates, default=date.min))
    daily_holdings = holdings_by_period(
        legs, f"greatest(date(ts), {start_date})", "INTERVAL 1 DAY", end_date
    )
    snapshots = derive(
        daily_holdings.where(is_in("period", dates)),
        report_date="period",
        pair="coin || 'USDT'",
    )
    prices = prepare_lookup(daily_prices.select("report_date", "pair", "current_price"))
    return snapshots.join(prices, ["report_date", "pair"], "left").selectExpr(
        "report_date",
        *HOLDING_KEY,
        *("position", "avg_buy_price", "realized_pnl", "current_price"),
        "position * current_price AS market_value",
    )


def value_curves(history: DataFrame) -> DataFrame:
    """Compute each account's total value, running peak and drawdown per report date."""
    is_active = f"market_value >= {literal(MIN_ACTIVE_VALUE)}"
    daily_values = history.groupBy("account_id", "report_date").agg(
        *aliased_columns(
            n_holdings=f"count_if({is_active})",
            n_unvalued="count_if(position > 0 AND coalesce(current_price, 0) = 0)",
            total_value=total("market_value", where=is_active),
        )
    )
    with_peak = derive(
        daily_values,
        peak_value="max(total_value) OVER (PARTITION BY account_id ORDER BY report_date)",
    )
    return derive(
        with_peak,
        drawdown_pct="try_divide(100 * (peak_value - total_value), peak_value)",
    )


def value_attribution(history: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Decompose each account's change in value between consecutive ``dates`` into price and trade effects.

    A coin is skipped when it lacks a positive price on either day that it is held.
    """
    dates_array = (
        f"CAST(array({', '.join(map(literal, sorted(dates)))}) AS array<date>)"
    )
    states = derive(
        history, now="struct(coalesce(position, 0) AS qty, current_price AS price)"
    )
    with_previous = derive(
        states,
        earlier="lag(now) OVER (PARTITION BY account_id, coin ORDER BY report_date)",
        previous_date=f"get({dates_array}, int(array_position({dates_array}, report_date)) - 2)",
    ).where("previous_date IS NOT NULL")
    with_previous = derive(
        with_previous,
        priced="(now.price > 0 AND (earlier IS NULL OR earlier.price > 0)) IS TRUE",
    )
    return with_previous.groupBy("account_id", "report_date", "previous_date").agg(
        *aliased_columns(
            n_coins="count_if(priced)",
            n_skipped="count_if(NOT priced)",
            price_effect=total(
                "earlier.qty * (now.price - earlier.price)", where="priced"
            ),
            trade_effect=total(
                "(now.qty - coalesce(earlier.qty, 0)) * now.price", where="priced"
            ),
        )
    )
