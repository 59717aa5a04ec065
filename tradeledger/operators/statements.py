"""Account statements derived from each holding's trade history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    struct_expr,
    total,
)
from tradeledger.functions.times import month_label, month_start
from tradeledger.operators.ledger import HOLDING_KEY, holdings_by_period, running_totals
from tradeledger.operators.legs import LEG_ORDER
from tradeledger.operators.timeline import RunningAggregate


def gains_by_period(legs: DataFrame) -> DataFrame:
    """Aggregate each account's sales by month and coin, with rollups by year and coin and by year."""
    sales = running_totals(legs).frame().where("side = 'SELL'")
    metrics = {
        "n_sales": "count(*)",
        "n_without_gain": "count(*) - count(gain)",
        "proceeds": total("sell_amount"),
        "gain": total("gain"),
    }
    monthly = sales.groupBy(
        *HOLDING_KEY, *aliased_columns(month=month_label("ts"))
    ).agg(*aliased_columns(**metrics))
    rollup_expr = """stack(3, 'month_coin', month, coin,
                         'year_coin', left(month, 4), coin,
                         'year', left(month, 4), '*') AS (level, period, coin)"""
    return (
        monthly.selectExpr("account_id", rollup_expr, *metrics)
        .groupBy("account_id", "level", "period", "coin")
        .agg(*aliased_columns(**{name: f"sum({name})" for name in metrics}))
    )


def month_end_positions(legs: DataFrame, last_month: date) -> DataFrame:
    """Return month-end snapshots of each holding, from its first month through ``last_month``."""
    monthly = holdings_by_period(
        legs, month_start("ts"), "INTERVAL 1 MONTH", month_start(literal(last_month))
    )
    return monthly.selectExpr(
        *HOLDING_KEY,
        "period AS month_start",
        "n_legs",
        "position",
        "avg_buy_price",
        "realized_pnl",
    )


def holding_episodes(legs: DataFrame) -> DataFrame:
    """Summarize round trips: consecutive legs with a positive position, plus the closing leg, if any."""
    episode_legs = (
        running_totals(legs)
        .derive(is_open="(position > 0) IS TRUE")
        .scan(was_open=RunningAggregate("nearest", "is_open", "before"))
        .scan(
            episode_no=RunningAggregate(
                "count", "if(is_open AND was_open IS NOT TRUE, 1, NULL)"
            )
        )
        .frame()
        .where("is_open OR was_open")
    )
    return episode_legs.groupBy(*HOLDING_KEY, "episode_no").agg(
        *aliased_columns(
            opened_ts="min(ts)",
            closed_ts="max(ts) FILTER (WHERE NOT is_open)",
            n_legs="count(*)",
            peak_position="max(position)",
            usd_bought=total("buy_amount"),
            usd_sold=total("sell_amount"),
        )
    )


def oversold_positions(legs: DataFrame) -> DataFrame:
    """Return holdings whose sales ever exceeded purchases, with the opening quantity needed to cover the shortfall."""
    with_shortfall = derive(
        running_totals(legs).frame(), shortfall="coalesce(-position, cum_sell_qty)"
    )
    holdings = with_shortfall.groupBy(*HOLDING_KEY).agg(
        *aliased_columns(
            first_short_ts="min(ts) FILTER (WHERE shortfall > 0)",
            n_short_legs="count_if(shortfall > 0)",
            missing_qty="max(shortfall)",
            still_short=f"max_by(shortfall > 0, {struct_expr(LEG_ORDER)})",
        )
    )
    return holdings.where("n_short_legs > 0")
