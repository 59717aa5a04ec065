"""Ledger metrics computed over a trailing time window instead of the full history."""

from __future__ import annotations

import re
from collections.abc import Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, zero_if_negligible
from tradeledger.operators.holdings import attach_ticker
from tradeledger.operators.ledger import HOLDING_KEY, latest_per_coin
from tradeledger.operators.legs import LEG_ID, LEG_ORDER
from tradeledger.operators.series import ROLLING_ENTRIES_PER_ROW, rolling_aggregates
from tradeledger.operators.timeline import RunningAggregate, SkewSplit, split_hot_groups
from tradeledger.scratch import materialize

ROLLING_PERIOD = timedelta(days=360)
# Sort order for forward-filling one side's metrics onto the other side's rows. Buys sort first within a second.
FORWARD_FILL_ORDER = ("ts", "side", *LEG_ORDER[1:])
PRICE_RANGE_AGGREGATES = (
    "roll_min_price=min(usd_unit_price)",
    "roll_max_price=max(usd_unit_price)",
    "roll_usd_total=sum(usd_total)",
    "n_legs=count(leg_rank)",
)

_LEG_COLUMNS = (
    *LEG_ID,
    "ts",
    "pair",
    "side",
    "coin",
    "qty",
    "price",
    "quote",
    "usd_unit_price",
    "usd_total",
)
_METRICS = {
    "roll_avg_{}_price": "roll_avg_price",
    "roll_{}_qty": "roll_qty",
    "first_{}_ts": "first_ts",
    "last_{}_ts": "ts",
}


def _side_columns(side: str) -> dict[str, str]:
    return {
        name.format(side.lower()): f"if(side = '{side}', {col}, NULL)"
        for name, col in _METRICS.items()
    }


_SIDE_METRIC_EXPRS = {**_side_columns("BUY"), **_side_columns("SELL")}


def _filter_buys_and_sells(legs: DataFrame) -> DataFrame:
    return legs.where("side IN ('BUY', 'SELL')").select(*_LEG_COLUMNS)


def rolling_metrics(
    legs: DataFrame,
    duration: timedelta = ROLLING_PERIOD,
    split: SkewSplit | None = None,
) -> DataFrame:
    """Return each buy and sell leg with the rolling average price, quantity and time bounds for its side."""
    aggregates = {
        "roll_usd": ("sum", "usd_total"),
        "roll_qty": ("sum", "qty"),
        "first_ts": ("min", "ts"),
    }
    windowed = rolling_aggregates(
        _filter_buys_and_sells(legs),
        "ts",
        [*HOLDING_KEY, "side"],
        duration,
        LEG_ORDER[1:],
        aggregates,
        split,
    )
    return derive(windowed, roll_avg_price="try_divide(roll_usd, roll_qty)").drop(
        "roll_usd"
    )


def rolling_avg_price(
    legs: DataFrame, duration: timedelta = ROLLING_PERIOD
) -> DataFrame:
    """Return the volume-weighted average USD price over each leg's trailing window."""
    return rolling_metrics(legs, duration).select(
        *LEG_ID, "ts", "coin", "side", "roll_avg_price"
    )


def rolling_quantity(
    legs: DataFrame, duration: timedelta = ROLLING_PERIOD
) -> DataFrame:
    """Return the total quantity over each leg's trailing window."""
    return rolling_metrics(legs, duration).select(
        *LEG_ID, "ts", "coin", "side", "roll_qty"
    )


def rolling_date_bounds(
    legs: DataFrame, duration: timedelta = ROLLING_PERIOD
) -> DataFrame:
    """Return the first and last timestamps in each leg's trailing window."""
    return rolling_metrics(legs, duration).selectExpr(
        *LEG_ID, "ts", "coin", "side", "first_ts", "ts AS last_ts"
    )


def merge_side_metrics(metrics: DataFrame) -> DataFrame:
    """Split the output of ``rolling_metrics`` into buy and sell columns, null on the opposite side's rows."""
    return derive(metrics, **_SIDE_METRIC_EXPRS).select(
        *_LEG_COLUMNS, *_SIDE_METRIC_EXPRS
    )


def rolling_ledger(
    legs: DataFrame, duration: timedelta = ROLLING_PERIOD, ordered: bool = False
) -> DataFrame:
    """Return both buy and sell rolling metrics on every row.

    The opposite side's metrics are forward-filled from its latest leg and do not expire.
    If ``ordered`` is set, each account's rows are sorted by time, coin and side. For non-skewed
    accounts, the rolling windows, forward fill and output sort share a single shuffle.
    """
    output_order = ("ts", "coin", *FORWARD_FILL_ORDER[1:]) if ordered else ()
    fill_aggs = {
        name: RunningAggregate("nearest", expr)
        for name, expr in _SIDE_METRIC_EXPRS.items()
    }

    def build_split_ledger(split: SkewSplit) -> DataFrame:
        metrics = rolling_metrics(split.rows, duration, split)
        metrics = materialize(metrics) if split.n_slices else metrics
        timeline = split.arrange(metrics, HOLDING_KEY, FORWARD_FILL_ORDER, output_order)
        return (
            timeline.scan(**fill_aggs)
            .frame()
            .select(*_LEG_COLUMNS, *_SIDE_METRIC_EXPRS)
        )

    splits = split_hot_groups(
        _filter_buys_and_sells(legs), "account_id", ROLLING_ENTRIES_PER_ROW
    )
    return reduce(DataFrame.union, map(build_split_ledger, splits))


def investment_metrics(latest_rolling: DataFrame) -> DataFrame:
    """Add the balance, USD bought and sold, and market values to rolling metrics joined with current prices."""
    balance = zero_if_negligible(
        "roll_buy_qty - coalesce(roll_sell_qty, 0)", "roll_buy_qty"
    )
    return derive(
        latest_rolling,
        balance=balance,
        invested="roll_avg_buy_price * roll_buy_qty",
        bought_qty_value="roll_buy_qty * current_price",
        balance_value=f"{balance} * current_price",
        usd_bought="roll_avg_buy_price * roll_buy_qty",
        usd_sold="roll_avg_sell_price * roll_sell_qty",
    )


def rolling_report(ledger: DataFrame, ticker: DataFrame) -> DataFrame:
    """Return the latest rolling ledger row for each listed holding, with its investment metrics."""
    latest = latest_per_coin(
        ledger.select(*LEG_ID, "ts", "coin", "side", *_SIDE_METRIC_EXPRS),
        FORWARD_FILL_ORDER,
    )
    return investment_metrics(attach_ticker(latest, ticker)).select(
        *HOLDING_KEY,
        *(
            "balance",
            "invested",
            "bought_qty_value",
            "balance_value",
            "current_price",
            "change_24h_pct",
        ),
        *("usd_bought", "usd_sold", *_SIDE_METRIC_EXPRS),
    )


def rolling_price_range(
    legs: DataFrame,
    duration: timedelta = ROLLING_PERIOD,
    keys: Sequence[str] = ("coin",),
    aggregates: Sequence[str] = PRICE_RANGE_AGGREGATES,
) -> DataFrame:
    """Compute rolling ``aggregates``, given as ``name=aggregate(column)``, for each leg, partitioned by ``keys``."""
    parsed_aggs = {}
    for spec in aggregates:
        match = re.fullmatch(r"(\w+)=(\w+)\((\w+)\)", spec)
        if not match:
            raise ValueError(f"Expected name=aggregate(column), not {spec!r}.")
        parsed_aggs[match[1]] = (match[2], match[3])
    output_cols = list(
        dict.fromkeys(["origin", "seq", "leg_rank", *keys, "ts", "usd_unit_price"])
    )
    projected = legs.select(
        *dict.fromkeys([*output_cols, *(column for _, column in parsed_aggs.values())])
    )
    return rolling_aggregates(
        projected, "ts", keys, duration, LEG_ORDER[1:], parsed_aggs
    ).select(*output_cols, *parsed_aggs)
