"""Build the ledger: running position, average prices and realized PnL for each holding.

Cost basis uses the average of all historical buys; sells never reduce or reset it. Every running
metric therefore derives from sums, which can be computed per slice, period or batch and then merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tradeledger.functions.expressions import (
    derive,
    aliased_columns,
    struct_expr,
    zero_if_negligible,
)
from tradeledger.operators.legs import LEG_ID, LEG_ORDER
from tradeledger.operators.timeline import (
    RunningAggregate,
    Timeline,
    merge_aggregate_expr,
)

HOLDING_KEY = ["account_id", "coin"]
# Display order of ledger rows within an account.
LEDGER_SORT_ORDER = ("ts", "coin", *LEG_ORDER[1:])

_SIDE_EXPRS = {
    f"{side.lower()}_{name}": f"if(side = '{side}', {source_column}, NULL)"
    for side in ("BUY", "SELL")
    for name, source_column in (
        ("qty", "qty"),
        ("price", "usd_unit_price"),
        ("amount", "usd_total"),
    )
}
# Maps each running total in a holding's state to its per-leg increment.
_INCREMENT_EXPRS = {
    "cum_buy_qty": "buy_qty",
    "cum_buy_amount": "buy_amount",
    "n_buys": "if(side = 'BUY', 1L, 0L)",
    "cum_sell_qty": "sell_qty",
    "cum_sell_amount": "sell_amount",
    "n_sells": "if(side = 'SELL', 1L, 0L)",
    "realized_pnl": "gain",
}
TOTAL_COLUMNS = tuple(_INCREMENT_EXPRS)
_GAIN_EXPR = "(sell_price - avg_buy_price) * sell_qty"

_LEG_INPUT_COLUMNS = (*LEG_ID, "ts", "coin", "side", "qty", "usd_unit_price")
LEDGER_COLUMNS = (
    *LEG_ID,
    *("ts", "coin", "side", "pair", "quote"),
    *_SIDE_EXPRS,
    *("cum_buy_qty", "cum_buy_amount", "avg_buy_price", "n_buys"),
    *("cum_sell_qty", "cum_sell_amount", "avg_sell_price", "n_sells"),
    *("position", "realized_pnl"),
)


def split_by_side(legs: DataFrame) -> DataFrame:
    """Split quantity, USD price and USD amount into buy and sell columns."""
    return derive(legs, **_SIDE_EXPRS)


def _derived_metric_exprs() -> dict[str, str]:
    """Return expressions for metrics derived from the totals. Position is null, not 0, before the first buy."""
    return {
        **{
            name: f"coalesce({name}, 0)"
            for name in ("cum_buy_amount", "cum_sell_qty", "cum_sell_amount")
        },
        "avg_buy_price": "try_divide(coalesce(cum_buy_amount, 0), cum_buy_qty)",
        "avg_sell_price": "try_divide(coalesce(cum_sell_amount, 0), cum_sell_qty)",
        "position": zero_if_negligible(
            "cum_buy_qty - coalesce(cum_sell_qty, 0)", "cum_buy_qty"
        ),
    }


def _build_increment_exprs(opening_balances: DataFrame | None) -> dict[str, str]:
    if opening_balances is None:
        return _INCREMENT_EXPRS
    return {
        name: f"coalesce(opening.{name}, {increment})"
        for name, increment in _INCREMENT_EXPRS.items()
    }


def running_totals(
    legs: DataFrame,
    keys: Sequence[str] = HOLDING_KEY,
    opening_balances: DataFrame | None = None,
    keep: Sequence[str] = (),
    output_order: Sequence[str] = (),
    is_settled: bool = False,
) -> Timeline:
    """Compute the holding's running totals, averages and position at each leg, plus the leg's ``gain``.

    ``opening_balances`` seeds the totals; each balance becomes a leading row with a null timestamp.
    Only the required input columns and those in ``keep`` are shuffled. Set ``is_settled`` when
    both inputs are cheap to rescan.
    """
    input_rows = legs.select(*dict.fromkeys([*_LEG_INPUT_COLUMNS, *keys, *keep]))
    if opening_balances is not None:
        opening_rows = opening_balances.select(
            *keys, *aliased_columns(opening=struct_expr(TOTAL_COLUMNS))
        )
        input_rows = input_rows.unionByName(opening_rows, allowMissingColumns=True)
    running_sums = {
        name: RunningAggregate("sum", increment)
        for name, increment in _build_increment_exprs(opening_balances).items()
        if name != "realized_pnl"
    }
    return (
        Timeline.of(input_rows, keys, LEG_ORDER, output_order, is_settled)
        .derive(usd_total="qty * usd_unit_price")
        .derive(**_SIDE_EXPRS)
        .scan(**running_sums)
        .derive(**_derived_metric_exprs())
        .derive(gain=_GAIN_EXPR)
    )


def running_ledger(
    legs: DataFrame,
    opening_balances: DataFrame | None = None,
    keep: Sequence[str] = (),
    ordered: bool = False,
    is_settled: bool = False,
) -> Timeline:
    """Compute ``running_totals`` per holding and accumulate the gains into ``realized_pnl``."""
    return (
        running_totals(
            legs,
            HOLDING_KEY,
            opening_balances,
            ["pair", "quote", *keep],
            LEDGER_SORT_ORDER if ordered else (),
            is_settled,
        )
        .scan(
            realized_pnl=RunningAggregate(
                "sum", _build_increment_exprs(opening_balances)["realized_pnl"]
            )
        )
        .derive(realized_pnl="coalesce(realized_pnl, 0)")
    )


def advance_totals(legs: DataFrame, prior_totals_column: str) -> DataFrame:
    """Add ledger metrics to each leg, starting from the totals in its ``prior_totals_column`` struct."""
    total_exprs = {
        name: merge_aggregate_expr("sum", increment, f"{prior_totals_column}.{name}")
        for name, increment in _INCREMENT_EXPRS.items()
    }
    pnl_expr = total_exprs.pop("realized_pnl")
    with_gains = derive(
        derive(derive(split_by_side(legs), **total_exprs), **_derived_metric_exprs()),
        gain=_GAIN_EXPR,
    )
    return derive(with_gains, realized_pnl=f"coalesce({pnl_expr}, 0)").drop("gain")


def build_ledger(legs: DataFrame, ordered: bool = False) -> DataFrame:
    """Build one ledger row per leg. Unpriced legs contribute quantity but no amount.

    ``ordered`` returns each account's rows in display order, which is cheaper than sorting afterwards.
    """
    return running_ledger(legs, ordered=ordered).frame().select(*LEDGER_COLUMNS)


def closing_holdings(
    legs: DataFrame,
    keys: Sequence[str] = HOLDING_KEY,
    keep: Sequence[str] = (),
    **aggregates: str,
) -> DataFrame:
    """Return each holding's state after its last leg, with its first and last timestamp.

    The result matches the last ledger row, but aggregates the legs instead of building the full ledger.
    Additional ``aggregates`` may reference the columns in ``keep``.
    """
    sum_exprs = {
        name: f"sum({increment})" for name, increment in _INCREMENT_EXPRS.items()
    }
    grouped = running_totals(legs, keys, keep=keep).frame().groupBy(*keys)
    totals = grouped.agg(
        *aliased_columns(
            **sum_exprs, first_ts="min(ts)", last_ts="max(ts)", **aggregates
        )
    )
    return derive(
        totals, **_derived_metric_exprs(), realized_pnl="coalesce(realized_pnl, 0)"
    )


def holdings_by_period(
    legs: DataFrame, period: str, step: str, last_period: str
) -> DataFrame:
    """Return each holding's closing state and ``n_legs`` per period, forward-filling state over inactive periods.

    ``period`` and ``last_period`` are date expressions and ``step`` is the interval between periods.
    Legs are pre-aggregated by period, so each holding's window is bounded by the number of periods.
    """
    sum_exprs = {
        name: f"sum({increment})" for name, increment in _INCREMENT_EXPRS.items()
    }
    timeline = running_totals(legs.where(f"{period} <= {last_period}"))
    active_periods = (
        timeline.frame()
        .groupBy(*HOLDING_KEY, *aliased_columns(active_period=period))
        .agg(*aliased_columns(n_legs="count(*)", **sum_exprs))
    )
    if timeline.sliced:
        # Repartition explicitly, or Spark would size tasks for the small input rather than the exploded output.
        active_periods = active_periods.repartition(timeline.n_tasks, *HOLDING_KEY)
    window_spec = "PARTITION BY account_id, coin ORDER BY active_period"
    period_ranges = derive(
        active_periods,
        **{name: f"sum({name}) OVER ({window_spec})" for name in TOTAL_COLUMNS},
        quiet_until=f"coalesce(lead(active_period) OVER ({window_spec}) - {step}, {last_period})",
    )
    closing_states = derive(
        period_ranges,
        **_derived_metric_exprs(),
        realized_pnl="coalesce(realized_pnl, 0)",
    )
    all_periods = derive(
        closing_states, period=f"explode(sequence(active_period, quiet_until, {step}))"
    )
    return derive(all_periods, n_legs="if(period = active_period, n_legs, 0)")


def latest_per_coin(
    ledger: DataFrame, order_by: Sequence[str] = LEG_ORDER, **aggregates: str
) -> DataFrame:
    """Return each holding's latest row with its nulls preserved, plus any ``aggregates`` over the holding."""
    row_struct = struct_expr(
        column for column in ledger.columns if column not in HOLDING_KEY
    )
    latest = ledger.groupBy(*HOLDING_KEY).agg(
        *aliased_columns(
            latest=f"max_by({row_struct}, {struct_expr(order_by)})", **aggregates
        )
    )
    return latest.select(*HOLDING_KEY, "latest.*", *aggregates)


def sort_ledger(ledger: DataFrame) -> DataFrame:
    """Sort a ledger by account, then in display order. A large account can span multiple partitions."""
    return ledger.orderBy("account_id", *map(expr, LEDGER_SORT_ORDER))


def _select_ledger_columns(legs: DataFrame, *columns: str) -> DataFrame:
    """Build the ledger and select its identifying columns plus ``columns``. Catalyst prunes unused sums."""
    return build_ledger(legs).select(*LEG_ID, "ts", "coin", *columns)


def running_trade_counts(legs: DataFrame) -> DataFrame:
    """Return cumulative buy and sell counts, including mirror legs."""
    return _select_ledger_columns(legs, "n_buys", "n_sells")


def running_quantities(legs: DataFrame) -> DataFrame:
    """Return cumulative quantity bought (null before the first buy) and sold (0 before the first sell)."""
    return _select_ledger_columns(legs, "cum_buy_qty", "cum_sell_qty")


def running_position(legs: DataFrame) -> DataFrame:
    """Return the running net position (bought minus sold), which may be negative."""
    return _select_ledger_columns(legs, "position")


def running_amounts(legs: DataFrame) -> DataFrame:
    """Return cumulative buy and sell amounts in USD."""
    return _select_ledger_columns(legs, "cum_buy_amount", "cum_sell_amount")


def running_avg_prices(legs: DataFrame) -> DataFrame:
    """Return cumulative quantity-weighted average buy and sell prices."""
    return _select_ledger_columns(legs, "avg_buy_price", "avg_sell_price")


def realized_pnl(legs: DataFrame) -> DataFrame:
    """Return cumulative realized PnL, using the average buy price at the time of each sell."""
    return _select_ledger_columns(legs, "realized_pnl")
