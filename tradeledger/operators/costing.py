"""FIFO and moving-average cost basis, as alternatives to the all-time average cost.

Both are usually implemented as a loop over a holding's legs. Here they use running sums and minima,
so a holding of any size can be distributed across tasks. Quantities are summed exactly as fixed-point
integers, in a unit 33 orders of magnitude below the holding's turnover; summing doubles would
lose a small sale to rounding after large ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    aliased_columns,
    zero_if_negligible,
)
from tradeledger.functions.times import seconds_between
from tradeledger.operators.ledger import HOLDING_KEY
from tradeledger.operators.legs import LEG_ORDER
from tradeledger.operators.timeline import RunningAggregate, Timeline

_MOVEMENT_COLUMNS = ("origin", "seq", "leg_rank", "ts", "qty")
_LEG_COLUMNS = (*HOLDING_KEY, *_MOVEMENT_COLUMNS)
_SALE_COLUMNS = (*_MOVEMENT_COLUMNS, "usd_unit_price")


def _qty_to_units(qty: str) -> str:
    """Return SQL for ``qty * 10 ** digits``, shifting the exponent as a string to avoid floating-point error."""
    mantissa, exponent = (f"split_part(string({qty}), 'E', {part})" for part in (1, 2))
    return f"CAST({mantissa} || 'E' || (coalesce(try_cast({exponent} AS int), 0) + digits) AS decimal(38, 0))"


def _units_to_qty(units: str) -> str:
    return f"double(string({units}) || 'E' || -digits)"


def _running_inventory(legs: DataFrame) -> Timeline:
    """Return buys and sales with their ``units``, prior inventory (``held``) and units sold from it (``covered``).

    A sale cannot consume more than is held, so inventory is the cumulative net quantity minus
    its running minimum.
    """
    movements = legs.where(
        "qty > 0 AND qty < double('inf') AND side IN ('BUY', 'SELL')"
    )
    movements = movements.selectExpr(
        *_LEG_COLUMNS, "usd_unit_price", "side = 'BUY' AS is_buy"
    )
    return (
        Timeline.of(movements, HOLDING_KEY, LEG_ORDER)
        .scan(
            most=RunningAggregate("max", "qty", "whole"),
            n=RunningAggregate("count", "1", "whole"),
        )
        .derive(digits="33 - ceil(log10(most) + log10(n))")
        .derive(units=_qty_to_units("qty"))
        .scan(
            net=RunningAggregate("sum", "if(is_buy, units, -units)", "before"),
            bought=RunningAggregate("sum", "if(is_buy, units, 0)", "before"),
        )
        .derive(net="coalesce(net, 0)", bought="coalesce(bought, 0)")
        .scan(lowest=RunningAggregate("min", "net"))
        .derive(
            held="net - lowest", covered="if(is_buy, 0, least(units, net - lowest))"
        )
    )


def fifo_gains(legs: DataFrame) -> DataFrame:
    """Compute each sale's cost basis, gain and holding period using FIFO lot matching.

    Each buy and sale is an interval on the axis of cumulative units bought. A lot match (``piece``)
    starts wherever either interval starts, so there are no more matches than legs. Quantity not
    covered by earlier buys stays unmatched. Matches under a millionth of their sale are ignored.
    """
    intervals = (
        _running_inventory(legs)
        .derive(
            start="if(is_buy, bought, bought - held)", size="if(is_buy, units, covered)"
        )
        .frame()
        .select(
            *_LEG_COLUMNS,
            "usd_unit_price",
            "is_buy",
            "digits",
            "units",
            "start",
            "size",
        )
    )
    sale_struct = (
        "struct(origin, seq, leg_rank, ts, qty, usd_unit_price, units, start, size)"
    )
    lot_matches = (
        Timeline.of(intervals, HOLDING_KEY, ["start", "NOT is_buy", *LEG_ORDER])
        .scan(
            lot=RunningAggregate(
                "nearest", "if(is_buy, struct(ts, usd_unit_price, start, size), NULL)"
            ),
            sale=RunningAggregate(
                "nearest", f"if(NOT is_buy AND size > 0, {sale_struct}, NULL)"
            ),
        )
        .derive(sale=f"if(is_buy, sale, {sale_struct})")
        .derive(
            piece="least(lot.size - (start - lot.start), sale.size - (start - sale.start))"
        )
        .derive(
            piece=f"if(piece > 0 AND piece >= sale.units / 1000000, {_units_to_qty('piece')}, NULL)"
        )
        .where("NOT is_buy OR piece IS NOT NULL")
        .derive(**{column: f"sale.{column}" for column in _SALE_COLUMNS})
    )
    sale_totals = lot_matches.sums(
        _SALE_COLUMNS,
        matched="piece",
        n_lots="int(piece IS NOT NULL)",
        n_priced="int(piece * lot.usd_unit_price IS NOT NULL)",
        cost="piece * lot.usd_unit_price",
        age=f"piece * {seconds_between('lot.ts', 'ts')}",
    )
    sales = derive(
        sale_totals,
        matched_qty="coalesce(matched, 0)",
        fifo_cost="if(n_priced = n_lots, cost, NULL)",
        holding_days="age / matched / 86400",
    )
    gain_expr = "matched_qty * usd_unit_price - fifo_cost AS gain"
    return sales.selectExpr(
        *_LEG_COLUMNS, "matched_qty", "n_lots", "fifo_cost", gain_expr, "holding_days"
    )


def moving_average_costs(legs: DataFrame) -> DataFrame:
    """Compute each holding's final state under the moving-average cost method, excluding unpriced legs.

    A buy enters the average with weight ``qty / (held + qty)``, and every later buy scales that weight by
    ``held / (held + qty)``. The cost of sales is the total purchase cost minus the cost of remaining inventory.
    """
    log_decay = "if(held > 0, -log1p(qty / held), double('-Infinity'))"
    weighted = (
        _running_inventory(legs.where("usd_unit_price IS NOT NULL"))
        .derive(held=_units_to_qty("held"), covered=_units_to_qty("covered"))
        .scan(
            log_kept=RunningAggregate("sum", f"if(is_buy, {log_decay}, NULL)", "after")
        )
        .derive(
            weight="if(is_buy, qty / (held + qty) * exp(coalesce(log_kept, 0)), NULL)"
        )
        .frame()
    )
    holdings = weighted.groupBy(*HOLDING_KEY, "digits").agg(
        *aliased_columns(
            avg_cost="sum(weight * usd_unit_price) / sum(weight)",
            net="sum(if(is_buy, units, -units))",
            lowest="min(lowest)",
            turnover="sum(qty)",
            sold="sum(covered)",
            cash="sum(if(is_buy, -qty, covered) * usd_unit_price)",
        )
    )
    closing = derive(holdings, lowest="least(net, lowest)")
    closing = derive(
        closing,
        held=_units_to_qty("net - lowest"),
        uncovered=_units_to_qty("abs(lowest)"),
    )
    return closing.selectExpr(
        *HOLDING_KEY,
        f"{zero_if_negligible('held', 'turnover')} AS held_qty",
        "avg_cost",
        "if(sold > 0, cash + held * avg_cost, 0) AS realized_gain",
        f"{zero_if_negligible('uncovered', 'turnover')} AS uncovered_qty",
    )
