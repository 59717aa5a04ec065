"""Parse and reconcile fills and fees, which exports list below each order in rows with shifted columns."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.cells import number, parse_utc_timestamp
from tradeledger.functions.expressions import (
    with_columns_evaluated_once,
    literal,
    aliased_columns,
)
from tradeledger.operators.series import as_of_join
from tradeledger.scratch import prepare_lookup, materialize_if_large

_EXPORT_KEY = ["account_id", "landed_at"]
_IS_DETAIL = "(date_utc IS NULL OR date_utc = '') AND (status IS NULL OR status = '')"
# Maps each numeric fill field to its source column or expression in the shifted row.
_FILL_CELLS = {
    "price": "side",
    "qty": "order_price",
    "total": "order_amount",
    "fee": "substring_index(ltrim(avg_trading_price), ' ', 1)",
}


def parse_fills(raw: DataFrame) -> DataFrame:
    """Return deduplicated fills with the nearest preceding ``order`` in their export, or null if there is none."""
    numeric_exprs = {
        name: number(source_expr) for name, source_expr in _FILL_CELLS.items()
    }
    detail_rows = raw.where(_IS_DETAIL).drop("total")
    fills = with_columns_evaluated_once(
        detail_rows, fill_ts=parse_utc_timestamp("pair"), **numeric_exprs
    ).where("fill_ts IS NOT NULL")
    fills = materialize_if_large(
        fills.select("line_id", *_EXPORT_KEY, "fill_ts", *numeric_exprs).distinct()
    )

    orders = raw.where("date_utc <> '' OR status <> ''").select(
        "line_id", *_EXPORT_KEY, "date_utc", "pair", "filled"
    )
    orders = orders.join(
        prepare_lookup(fills.select(*_EXPORT_KEY).distinct()), _EXPORT_KEY, "left_semi"
    )
    return as_of_join(
        fills, orders, _EXPORT_KEY, "line_id", "line_id", previous="above"
    ).selectExpr(
        *fills.columns,
        f"""if(above IS NULL, NULL, struct(above.line_id AS line_id, {parse_utc_timestamp('above.date_utc')} AS ts,
            nullif(above.pair, '') AS pair, {number('above.filled')} AS filled)) AS `order`""",
    )


def reconcile_fills(fills: DataFrame, tolerance: float) -> DataFrame:
    """Sum fills per order and check that they match its filled quantity within the relative ``tolerance``."""
    fills_by_order = fills.where("`order` IS NOT NULL").groupBy("account_id", "order")
    sum_exprs = {
        "fill_qty": "sum(qty)",
        "fill_total": "sum(total)",
        "fee_total": "sum(fee)",
    }
    return fills_by_order.agg(
        *aliased_columns(n_fills="count(*)", last_fill_ts="max(fill_ts)", **sum_exprs)
    ).selectExpr(
        *(
            "`order`.line_id",
            "account_id",
            "`order`.ts",
            "`order`.pair",
            "`order`.filled",
        ),
        *("n_fills", "last_fill_ts", *sum_exprs),
        f"(abs(fill_qty - `order`.filled) <= {literal(tolerance)} * abs(`order`.filled)) IS TRUE AS is_reconciled",
    )
