"""What-if analysis: compare holdings across booking settings, or against investing in a benchmark coin."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    multiset_digest,
    aliased_columns,
    is_in,
    struct_expr,
    total,
)
from tradeledger.operators.holdings import attach_ticker
from tradeledger.operators.ledger import HOLDING_KEY, closing_holdings
from tradeledger.operators.legs import LEG_COLUMNS
from tradeledger.operators.series import as_of_join

# Treated as cash equivalents rather than investments.
CASH_COINS = ("EUR", "USD", "USDT", "USDC")

_METRIC_COLUMNS = ("position", "avg_buy_price", "realized_pnl", "market_value")


def compare_to_benchmark(
    legs: DataFrame, spot: DataFrame, market: DataFrame, pair: str
) -> DataFrame:
    """Compare the current value of each account's trades with the same cash flows in the benchmark ``pair``.

    A leg is skipped unless it has a dollar value, a current price and an earlier spot price of the benchmark.
    """
    trade_legs = legs.where(
        f"side IN ('BUY', 'SELL') AND NOT {is_in('coin', CASH_COINS)}"
    )
    flows = derive(
        attach_ticker(trade_legs, market, "left"), sign="if(side = 'BUY', 1, -1)"
    ).select(
        *("account_id", "ts"),
        *aliased_columns(
            pair=literal(pair), dollars="if(current_price > 0, sign * usd_total, NULL)"
        ),
        *aliased_columns(worth="sign * qty * current_price"),
    )
    ticks = spot.where(f"pair = {literal(pair)}")
    with_benchmark = as_of_join(
        flows, ticks, ["pair"], "ts", "snapshot_ts", "fetch_id", previous="tick"
    )
    is_comparable = "dollars IS NOT NULL AND tick IS NOT NULL"
    account_totals = with_benchmark.groupBy("account_id").agg(
        *aliased_columns(
            n_legs=f"count_if({is_comparable})",
            n_skipped=f"count_if(NOT ({is_comparable}))",
            net_invested=total("dollars", where=is_comparable),
            actual_value=total("worth", where=is_comparable),
            benchmark_qty=total("dollars / tick.price", where=is_comparable),
        )
    )
    (benchmark_price,) = (
        market.where(f"pair = {literal(pair)} AND current_price > 0")
        .selectExpr("max(current_price)")
        .first()
    )
    valued = derive(
        account_totals,
        benchmark_value=f"benchmark_qty * double({literal(benchmark_price)})",
    )
    return derive(valued, excess_gain="actual_value - benchmark_value")


def get_holding_states(legs: DataFrame, market: DataFrame) -> DataFrame:
    """Return a ``state`` struct per holding with its closing metrics, leg count and a digest of its legs."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"{column}, {column} IS NULL" for column in LEG_COLUMNS)
    hash_exprs = {f"hash{salt}": f"xxhash64({salt}, {hash_inputs})" for salt in (0, 1)}
    digest = multiset_digest(", ".join(hash_exprs))
    closing = closing_holdings(
        derive(legs, **hash_exprs),
        keep=list(hash_exprs),
        n_legs="count(*)",
        digest=digest,
    )
    valued = derive(
        attach_ticker(closing, market, "left"), market_value="position * current_price"
    )
    return valued.dropna(subset=HOLDING_KEY).select(
        *HOLDING_KEY,
        *aliased_columns(state=struct_expr(["n_legs", "digest", *_METRIC_COLUMNS])),
    )


def compare_states(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two results of ``get_holding_states``, reporting each holding's change type in ``effect``."""
    effect_expr = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                     WHEN old.digest = new.digest THEN 'same' ELSE 'changed' END"""
    joined = old.withColumnRenamed("state", "old").join(
        new.withColumnRenamed("state", "new"), HOLDING_KEY, "full"
    )
    return joined.select(
        *HOLDING_KEY,
        *aliased_columns(
            effect=effect_expr,
            old_n_legs="coalesce(old.n_legs, 0)",
            new_n_legs="coalesce(new.n_legs, 0)",
        ),
        *aliased_columns(
            **{
                f"{side}_{metric}": f"{side}.{metric}"
                for metric in _METRIC_COLUMNS
                for side in ("old", "new")
            }
        ),
    )
