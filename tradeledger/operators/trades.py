"""Adjustments to executed trades: manual trades and token swaps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.cells import parse_day_first_timestamp, finite_or_null
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    aliased_columns,
)
from tradeledger.operators.orders import TRADE_VALUE_COLUMNS
from tradeledger.scratch import prepare_lookup, materialize

TRADE_ID = ("account_id", "origin", "seq")

_MANUAL_REJECTION_REASON = """CASE WHEN ts IS NULL THEN 'bad_time'
                         WHEN coin IS NULL THEN 'no_coin'
                         WHEN quote IS NULL THEN 'no_quote' END"""


def _validate_manual_trades(manual_trades: DataFrame) -> DataFrame:
    return derive(
        with_columns_evaluated_once(
            manual_trades, ts=parse_day_first_timestamp("date_text")
        ),
        reason=_MANUAL_REJECTION_REASON,
    )


def find_invalid_manual_trades(manual_trades: DataFrame) -> DataFrame:
    """Return manual trades that lack a parseable timestamp, a coin or a quote, with the rejection reason."""
    return _validate_manual_trades(manual_trades).where("reason IS NOT NULL").drop("ts")


def assign_export_trade_ids(trades: DataFrame) -> DataFrame:
    """Give exported trades the ID columns shared by all ledger trades: ``origin`` and ``seq``."""
    return derive(trades.withColumnRenamed("line_id", "seq"), origin="'export'")


def append_manual_trades(trades: DataFrame, manual_trades: DataFrame) -> DataFrame:
    """Union executed trades with valid manual trades. A missing manual total defaults to ``qty * price``."""
    valid_manual = derive(
        _validate_manual_trades(manual_trades).where("reason IS NULL"),
        origin="'manual'",
        seq="entry_id",
        **{name: finite_or_null(name) for name in ("qty", "price", "filled", "total")},
    )
    valid_manual = derive(valid_manual, total="coalesce(total, bround(qty * price, 5))")
    return valid_manual.select(*TRADE_ID, *TRADE_VALUE_COLUMNS).unionByName(
        assign_export_trade_ids(trades), allowMissingColumns=True
    )


def filter_valid_rules(rules: DataFrame) -> DataFrame:
    """Return the swap rules with a finite, positive ratio."""
    return rules.where(f"{finite_or_null('ratio')} > 0")


def redenominate(trades: DataFrame, rules: DataFrame) -> DataFrame:
    """Convert trades of a swapped token to its new coin, regardless of trade date, preserving ``qty * price``.

    Only the base coin is converted, and chained swaps are not followed.
    """
    swaps = prepare_lookup(
        filter_valid_rules(rules).withColumnRenamed("old_coin", "coin")
    )
    swapped = derive(
        trades.join(swaps, "coin", "left"),
        qty="qty / coalesce(ratio, 1)",
        filled="filled / coalesce(ratio, 1)",
        price="price * coalesce(ratio, 1)",
        coin="coalesce(new_coin, coin)",
        pair="coalesce(new_coin || quote, pair)",
    )
    return swapped.select(*trades.columns)


def resolve_swap_chains(rules: DataFrame) -> DataFrame:
    """Resolve each ``old_coin`` to its final coin, with the cumulative ``ratio``, ``n_swaps`` and ``is_cyclic``.

    Uses pointer jumping: each self-join doubles the number of swaps followed. A chain with more
    swaps than there are rules has entered a cycle, and its ``new_coin`` lies on that cycle.
    """
    chains = derive(filter_valid_rules(rules), n_swaps="1L")
    n_rules = chains.count()
    for _ in range(n_rules.bit_length()):
        next_hops = chains.selectExpr(
            "old_coin AS new_coin", "struct(new_coin, ratio, n_swaps) AS onward"
        )
        extended = chains.join(next_hops, "new_coin", "left").selectExpr(
            "old_coin",
            "coalesce(onward.new_coin, new_coin) AS new_coin",
            "ratio * coalesce(onward.ratio, 1) AS ratio",
            "n_swaps + coalesce(onward.n_swaps, 0) AS n_swaps",
        )
        chains = materialize(extended)
    return derive(chains, is_cyclic=f"n_swaps > {n_rules}")


def find_cyclic_rules(rules: DataFrame, chains: DataFrame) -> DataFrame:
    """Return the rules that form a cycle, excluding those that only lead into one."""
    return rules.join(
        chains.where("is_cyclic").selectExpr("new_coin AS old_coin"),
        "old_coin",
        "left_semi",
    )


def apply_swap_chains(trades: DataFrame, chains: DataFrame) -> DataFrame:
    """Convert unswapped trades to the final coin of their swap chain. Cyclic chains are not applied."""
    chain_lookup = chains.selectExpr(
        "old_coin AS coin",
        "is_cyclic",
        "if(is_cyclic, NULL, struct(new_coin, ratio, n_swaps)) AS chain",
    )
    return trades.join(prepare_lookup(chain_lookup), "coin", "left").select(
        *TRADE_ID,
        *aliased_columns(
            traded_coin="coin",
            final_coin="coalesce(chain.new_coin, coin)",
            n_swaps="int(coalesce(chain.n_swaps, 0))",
            qty="try_divide(qty, coalesce(chain.ratio, 1))",
            price="price * coalesce(chain.ratio, 1)",
            is_cyclic="is_cyclic IS TRUE",
        ),
    )
