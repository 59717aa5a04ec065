"""Data quality worklists for input maintainers, covering issues that silently distort the report."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.operators.holdings import attach_ticker
from tradeledger.operators.trades import TRADE_ID
from tradeledger.operators.valuation_checks import with_price_state
from tradeledger.scratch import prepare_lookup, materialize

_DUPLICATE_TRADE_KEY = ["account_id", "ts", "coin", "quote", "side", "qty", "price"]


def find_duplicate_trades(trades: DataFrame) -> DataFrame:
    """Find trades that duplicate another on account, timestamp, coins, side, quantity and price.

    Each duplicate references its original: the first exported trade, or else the first manual
    one. Two legitimate orders can also be identical, so the results need manual review.
    """
    keyed_trades = materialize(
        trades.dropna(subset=_DUPLICATE_TRADE_KEY).select(
            "origin", "seq", *_DUPLICATE_TRADE_KEY
        )
    )
    key_counts = keyed_trades.groupBy(*_DUPLICATE_TRADE_KEY).agg(
        *aliased_columns(first="min(struct(origin, seq))", n_bookings="count(*)")
    )
    duplicates = keyed_trades.join(
        prepare_lookup(key_counts.where("n_bookings > 1")), _DUPLICATE_TRADE_KEY
    )
    return duplicates.where("struct(origin, seq) > first").selectExpr(
        *TRADE_ID,
        *_DUPLICATE_TRADE_KEY[1:],
        "first.origin AS first_origin",
        "first.seq AS first_seq",
        "n_bookings",
    )


def price_worklist(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """List the prices required by ``legs`` but missing from ``prices``, with the coin quantity each leaves unvalued."""
    unpriced_legs = with_price_state(legs, prices).where("state <> 'priced'")
    return unpriced_legs.groupBy(
        "ts", *aliased_columns(coin="price_coin"), "state"
    ).agg(
        *aliased_columns(
            n_legs="count(*)",
            n_accounts="count(DISTINCT account_id)",
            unvalued_qty="sum(abs(qty * if(leg_rank = 1, price, 1)))",
        )
    )


def propose_cross_routes(holdings: DataFrame, market: DataFrame) -> DataFrame:
    """Propose cross routes to price held coins that have no listed or derived USDT pair.

    A coin with no route through a bridge coin gets a single row with a null ``via``.
    """
    held_coins = (
        holdings.where("position > 0")
        .groupBy("coin")
        .agg(*aliased_columns(n_holders="count(*)", position="sum(position)"))
    )
    prices = materialize(market)
    unpriced_coins = attach_ticker(held_coins, prices, "left").where("NOT is_listed")
    traded_pairs = prices.where("NOT is_derived AND current_price > 0")
    bridge_prices = traded_pairs.where("quote = 'USDT'").selectExpr(
        "coin AS via", "current_price AS via_price"
    )
    routes = traded_pairs.selectExpr(
        "coin", "quote AS via", "current_price AS price_in_via"
    ).join(bridge_prices, "via")
    proposed = derive(
        unpriced_coins.join(routes, "coin", "left"),
        quote="'USDT'",
        usdt_price="price_in_via * via_price",
    )
    return proposed.selectExpr(
        "coin",
        "via",
        "quote",
        "n_holders",
        "position",
        "usdt_price",
        "position * usdt_price AS market_value",
    )
