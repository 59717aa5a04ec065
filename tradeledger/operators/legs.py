"""Expand trades into USD-valued legs: a primary leg, and a mirror leg for the implied quote-coin trade."""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    is_in,
    struct_expr,
)
from tradeledger.functions.pairs import DOLLAR_QUOTES
from tradeledger.operators.prices import known_prices
from tradeledger.operators.trades import TRADE_ID
from tradeledger.scratch import is_broadcastable, prepare_lookup

# Quotes treated as cash. Any other quote, even USD, is tracked as a holding and gets a mirror leg.
CASH_QUOTES = ("USDT",)

# ``leg_rank`` is 0 for a trade quoted in dollars, 1 for any other trade and 2 for a mirror leg.
LEG_ID = (*TRADE_ID, "leg_rank")
LEG_ORDER = ("ts", "leg_rank", "origin <> 'manual'", "seq")
LEG_COLUMNS = (
    *LEG_ID,
    "ts",
    "pair",
    "coin",
    "quote",
    "side",
    "qty",
    "price",
    "usd_unit_price",
    "usd_total",
)
# Coin join key for the USD price lookup; null if the leg needs no lookup.
PRICE_COIN = "CASE leg_rank WHEN 1 THEN quote WHEN 2 THEN coin END"

_MIRROR_LEG_EXPRS = {
    "leg_rank": "2",
    "ts": "ts - INTERVAL 1 SECOND",
    "pair": "quote || 'USDT'",
    "coin": "quote",
    "quote": "'USDT'",
    "side": "if(side = 'SELL', 'BUY', 'SELL')",
    "qty": "total",
    "price": "double(NULL)",
}


def _primary_leg_exprs(usd_quotes: Iterable[str]) -> dict[str, str]:
    return {
        **{name: name for name in _MIRROR_LEG_EXPRS},
        "leg_rank": f"if({is_in('quote', usd_quotes)}, 0, 1)",
    }


def _shared_columns(trades: DataFrame) -> list[str]:
    return [
        column
        for column in trades.columns
        if column not in (*_MIRROR_LEG_EXPRS, "filled", "total")
    ]


def mirror_legs(
    trades: DataFrame, cash_quotes: Iterable[str] = CASH_QUOTES
) -> DataFrame:
    """Return unvalued mirror legs. For example, buying ADA with ETH implies selling ETH one second earlier."""
    non_cash_trades = trades.where(f"NOT {is_in('quote', cash_quotes)}")
    return non_cash_trades.select(
        *_shared_columns(trades), *aliased_columns(**_MIRROR_LEG_EXPRS)
    )


def expand_legs(
    trades: DataFrame,
    usd_quotes: Iterable[str] = DOLLAR_QUOTES,
    cash_quotes: Iterable[str] = CASH_QUOTES,
) -> DataFrame:
    """Explode trades into unvalued primary and mirror legs in a single pass."""
    primary_struct, mirror_struct = (
        struct_expr(f"{sql} AS {name}" for name, sql in leg_exprs.items())
        for leg_exprs in (_primary_leg_exprs(usd_quotes), _MIRROR_LEG_EXPRS)
    )
    legs_array = f"if({is_in('quote', cash_quotes)}, array({primary_struct}), array({primary_struct}, {mirror_struct}))"
    return trades.selectExpr(*_shared_columns(trades), f"inline_outer({legs_array})")


def _build_rate_lookup(prices: DataFrame) -> DataFrame:
    return prepare_lookup(
        known_prices(prices).selectExpr("ts", "coin AS price_coin", "usd_price")
    )


def _add_usd_values(legs: DataFrame, rates: DataFrame | None) -> DataFrame:
    """Add ``usd_unit_price`` and ``usd_total``. ``rates`` may be None if all legs are quoted in dollars."""
    if rates is None:
        with_rates = derive(legs, usd_price="double(NULL)")
    else:
        with_rates = derive(legs, price_coin=PRICE_COIN).join(
            rates, ["ts", "price_coin"], "left"
        )
    valued = derive(
        with_rates,
        price="if(leg_rank = 2, usd_price, price)",
        usd_unit_price="CASE leg_rank WHEN 0 THEN price WHEN 1 THEN price * usd_price ELSE usd_price END",
    )
    return valued.selectExpr(
        *legs.columns, "usd_unit_price", "qty * usd_unit_price AS usd_total"
    )


def trade_legs(
    trades: DataFrame, prices: DataFrame, usd_quotes: Collection[str] = DOLLAR_QUOTES
) -> DataFrame:
    """Expand ``trades`` into legs and value each at the USD price for its exact timestamp.

    Legs without a matching price are kept with null values so the gap is visible in the ledger. If the
    price lookup is too large to broadcast, cash trades (the majority) bypass the shuffle join.
    ``trades`` is then scanned twice, so it should be cheap to recompute.
    """
    rates = _build_rate_lookup(prices)
    if is_broadcastable(rates):
        return _add_usd_values(expand_legs(trades, usd_quotes), rates)
    is_cash = is_in("quote", (quote for quote in CASH_QUOTES if quote in usd_quotes))
    cash_legs, non_cash_legs = (
        expand_legs(trades.where(predicate), usd_quotes)
        for predicate in (is_cash, f"{is_cash} IS NOT TRUE")
    )
    return _add_usd_values(cash_legs, None).unionByName(
        _add_usd_values(non_cash_legs, rates)
    )


def revalue_legs(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Recompute the USD values of previously valued legs using ``prices``."""
    return _add_usd_values(
        legs.drop("usd_unit_price", "usd_total"), _build_rate_lookup(prices)
    )


def filter_required_price_lines(raw_prices: DataFrame, legs: DataFrame) -> DataFrame:
    """Filter raw price rows to those required by ``legs``, matching on string keys before any parsing."""
    join_keys = (
        legs.where("leg_rank > 0")
        .select(*aliased_columns(date_utc="string(ts)", transaction_coin=PRICE_COIN))
        .distinct()
    )
    min_ts, max_ts = map(
        literal, join_keys.selectExpr("min(date_utc)", "max(date_utc)").first()
    )
    return raw_prices.where(f"date_utc >= {min_ts} AND date_utc <= {max_ts}").join(
        prepare_lookup(join_keys), join_keys.columns, "left_semi"
    )


def value_trades_usd(
    trades: DataFrame, prices: DataFrame, usd_quotes: Iterable[str] = DOLLAR_QUOTES
) -> DataFrame:
    """Return the primary leg of each trade, valued in USD."""
    return _add_usd_values(
        trades.select(
            *_shared_columns(trades), *aliased_columns(**_primary_leg_exprs(usd_quotes))
        ),
        _build_rate_lookup(prices),
    )


def value_mirror_legs(mirrors: DataFrame, prices: DataFrame) -> DataFrame:
    """Value mirror legs in USD at their own timestamp, one second before the trade."""
    return _add_usd_values(mirrors, _build_rate_lookup(prices))


def union_legs(valued_trades: DataFrame, valued_mirrors: DataFrame) -> DataFrame:
    """Union primary and mirror legs that were valued separately, for example from different price tables."""
    return derive(valued_trades.unionByName(valued_mirrors), is_mirror="leg_rank = 2")
