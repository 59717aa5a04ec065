"""Data quality checks for price coverage and leg valuation. None of them modifies the ledger."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, literal, aliased_columns
from tradeledger.functions.times import month_start, seconds_between
from tradeledger.operators.legs import LEG_ID, PRICE_COIN
from tradeledger.operators.prices import known_prices
from tradeledger.operators.series import as_of_join
from tradeledger.operators.trades import TRADE_ID
from tradeledger.scratch import prepare_lookup

_PRICE_LOOKUP_KEY = ["ts", "price_coin"]


def filter_legs_requiring_prices(legs: DataFrame) -> DataFrame:
    """Return the legs that need a price lookup, with the ``price_coin`` to look up."""
    return derive(legs.where("leg_rank > 0"), price_coin=PRICE_COIN)


def with_price_state(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the legs that need a price with their lookup key's ``state``, or ``absent`` if the key is missing."""
    states = prices.selectExpr("ts", "coin AS price_coin", "state")
    joined = filter_legs_requiring_prices(legs).join(
        prepare_lookup(states), _PRICE_LOOKUP_KEY, "left"
    )
    return derive(joined, state="coalesce(state, 'absent')")


def price_coverage(legs: DataFrame, prices: DataFrame) -> DataFrame:
    """Count legs by price lookup state, along with missing keys and affected accounts, per coin and month."""
    grouped = with_price_state(legs, prices).groupBy(
        "price_coin", *aliased_columns(month_start=month_start("ts"))
    )
    return grouped.agg(
        *aliased_columns(
            n_legs="count(*)",
            **{
                f"n_{s}": f"count_if(state = '{s}')"
                for s in ("priced", "pending", "conflict", "absent")
            },
            n_missing_keys="count(DISTINCT if(state = 'priced', NULL, ts))",
            n_accounts_affected="count(DISTINCT if(state = 'priced', NULL, account_id))",
        )
    )


def estimate_unpriced_legs(
    legs: DataFrame, prices: DataFrame, max_offset: timedelta
) -> DataFrame:
    """Value legs that have no exact price using the nearest one within ``max_offset``. Ties use the earlier price."""
    price_lookup = known_prices(prices).withColumnRenamed("coin", "price_coin")
    unpriced = filter_legs_requiring_prices(legs).select(
        *LEG_ID, *_PRICE_LOOKUP_KEY, "qty", "price"
    )
    unpriced = unpriced.join(
        prepare_lookup(price_lookup.select(*_PRICE_LOOKUP_KEY)),
        _PRICE_LOOKUP_KEY,
        "left_anti",
    )
    candidates = as_of_join(
        unpriced,
        price_lookup,
        ["price_coin"],
        "ts",
        "ts",
        previous="earlier",
        following="later",
    )
    nearest = derive(
        candidates,
        near="if(earlier IS NULL OR later.ts - ts < ts - earlier.ts, later, earlier)",
    )
    offset = seconds_between("ts", "near.ts")
    estimated = derive(
        derive(
            nearest,
            near=f"if(abs({offset}) <= {literal(max_offset.total_seconds())}, near, NULL)",
        ),
        offset_s=offset,
        est_unit_price="near.usd_price * if(leg_rank = 1, price, 1)",
    )
    return estimated.selectExpr(
        *LEG_ID,
        *_PRICE_LOOKUP_KEY,
        "offset_s",
        "est_unit_price",
        "qty * est_unit_price AS est_total",
    )


def mirror_gaps(legs: DataFrame, tolerance: float) -> DataFrame:
    """Return trades whose two leg values differ by more than the relative ``tolerance``, or with only one leg valued."""
    trades = (
        legs.where("leg_rank = 2 OR quote <> 'USDT'")
        .groupBy(*TRADE_ID)
        .agg(
            *aliased_columns(
                ts="max(ts)",
                pair="max(pair) FILTER (WHERE leg_rank < 2)",
                own_usd="max(usd_total) FILTER (WHERE leg_rank < 2)",
                mirror_usd="max(usd_total) FILTER (WHERE leg_rank = 2)",
            )
        )
    )
    problem_expr = f"""CASE WHEN (own_usd IS NULL) <> (mirror_usd IS NULL) THEN 'one_sided'
        WHEN abs(mirror_usd - own_usd) > {literal(float(tolerance))} * abs(own_usd) THEN 'mismatch' END"""
    checked = derive(
        trades, value_ratio="try_divide(mirror_usd, own_usd)", problem=problem_expr
    )
    return checked.where("problem IS NOT NULL")
