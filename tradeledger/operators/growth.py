"""Money-weighted return: the annual growth factor that compounds an account's deposits to its end value."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, literal, aliased_columns
from tradeledger.functions.times import micros, micros_between

_YEAR = timedelta(days=365)
_LOG_MAX_GROWTH = math.log(100)
_BISECTIONS = 56
# Within a quarter, rate * age is within 0.58 of its midpoint value, so 15 Taylor terms reach double precision.
_QUARTER_IN_YEARS = 0.25
_TAYLOR_TERMS = 15


def _future_value_expr(rate: str) -> str:
    """Return SQL for the future value of the deposits in ``quarters`` at a continuously compounded annual ``rate``."""
    taylor_series = "0D"
    for power in reversed(range(_TAYLOR_TERMS)):
        taylor_series = f"(quarter.m{power} + {rate} * {taylor_series})"
    return f"aggregate(quarters, 0D, (value, quarter) -> value + exp({rate} * quarter.middle) * {taylor_series})"


def money_weighted_returns(
    deposits: DataFrame, overview: DataFrame, valued_at: datetime
) -> DataFrame:
    """Compute the annual growth factor per account with deposits, or null if no solution lies in [0.01, 100].

    Deposits are bucketed by age into quarters and aggregated into Taylor series coefficients. This takes
    one pass and yields a fixed number of values per account and quarter, regardless of deposit count.
    The rate is then found by bisection using those coefficients.
    """
    valid_deposits = deposits.where(f"usdt_amount > 0 AND ts < {literal(valued_at)}")
    with_age = derive(
        valid_deposits,
        age=f"{micros_between('ts', literal(valued_at))} / {micros(_YEAR)}",
    )
    with_age = derive(
        with_age,
        middle=f"(floor(age / {_QUARTER_IN_YEARS}D) + 0.5D) * {_QUARTER_IN_YEARS}D",
    )
    coefficients = {
        f"m{power}": f"sum(usdt_amount * pow(age - middle, {power})) / {math.factorial(power)}"
        for power in range(_TAYLOR_TERMS)
    }
    quarters = with_age.groupBy("account_id", "middle").agg(
        *aliased_columns(n="count(*)", **coefficients)
    )
    accounts = quarters.groupBy("account_id").agg(
        *aliased_columns(
            n_deposits="sum(n)",
            paid_in="sum(m0)",
            quarters=f"collect_list((middle, {', '.join(coefficients)}))",
        )
    )
    pnl = overview.select("account_id", "realized_pnl", "unrealized_pnl")
    valued = derive(
        accounts.join(pnl, "account_id"),
        end_value="paid_in + realized_pnl + unrealized_pnl",
    )

    max_rate = literal(_LOG_MAX_GROWTH)
    rate_expr = f"""aggregate(sequence(1, {_BISECTIONS}), 0D, (rate, step) ->
        rate + sign(end_value - {_future_value_expr('rate')}) * {max_rate} / shiftleft(1L, step))"""
    in_range = f"{_future_value_expr(f'(-{max_rate})')} <= end_value AND end_value <= {_future_value_expr(max_rate)}"
    return derive(
        valued, annual_growth=f"if({in_range}, exp({rate_expr}), NULL)"
    ).select("account_id", "n_deposits", "paid_in", "end_value", "annual_growth")
