"""Tests that sketch-based estimates match the exact results within their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.comparison import run_sql
from tradeledger.operators.activity import estimate_active_traders
from tradeledger.plans import activity, portfolio
from tradeledger.plans.sql import with_dependencies


@pytest.fixture(params=["messy", "sf0.1"])
def folder(request, messy, data_dir) -> str:
    return messy if request.param == "messy" else str(data_dir / request.param)


def sorted_values(
    input_dir: str, key_cols: str, value_col: str, from_clause: str
) -> dict[tuple, list]:
    sql = f"SELECT [{key_cols}] AS key, list({value_col} ORDER BY {value_col}) AS members FROM {from_clause} GROUP BY key"
    return {
        tuple(row["key"]): row["members"]
        for row in run_sql(with_dependencies(sql), input_dir).to_pylist()
    }


def test_distinct_traders(spark, folder):
    periods_sql = (
        "unnest([strftime(ts, '%Y-%m'), strftime(ts, '%Y'), 'all']) AS periods(period)"
    )
    exact = sorted_values(
        folder, "coin, period", "account_id", f"executed_trades, {periods_sql}"
    )
    estimates = activity.approx_active_traders(spark, folder).collect()
    assert {(row.coin, row.period): row.n_trades for row in estimates} == {
        key: len(ids) for key, ids in exact.items()
    }
    for row in estimates:
        assert row.approx_accounts == pytest.approx(
            len(set(exact[row.coin, row.period])), rel=0.03, abs=1
        )


def test_distinct_traders_when_cardinality_exceeds_sketch_size(spark):
    trades = spark.range(900_000).selectExpr(
        "id % 300007 AS account_id",
        "'A' AS coin",
        "make_timestamp_ntz(2023, 1 + id % 12, 1, 0, 0, 0) AS ts",
    )
    estimates = dict(
        estimate_active_traders(trades).select("period", "approx_accounts").collect()
    )
    expected_by_month = {f"2023-{month:02d}": 75_000 for month in range(1, 13)}
    assert estimates == pytest.approx(
        {**expected_by_month, "2023": 300_007, "all": 300_007}, rel=0.03
    )


def test_trade_size_quantiles(spark, folder):
    from_clause = "value_trades_usd WHERE side IN ('BUY', 'SELL') AND usd_total > 0"
    exact = sorted_values(folder, "coin, side", "usd_total", from_clause)
    estimates = activity.approx_trade_size_quantiles(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        sizes = exact[row.coin, row.side]
        assert (row.n_trades, row.max_usd) == (len(sizes), sizes[-1])
        for quantile, size in (
            (0.5, row.p50_usd),
            (0.9, row.p90_usd),
            (0.99, row.p99_usd),
        ):
            min_rank = bisect_left(sizes, size) + 1
            max_rank = bisect_right(sizes, size)
            tolerance = 0.002 * len(sizes) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sizes)
                <= max_rank + tolerance
            )


def test_return_percentiles(spark, folder):
    exact = sorted_values(
        folder,
        "coin",
        "unrealized_pct",
        "active_holdings WHERE unrealized_pct IS NOT NULL",
    )
    estimates = (
        portfolio.approx_return_percentiles(spark, folder)
        .orderBy("coin", "unrealized_pct")
        .collect()
    )
    assert len(estimates) == sum(map(len, exact.values()))
    assert estimates == sorted(estimates, key=lambda row: (row.coin, row.percentile))
    for row in estimates:
        returns = exact[(row.coin,)]
        n_below = bisect_left(returns, row.unrealized_pct - 1e-6)
        n_at_or_below = bisect_right(returns, row.unrealized_pct + 1e-6)
        assert row.n_holders == len(returns)
        assert (
            100 * n_below / len(returns) - 1
            <= row.percentile
            <= 100 * n_at_or_below / len(returns) + 1
        )
