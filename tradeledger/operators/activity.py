"""Trading activity across all accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeledger.functions.expressions import derive, literal, aliased_columns, total
from tradeledger.functions.times import month_label, month_start
from tradeledger.operators.market import latest_spot_prices
from tradeledger.operators.quantiles import exact_quantiles
from tradeledger.scratch import prepare_lookup, materialize

# 2 ** 14 HyperLogLog registers estimate a distinct count with a standard error under 1%.
_SKETCH_BITS = 14


def candle_aggregates(price: str, order_by: str) -> dict[str, str]:
    """Return the OHLC aggregate expressions for ``price``, with rows ordered by the expression ``order_by``."""
    return {
        "open_price": f"min_by({price}, {order_by})",
        "high_price": f"max({price})",
        "low_price": f"min({price})",
        "close_price": f"max_by({price}, {order_by})",
    }


def daily_trade_candles(trades: DataFrame) -> DataFrame:
    """Compute OHLC, volume and VWAP per pair and day. Prices are in the quote coin."""
    daily_groups = trades.where("qty > 0 AND price > 0").groupBy(
        "pair", *aliased_columns(trade_date="date(ts)")
    )
    return daily_groups.agg(
        *aliased_columns(
            n_trades="count(*)",
            n_accounts="count(DISTINCT account_id)",
            **candle_aggregates("price", "struct(ts, line_id)"),
            volume="sum(qty)",
            buy_volume=total("qty", where="side = 'BUY'"),
            vwap="sum(qty * price) / sum(qty)",
        )
    )


def find_price_outliers(trades: DataFrame, factor: float, min_trades: int) -> DataFrame:
    """Return trades priced more than ``factor`` times above or below their pair's exact monthly median."""
    output_columns = ["line_id", "account_id", "ts", "pair", "price"]
    priced_trades = derive(
        materialize(trades.where("price > 0").select(*output_columns)),
        month=month_start("ts"),
    )
    medians = exact_quantiles(
        priced_trades, ["pair", "month"], "price", {"median_price": 0.5}
    )
    with_median = priced_trades.join(
        prepare_lookup(medians.where(f"n >= {literal(min_trades)}")), ["pair", "month"]
    )
    factor_sql = literal(float(factor))
    return with_median.where(
        f"price > median_price * {factor_sql} OR price < median_price / {factor_sql}"
    ).selectExpr(
        *output_columns,
        "median_price",
        "price / median_price AS price_ratio",
        "n AS n_trades",
    )


def with_latest_spot_price(history: DataFrame, spot: DataFrame) -> DataFrame:
    """Join each valued order line to its coin's latest spot price, with no staleness limit."""
    latest_prices = latest_spot_prices(spot).selectExpr(
        "pair AS usdt_pair", "price AS current_price", "snapshot_ts AS priced_at"
    )
    lines = derive(history, usdt_pair="coin || 'USDT'").join(
        prepare_lookup(latest_prices), "usdt_pair", "left"
    )
    return lines.selectExpr(
        *(
            "line_id",
            "account_id",
            "ts",
            "coin",
            "side",
            "qty",
            "usd_unit_price",
            "current_price",
            "priced_at",
        ),
        "qty * current_price AS current_value",
        "try_divide(current_price, usd_unit_price) AS price_ratio",
    )


def estimate_active_traders(trades: DataFrame) -> DataFrame:
    """Estimate distinct accounts per coin by month, year and all time, by merging monthly HLL sketches."""
    monthly_sketches = trades.groupBy(
        "coin", *aliased_columns(month=month_label("ts"))
    ).agg(
        *aliased_columns(
            n_trades="count(*)", sketch=f"hll_sketch_agg(account_id, {_SKETCH_BITS})"
        )
    )
    period_sketches = derive(
        monthly_sketches, period="explode(array(month, left(month, 4), 'all'))"
    )
    return period_sketches.groupBy("coin", "period").agg(
        *aliased_columns(
            n_trades="sum(n_trades)",
            approx_accounts="hll_sketch_estimate(hll_union_agg(sketch))",
        )
    )


def trade_size_quantiles(legs: DataFrame) -> DataFrame:
    """Compute approximate USD trade size quantiles per coin and side, with a rank error of at most 0.05%."""
    trade_legs = legs.where(
        "leg_rank < 2 AND side IN ('BUY', 'SELL') AND usd_total > 0"
    )
    size_stats = trade_legs.groupBy("coin", "side").agg(
        *aliased_columns(
            n_trades="count(*)",
            marks="percentile_approx(usd_total, array(0.5D, 0.9D, 0.99D), 2000)",
            max_usd="max(usd_total)",
        )
    )
    quantile_exprs = (
        "marks[0] AS p50_usd",
        "marks[1] AS p90_usd",
        "marks[2] AS p99_usd",
    )
    return size_stats.selectExpr("coin", "side", "n_trades", *quantile_exprs, "max_usd")


def find_heavy_hitters(orders: DataFrame, share_denominator: int) -> DataFrame:
    """Return the (account, pair) keys with at least ``1 / share_denominator`` of all timestamped order lines.

    Counts are exact because they are partially aggregated before the shuffle and the total must be exact anyway.
    """
    lines = orders.where("ts IS NOT NULL AND pair IS NOT NULL")
    counts = materialize(
        lines.groupBy("account_id", "pair").agg(
            *aliased_columns(approx_lines="count(*)")
        )
    )
    with_total = counts.withColumn(
        "n_all_lines", counts.agg(F.sum("approx_lines")).scalar()
    )
    return with_total.where(
        f"approx_lines * {literal(share_denominator)} >= n_all_lines"
    )
