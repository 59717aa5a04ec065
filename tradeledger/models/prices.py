"""Estimate the USD prices that are otherwise entered manually."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, literal, aliased_columns, is_in
from tradeledger.functions.pairs import DOLLAR_QUOTES
from tradeledger.functions.times import epoch_seconds
from tradeledger.operators.orders import split_pairs
from tradeledger.operators.series import as_of_join
from tradeledger.scratch import prepare_lookup, materialize

_BAR_INTERVAL = timedelta(minutes=10)
# Larger log errors are treated as typos and clipped to this bound when calibrating a source.
_MAX_ERROR = 0.15
# Prior for each source's precision: one pseudo-observation with this error.
_PRIOR_ERROR = 0.02
_CALIBRATION_KEYS = ["market", "source", "staleness"]


def _median_price_bars(prices_by_source: dict[str, DataFrame]) -> DataFrame:
    """Aggregate log prices per source, coin and ten-minute bar, using the median to suppress outliers."""
    tagged = (
        derive(df, source=literal(source)) for source, df in prices_by_source.items()
    )
    prices = reduce(DataFrame.unionByName, tagged).where("price > 0")
    bars = prices.groupBy(
        *aliased_columns(market="coin", bar=f"second DIV {_BAR_INTERVAL.seconds}"),
        "source",
    )
    return bars.agg(
        *aliased_columns(
            at="avg(second)", level="percentile_approx(log(price), 0.5, 100)"
        )
    ).drop("bar")


def _interpolate_source_prices(
    keys: DataFrame, prices_by_source: dict[str, DataFrame]
) -> DataFrame:
    """Return one row per key and source, with the source's log price interpolated to the key's timestamp.

    ``staleness`` is the order of magnitude of the variance at that time under a random walk model.
    """
    lookups = derive(
        keys,
        at=f"double({epoch_seconds('ts')})",
        source=f"explode(array({', '.join(map(literal, prices_by_source))}))",
    )
    joined = as_of_join(
        lookups,
        _median_price_bars(prices_by_source),
        ["market", "source"],
        "at",
        "at",
        previous="a",
        following="b",
    )
    with_time_deltas = derive(joined, since="at - a.at", until="b.at - at")
    return with_time_deltas.selectExpr(
        *keys.columns,
        "source",
        "coalesce((a.level * until + b.level * since) / (since + until), a.level, b.level) AS level",
        "floor(log(4, 1 + coalesce(since * until / (since + until), since, until) / 600)) AS staleness",
    )


def estimate_prices(
    prices: DataFrame,
    quotes: DataFrame,
    spot: DataFrame,
    trades: DataFrame,
    cutoff: datetime,
) -> DataFrame:
    """Train on manually entered prices before ``cutoff`` and estimate those at or after it.

    The model fits each source's bias and precision per coin and staleness. An estimate is the
    precision-weighted mean of the bias-corrected source prices, in log space. A coin missing from all
    sources falls back to its last manual price before ``cutoff``, or to one dollar if there is none.
    """
    is_dollar_quote = is_in("quote", DOLLAR_QUOTES)
    prices_by_source = {
        "quote": quotes.selectExpr("coin", "epoch_s AS second", "usd_price AS price"),
        "spot": split_pairs(spot)
        .where(is_dollar_quote)
        .selectExpr("coin", f"{epoch_seconds('snapshot_ts')} AS second", "price"),
        "trade": trades.where(is_dollar_quote).selectExpr(
            "coin", f"{epoch_seconds('ts')} AS second", "price"
        ),
    }
    keys = prices.where("usd_price > 0").selectExpr(
        "ts", "coin", "usd_price AS actual_price", "upper(trim(coin)) AS market"
    )
    interpolated = materialize(_interpolate_source_prices(keys, prices_by_source))

    clipped_error = (
        f"greatest({-_MAX_ERROR}D, least({_MAX_ERROR}D, log(actual_price) - level))"
    )
    training = interpolated.where(f"ts < {literal(cutoff)}")
    calibration = (
        derive(training.where("level IS NOT NULL"), error=clipped_error)
        .groupBy(*_CALIBRATION_KEYS)
        .agg(
            *aliased_columns(
                bias="percentile_approx(error, 0.5, 100) * count(*) / (count(*) + 100)",
                precision=f"(count(*) + 1) / (sum(error * error) + {literal(_PRIOR_ERROR**2)})",
            )
        )
    )
    fallback_prices = training.groupBy("market").agg(
        *aliased_columns(last_price="max(struct(ts, actual_price)).actual_price")
    )

    weighted = derive(
        interpolated.where(f"ts >= {literal(cutoff)}").join(
            prepare_lookup(calibration), _CALIBRATION_KEYS, "left"
        ),
        weight=f"coalesce(precision, pow(4, -staleness) / {literal(_PRIOR_ERROR**2)})",
    )
    estimates = weighted.groupBy(*keys.columns).agg(
        *aliased_columns(
            estimate="exp(sum(weight * (level + coalesce(bias, 0))) / sum(weight))"
        )
    )
    return estimates.join(prepare_lookup(fallback_prices), "market", "left").selectExpr(
        "ts",
        "coin",
        "actual_price",
        "coalesce(estimate, last_price, 1) AS predicted_price",
    )
