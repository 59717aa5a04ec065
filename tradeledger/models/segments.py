"""Segment accounts by trading style."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import literal, aliased_columns, is_in
from tradeledger.functions.pairs import DOLLAR_QUOTES
from tradeledger.models.fitting import assign_clusters, with_features
from tradeledger.scratch import materialize

_FEATURES = (
    "sell_share",
    "cross_share",
    "log(n_trades)",
    "log(n_coins)",
    "log(n_trades / n_days)",
)


def build_trading_profiles(trades: DataFrame) -> DataFrame:
    """Compute each account's trade, coin and active-day counts, and its shares of sales and coin-quoted trades."""
    return trades.groupBy("account_id").agg(
        *aliased_columns(
            n_trades="count(*)",
            n_coins="count(DISTINCT coin)",
            n_days="count(DISTINCT date(ts))",
            sell_share="count_if(side = 'SELL') / count(*)",
            cross_share=f"count_if(NOT {is_in('quote', DOLLAR_QUOTES)}) / count(*)",
        )
    )


def segment_accounts(trades: DataFrame, n_segments: int) -> DataFrame:
    """Return each account's profile with a ``segment`` assigned by k-means on the standardized features."""
    profiles = materialize(build_trading_profiles(trades))
    feature_stats = profiles.selectExpr(
        *(f"struct(avg({f}), stddev_pop({f}))" for f in _FEATURES)
    ).first()
    standardized = [
        f"({feature} - {literal(mean)}) / {literal(stddev)}" if stddev else "0"
        for feature, (mean, stddev) in zip(_FEATURES, feature_stats)
    ]
    return assign_clusters(
        with_features(profiles, standardized), n_segments, "segment", starts=4
    )
