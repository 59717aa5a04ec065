"""Correlations of daily returns, computed in tiles of the coin-by-coin matrix."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive
from tradeledger.operators.tiles import assign_to_tiles, get_tile_partition_count
from tradeledger.scratch import materialize
from tradeledger.workers import register_pickle_by_value

register_pickle_by_value(__name__)

MIN_COMMON_DAYS = 3
_MIN_COINS_PER_BLOCK = 16
_CONSTANT_SERIES_TOLERANCE = 1e-6
_COLUMNS = ["coin_a", "coin_b", "n_days", "correlation"]


def _center_and_normalize(series: np.ndarray) -> np.ndarray:
    """Mean-center each row and scale it to unit L2 norm. Constant rows become all NaN."""
    deviations = np.nan_to_num(series - np.nanmean(series, axis=1, keepdims=True))
    is_constant = (
        np.nanmax(series, axis=1) - np.nanmin(series, axis=1)
        <= _CONSTANT_SERIES_TOLERANCE
    )
    return (
        deviations
        / np.where(is_constant, np.nan, np.linalg.norm(deviations, axis=1))[:, None]
    )


def _tile_correlations(tile: pd.DataFrame) -> pd.DataFrame:
    """Compute pairwise correlations between two blocks of coins, or within one block for a diagonal tile."""
    pivoted = tile.pivot(
        index=["coin", "block"], columns="price_date", values="return_pct"
    ).sort_index()
    coins, blocks = (
        pivoted.index.get_level_values(level).to_numpy() for level in ("coin", "block")
    )
    returns = pivoted.to_numpy()
    is_diagonal = tile["low"].iat[0] == tile["high"].iat[0]
    results = []
    for i, coin in enumerate(coins):
        overlap_mask = ~np.isnan(returns) & ~np.isnan(returns[i])
        n_days = overlap_mask.sum(axis=1)
        pair_mask = (n_days >= MIN_COMMON_DAYS) & (is_diagonal | (blocks != blocks[i]))
        pair_mask[: i + 1] = False
        returns_a, returns_b = (
            np.where(overlap_mask[pair_mask], r, np.nan)
            for r in (returns[i], returns[pair_mask])
        )
        correlation = np.clip(
            (_center_and_normalize(returns_a) * _center_and_normalize(returns_b)).sum(
                axis=1
            ),
            -1,
            1,
        )
        results.append(
            (
                np.full(len(returns_a), coin, object),
                coins[pair_mask],
                n_days[pair_mask],
                correlation,
            )
        )
    return pd.DataFrame(dict(zip(_COLUMNS, map(np.concatenate, zip(*results)))))


def return_correlations(
    daily_prices: DataFrame, coins_per_block: int = 256
) -> DataFrame:
    """Compute the Pearson correlation for each pair of coins over the days on which both have a return.

    A self-join on date would produce a row per coin pair and day. Instead, each task receives the series
    of two blocks of coins and computes their correlations locally, so only the output is quadratic. Blocks
    are smaller than ``coins_per_block`` when needed to give every partition a tile.
    """
    returns = materialize(
        daily_prices.where("return_pct IS NOT NULL").select(
            "coin", "price_date", "return_pct"
        )
    )
    n_coins = returns.select("coin").distinct().count()
    blocks_for_parallelism = min(
        math.ceil(math.sqrt(2 * get_tile_partition_count(returns))),
        n_coins // _MIN_COINS_PER_BLOCK,
    )
    n_blocks = max(1, math.ceil(n_coins / coins_per_block), blocks_for_parallelism)
    tiles = assign_to_tiles(derive(returns, n_blocks=str(n_blocks)), "coin").groupBy(
        "low", "high"
    )
    return tiles.applyInPandas(
        _tile_correlations,
        "coin_a string, coin_b string, n_days bigint, correlation double",
    )
