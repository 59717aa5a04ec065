"""Historical coin and pair metrics computed from market snapshots."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    struct_expr,
)
from tradeledger.functions.pairs import KNOWN_QUOTES
from tradeledger.operators.activity import candle_aggregates
from tradeledger.operators.market import SNAPSHOT_KEY, SNAPSHOT_ORDER
from tradeledger.operators.orders import split_pairs
from tradeledger.operators.timeline import RunningAggregate, Timeline
from tradeledger.scratch import prepare_lookup, materialize

_TRADED_IN_USDT = "quote = 'USDT' AND current_price > 0"


def daily_coin_prices(ticker: DataFrame) -> DataFrame:
    """Compute each coin's daily USDT candle, return since the previous calendar day and 30-day volatility."""
    candles = (
        ticker.where(_TRADED_IN_USDT)
        .groupBy("coin", *aliased_columns(price_date="date(snapshot_ts)"))
        .agg(
            *aliased_columns(
                n_snapshots="count(*)",
                **candle_aggregates("current_price", struct_expr(SNAPSHOT_ORDER)),
            )
        )
    )
    window_prefix = "PARTITION BY coin ORDER BY price_date RANGE BETWEEN"
    previous_close = (
        f"max(close_price) OVER ({window_prefix} 1 PRECEDING AND 1 PRECEDING)"
    )
    returns = derive(candles, return_pct=f"100 * (close_price / {previous_close} - 1)")
    return derive(
        returns,
        volatility_pct=f"stddev(return_pct) OVER ({window_prefix} 29 PRECEDING AND CURRENT ROW)",
    )


def top_movers(closing_rows: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` gainers and ``top_n`` losers in each day's closing snapshot."""
    movers = derive(
        closing_rows.where(f"{_TRADED_IN_USDT} AND change_24h_pct <> 0"),
        price_date="date(snapshot_ts)",
        direction="if(change_24h_pct > 0, 'up', 'down')",
    )
    rank = "row_number() OVER (PARTITION BY price_date, direction ORDER BY abs(change_24h_pct) DESC, coin)"
    ranked = derive(movers, move_rank=rank).where(f"move_rank <= {literal(top_n)}")
    return ranked.select(
        "price_date",
        "direction",
        "move_rank",
        "coin",
        "change_24h_pct",
        "current_price",
    )


def listing_spans(ticker: DataFrame) -> DataFrame:
    """Return each span of consecutive snapshots in which a pair was listed and not halted (priced at 0)."""
    rows = materialize(
        ticker.selectExpr(*SNAPSHOT_KEY, "pair", "NOT current_price <=> 0 AS is_live")
    )
    numbered_snapshots = (
        Timeline.of(rows.select(*SNAPSHOT_KEY).distinct(), [], SNAPSHOT_ORDER)
        .scan(
            number=RunningAggregate("count", "1"),
            n_later=RunningAggregate("count", "1", "after"),
        )
        .frame()
        .selectExpr("snapshot_id", "number", "n_later = 0 AS is_last")
    )
    live_rows = (
        rows.where("is_live")
        .join(prepare_lookup(numbered_snapshots), "snapshot_id")
        .drop("snapshot_id", "is_live")
    )
    spans = (
        Timeline.of(live_rows, ["pair"], ["number"])
        .scan(previous=RunningAggregate("max", "number", "before"))
        .scan(span_no=RunningAggregate("count", "if(previous = number - 1, NULL, 1)"))
        .frame()
    )
    return spans.groupBy("pair", "span_no").agg(
        *aliased_columns(
            first_ts="min(snapshot_ts)",
            last_ts="max(snapshot_ts)",
            n_snapshots="count(*)",
            is_current="bool_or(is_last)",
        )
    )


def cross_rate_gaps(ticker: DataFrame) -> DataFrame:
    """Compute the percentage gap between the cross rate and the listed USDT price per coin, bridge coin and day.

    All three pairs of a currency triangle come from one payload, so one shuffle by snapshot serves both lookups.
    """
    rows = ticker.where("quote IS NOT NULL AND current_price > 0").repartition(
        "snapshot_id"
    )
    usdt_price_template = "max(if(quote = 'USDT', current_price, NULL)) OVER (PARTITION BY snapshot_id, {})"
    with_usdt_prices = derive(
        rows,
        listed=usdt_price_template.format("coin"),
        bridge=usdt_price_template.format("if(quote = 'USDT', coin, quote)"),
    )
    gaps = derive(
        with_usdt_prices, gap="100 * abs(current_price * bridge - listed) / listed"
    )
    return (
        gaps.where("quote <> 'USDT' AND gap IS NOT NULL")
        .groupBy("coin", *aliased_columns(via="quote", price_date="date(snapshot_ts)"))
        .agg(
            *aliased_columns(
                n_snapshots="count(*)", mean_gap_pct="avg(gap)", max_gap_pct="max(gap)"
            )
        )
    )


def pair_directory(
    orders: DataFrame, ticker: DataFrame, extra_quotes: Iterable[str]
) -> DataFrame:
    """Return every pair ever ordered or listed, split by the known quotes both with and without ``extra_quotes``."""
    order_pairs = orders.where("ts IS NOT NULL AND pair IS NOT NULL").selectExpr(
        "pair", "true AS is_order"
    )
    pairs = (
        order_pairs.unionByName(ticker.selectExpr("pair", "false AS is_order"))
        .groupBy("pair")
        .agg(
            *aliased_columns(
                n_lines="count_if(is_order)", n_snapshots="count_if(NOT is_order)"
            )
        )
    )
    extended_split = split_pairs(pairs, [*KNOWN_QUOTES, *extra_quotes])
    both_splits = split_pairs(
        extended_split.withColumnsRenamed({"coin": "wide_coin", "quote": "wide_quote"})
    )
    return both_splits.selectExpr(
        *("pair", "coin", "quote", "wide_coin", "wide_quote"),
        "(quote <> wide_quote) IS TRUE AS is_missplit",
        *("n_lines", "n_snapshots"),
    )


def multi_hop_rates(ticker: DataFrame, extra_quotes: Iterable[str]) -> DataFrame:
    """Compute the USDT price of every coin reachable from USDT in a snapshot, using the fewest pairs possible.

    This is a breadth-first search over all snapshots at once. Each iteration keeps only the edges into
    coins that are still unpriced, so the joins are small after the first iteration.
    """
    pairs = split_pairs(
        ticker.where("current_price > 0"), [*KNOWN_QUOTES, *extra_quotes]
    ).where("coin <> ''")
    edges = materialize(
        pairs.select("snapshot_id", "coin", "quote", "current_price")
    ).selectExpr(
        "snapshot_id",
        "current_price",
        "stack(2, coin, quote, false, quote, coin, true) AS (coin, via, is_inverse)",
    )
    root_columns = {
        "coin": "'USDT'",
        "usdt_price": "1D",
        "n_hops": "0",
        "via": "string(NULL)",
    }
    levels = [derive(edges.select("snapshot_id").distinct(), **root_columns)]
    edges = edges.where("coin <> 'USDT'")
    candidates = derive(edges.where("via = 'USDT'"), via_price="1D")
    edges = edges.where("via <> 'USDT'")
    while True:
        price = "if(is_inverse, via_price / current_price, via_price * current_price)"
        best_routes = candidates.groupBy("snapshot_id", "coin").agg(
            *aliased_columns(
                best=f"min(struct(via, is_inverse, {price} AS usdt_price))"
            )
        )
        reached = materialize(
            best_routes.selectExpr(
                "snapshot_id",
                "coin",
                "best.usdt_price",
                f"{len(levels)} AS n_hops",
                "best.via",
            )
        )
        if reached.isEmpty():
            return reduce(DataFrame.unionByName, levels)
        levels.append(reached)
        edges = materialize(edges.join(reached, ["snapshot_id", "coin"], "left_anti"))
        frontier = reached.selectExpr(
            "snapshot_id", "coin AS via", "usdt_price AS via_price"
        )
        candidates = edges.join(frontier, ["snapshot_id", "via"])
