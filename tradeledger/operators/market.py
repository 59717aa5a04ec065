"""Current prices from full-market ticker snapshots, cross rates and single-pair spot responses."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tradeledger.functions.cells import number
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    aliased_columns,
    is_in,
)
from tradeledger.functions.payloads import json_string, parse_strict_json
from tradeledger.functions.times import interval
from tradeledger.operators.orders import split_pairs

SNAPSHOT_KEY = ("snapshot_id", "snapshot_ts")
SNAPSHOT_ORDER = ("snapshot_ts", "snapshot_id")
MARKET_COLUMNS = (
    *("pair", "coin", "quote"),
    *("current_price", "change_24h_pct", "compound_change_pct", "is_derived"),
)

_SPOT_COLUMNS = ("fetch_id", "snapshot_ts", "pair", "price")
_TICKER_SCHEMA = (
    "array<struct<symbol: variant, priceChangePercent: string, lastPrice: string>>"
)
_IS_ARRAY_OF_OBJECTS = "forall(entries, entry -> entry IS NOT NULL) IS TRUE"
# Number of latest payloads to parse on each search pass. None parses them all.
_SEARCH_DEPTHS = (4, 256, None)


class MissingPriceError(LookupError):
    """Raised when a job requires a current price but the raw responses contain no valid one."""


def _parse_entries(payloads: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        payloads, entries=parse_strict_json("payload", _TICKER_SCHEMA)
    )


def find_invalid_snapshots(payloads: DataFrame) -> DataFrame:
    """Return ticker payloads that are not a well-formed JSON array of objects."""
    return (
        _parse_entries(payloads).where(f"NOT ({_IS_ARRAY_OF_OBJECTS})").drop("entries")
    )


def parse_ticker_snapshots(payloads: DataFrame) -> DataFrame:
    """Parse payloads into one row per snapshot and pair without a shuffle, keeping the last entry per symbol."""
    sorted_entries_expr = f"""sort_array(transform(entries, (entry, place) -> struct(
        {json_string('entry.symbol')} AS pair, place AS place,
        entry.priceChangePercent AS change, entry.lastPrice AS price)))"""
    deduplicated_entries_expr = """filter(listed, (entry, i) ->
        entry.pair IS NOT NULL AND NOT entry.pair <=> get(listed, i + 1).pair)"""
    snapshots = with_columns_evaluated_once(
        _parse_entries(payloads).where(_IS_ARRAY_OF_OBJECTS), listed=sorted_entries_expr
    )
    entries = snapshots.selectExpr(
        *SNAPSHOT_KEY, f"inline({deduplicated_entries_expr})"
    )
    typed = with_columns_evaluated_once(
        entries, change_24h_pct=number("change"), current_price=number("price")
    )
    return split_pairs(typed).select(
        *SNAPSHOT_KEY, "pair", "change_24h_pct", "current_price", "coin", "quote"
    )


def _get_latest_snapshot_ids(
    payloads: DataFrame, limit: int, each_day: bool
) -> list[int]:
    """Return the latest ``limit`` snapshot IDs, overall or per day, without reading the payload column."""
    if each_day:
        recency_rank_expr = "row_number() OVER (PARTITION BY date(snapshot_ts) ORDER BY snapshot_ts DESC, snapshot_id DESC)"
        latest = derive(payloads, age=recency_rank_expr).where(f"age <= {limit}")
    else:
        latest = payloads.orderBy(*SNAPSHOT_ORDER, ascending=False).limit(limit)
    return [row.snapshot_id for row in latest.select("snapshot_id").collect()]


def get_closing_snapshot_ids(
    payloads: DataFrame, each_day: bool = False
) -> dict[date, int]:
    """Return the ID of the latest valid snapshot with at least one pair, overall or per day, keyed by date.

    Only the latest few payloads are parsed unless none of them is usable. The result has at
    most one entry per calendar day.
    """
    payloads = derive(payloads, period="date(snapshot_ts)" if each_day else "'ever'")
    has_pairs = f"{_IS_ARRAY_OF_OBJECTS} AND exists(entries, e -> {json_string('e.symbol')} IS NOT NULL)"
    latest_valid_expr = (
        f"max(struct(snapshot_ts, snapshot_id)) FILTER (WHERE {has_pairs})"
    )
    ids_by_date: dict[date, int] = {}
    for depth in _SEARCH_DEPTHS:
        candidates = (
            payloads.where(
                is_in(
                    "snapshot_id", _get_latest_snapshot_ids(payloads, depth, each_day)
                )
            )
            if depth
            else payloads
        )
        period_results = (
            _parse_entries(candidates)
            .groupBy("period")
            .agg(*aliased_columns(last=latest_valid_expr, n="count(*)"))
            .collect()
        )
        ids_by_date.update(
            {
                row.last.snapshot_ts.date(): row.last.snapshot_id
                for row in period_results
                if row.last
            }
        )
        unresolved_periods = [
            row.period for row in period_results if not row.last and row.n == depth
        ]
        if not unresolved_periods:
            break
        payloads = payloads.where(is_in("period", unresolved_periods))
    return ids_by_date


def parse_selected_snapshots(
    payloads: DataFrame, snapshot_ids: Iterable[int]
) -> DataFrame:
    """Parse only the snapshots in ``snapshot_ids``. The filter is pushed down to the scan."""
    return parse_ticker_snapshots(payloads.where(is_in("snapshot_id", snapshot_ids)))


def cross_rates(
    ticker: DataFrame, routes: DataFrame, per: Sequence[str] = ()
) -> DataFrame:
    """Return listed pairs plus cross rates for unlisted pairs, derived via the bridge coins in ``routes``.

    ``per`` lists the key columns that identify a snapshot. For compatibility with the existing report,
    a derived ``change_24h_pct`` is the product of the two legs' percentages; the true change is
    ``compound_change_pct``. Listed pairs take precedence, then the alphabetically first bridge coin.
    """

    def select_leg_prices(alias: str) -> DataFrame:
        price_struct = "struct(current_price AS price, change_24h_pct AS change)"
        return ticker.select(
            *per, *aliased_columns(**{f"{alias}_pair": "pair", alias: price_struct})
        )

    bridged = (
        derive(routes, a_pair="coin || via", b_pair="via || quote")
        .join(select_leg_prices("a"), "a_pair")
        .join(select_leg_prices("b"), [*per, "b_pair"])
    )
    derived = derive(
        bridged,
        pair="coin || quote",
        current_price="a.price * b.price",
        change_24h_pct="a.change * b.change",
        compound_change_pct="a.change + b.change + a.change * b.change / 100",
        is_derived="true",
    )
    listed = derive(
        ticker,
        compound_change_pct="change_24h_pct",
        is_derived="false",
        via="string(NULL)",
    )
    columns = [*per, *MARKET_COLUMNS]
    candidates = listed.select(*columns, "via").unionByName(
        derived.select(*columns, "via")
    )
    priority_rank_expr = f"row_number() OVER (PARTITION BY {', '.join([*per, 'pair'])} ORDER BY is_derived, via, coin)"
    return (
        derive(candidates, choice=priority_rank_expr)
        .where("choice = 1")
        .select(*columns)
    )


def market_prices(payloads: DataFrame, routes: DataFrame) -> DataFrame:
    """Return prices from the latest usable snapshot, including cross rates."""
    return cross_rates(
        parse_selected_snapshots(payloads, get_closing_snapshot_ids(payloads).values()),
        routes,
    )


def parse_spot_responses(payloads: DataFrame) -> DataFrame:
    """Parse and deduplicate spot responses.

    Responses with a pair and a positive price are flagged ``usable``; the rest retain their raw payload.
    """
    responses = with_columns_evaluated_once(
        payloads,
        answer=parse_strict_json("payload", "struct<symbol: variant, price: string>"),
    )
    responses = with_columns_evaluated_once(
        responses, pair=json_string("answer.symbol"), price=number("answer.price")
    )
    validated = derive(responses, usable="(pair IS NOT NULL AND price > 0) IS TRUE")
    return validated.selectExpr(
        *_SPOT_COLUMNS, "usable", "if(usable, NULL, payload) AS payload"
    ).distinct()


def filter_valid_spot_prices(responses: DataFrame) -> DataFrame:
    """Return the valid prices from the output of ``parse_spot_responses``."""
    return responses.where("usable").select(*_SPOT_COLUMNS)


def parse_spot_prices(payloads: DataFrame) -> DataFrame:
    """Parse raw spot responses and return the valid prices."""
    return filter_valid_spot_prices(parse_spot_responses(payloads))


def filter_recent_payloads(payloads: DataFrame, lookback: timedelta) -> DataFrame:
    """Keep payloads within ``lookback`` of the latest snapshot timestamp."""
    cutoff_ts = payloads.selectExpr(f"max(snapshot_ts) - {interval(lookback)}").scalar()
    return payloads.where(col("snapshot_ts") >= cutoff_ts)


def latest_spot_prices(spot_prices: DataFrame) -> DataFrame:
    """Return the latest spot price for each pair."""
    latest = spot_prices.groupBy("pair").agg(
        *aliased_columns(latest="max(struct(snapshot_ts, fetch_id, price))")
    )
    return latest.select("pair", "latest.*")
