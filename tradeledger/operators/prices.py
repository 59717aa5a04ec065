"""Historical USD prices from the manually maintained price file, backfilled from price service responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tradeledger.functions.cells import (
    finite_or_null,
    is_blank,
    number,
    parse_utc_timestamp,
)
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    literal,
    aliased_columns,
    is_in,
)
from tradeledger.functions.pairs import DOLLAR_QUOTES
from tradeledger.functions.payloads import json_number
from tradeledger.functions.times import (
    epoch_seconds,
    interval,
    month_start,
    seconds_between,
)
from tradeledger.operators.quantiles import exact_quantiles
from tradeledger.operators.series import as_of_join, forward_fill
from tradeledger.scratch import prepare_lookup

PRICE_KEY = ["ts", "coin"]
# Lookup key for a trade's request to the price service.
QUOTE_REQUEST_KEY = ["quote", "epoch_s"]

_HAS_KEY = "ts IS NOT NULL AND transaction_coin <> ''"


def _parse_price_lines(raw: DataFrame) -> DataFrame:
    return with_columns_evaluated_once(
        raw, ts=parse_utc_timestamp("date_utc"), price=number("usd_price")
    )


def _parse_keyed_prices(raw: DataFrame) -> DataFrame:
    return (
        _parse_price_lines(raw)
        .where(_HAS_KEY)
        .selectExpr("ts", "transaction_coin AS coin", "price")
    )


def build_price_table(raw: DataFrame) -> DataFrame:
    """Aggregate the price file into one row per second and coin.

    A key is ``priced`` if its lines have one distinct price, ``pending`` if they have none, and a
    ``conflict`` if they have several. Only priced keys have a ``usd_price``.
    """
    grouped = _parse_keyed_prices(raw).groupBy(*PRICE_KEY)
    return grouped.agg(
        *aliased_columns(
            usd_price="if(min(price) = max(price), min(price), NULL)",
            state="""CASE WHEN min(price) = max(price) THEN 'priced'
                          WHEN min(price) < max(price) THEN 'conflict' ELSE 'pending' END""",
            n_lines="count(*)",
            n_prices="count(DISTINCT price)",
        )
    )


def known_prices(prices: DataFrame) -> DataFrame:
    """Return the price table rows with a non-null price."""
    return prices.where("usd_price IS NOT NULL").select(*PRICE_KEY, "usd_price")


def find_invalid_price_lines(raw: DataFrame) -> DataFrame:
    """Return lines with an invalid timestamp, missing coin or malformed price, along with the reason."""
    reason = f"""CASE WHEN ts IS NULL THEN 'bad_time'
                      WHEN coalesce(transaction_coin, '') = '' THEN 'no_coin'
                      WHEN price IS NULL AND NOT {is_blank('usd_price')} THEN 'bad_price' END"""
    return (
        derive(_parse_price_lines(raw), reason=reason)
        .where("reason IS NOT NULL")
        .select(*raw.columns, "reason")
    )


def find_conflicting_prices(raw: DataFrame) -> DataFrame:
    """Return one row per distinct price for each key with conflicting prices."""
    conflicts = build_price_table(raw).where("state = 'conflict'").select(*PRICE_KEY)
    lines = (
        _parse_keyed_prices(raw)
        .where("price IS NOT NULL")
        .join(prepare_lookup(conflicts), PRICE_KEY, "left_semi")
    )
    return lines.groupBy(*PRICE_KEY, *aliased_columns(usd_price="price")).agg(
        *aliased_columns(n_lines="count(*)")
    )


def append_price_requests(raw: DataFrame, legs: DataFrame) -> DataFrame:
    """Return the price file lines plus an unpriced placeholder line for each missing mirror leg key."""
    # A line without a coin is never read back, so it would be appended again by every run.
    required_keys = (
        legs.where("leg_rank = 2 AND coin <> ''").select(*PRICE_KEY).distinct()
    )
    missing_keys = required_keys.join(build_price_table(raw), PRICE_KEY, "left_anti")
    requests = missing_keys.selectExpr(
        "string(ts) AS date_utc", "coin AS transaction_coin"
    )
    return raw.unionByName(requests, allowMissingColumns=True)


def forward_fill_prices(prices: DataFrame, default: float | None = None) -> DataFrame:
    """Forward-fill each coin's last known price, adding the timestamp and age of that price."""
    rows = prices.selectExpr(
        *PRICE_KEY,
        "usd_price",
        "if(usd_price IS NULL, NULL, struct(ts, usd_price)) AS known",
    )
    return forward_fill(rows, ["coin"], ["ts"], ["known"]).selectExpr(
        *PRICE_KEY,
        "usd_price",
        f"coalesce(known.usd_price, {literal(default)}) AS filled_price",
        "known.ts AS source_ts",
        f"{seconds_between('known.ts', 'ts')} AS age_s",
    )


def parse_historical_quotes(payloads: DataFrame) -> DataFrame:
    """Add ``usd_price`` to each response by inverting the coins-per-dollar rate at ``USD.<coin>``.

    The price is null unless the payload is complete JSON with a positive, finite number at that path.
    """
    parsed = with_columns_evaluated_once(
        payloads, rate=finite_or_null(json_number("payload", "USD", "coin"))
    )
    return parsed.selectExpr(
        *payloads.columns, "if(rate > 0, 1 / rate, NULL) AS usd_price"
    )


def latest_quotes(responses: DataFrame) -> DataFrame:
    """Return one row per requested coin and second, priced from the latest valid response."""
    return responses.groupBy("coin", "epoch_s").agg(
        *aliased_columns(
            usd_price="max_by(usd_price, struct(usd_price IS NOT NULL, fetched_at, request_id))",
            n_requests="count(*)",
            n_usable="count(usd_price)",
        )
    )


def _join_quotes(keys: DataFrame, quotes: DataFrame, how: str) -> DataFrame:
    """Join unique price ``keys`` to the service's quotes, adding ``quoted_price``."""
    valid_quotes = quotes.where("usd_price IS NOT NULL").selectExpr(
        "coin", "epoch_s", "usd_price AS quoted_price"
    )
    return derive(keys, epoch_s=epoch_seconds("ts")).join(
        valid_quotes, ["coin", "epoch_s"], how
    )


def price_requests(trades: DataFrame) -> DataFrame:
    """Return trades that are not quoted in dollars, with the epoch second to request from the price service."""
    return derive(
        trades.where(f"NOT {is_in('quote', DOLLAR_QUOTES)}"),
        epoch_s=epoch_seconds("ts"),
    )


def backfill_prices(requests: DataFrame, quotes: DataFrame) -> DataFrame:
    """Add the service's ``usd_price`` to each request by exact match on quote coin and second."""
    prices = quotes.where("usd_price IS NOT NULL").selectExpr(
        "coin AS quote", "epoch_s", "usd_price"
    )
    joined = requests.join(prepare_lookup(prices), QUOTE_REQUEST_KEY, "left")
    return joined.select(*requests.columns, "usd_price")


def value_by_first_response(
    trades: DataFrame, responses: DataFrame, tolerance: timedelta
) -> DataFrame:
    """Value each trade using the first response for its quote and second within ``tolerance`` of ``landed_at``."""
    lower_bound, upper_bound = (
        f"landed_at {sign} {interval(tolerance)}" for sign in "-+"
    )
    matched = as_of_join(
        trades,
        responses,
        QUOTE_REQUEST_KEY,
        lower_bound,
        "fetched_at",
        "request_id",
        following="answer",
    )
    return derive(
        matched, answer=f"if(answer.fetched_at <= {upper_bound}, answer, NULL)"
    ).selectExpr(
        *("line_id", "account_id", "ts", "coin", "quote", "answer.request_id"),
        "price * answer.usd_price AS usd_unit_price",
        "qty * (price * answer.usd_price) AS usd_total",
    )


def to_stored_prices(prices: DataFrame) -> DataFrame:
    """Convert a price table to its storage schema, replacing ``state`` with ``action``."""
    return prices.selectExpr(
        *PRICE_KEY, "usd_price", "if(state = 'priced', 'kept', state) AS action"
    )


def build_price_file_upserts(
    stored_prices: DataFrame, file_prices: DataFrame
) -> DataFrame:
    """Build the upserts that sync the stored price table with the price file. ``has_lost`` flags removed keys.

    A key with no price in the file keeps any price it received from the service.
    """
    joined = stored_prices.selectExpr(
        *PRICE_KEY, "struct(usd_price, action) AS was"
    ).join(file_prices, PRICE_KEY, "full")
    is_manual = "action IN ('kept', 'conflict') OR was.action IN ('kept', 'conflict') OR was IS NULL"
    changed = joined.where(f"({is_manual}) AND NOT was <=> struct(usd_price, action)")
    return changed.selectExpr(*file_prices.columns, "action IS NULL AS has_lost")


def build_price_upserts(
    stored_prices: DataFrame, required_keys: DataFrame, quotes: DataFrame
) -> DataFrame:
    """Build the upserts that add missing ``required_keys`` and prices from ``quotes`` to the stored price table.

    Quotes apply only to pending and new keys: manual prices and conflicts are never overwritten.
    """
    pending_keys = stored_prices.where("action = 'pending'").selectExpr(
        *PRICE_KEY, "true AS was_stored"
    )
    missing_keys = (
        required_keys.distinct()
        .join(stored_prices, PRICE_KEY, "left_anti")
        .selectExpr("*", "false AS was_stored")
    )
    candidates = _join_quotes(pending_keys.unionByName(missing_keys), quotes, "left")
    return candidates.where("quoted_price IS NOT NULL OR NOT was_stored").selectExpr(
        *PRICE_KEY,
        "quoted_price AS usd_price",
        """CASE WHEN quoted_price IS NULL THEN 'pending'
                WHEN was_stored THEN 'updated' ELSE 'inserted' END AS action""",
    )


def quote_errors(prices: DataFrame, quotes: DataFrame) -> DataFrame:
    """Summarize the absolute percentage error of service quotes against manual prices per coin and month."""
    errors = _join_quotes(prices.where("usd_price > 0"), quotes, "inner").selectExpr(
        "coin",
        f"{month_start('ts')} AS month_start",
        "100 * abs(quoted_price - usd_price) / usd_price AS error",
    )
    probabilities = {"median_error_pct": 0.5, "p95_error_pct": 0.95}
    return exact_quantiles(
        errors, ["coin", "month_start"], "error", probabilities, summed="error"
    ).selectExpr(
        "coin",
        "month_start",
        "n AS n_keys",
        "summed / n AS mean_error_pct",
        *probabilities,
        "greatest AS max_error_pct",
    )
