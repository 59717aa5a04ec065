"""Parse, deduplicate and validate raw export lines into executed trades, and reconcile the dropped lines."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tradeledger.functions.cells import is_blank, number, parse_utc_timestamp
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    aliased_columns,
    is_in,
    struct_expr,
    total,
)
from tradeledger.functions.pairs import (
    DOLLAR_QUOTES,
    KNOWN_QUOTES,
    base_coin,
    quote_coin,
)
from tradeledger.functions.times import month_start
from tradeledger.scratch import materialize_if_large
from tradeledger.sieves import split_duplicate_candidates

# Buying or selling these is a currency conversion, not an investment.
EXCLUDED_COINS = ("EUR",)
TRADE_VALUE_COLUMNS = (
    "ts",
    "pair",
    "coin",
    "quote",
    "side",
    "qty",
    "price",
    "filled",
    "total",
)
ORDER_KEY = ("account_id", "ts", "pair", "side", "qty")

_LINE_METADATA_COLUMNS = ("line_id", "account_id", "landed_at")
_NUMERIC_SOURCE_COLUMNS = {
    "qty": "order_amount",
    "price": "avg_trading_price",
    "filled": "filled",
    "total": "total",
}
_RAW_COLUMNS = ("date_utc", "pair", "side", *_NUMERIC_SOURCE_COLUMNS.values())
ORDER_COLUMNS = (
    *_LINE_METADATA_COLUMNS,
    "ts",
    "pair",
    "side",
    *_NUMERIC_SOURCE_COLUMNS,
    "status",
    "bad_number",
)
_VALIDATED_COLUMNS = (*_LINE_METADATA_COLUMNS, *TRADE_VALUE_COLUMNS, "reason", "cells")


@dataclass(frozen=True)
class BookingConfig:
    """Settings for booking orders as legs: valid pair suffixes (``quotes``), ``excluded`` coins and ``usd_quotes``."""

    quotes: Sequence[str] = KNOWN_QUOTES
    excluded: Sequence[str] = EXCLUDED_COINS
    usd_quotes: Sequence[str] = DOLLAR_QUOTES


def _parse_order_lines(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``columns`` for each raw line, parsing only the source fields they depend on."""
    parse_exprs = {
        "ts": parse_utc_timestamp("cells.date_utc"),
        **{
            name: number(f"cells.{source}")
            for name, source in _NUMERIC_SOURCE_COLUMNS.items()
        },
    }
    has_bad_number = " OR ".join(
        f"{name} IS NULL AND NOT {is_blank(f'cells.{source}')}"
        for name, source in _NUMERIC_SOURCE_COLUMNS.items()
    )
    if "bad_number" not in columns:
        parse_exprs, has_bad_number = {
            name: expr for name, expr in parse_exprs.items() if name in ("ts", *columns)
        }, "NULL"
    source_columns = [
        source
        for source in _RAW_COLUMNS
        if "cells" in columns
        or any(f"cells.{source}" in expr for expr in parse_exprs.values())
    ]
    string_exprs = {
        column: f"if({column} <> '', {column}, NULL)"
        for column in ("pair", "side", "status")
    }
    lines = derive(raw, **string_exprs, cells=struct_expr(source_columns)).drop(
        *_NUMERIC_SOURCE_COLUMNS
    )
    return derive(
        with_columns_evaluated_once(lines, **parse_exprs), bad_number=has_bad_number
    ).select(*columns)


def _deduplicate_lines(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate lines on ``columns`` and count their occurrences in ``n_copies``.

    Duplicates of a line are identical in every field. Grouping by all columns therefore removes them
    map-side, and lets any later filter be pushed below the shuffle.
    """
    return lines.groupBy(*columns).agg(*aliased_columns(n_copies="count(*)"))


def normalize_orders(
    raw: DataFrame, keep: Sequence[str] = (), columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Parse and deduplicate export lines into one typed row per line.

    Unparseable values become null, and ``bad_number`` flags a malformed numeric field. ``keep`` may
    include the raw ``order_price``, the other raw fields as the ``cells`` struct, and ``n_copies``. Pass
    fewer ``columns`` (always including ``line_id``) to avoid reading, parsing and shuffling the rest.
    """
    required_columns = [column for column in (*columns, *keep) if column != "n_copies"]
    return _deduplicate_lines(
        _parse_order_lines(raw, required_columns), required_columns
    ).select(*columns, *keep)


def normalize_orders_low_shuffle(raw: DataFrame) -> DataFrame:
    """Like ``normalize_orders``, but shuffle only lines whose ID may be duplicated. Scans ``raw`` three times."""
    duplicate_candidates, unique_lines = split_duplicate_candidates(
        materialize_if_large(raw), ["line_id"]
    )
    # Grouping normalizes -0.0 to 0.0. Adding zero does the same for the rows that skip it.
    parsed = derive(
        _parse_order_lines(unique_lines, ORDER_COLUMNS),
        **{name: f"{name} + 0D" for name in _NUMERIC_SOURCE_COLUMNS},
    )
    return parsed.unionByName(normalize_orders(duplicate_candidates))


def filter_filled_lines(raw: DataFrame) -> DataFrame:
    """Keep raw lines with status Filled. Filtering before parsing allows predicate pushdown."""
    return raw.where("status = 'Filled'")


def filter_executed_orders(
    orders: DataFrame, require_status: bool = True, require_fill: bool = True
) -> DataFrame:
    """Keep orders with a timestamp and, by default, status Filled and a non-zero or null fill."""
    predicates = {
        "ts IS NOT NULL": True,
        "status = 'Filled'": require_status,
        "NOT filled <=> 0": require_fill,
    }
    return orders.where(
        " AND ".join(predicate for predicate, enabled in predicates.items() if enabled)
    )


def split_pairs(df: DataFrame, quotes: Iterable[str] = KNOWN_QUOTES) -> DataFrame:
    """Add ``coin`` and ``quote`` from ``pair``. Both are null if it ends in none of ``quotes``."""
    return derive(
        derive(df, quote=quote_coin("pair", quotes)), coin=base_coin("pair", "quote")
    )


def exclude_coins(df: DataFrame, coins: Iterable[str] = EXCLUDED_COINS) -> DataFrame:
    """Drop rows whose coin is in ``coins``. Rows with a null coin are kept."""
    return df.where(f"{is_in('coin', coins)} IS NOT TRUE")


def executed_trades(
    orders: DataFrame,
    quotes: Iterable[str] = KNOWN_QUOTES,
    excluded: Iterable[str] = EXCLUDED_COINS,
    require_status: bool = True,
    require_fill: bool = True,
) -> DataFrame:
    """Return the executed orders that can be booked. ``qty`` is the ordered amount, regardless of the fill."""
    executed = split_pairs(
        filter_executed_orders(orders, require_status, require_fill), quotes
    )
    bookable = exclude_coins(executed, excluded).where(
        "quote IS NOT NULL AND NOT bad_number"
    )
    return bookable.select(*_LINE_METADATA_COLUMNS, *TRADE_VALUE_COLUMNS)


def bookable_trades(
    raw: DataFrame,
    config: BookingConfig = BookingConfig(),
    require_status: bool = True,
    require_fill: bool = True,
) -> DataFrame:
    """Compute ``executed_trades`` from raw lines, with the status filter pushed down to the scan."""
    orders = normalize_orders(filter_filled_lines(raw) if require_status else raw)
    return executed_trades(
        orders,
        config.quotes,
        config.excluded,
        require_status=False,
        require_fill=require_fill,
    )


def _parse_executed_lines(raw: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    return filter_executed_orders(
        _parse_order_lines(filter_filled_lines(raw), [*ORDER_COLUMNS, "cells", *keep]),
        require_status=False,
    )


def _add_rejection_reason(executed: DataFrame, config: BookingConfig) -> DataFrame:
    included = exclude_coins(split_pairs(executed, config.quotes), config.excluded)
    validated = derive(
        included,
        reason="CASE WHEN quote IS NULL THEN 'unknown_quote' WHEN bad_number THEN 'bad_number' END",
    )
    return derive(validated, cells="if(reason IS NULL, NULL, cells)")


def validate_orders(
    raw: DataFrame, config: BookingConfig = BookingConfig(), keep: Sequence[str] = ()
) -> DataFrame:
    """Return accepted and rejected orders from one parse. Only rejected rows have a ``reason`` and raw ``cells``."""
    return _deduplicate_lines(
        _add_rejection_reason(_parse_executed_lines(raw, keep), config),
        [*_VALIDATED_COLUMNS, *keep],
    ).drop("n_copies")


def validate_orders_per_config(
    raw: DataFrame, configs: Sequence[BookingConfig]
) -> list[DataFrame]:
    """Return the ``validate_orders`` result for each of ``configs``, parsing and deduplicating only once."""
    has_unknown_quote = " OR ".join(
        f"({quote_coin('pair', config.quotes)}) IS NULL" for config in configs
    )
    lines = derive(
        _parse_executed_lines(raw),
        cells=f"if(bad_number OR {has_unknown_quote}, cells, NULL)",
    ).drop("status")
    lines = materialize_if_large(
        _deduplicate_lines(lines, lines.columns).drop("n_copies")
    )
    return [
        _add_rejection_reason(lines, config).select(*_VALIDATED_COLUMNS)
        for config in configs
    ]


def accepted_orders(validated: DataFrame) -> DataFrame:
    """Select the accepted trades from the output of ``validate_orders``."""
    return validated.where("reason IS NULL").select(
        *_LINE_METADATA_COLUMNS, *TRADE_VALUE_COLUMNS
    )


def rejected_orders(validated: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select the executed orders that cannot be booked, with their rejection reason and raw values."""
    return validated.where("reason IS NOT NULL").select(
        "line_id", "account_id", "reason", "cells.*", *keep
    )


def reconcile_lines(raw: DataFrame) -> DataFrame:
    """Count lines by outcome per account and landing month. Each line counts under its first matching outcome."""
    outcome_predicates = {
        "no_time": "ts IS NULL",
        "not_filled": "NOT status <=> 'Filled'",
        "zero_fill": "filled = 0",
        "unknown_quote": "quote IS NULL",
        "excluded": is_in("coin", EXCLUDED_COINS),
        "bad_number": "bad_number",
        "booked": "true",
    }
    outcome = (
        "CASE "
        + " ".join(
            f"WHEN {predicate} THEN '{name}'"
            for name, predicate in outcome_predicates.items()
        )
        + " END"
    )
    lines = derive(split_pairs(normalize_orders(raw, keep=["n_copies"])), fate=outcome)
    return lines.groupBy(
        "account_id", *aliased_columns(landing_month=month_start("landed_at"))
    ).agg(
        *aliased_columns(n_rows="sum(n_copies)", n_repeats="sum(n_copies - 1)"),
        *aliased_columns(
            **{f"n_{name}": f"count_if(fate = '{name}')" for name in outcome_predicates}
        ),
    )


def order_versions(orders: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Convert each line with a complete order key into a version of that order."""
    return orders.dropna(subset=list(ORDER_KEY)).selectExpr(
        "line_id",
        *ORDER_KEY,
        *("status", "price", "filled", "total", *keep),
        *(
            "1L AS n_versions",
            "landed_at AS first_landed_at",
            "landed_at AS last_landed_at",
        ),
    )


def latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each order by landing time.

    The result can be merged with further versions by calling this again, regardless of arrival order.
    """
    history_aggs = {
        "n_versions": "sum(n_versions)",
        "first_landed_at": "min(first_landed_at)",
        "last_landed_at": "max(last_landed_at)",
    }
    state_columns = [
        column
        for column in versions.columns
        if column not in (*ORDER_KEY, *history_aggs)
    ]
    merged = versions.groupBy(*ORDER_KEY).agg(
        *aliased_columns(
            latest=f"max_by({struct_expr(state_columns)}, struct(last_landed_at, line_id))",
            **history_aggs,
        )
    )
    return merged.select(
        *(
            f"latest.{column}" if column in state_columns else column
            for column in versions.columns
        )
    )


def fill_rates(latest_orders: DataFrame) -> DataFrame:
    """Summarize order outcomes per pair and month, including the quantity executed without status Filled."""
    outcomes = derive(
        latest_orders,
        is_filled="status <=> 'Filled'",
        is_canceled="(status IN ('Canceled', 'Expired')) IS TRUE",
        is_partial="NOT status <=> 'Filled' AND filled > 0",
    )
    return outcomes.groupBy(
        "pair", *aliased_columns(month_start=month_start("ts"))
    ).agg(
        *aliased_columns(
            n_orders="count(*)",
            n_filled="count_if(is_filled)",
            n_canceled="count_if(is_canceled)",
            n_other="count_if(NOT is_filled AND NOT is_canceled)",
            fill_rate="count_if(is_filled) / count(*)",
            n_partial="count_if(is_partial)",
            unbooked_qty=total("filled", where="is_partial"),
        )
    )
