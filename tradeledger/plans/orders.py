"""Jobs that clean, book and export orders and deposits."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import derive, literal, aliased_columns, total
from tradeledger.functions.pairs import KNOWN_QUOTES
from tradeledger.operators import activity, deposits, fills, orders, trades
from tradeledger.operators.legs import value_trades_usd
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import materialize
from tradeledger.sources.exports import resolve_export_formats, export_table
from tradeledger.sources.landing import Source
from tradeledger.sources.published import resolve_output_folder, publish_tables
from tradeledger.threads import map_concurrently


def order_ingest(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the raw order exports of all accounts as one typed table; malformed values become null."""
    tables = LedgerTables(spark, source)
    return publish_tables(
        spark, output, {"orders": tables.orders, **tables.strays("order_exports")}
    )


def executed_trades(
    spark: SparkSession,
    source: Source,
    quotes: Sequence[str] = KNOWN_QUOTES,
    excluded: Sequence[str] = orders.EXCLUDED_COINS,
    require_status: bool = True,
    require_fill: bool = True,
) -> DataFrame:
    """Return executed orders with pairs split into coin and quote, excluding EUR conversions by default."""
    raw_orders = LedgerTables(spark, source).raw("order_exports")
    booking = orders.BookingConfig(quotes, excluded)
    return orders.bookable_trades(
        raw_orders, booking, require_status, require_fill
    ).drop("landed_at")


def order_rejects(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish executed orders that cannot be booked, with the rejection reason and raw values."""
    rejects = orders.rejected_orders(
        orders.validate_orders(LedgerTables(spark, source).raw("order_exports"))
    )
    return publish_tables(spark, output, {"order_rejects": rejects})


def booked_trades(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return executed and manual trades after token swaps, and quarantine invalid manual trades."""
    tables = LedgerTables(spark, source)
    publish_tables(
        spark,
        output,
        {
            "manual_rejects": trades.find_invalid_manual_trades(
                tables.raw("manual_trades")
            )
        },
    )
    return tables.booked.select(*trades.TRADE_ID, *orders.TRADE_VALUE_COLUMNS)


def swap_chain_resolution(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Redenominate trades into the final coin of each swap chain and quarantine cyclic rules."""
    tables = LedgerTables(spark, source)
    rules = tables.raw("swap_rules")
    chains = trades.resolve_swap_chains(rules)
    publish_tables(
        spark, output, {"cyclic_swap_rules": trades.find_cyclic_rules(rules, chains)}
    )
    return trades.apply_swap_chains(tables.unswapped, chains)


def export_reconciliation(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile every raw order line as booked, duplicate or dropped, with the drop reason."""
    return orders.reconcile_lines(LedgerTables(spark, source).raw("order_exports"))


def order_fill_rates(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the rates of filled, cancelled and partially filled orders per pair and month."""
    return orders.fill_rates(
        orders.latest_versions(
            orders.order_versions(LedgerTables(spark, source).orders)
        )
    )


def order_fill_breakdown(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    tolerance: float = 0.0001,
) -> DataFrame:
    """Publish the fills and fees listed under each order and reconcile them with its filled quantity.

    Orphan fills, which have no preceding order line, are quarantined.
    """
    parsed_fills = materialize(
        fills.parse_fills(LedgerTables(spark, source).raw("order_exports"))
    )
    flat_fills = derive(parsed_fills, order_line_id="`order`.line_id").drop("order")
    table_filters = {
        "order_fills": "order_line_id IS NOT NULL",
        "fill_rejects": "order_line_id IS NULL",
    }
    publish_tables(
        spark,
        output,
        {
            name: flat_fills.where(condition)
            for name, condition in table_filters.items()
        },
    )
    return fills.reconcile_fills(parsed_fills, tolerance)


def _build_valued_order_history(books: LedgerTables) -> DataFrame:
    timestamped_orders = orders.filter_executed_orders(
        books.orders, require_status=False, require_fill=False
    )
    return value_trades_usd(
        orders.exclude_coins(orders.split_pairs(timestamped_orders)), books.prices
    ).select(
        *(
            "line_id",
            "account_id",
            "ts",
            "pair",
            "side",
            "qty",
            "price",
            "coin",
            "quote",
        ),
        *("usd_unit_price", "usd_total"),
    )


def _export_and_read_back(
    df: DataFrame, output: str | None, name: str, formats: Sequence[str]
) -> DataFrame:
    first_export, *_ = export_table(
        df, resolve_output_folder(df.sparkSession, output), name, formats
    ).values()
    return first_export.read()


def valued_trade_history(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Export timestamped order lines of any status, valued in USD and sorted by account, time and coin."""
    history = _build_valued_order_history(LedgerTables(spark, source)).orderBy(
        "account_id", "ts", "coin", "line_id"
    )
    return _export_and_read_back(history, output, "valued_trade_history", formats)


def trades_at_current_price(spark: SparkSession, source: Source) -> DataFrame:
    """Enrich each timestamped order line with the latest spot price of its coin."""
    tables = LedgerTables(spark, source)
    return activity.with_latest_spot_price(
        _build_valued_order_history(tables), tables.spot
    )


def multi_format_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    names: Sequence[str] = ("history", "copy.txt"),
    formats: Sequence[str] = ("CSV", "txt", "Parquet"),
) -> DataFrame:
    """Export typed orders in several formats, then read each export back and compute per-account control totals."""
    for name in names:
        resolve_export_formats(name, formats)
    folder = resolve_output_folder(spark, output)
    typed_orders = materialize(
        orders.normalize_orders_low_shuffle(
            LedgerTables(spark, source).raw("order_exports")
        )
    )
    exported_dfs = [
        derive(table.read(), output=literal(label))
        for outputs in map_concurrently(
            lambda name: export_table(typed_orders, folder, name, formats), names
        )
        for label, table in outputs.items()
    ]
    grouped = reduce(DataFrame.unionByName, exported_dfs).groupBy(
        "output", "account_id"
    )
    return grouped.agg(
        *aliased_columns(
            n_rows="count(*)",
            n_timed="count(ts)",
            last_ts="max(ts)",
            pair_chars=total("length(pair)"),
            qty_total=total("abs(qty)"),
        )
    )


def deposit_conversion(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Export each EUR deposit with its USDT value at the current rate; fail if there is no rate."""
    tables = LedgerTables(spark, source)
    converted = _export_and_read_back(
        tables.deposits, output, "deposit_conversion", formats
    )
    if quarantine_tables := tables.strays("deposit_exports"):
        publish_tables(spark, output, quarantine_tables)
    return converted


def deposits_at_historic_rate(spark: SparkSession, source: Source) -> DataFrame:
    """Value each deposit at both its historical exchange rate and the current rate."""
    tables = LedgerTables(spark, source)
    return deposits.convert_at_historical_rate(tables.deposits, tables.spot)


def cash_balance_history(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily USDT cash balances per account. A negative balance indicates a missing deposit or export."""
    tables = LedgerTables(spark, source)
    return deposits.cash_balances(tables.deposits, tables.unswapped)
