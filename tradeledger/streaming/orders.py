"""Streaming tables updated incrementally from order exports."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import (
    derive,
    multiset_digest,
    aliased_columns,
    is_in,
)
from tradeledger.functions.pairs import DOLLAR_QUOTES
from tradeledger.functions.times import interval, seconds_between
from tradeledger.operators import orders, trades
from tradeledger.operators.ledger import HOLDING_KEY, latest_per_coin
from tradeledger.operators.legs import LEG_ID, trade_legs
from tradeledger.operators.orders import BookingConfig
from tradeledger.operators.prices import known_prices
from tradeledger.operators.sessions import session_changes
from tradeledger.plans.books import LedgerTables
from tradeledger.plans.stored_ledger import StoredLedger, collect_swap_rules
from tradeledger.scratch import materialize
from tradeledger.sieves import split_duplicate_candidates
from tradeledger.sources.landing import LandingZone, Source
from tradeledger.sources.published import resolve_output_folder
from tradeledger.sources.stored import StoredTable
from tradeledger.streaming.batches import (
    append_new_rows,
    run_stream,
    has_batch,
    merge_batch,
)


def _open_line_journal(spark: SparkSession, folder: str) -> StoredTable:
    return StoredTable(spark, folder, key=["line_id"], time="landed_at")


def stream_trade_intake(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Append each executed trade to a stored table exactly once, and each rejected order to a quarantine table."""
    folder = resolve_output_folder(spark, output)
    booked_trades, rejects = (
        _open_line_journal(spark, f"{folder}/{name}")
        for name in ("trades", "rejected_orders")
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        validated = materialize(orders.validate_orders(batch))
        accepted = derive(
            orders.accepted_orders(validated),
            delay_s=seconds_between("ts", "landed_at"),
        )
        append_new_rows(booked_trades, accepted, validated, batch_id)
        append_new_rows(
            rejects,
            orders.rejected_orders(validated, keep=["landed_at"]),
            validated,
            batch_id,
        )

    return run_stream(
        LandingZone.of(source).stream(spark, "order_exports", files_per_batch),
        process_batch,
        booked_trades,
        every,
    )


def order_history_upsert(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Upsert overlapping exports into a stored table that holds the latest state of each order."""
    history = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/order_history",
        orders.ORDER_KEY,
        time="ts",
    )
    seen_versions = _open_line_journal(spark, f"{history.folder}_versions")

    def deduplicate_orders(versions: DataFrame) -> DataFrame:
        duplicate_candidates, unique_orders = split_duplicate_candidates(
            versions, orders.ORDER_KEY
        )
        return orders.latest_versions(duplicate_candidates).unionByName(unique_orders)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        versions = append_new_rows(
            seen_versions,
            orders.order_versions(orders.normalize_orders(batch), ["landed_at"]),
            batch,
            batch_id,
        )
        merge_batch(history, versions.drop("landed_at"), deduplicate_orders, batch_id)

    return run_stream(
        LandingZone.of(source).stream(spark, "order_exports", files_per_batch),
        process_batch,
        history,
        every,
    )


def _compute_table_digest(df: DataFrame) -> str:
    """Return a digest of the rows in ``df``, independent of row order and file layout."""
    return df.selectExpr(
        f"string({multiset_digest('struct(*), to_json(struct(*))')})"
    ).first()[0]


def _sync_holdings(holdings: StoredTable, ledger: StoredLedger) -> None:
    """Apply the latest ``ledger`` merge to ``holdings``, which must be at most one merge behind."""
    merge_count = ledger.table.notes["merges"]
    if holdings.notes.get("merges") == merge_count:
        return
    metric_columns = (
        "n_buys",
        "n_sells",
        "position",
        "avg_buy_price",
        "avg_sell_price",
        "realized_pnl",
    )
    ledger_rows = ledger.last_merged()
    truncated_holdings = materialize(ledger.last_shortened())
    if not truncated_holdings.isEmpty():
        ledger_rows = ledger_rows.unionByName(
            ledger.read().join(truncated_holdings, HOLDING_KEY, "left_semi")
        )
    latest = latest_per_coin(ledger_rows.select(*LEG_ID, "ts", "coin", *metric_columns))
    changes = latest.selectExpr(
        *HOLDING_KEY, *metric_columns, "ts AS last_ts", "false AS is_cleared"
    )
    changes = changes.unionByName(
        derive(truncated_holdings, is_cleared="true"), allowMissingColumns=True
    )
    holdings.upsert(changes, removed="is_cleared", merges=merge_count)


def stream_holdings(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Maintain each holding's position, average prices and realized P&L, accounting for backdated trades.

    A ledger is stored alongside the holdings so that replay can start at a backdated trade's timestamp.
    Manual trades, swap rules and prices are read at startup. If they have changed since the previous
    run, the affected holdings are restated first, and holdings with no remaining trades are deleted.
    """
    tables = LedgerTables(spark, source, booking)
    holdings = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/holdings", HOLDING_KEY
    )
    ledger = StoredLedger(spark, f"{holdings.folder}_ledger", booking)
    prices = materialize(known_prices(tables.prices))
    swap_rules = tables.raw("swap_rules")
    input_digests = [
        _compute_table_digest(df)
        for df in (prices, swap_rules, tables.raw("manual_trades"))
    ]

    def build_valued_legs(booked_trades: DataFrame) -> DataFrame:
        return trade_legs(materialize(booked_trades), prices, booking.usd_quotes)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        executed_trades = orders.bookable_trades(batch, booking)
        if not ledger.table.exists:
            legs = build_valued_legs(tables.book(executed_trades))
            ledger.start(
                legs,
                batch=batch_id,
                swap_rules=collect_swap_rules(tables),
                versions=input_digests,
            )
        elif not has_batch(ledger.table, batch_id):
            incoming_legs = build_valued_legs(
                trades.redenominate(
                    trades.assign_export_trade_ids(executed_trades), swap_rules
                )
            )
            ledger.merge(ledger.unknown(incoming_legs), batch=batch_id)
        _sync_holdings(holdings, ledger)

    order_stream = tables.landing.stream(spark, "order_exports", files_per_batch)
    if ledger.table.exists:
        # The previous run may have stopped between the ledger commit and the holdings commit.
        _sync_holdings(holdings, ledger)
        if ledger.table.notes.get("versions") != input_digests:
            ledger.restate(
                tables,
                prices,
                spark.createDataFrame([], order_stream.schema),
                versions=input_digests,
            )
            _sync_holdings(holdings, ledger)
    return run_stream(order_stream, process_batch, holdings, every)


def stream_trading_sessions(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    gap: timedelta = timedelta(minutes=30),
) -> DataFrame:
    """Sessionize each account's trades by inactivity gap. Late trades can extend or merge stored sessions."""
    # Store sessions by end time: regardless of duration, trades more than `gap` after the end cannot affect them.
    sessions = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/sessions",
        ["account_id", "last_ts"],
        "last_ts",
    )
    seen_trades = _open_line_journal(spark, f"{sessions.folder}_trades")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        incoming_trades = orders.bookable_trades(batch).select(
            "line_id", "landed_at", "account_id", "ts", "coin", "side"
        )
        new_trades = append_new_rows(seen_trades, incoming_trades, batch, batch_id)
        if not has_batch(sessions, batch_id):
            (start_date,) = new_trades.selectExpr(
                f"date(min(ts) - {interval(gap)})"
            ).first()
            changes = session_changes(
                sessions.read_span(start_date) if sessions.exists else None,
                new_trades,
                gap,
            )
            sessions.upsert(changes, removed="merged_away", batch=batch_id)

    result = run_stream(
        LandingZone.of(source).stream(spark, "order_exports", files_per_batch),
        process_batch,
        sessions,
        every,
    )
    return derive(result, n_coins="bigint(size(coins))").drop("coins")


def stream_rolling_volume(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    window_days: int = 7,
) -> DataFrame:
    """Maintain USD volume and VWAP per coin and side over sliding windows that start daily at midnight."""
    folder = f"{resolve_output_folder(spark, output)}/volume"
    windows = StoredTable(
        spark, folder, key=["coin", "side", "window_start"], time="window_start"
    )
    seen_trades = _open_line_journal(spark, f"{windows.folder}_trades")
    agg_exprs = {
        "n_trades": "count(*)",
        "volume": "sum(qty)",
        "usd_volume": "sum(qty * price)",
    }

    def sum_partial_aggregates(partials: DataFrame) -> DataFrame:
        return partials.groupBy(*windows.key).agg(
            *aliased_columns(**{name: f"sum({name})" for name in agg_exprs})
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        usd_trades = orders.bookable_trades(batch).where(
            f"{is_in('quote', DOLLAR_QUOTES)} AND side IN ('BUY', 'SELL') AND qty > 0 AND price > 0"
        )
        usd_trades = usd_trades.select(
            "line_id", "landed_at", "ts", "coin", "side", "qty", "price"
        )
        by_day = append_new_rows(seen_trades, usd_trades, batch, batch_id).groupBy(
            "coin", "side", *aliased_columns(day="date(ts)")
        )
        windowed = derive(
            by_day.agg(*aliased_columns(**agg_exprs)),
            start=f"explode(sequence(day - {window_days - 1}, day))",
        )
        partials = windowed.selectExpr(
            "coin", "side", "CAST(start AS timestamp_ntz) AS window_start", *agg_exprs
        )
        merge_batch(windows, partials, sum_partial_aggregates, batch_id)

    result = run_stream(
        LandingZone.of(source).stream(spark, "order_exports", files_per_batch),
        process_batch,
        windows,
        every,
    )
    return derive(result, avg_price="usd_volume / volume")
