"""Incremental jobs that sync stored trades and the stored ledger with late-arriving or corrected inputs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import derive, literal
from tradeledger.operators import orders, trades
from tradeledger.operators.ledger import LEDGER_COLUMNS
from tradeledger.operators.legs import (
    LEG_ID,
    expand_legs,
    filter_required_price_lines,
    trade_legs,
)
from tradeledger.operators.orders import BookingConfig
from tradeledger.operators.prices import known_prices, build_price_table
from tradeledger.plans.books import LedgerTables, EditedLedgerTables
from tradeledger.plans.stored_ledger import StoredLedger, collect_swap_rules
from tradeledger.scratch import materialize
from tradeledger.sources import schemas
from tradeledger.sources.account_exports import read_exports
from tradeledger.sources.arrivals import FileJournal, get_files_to_read
from tradeledger.sources.folders import list_files
from tradeledger.sources.landing import LandingZone, Source
from tradeledger.sources.published import resolve_output_folder, publish_tables
from tradeledger.sources.stored import StoredTable


def _open_ledger(
    spark: SparkSession, folder: str, booking: BookingConfig
) -> tuple[StoredLedger, FileJournal]:
    return StoredLedger(spark, f"{folder}/ledger", booking), FileJournal(
        spark, f"{folder}/ledger_files"
    )


def ledger_incremental_update(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    first_cut: datetime = datetime(2024, 6, 1),
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Merge newly landed orders into the stored ledger, restating rows affected by backdated orders.

    If the ledger does not exist, it is initialized from the lines landed before ``first_cut``. Only
    unprocessed order files are read, regardless of their lines' timestamps, and their trades use the
    swap rules stored with the ledger. Returns the full ledger, with each row's change kind from the last merge.
    """
    tables = LedgerTables(spark, source, booking)
    ledger, journal = _open_ledger(spark, resolve_output_folder(spark, output), booking)
    file_changes_df = journal.changes(tables.landing.path("order_exports"))
    orders_df = tables.landing.read_files(
        spark, "order_exports", get_files_to_read(file_changes_df)
    )
    if not ledger.table.exists:
        is_late = f"landed_at >= {literal(first_cut)}"
        ledger.start(
            tables.legs.where(f"({is_late}) IS NOT TRUE"),
            swap_rules=collect_swap_rules(tables),
        )
        orders_df = orders_df.where(is_late)

    if not file_changes_df.isEmpty():
        rule_rows = [
            (coin, *swap) for coin, swap in ledger.table.notes["swap_rules"].items()
        ]
        rules_df = spark.createDataFrame(rule_rows, schemas.input_schema("swap_rules"))
        booked_df = materialize(
            trades.redenominate(
                trades.assign_export_trade_ids(
                    orders.bookable_trades(orders_df, booking)
                ),
                rules_df,
            )
        )
        price_lines_df = filter_required_price_lines(
            tables.raw("price_history"), expand_legs(booked_df, booking.usd_quotes)
        )
        ledger.merge(
            ledger.unknown(
                trade_legs(
                    booked_df, build_price_table(price_lines_df), booking.usd_quotes
                )
            )
        )
        journal.finish(file_changes_df)

    metric_columns = (
        "n_buys",
        "n_sells",
        "avg_buy_price",
        "avg_sell_price",
        "position",
        "realized_pnl",
    )
    return ledger.read().select(
        *LEG_ID, "ts", "coin", "side", *metric_columns, "change_kind"
    )


def ledger_price_restatement(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Restate the stored ledger after prices, manual trades or swap rules have changed.

    Changes can arrive as edit tables or directly in the inputs. If the ledger does not exist, it is
    initialized from the unedited inputs. Booked legs are reconciled with the current prices and
    manual trades; orders are read only from new files and for pairs whose swap rule has changed.
    Ignored edits and invalid entries are quarantined for repair. Returns the full ledger, with
    each row's change kind from the last merge.
    """
    folder = resolve_output_folder(spark, output)
    tables = EditedLedgerTables(spark, source, booking)
    ledger, journal = _open_ledger(spark, folder, booking)
    file_changes_df = journal.changes(tables.landing.path("order_exports"))
    orders_df = tables.landing.read_files(
        spark,
        "order_exports",
        get_files_to_read(file_changes_df) if ledger.table.exists else [],
    )
    if not ledger.table.exists:
        unedited_tables = LedgerTables(spark, source, booking)
        ledger.start(
            unedited_tables.legs, swap_rules=collect_swap_rules(unedited_tables)
        )

    ledger.restate(tables, materialize(known_prices(tables.prices)), orders_df)
    if not file_changes_df.isEmpty():
        journal.finish(file_changes_df)

    publish_tables(spark, folder, tables.edit_quarantine())
    return ledger.read().select(*LEDGER_COLUMNS, "change_kind")


def export_folder_sync(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Sync stored trades with the CSV exports that land in account folders.

    The input is the parent of the account folders. Only new and modified files are read. Overwriting or
    deleting a file removes all trades previously loaded from it. Rejected orders, and lines from files
    with no header or account, are stored with their file and row number. Returns the stored trades,
    each with the number of the run that loaded it, counting only runs that found changes.
    """
    landing = LandingZone.of(source)
    folder = resolve_output_folder(spark, output)
    exports_folder = landing.paths.get("order_exports", landing.folder)
    trades_table, rejects_table = (
        StoredTable(spark, f"{folder}/synced_{name}", ["file"])
        for name in ("trades", "rejects")
    )
    journal = FileJournal(spark, f"{folder}/synced_files")
    file_changes_df = journal.changes_in(
        list_files(spark, exports_folder, "*.[cC][sS][vV]")
    )
    has_changes = not file_changes_df.isEmpty()

    if has_changes or not trades_table.exists:
        exports = read_exports(
            spark,
            exports_folder,
            "csv",
            "order_exports",
            file_changes_df.where("NOT is_gone"),
        )
        usable_df = exports.lines.where("account_id IS NOT NULL AND defect IS NULL")
        validated_df = materialize(
            orders.validate_orders(usable_df, booking, keep=["file", "row_no"])
        )
        lineage_columns = ("file", "account_id", "row_no")
        accepted_df = validated_df.where("reason IS NULL").select(
            *lineage_columns, *orders.TRADE_VALUE_COLUMNS
        )
        rejected_df = validated_df.where("reason IS NOT NULL").select(
            *lineage_columns, "reason", "cells.*"
        )
        unusable_df = derive(
            exports.strays(), reason="coalesce(defect, 'no_account')"
        ).select(*rejected_df.columns)
        tombstones_df = file_changes_df.selectExpr("file", "true AS is_cleared")

        journal.begin(file_changes_df)
        loaded_df = derive(accepted_df, loaded_in=literal(journal.runs + 1))
        for table, df in (
            (trades_table, loaded_df),
            (rejects_table, rejected_df.union(unusable_df)),
        ):
            changes_df = derive(df, is_cleared="false").unionByName(
                tombstones_df, allowMissingColumns=True
            )
            table.upsert(changes_df, removed="is_cleared")
    if has_changes:
        journal.finish(file_changes_df)

    file_name_expr = "substring_index(file, '/', -1) AS file_name"
    return trades_table.read().selectExpr(
        "account_id", file_name_expr, "row_no", *orders.TRADE_VALUE_COLUMNS, "loaded_in"
    )
