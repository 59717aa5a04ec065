"""Jobs that publish dated reports. Publishing is atomic, and a rerun overwrites the report for that date."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import literal, aliased_columns, total
from tradeledger.functions.pairs import DOLLAR_QUOTES, EXTRA_QUOTES, KNOWN_QUOTES
from tradeledger.operators import comparisons, holdings, rolling
from tradeledger.operators.history import holdings_history
from tradeledger.operators.ledger import build_ledger, closing_holdings
from tradeledger.operators.legs import trade_legs
from tradeledger.operators.market import MissingPriceError
from tradeledger.operators.orders import (
    EXCLUDED_COINS,
    BookingConfig,
    bookable_trades,
    exclude_coins,
)
from tradeledger.operators.trades import assign_export_trade_ids
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import materialize, materialize_if_large
from tradeledger.sources.landing import Source
from tradeledger.sources.published import resolve_output_folder
from tradeledger.sources.reports import ReportStore, write_report

# Maps each daily report table to the column summed for its control total.
CONTROL_COLUMNS = {
    "market_prices": "current_price",
    "deposit_conversion": "usdt_amount",
    "transaction_ledger": "realized_pnl",
    "portfolio_summary": "market_value",
    "active_holdings": "market_value",
}
# Booking config that covers every quote coin and treats all USD stablecoins as cash rather than investments.
WIDER_BOOKING = BookingConfig(
    quotes=(*KNOWN_QUOTES, *EXTRA_QUOTES),
    excluded=(*EXCLUDED_COINS, "USDT", "USDC"),
    usd_quotes=(*DOLLAR_QUOTES, "USDC", "VXUSD"),
)


def control_totals(reports: ReportStore, report_date: date) -> DataFrame:
    """Compute the row count, account count and control total for each table of a published daily report."""
    # Start with one uncounted placeholder row per table so that empty tables still appear in the result.
    table_names_sql = ", ".join(map(literal, CONTROL_COLUMNS))
    combined_df = reports.spark.sql(
        f"SELECT explode(array({table_names_sql})) AS table_name"
    )
    for name, column in CONTROL_COLUMNS.items():
        table = reports.read(name, report_date)
        account_expr = "account_id" if "account_id" in table.columns else "NULL"
        control_df = table.select(
            *aliased_columns(
                table_name=literal(name),
                is_row="true",
                account_id=account_expr,
                amount=column,
            )
        )
        combined_df = combined_df.unionByName(control_df, allowMissingColumns=True)
    totals = combined_df.groupBy("table_name").agg(
        *aliased_columns(
            n_rows="count(is_row)",
            n_accounts="count(DISTINCT account_id)",
            control_total=total("abs(amount)"),
        )
    )
    return totals.select(*aliased_columns(report_date=literal(report_date)), "*")


def _publish_daily_report(
    books: LedgerTables, output: str | None, report_date: date | None
) -> tuple[ReportStore, date]:
    market, deposits, legs = books.together("market", "deposits", "legs")
    if not books.last_snapshot:
        raise MissingPriceError("There is no usable market snapshot.")
    resolved_date = books.report_date(report_date)
    reports = ReportStore(
        books.spark, f"{resolve_output_folder(books.spark, output)}/daily_report"
    )
    with reports.draft([resolved_date]) as draft:
        staged = draft.add(
            {
                "transaction_ledger": build_ledger(legs, ordered=True),
                "market_prices": market,
                "deposit_conversion": deposits,
                **books.ledger_quarantine(),
                **books.strays("deposit_exports"),
            }
        )
        summary = holdings.portfolio_summary(
            staged["transaction_ledger"], staged["market_prices"]
        )
        staged = draft.add({"portfolio_summary": holdings.sort_holdings(summary)})
        draft.add(
            {
                "active_holdings": holdings.sort_holdings(
                    holdings.drop_dust(staged["portfolio_summary"])
                )
            }
        )
    return reports, resolved_date


def daily_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date | None = None,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish prices, deposits, ledger, summary and active holdings for all accounts; return control totals.

    Rejected orders and conflicting prices are quarantined alongside them. Without a valid market snapshot
    or EUR rate, the job fails before writing any part of the report.
    """
    return control_totals(
        *_publish_daily_report(
            LedgerTables(spark, source, booking), output, report_date
        )
    )


def report_settings_impact(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date | None = None,
    booking: BookingConfig = WIDER_BOOKING,
) -> DataFrame:
    """Publish the daily report with an alternative booking config and compare each holding with the default config."""
    baseline, alternative = LedgerTables.under(spark, source, BookingConfig(), booking)
    reports, resolved_date = _publish_daily_report(
        alternative,
        f"{resolve_output_folder(spark, output)}/settings_impact",
        report_date,
    )
    market = reports.read("market_prices", resolved_date)
    states = (
        comparisons.get_holding_states(tables.legs, market)
        for tables in (baseline, alternative)
    )
    return comparisons.compare_states(*states)


def rolling_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date | None = None,
    duration: timedelta = rolling.ROLLING_PERIOD,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish prices, deposits, the rolling ledger and each holding's latest rolling state; return those states."""
    tables = LedgerTables(spark, source, booking)
    market, deposits, legs = tables.together("market", "deposits", "legs")
    reports = ReportStore(
        spark, f"{resolve_output_folder(spark, output)}/rolling_report"
    )
    resolved_date = tables.report_date(report_date)
    ledger = rolling.rolling_ledger(legs, duration, ordered=True)
    with reports.draft([resolved_date]) as draft:
        staged = draft.add(
            {
                "rolling_ledger": ledger,
                "market_prices": market,
                "deposit_conversion": deposits,
            }
        )
        draft.add(
            {
                "rolling_report": rolling.rolling_report(
                    staged["rolling_ledger"], staged["market_prices"]
                )
            }
        )
    return reports.read("rolling_report", resolved_date).drop("report_date")


def gain_ranking_report(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    report_date: date | None = None,
    require_status: bool = False,
    left_out: Sequence[str] = EXCLUDED_COINS,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Publish each account's coins ranked by unrealized gain, counting partially filled orders in full.

    Manual trades and token swaps are ignored, and all legs of the ``left_out`` coins are excluded.
    """
    tables = LedgerTables(spark, source, booking)
    resolved_date = tables.report_date(report_date)
    trades = materialize_if_large(
        assign_export_trade_ids(
            bookable_trades(tables.raw("order_exports"), booking, require_status)
        )
    )
    holdings_df = closing_holdings(
        exclude_coins(trade_legs(trades, tables.prices, booking.usd_quotes), left_out)
    )
    ranking = holdings.sort_holdings(
        holdings.rank_by_gain(holdings_df, tables.market), holdings.GAIN_RANK_EXPR
    )
    reports = write_report(
        {"gain_ranking": ranking},
        f"{resolve_output_folder(spark, output)}/gain_ranking_report",
        resolved_date,
    )
    return reports.read("gain_ranking", resolved_date).drop("report_date")


def report_history_backfill(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    rebuild: Sequence[date] = (),
    dates_per_step: int = 92,
    booking: BookingConfig = BookingConfig(),
) -> DataFrame:
    """Backfill holdings for every date that has a market snapshot and return the full history.

    Only dates that are missing or listed in ``rebuild`` are computed. They are published in
    batches, so an interrupted run keeps its completed batches.
    """
    tables = LedgerTables(spark, source, booking)
    if not tables.daily_snapshots:
        return holdings_history(tables.legs, tables.market_on([]), [])
    reports = ReportStore(
        spark, f"{resolve_output_folder(spark, output)}/report_history"
    )
    pending_dates = sorted(
        tables.daily_snapshots.keys() - (set(reports.dates()) - set(rebuild))
    )
    batches = [
        pending_dates[start : start + dates_per_step]
        for start in range(0, len(pending_dates), dates_per_step)
    ]
    legs = materialize(tables.legs) if len(batches) > 1 else tables.legs
    for dates in batches:
        batch_df = holdings_history(legs, tables.market_on(dates), dates)
        with reports.draft(dates) as draft:
            draft.add_by_date("holdings_history", batch_df)
    history = reports.read("holdings_history")
    return history.select("report_date", *history.drop("report_date").columns)
