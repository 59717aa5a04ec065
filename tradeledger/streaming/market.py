"""Streaming tables updated incrementally from ticker snapshots and spot price responses."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import literal, aliased_columns, struct_expr
from tradeledger.functions.times import period_start
from tradeledger.operators.market import (
    parse_spot_prices,
    parse_ticker_snapshots,
    find_invalid_snapshots,
)
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import prepare_lookup, materialize
from tradeledger.sources.landing import LandingZone, Source
from tradeledger.sources.published import resolve_output_folder
from tradeledger.sources.stored import StoredTable
from tradeledger.streaming.batches import (
    append_new_rows,
    run_stream,
    has_batch,
    merge_batch,
)


def stream_latest_ticker(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain the latest positive price per pair, including halted and delisted pairs. Quarantine invalid payloads."""
    latest_prices = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/latest_prices", ["pair"]
    )
    rejects = StoredTable(spark, f"{latest_prices.folder}_rejects")

    def aggregate_latest_prices(observations: DataFrame) -> DataFrame:
        by_pair = observations.groupBy("pair", "coin", "quote")
        return by_pair.agg(
            *aliased_columns(last="max(last)", n_snapshots="sum(n_snapshots)")
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        if not has_batch(rejects, batch_id):
            rejects.append(find_invalid_snapshots(batch), batch=batch_id)
        priced_snapshots = parse_ticker_snapshots(batch).where("current_price > 0")
        observations = priced_snapshots.selectExpr(
            *("pair", "coin", "quote"),
            "struct(snapshot_ts, snapshot_id, current_price, change_24h_pct) AS last",
            "1L AS n_snapshots",
        )
        merge_batch(
            latest_prices,
            materialize(aggregate_latest_prices(observations)),
            aggregate_latest_prices,
            batch_id,
        )

    result = run_stream(
        LandingZone.of(source).stream(spark, "ticker_payloads", files_per_batch),
        process_batch,
        latest_prices,
        every,
    )
    return result.select(
        *("pair", "coin", "quote", "last.current_price", "last.change_24h_pct"),
        *("last.snapshot_id", "last.snapshot_ts", "n_snapshots"),
    )


def stream_spot_candles(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
) -> DataFrame:
    """Maintain hourly OHLC candles per pair. A late tick updates the candle for its event time."""
    candles = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/candles",
        ["pair", "hour_start"],
        time="hour_start",
    )
    seen_ticks = StoredTable(
        spark, f"{candles.folder}_ticks", key=["fetch_id"], time="snapshot_ts"
    )

    def merge_candles(partial_candles: DataFrame) -> DataFrame:
        return partial_candles.groupBy(*candles.key).agg(
            *aliased_columns(
                open="min(open)",
                high="max(high)",
                low="min(low)",
                close="max(close)",
                n="sum(n)",
            )
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        tick_expr = "struct(snapshot_ts, fetch_id, price)"
        hour_expr = period_start("snapshot_ts", timedelta(hours=1))
        ticks = append_new_rows(
            seen_ticks, parse_spot_prices(batch), batch, batch_id
        ).select(
            "pair",
            *aliased_columns(
                hour_start=hour_expr,
                open=tick_expr,
                high="price",
                low="price",
                close=tick_expr,
                n="1L",
            ),
        )
        merge_batch(candles, ticks, merge_candles, batch_id)

    result = run_stream(
        LandingZone.of(source).stream(spark, "spot_payloads", files_per_batch),
        process_batch,
        candles,
        every,
    )
    return result.select(
        *candles.key,
        *aliased_columns(
            open_price="open.price",
            high_price="high",
            low_price="low",
            close_price="close.price",
            n_ticks="n",
        ),
    )


def stream_price_alerts(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    threshold_pct: float = 5.0,
) -> DataFrame:
    """Alert holders, once per day and direction, when a coin's 24-hour change reaches the threshold.

    Each alert uses the day's earliest qualifying snapshot and is updated if an earlier one arrives late.
    Triggering snapshots are stored for all coins. Each run reads the active holdings at startup and
    inserts, updates or deletes alerts for changed holdings before processing new batches.
    """
    tables = LedgerTables(spark, source)
    trigger_key = ["coin", "direction", "alert_date"]
    value_columns = ["snapshot_ts", "change_24h_pct", "position_value"]
    alerts = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output)}/alerts",
        ["account_id", *trigger_key],
        time="alert_date",
    )
    triggers = StoredTable(
        spark, f"{alerts.folder}_triggers", trigger_key, time="alert_date"
    )
    active_holdings = materialize(
        tables.active.select("account_id", "coin", "position")
    )

    def get_earliest_moves(moves: DataFrame) -> DataFrame:
        return moves.groupBy(*trigger_key).agg(*aliased_columns(first="min(first)"))

    def build_alerts(moves: DataFrame) -> DataFrame:
        value_expr = "position * first.current_price AS position_value"
        joined = active_holdings.join(prepare_lookup(moves), "coin")
        return joined.selectExpr(
            *alerts.key, "first.snapshot_ts", "first.change_24h_pct", value_expr
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        alert_condition = f"quote = 'USDT' AND current_price > 0 AND abs(change_24h_pct) >= {literal(threshold_pct)}"
        moves = (
            parse_ticker_snapshots(batch)
            .where(alert_condition)
            .select(
                "coin",
                *aliased_columns(
                    direction="if(change_24h_pct > 0, 'up', 'down')",
                    alert_date="date(snapshot_ts)",
                ),
                *aliased_columns(
                    first=f"struct(snapshot_ts, snapshot_id, change_24h_pct, current_price, {batch_id}L AS batch)"
                ),
            )
        )
        merge_batch(
            triggers,
            materialize(get_earliest_moves(moves)),
            get_earliest_moves,
            batch_id,
        )
        if not has_batch(alerts, batch_id):
            alerts.upsert(
                build_alerts(
                    triggers.last_written().where(f"first.batch = {batch_id}")
                ),
                batch=batch_id,
            )

    if alerts.exists:
        expected = build_alerts(triggers.read()).select(
            *alerts.key, *aliased_columns(due=struct_expr(value_columns))
        )
        existing = alerts.read().select(
            *alerts.key, *aliased_columns(told=struct_expr(value_columns))
        )
        changes = materialize(
            expected.join(existing, alerts.key, "full").where("NOT due <=> told")
        )
        if not changes.isEmpty():
            alerts.upsert(
                changes.selectExpr(*alerts.key, "due.*", "due IS NULL AS lapsed"),
                "lapsed",
                **alerts.notes,
            )
    return run_stream(
        tables.landing.stream(spark, "ticker_payloads", files_per_batch),
        process_batch,
        alerts,
        every,
    )
