"""Streaming valuation that joins trades to price responses, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.times import interval
from tradeledger.operators.orders import bookable_trades
from tradeledger.operators.prices import (
    QUOTE_REQUEST_KEY,
    parse_historical_quotes,
    price_requests,
    value_by_first_response,
)
from tradeledger.scratch import prepare_lookup
from tradeledger.sources.landing import LandingZone, Source
from tradeledger.sources.published import resolve_output_folder
from tradeledger.sources.stored import StoredTable
from tradeledger.streaming.batches import append_new_rows, run_stream, has_batch


def _revalue_trades(
    trades: StoredTable,
    responses: StoredTable,
    new_events: DataFrame,
    patience: timedelta,
) -> DataFrame:
    """Revalue stored trades that ``new_events`` may affect, using the events' date range to prune the scans."""
    request_keys = prepare_lookup(new_events.select(*QUOTE_REQUEST_KEY).distinct())

    def read_matching_rows(table: StoredTable, margin: timedelta) -> DataFrame:
        date_bounds = (
            f"date(min(landed_at) - {interval(margin)})",
            f"date(max(landed_at) + {interval(margin)})",
        )
        return table.read_span(*new_events.selectExpr(*date_bounds).first()).join(
            request_keys, QUOTE_REQUEST_KEY, "left_semi"
        )

    # Trades are read in whole days, so the response range needs an extra day on each side.
    affected_trades = read_matching_rows(trades, patience)
    return value_by_first_response(
        affected_trades,
        read_matching_rows(responses, 2 * patience + timedelta(days=1)),
        patience,
    )


def stream_trade_valuation(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    files_per_batch: int | None = None,
    every: timedelta | None = None,
    patience: timedelta = timedelta(days=7),
) -> DataFrame:
    """Store each trade not quoted in USD on arrival, and value it once a price response is available."""
    landing = LandingZone.of(source)
    valued_trades = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/valued_trades", ["line_id"]
    )
    requests = StoredTable(
        spark, f"{valued_trades.folder}_requests", key=["line_id"], time="landed_at"
    )
    responses = StoredTable(
        spark, f"{valued_trades.folder}_answers", key=["request_id"], time="fetched_at"
    )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        order_lines, payloads = (
            batch.where(f"{column} IS NOT NULL").select(f"{column}.*")
            for column in ("line", "reply")
        )
        trades = bookable_trades(order_lines).drop("pair", "side", "filled", "total")
        new_requests = append_new_rows(
            requests, price_requests(trades), order_lines, batch_id
        )
        if not has_batch(responses, batch_id):
            valid_quotes = parse_historical_quotes(payloads).where(
                "usd_price IS NOT NULL"
            )
            responses.append(
                valid_quotes.drop("payload").withColumnRenamed("coin", "quote"),
                batch=batch_id,
            )
        if not has_batch(valued_trades, batch_id):
            new_events = new_requests.select(*QUOTE_REQUEST_KEY, "landed_at")
            new_events = new_events.union(
                responses.last_written().select(*QUOTE_REQUEST_KEY, "fetched_at")
            )
            valued_trades.upsert(
                _revalue_trades(requests, responses, new_events, patience),
                batch=batch_id,
            )

    order_stream = landing.stream(spark, "order_exports", files_per_batch).selectExpr(
        "struct(*) AS line"
    )
    response_stream = landing.stream(
        spark, "quote_payloads", files_per_batch
    ).selectExpr("struct(*) AS reply")
    return run_stream(
        order_stream.unionByName(response_stream, allowMissingColumns=True),
        process_batch,
        valued_trades,
        every,
    )
