"""Jobs that load, extend and audit the historical USD price table."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.operators import prices, valuation_checks
from tradeledger.operators.legs import mirror_legs
from tradeledger.operators.prices import PRICE_KEY
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import materialize
from tradeledger.sources.exports import export_table
from tradeledger.sources.landing import Source
from tradeledger.sources.schemas import PRICE_HEADERS
from tradeledger.sources.published import resolve_output_folder, publish_tables
from tradeledger.sources.stored import StoredTable


def price_table_load(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Load the price file as one row per second and coin, and quarantine malformed lines and conflicts."""
    raw_prices = LedgerTables(spark, source).raw("price_history")
    quarantine_tables = {
        "price_rejects": prices.find_invalid_price_lines(raw_prices),
        "price_conflicts": prices.find_conflicting_prices(raw_prices),
    }
    publish_tables(spark, output, quarantine_tables)
    return prices.build_price_table(raw_prices)


def historical_quotes(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Return the latest price service quote per coin and second, and quarantine invalid responses."""
    responses = prices.parse_historical_quotes(
        LedgerTables(spark, source).raw("quote_payloads")
    )
    responses = materialize(
        derive(responses, payload="if(usd_price IS NULL, payload, NULL)")
    )
    publish_tables(
        spark,
        output,
        {"quote_rejects": responses.where("usd_price IS NULL").drop("usd_price")},
    )
    return prices.latest_quotes(responses)


def price_backfill(spark: SparkSession, source: Source) -> DataFrame:
    """Return the price service's USD price for the quote coin of each trade not quoted in dollars."""
    tables = LedgerTables(spark, source)
    requests = prices.price_requests(
        tables.executed.select("line_id", "account_id", "ts", "quote")
    )
    return prices.backfill_prices(requests, tables.quotes)


def price_request_append(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Write a new price file with a placeholder line for each mirror leg price that still needs a lookup.

    The input file is never modified in place. Returns the keys of the new file, flagging the added ones.
    """
    tables = LedgerTables(spark, source)
    lines = prices.append_price_requests(
        tables.raw("price_history"), mirror_legs(tables.unswapped)
    )
    export_df = lines.select(
        *aliased_columns(
            **{
                header: f"nullif({column}, '')"
                for header, column in PRICE_HEADERS.items()
            }
        )
    )
    # Materialize the existing keys first, because the new file may replace the input file.
    existing_keys = materialize(
        tables.prices.selectExpr(*PRICE_KEY, "true AS was_there")
    )
    (price_file,) = export_table(
        export_df, resolve_output_folder(spark, output), "price_history.txt"
    ).values()
    updated_prices = prices.build_price_table(
        price_file.read().toDF(*PRICE_HEADERS.values())
    )
    return updated_prices.join(existing_keys, PRICE_KEY, "left").selectExpr(
        *PRICE_KEY, "usd_price", "was_there IS NULL AS is_new"
    )


def price_table_upsert(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Upsert price service quotes into a stored price table without overwriting manual prices.

    The table is initialized from the price file and synced with its later changes. ``action`` records
    the operation that produced each key's current state.
    """
    tables = LedgerTables(spark, source)
    price_table = StoredTable(
        spark, f"{resolve_output_folder(spark, output)}/prices", PRICE_KEY
    )
    file_prices = prices.to_stored_prices(tables.prices)
    if price_table.exists:
        price_table.upsert(
            prices.build_price_file_upserts(price_table.read(), file_prices),
            removed="has_lost",
        )
    else:
        price_table.replace(file_prices)
    required_keys = valuation_checks.filter_legs_requiring_prices(
        tables.unvalued_legs
    ).selectExpr("ts", "price_coin AS coin")
    price_table.upsert(
        prices.build_price_upserts(price_table.read(), required_keys, tables.quotes)
    )
    return price_table.read()


def price_forward_fill(
    spark: SparkSession, source: Source, default: float | None = None
) -> DataFrame:
    """Forward-fill the price table with each coin's last known price and report its staleness."""
    return prices.forward_fill_prices(LedgerTables(spark, source).prices, default)


def quote_precision_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the precision of price service quotes against the manually maintained prices."""
    tables = LedgerTables(spark, source)
    return prices.quote_errors(tables.prices, tables.quotes)


def valuation_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count legs with an exact-second price match per coin and month, with reasons for unmatched legs."""
    tables = LedgerTables(spark, source)
    return valuation_checks.price_coverage(tables.unvalued_legs, tables.prices)


def unpriced_leg_estimates(
    spark: SparkSession, source: Source, reach: timedelta = timedelta(hours=1)
) -> DataFrame:
    """Estimate USD values for unpriced legs from the nearest known price."""
    tables = LedgerTables(spark, source)
    return valuation_checks.estimate_unpriced_legs(
        tables.unvalued_legs, tables.prices, reach
    )


def mirror_leg_gaps(
    spark: SparkSession, source: Source, tolerance: float = 0.01
) -> DataFrame:
    """Find trades whose own and mirror legs differ in USD value, indicating an incorrect or missing price."""
    return valuation_checks.mirror_gaps(LedgerTables(spark, source).legs, tolerance)
