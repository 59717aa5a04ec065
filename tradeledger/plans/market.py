"""Jobs that process market snapshots, spot price responses and listing pages."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.pairs import EXTRA_QUOTES
from tradeledger.operators import listings, market, market_history
from tradeledger.operators.correlations import return_correlations
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import prepare_lookup, materialize, repartition_payloads
from tradeledger.sources.exports import export_table
from tradeledger.sources.landing import Source
from tradeledger.sources.published import resolve_output_folder, publish_tables


def ticker_snapshot_export(
    spark: SparkSession,
    source: Source,
    output: str | None = None,
    formats: Sequence[str] = ("parquet",),
) -> DataFrame:
    """Export all market snapshots as typed pair prices and quarantine invalid payloads in the same folder."""
    tables = LedgerTables(spark, source)
    folder = resolve_output_folder(spark, output)
    exported, *_ = export_table(
        tables.ticker, folder, "ticker_snapshots", formats
    ).values()
    # Only the few payloads that produced no rows need to be parsed again.
    payloads = tables.raw("ticker_payloads")
    missing_ids = payloads.select("snapshot_id").subtract(
        exported.read().select("snapshot_id").distinct()
    )
    rejects = market.find_invalid_snapshots(
        payloads.join(prepare_lookup(missing_ids), "snapshot_id")
    )
    publish_tables(spark, folder, {"ticker_rejects": rejects})
    return exported.read()


def market_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Publish the current price and 24-hour change of each pair, deriving unlisted pairs via a bridge coin."""
    return publish_tables(
        spark, output, {"market_prices": LedgerTables(spark, source).market}
    )


def spot_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Parse single-pair responses into a typed price series and quarantine invalid responses."""
    responses = materialize(
        market.parse_spot_responses(LedgerTables(spark, source).raw("spot_payloads"))
    )
    rejects = responses.where("NOT usable").select("fetch_id", "snapshot_ts", "payload")
    publish_tables(spark, output, {"spot_rejects": rejects})
    return market.filter_valid_spot_prices(responses)


def listing_prices(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Extract coin names, symbols and USD prices from listing pages and quarantine misaligned pages."""
    cells = materialize(
        listings.parse_page_cells(
            repartition_payloads(LedgerTables(spark, source).raw("listing_pages"))
        )
    )
    publish_tables(
        spark, output, {"page_rejects": listings.find_misaligned_pages(cells)}
    )
    return listings.explode_listings(cells)


def listing_ticker_comparison(spark: SparkSession, source: Source) -> DataFrame:
    """Compare listing prices with point-in-time ticker prices to detect reused and untraded symbols."""
    tables = LedgerTables(spark, source)
    listings_df = listings.extract_listing_prices(
        repartition_payloads(tables.raw("listing_pages"))
    )
    return listings.compare_with_ticker(listings_df, tables.ticker)


def pair_directory(
    spark: SparkSession, source: Source, extra_quotes: Sequence[str] = EXTRA_QUOTES
) -> DataFrame:
    """Return all ordered or listed pairs, flagging those that the known quote coins miss or split incorrectly."""
    tables = LedgerTables(spark, source)
    return market_history.pair_directory(
        tables.ordered_pairs, tables.ticker, extra_quotes
    )


def daily_coin_prices(spark: SparkSession, source: Source) -> DataFrame:
    """Compute daily OHLC prices, returns and rolling volatility for each coin."""
    return market_history.daily_coin_prices(LedgerTables(spark, source).ticker)


def coin_return_correlations(spark: SparkSession, source: Source) -> DataFrame:
    """Compute pairwise correlations of daily coin returns to assess diversification."""
    return return_correlations(daily_coin_prices(spark, source))


def top_movers(spark: SparkSession, source: Source, count: int = 10) -> DataFrame:
    """Return each day's top gainers and losers by 24-hour change."""
    tables = LedgerTables(spark, source)
    closing_prices = market.parse_selected_snapshots(
        tables.raw("ticker_payloads"), tables.daily_snapshots.values()
    )
    return market_history.top_movers(closing_prices, count)


def pair_listing_spans(spark: SparkSession, source: Source) -> DataFrame:
    """Return the periods when each pair was tradable, to explain why a holding no longer has a price."""
    return market_history.listing_spans(LedgerTables(spark, source).ticker)


def cross_rate_gaps(spark: SparkSession, source: Source) -> DataFrame:
    """Compare each bridge coin's cross rates with listed USDT prices to identify reliable routes."""
    return market_history.cross_rate_gaps(LedgerTables(spark, source).ticker)


def multi_hop_rates(
    spark: SparkSession, source: Source, extra_quotes: Sequence[str] = EXTRA_QUOTES
) -> DataFrame:
    """Derive the USDT price of every reachable coin in each snapshot, without manually configured routes."""
    return market_history.multi_hop_rates(
        LedgerTables(spark, source).ticker, extra_quotes
    )
