"""Jobs that report data quality issues in manually maintained inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeledger.operators import repairs
from tradeledger.plans.books import LedgerTables
from tradeledger.sources.landing import Source


def double_booked_trades(spark: SparkSession, source: Source) -> DataFrame:
    """Find possible duplicate trades: re-exported under a new ID, manually entered twice, or both exported and entered."""
    return repairs.find_duplicate_trades(LedgerTables(spark, source).unswapped)


def price_lookup_worklist(spark: SparkSession, source: Source) -> DataFrame:
    """List the missing, pending or conflicting prices that legs require, with the impact of each."""
    tables = LedgerTables(spark, source)
    return repairs.price_worklist(tables.unvalued_legs, tables.prices)


def missing_cross_routes(spark: SparkSession, source: Source) -> DataFrame:
    """Find held coins that the report cannot value and propose cross-rate routes via a bridge coin."""
    tables = LedgerTables(spark, source)
    return repairs.propose_cross_routes(tables.holdings, tables.market)
