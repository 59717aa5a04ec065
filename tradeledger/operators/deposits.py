"""Normalize EUR deposits, convert them to USDT and compute account cash balances."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tradeledger.functions.cells import number, parse_utc_timestamp
from tradeledger.functions.expressions import (
    derive,
    with_columns_evaluated_once,
    literal,
    aliased_columns,
    total,
)
from tradeledger.operators.market import MissingPriceError, latest_spot_prices
from tradeledger.operators.series import as_of_join

EURO_PAIR = "EURUSDT"


def normalize_deposits(raw: DataFrame) -> DataFrame:
    """Deduplicate and parse raw deposits. Every row is treated as EUR, regardless of its coin or status."""
    deduplicated = raw.select(
        "deposit_id", "account_id", "date_utc", "amount"
    ).distinct()
    parsed = with_columns_evaluated_once(
        deduplicated, ts=parse_utc_timestamp("date_utc"), eur_amount=number("amount")
    )
    return parsed.drop("date_utc", "amount")


def convert_deposits(
    deposits: DataFrame, spot: DataFrame, pair: str = EURO_PAIR
) -> DataFrame:
    """Add ``usdt_amount`` at the latest spot rate. Raises ``MissingPriceError`` eagerly if there is no rate."""
    latest_rate = latest_spot_prices(spot.where(f"pair = {literal(pair)}")).first()
    if latest_rate is None:
        raise MissingPriceError(f"There is no usable {pair} rate.")
    return derive(deposits, usdt_amount=f"eur_amount * {literal(latest_rate.price)}")


def convert_at_historical_rate(
    deposits: DataFrame, spot: DataFrame, pair: str = EURO_PAIR
) -> DataFrame:
    """Add the rate as of each deposit's timestamp, with no staleness limit, and the converted amount."""
    rates = spot.where(f"pair = {literal(pair)}")
    with_rate = as_of_join(
        derive(deposits, pair=literal(pair)),
        rates,
        ["pair"],
        "ts",
        "snapshot_ts",
        "fetch_id",
        previous="rate",
    )
    return with_rate.selectExpr(
        *deposits.columns,
        "rate.snapshot_ts AS rate_ts",
        "rate.price AS historic_rate",
        "eur_amount * rate.price AS historic_usdt",
    )


def cash_balances(deposits: DataFrame, trades: DataFrame) -> DataFrame:
    """Compute each account's daily USDT cash flows and running balance, ignoring trades not quoted in USDT."""
    deposit_flows = deposits.selectExpr(
        "account_id", "ts", "'DEPOSIT' AS side", "usdt_amount AS total"
    )
    trade_flows = trades.where("quote = 'USDT' AND side IN ('BUY', 'SELL')").select(
        *deposit_flows.columns
    )
    flows = deposit_flows.unionByName(trade_flows).where(
        "ts IS NOT NULL AND total IS NOT NULL"
    )
    daily_flows = flows.groupBy(
        "account_id", *aliased_columns(flow_date="date(ts)")
    ).agg(
        *aliased_columns(
            deposited=total("total", where="side = 'DEPOSIT'"),
            spent=total("total", where="side = 'BUY'"),
            received=total("total", where="side = 'SELL'"),
        )
    )
    return derive(
        daily_flows,
        balance="sum(deposited + received - spent) OVER (PARTITION BY account_id ORDER BY flow_date)",
    )
