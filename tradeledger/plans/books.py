"""Tables shared across jobs, derived from the landing zone inputs."""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tradeledger import files
from tradeledger.functions.expressions import derive
from tradeledger.operators import (
    deposits,
    edits,
    holdings,
    ledger,
    legs,
    market,
    orders,
    portfolios,
    prices,
    trades,
)
from tradeledger.operators.orders import BookingConfig
from tradeledger.scratch import materialize, materialize_if_large, repartition_payloads
from tradeledger.sources.account_exports import Exports
from tradeledger.sources.landing import LandingZone, Source
from tradeledger.sources.schemas import EDIT_TABLES
from tradeledger.threads import map_concurrently


class LedgerTables:
    """Shared tables for one landing zone and booking config. Each is built lazily on first access."""

    def __init__(
        self,
        spark: SparkSession,
        source: Source,
        booking: BookingConfig = BookingConfig(),
    ):
        self.spark = spark
        self.landing = LandingZone.of(source)
        self.booking = booking
        self._inputs: dict[str, DataFrame | Exports] = {}

    @classmethod
    def under(
        cls, spark: SparkSession, source: Source, *configs: BookingConfig
    ) -> list[LedgerTables]:
        """Create one instance per booking config, computing all legs from a single read of orders and prices."""
        first, *_ = instances = [cls(spark, source, booking) for booking in configs]
        usd_prices = materialize_if_large(prices.known_prices(first.prices))
        for tables, validated in zip(
            instances,
            orders.validate_orders_per_config(first.raw("order_exports"), configs),
        ):
            tables._inputs, tables.screened = first._inputs, validated

        def materialize_legs(tables: LedgerTables) -> None:
            tables.legs = materialize(
                tables._valued(usd_prices).select(*legs.LEG_COLUMNS)
            )

        map_concurrently(materialize_legs, instances)
        return instances

    def _landed(self, name: str) -> DataFrame | Exports:
        if name not in self._inputs:
            self._inputs.setdefault(
                name,
                self.landing.exports(self.spark, name)
                or self.landing.read(self.spark, name),
            )
        return self._inputs[name]

    def raw(self, name: str) -> DataFrame:
        """Return a raw input table. Its files are listed once, so all steps of a job see the same rows."""
        raw_input = self._landed(name)
        return raw_input.table() if isinstance(raw_input, Exports) else raw_input

    def strays(self, name: str) -> dict[str, DataFrame]:
        """Return lines without an account, keyed by quarantine table name, if the input is an export folder."""
        raw_input = self._landed(name)
        return (
            {f"{name}_strays": raw_input.strays()}
            if isinstance(raw_input, Exports)
            else {}
        )

    def together(self, *table_names: str) -> list[DataFrame]:
        """Return several independent tables, running the Spark jobs that prepare them concurrently."""
        return map_concurrently(lambda name: getattr(self, name), table_names)

    @cached_property
    def orders(self) -> DataFrame:
        """Typed, deduplicated order lines."""
        return orders.normalize_orders(self.raw("order_exports"))

    @cached_property
    def ordered_pairs(self) -> DataFrame:
        """The account, timestamp and pair of each order line, without reading the other columns."""
        return orders.normalize_orders(
            self.raw("order_exports"), columns=["line_id", "account_id", "ts", "pair"]
        )

    @cached_property
    def screened(self) -> DataFrame:
        """Accepted and rejected orders, parsed once and reused downstream."""
        return materialize_if_large(
            orders.validate_orders(self.raw("order_exports"), self.booking)
        )

    @cached_property
    def executed(self) -> DataFrame:
        """The order lines that are bookable trades."""
        return orders.bookable_trades(self.raw("order_exports"), self.booking)

    @cached_property
    def unswapped(self) -> DataFrame:
        """Executed and manual trades before token swaps."""
        return trades.append_manual_trades(self.executed, self.raw("manual_trades"))

    @cached_property
    def booked(self) -> DataFrame:
        """All trades after token swaps."""
        return self.book(self.executed)

    def book(self, executed: DataFrame) -> DataFrame:
        """Append all manual trades to the ``executed`` trades and apply token swaps."""
        all_trades = trades.append_manual_trades(executed, self.raw("manual_trades"))
        return trades.redenominate(all_trades, self.raw("swap_rules"))

    @cached_property
    def prices(self) -> DataFrame:
        """The manually maintained price file, one row per second and coin."""
        return prices.build_price_table(self.raw("price_history"))

    @cached_property
    def quotes(self) -> DataFrame:
        """The latest price service quote for each second and coin."""
        return prices.latest_quotes(
            prices.parse_historical_quotes(self.raw("quote_payloads"))
        )

    @cached_property
    def unvalued_legs(self) -> DataFrame:
        """Own and mirror legs before the price join."""
        return legs.expand_legs(self.booked, self.booking.usd_quotes)

    @cached_property
    def legs(self) -> DataFrame:
        """Own and mirror legs valued in USD."""
        return self._valued(self.prices)

    def _valued(self, usd_prices: DataFrame) -> DataFrame:
        return legs.trade_legs(
            self.book(orders.accepted_orders(self.screened)),
            usd_prices,
            self.booking.usd_quotes,
        )

    @cached_property
    def ledger(self) -> DataFrame:
        """Every leg with the running metrics of its holding."""
        return ledger.build_ledger(self.legs)

    @cached_property
    def holdings(self) -> DataFrame:
        """The closing state of every account and coin."""
        return ledger.closing_holdings(self.legs)

    @cached_property
    def ticker(self) -> DataFrame:
        """Parsed pair prices from all market snapshots."""
        return market.parse_ticker_snapshots(
            repartition_payloads(self.raw("ticker_payloads"))
        )

    @cached_property
    def last_snapshot(self) -> dict[date, int]:
        """The ID of the latest valid market snapshot, keyed by date. Empty if there is none."""
        return market.get_closing_snapshot_ids(self.raw("ticker_payloads"))

    def report_date(self, requested_date: date | None) -> date:
        """Return ``requested_date``, falling back to the latest snapshot date and then to today (UTC)."""
        return requested_date or max(
            self.last_snapshot, default=datetime.now(timezone.utc).date()
        )

    @cached_property
    def daily_snapshots(self) -> dict[date, int]:
        """The ID of each day's last valid market snapshot."""
        return market.get_closing_snapshot_ids(
            self.raw("ticker_payloads"), each_day=True
        )

    @cached_property
    def market(self) -> DataFrame:
        """Current prices of listed and derived pairs."""
        listed_prices = market.parse_selected_snapshots(
            self.raw("ticker_payloads"), self.last_snapshot.values()
        )
        return market.cross_rates(
            orders.split_pairs(listed_prices, self.booking.quotes),
            self.raw("cross_routes"),
        )

    def market_on(self, dates: list[date]) -> DataFrame:
        """Return closing prices of listed and derived pairs for each ``report_date`` in ``dates``."""
        listed_prices = market.parse_selected_snapshots(
            self.raw("ticker_payloads"), map(self.daily_snapshots.get, dates)
        )
        daily_prices = derive(listed_prices, report_date="date(snapshot_ts)")
        return market.cross_rates(
            daily_prices, self.raw("cross_routes"), per=["report_date"]
        )

    @cached_property
    def spot(self) -> DataFrame:
        """All valid single-pair spot prices."""
        return market.parse_spot_prices(self.raw("spot_payloads"))

    @cached_property
    def deposits(self) -> DataFrame:
        """Deposits in EUR and USDT. Older spot responses are parsed only if no recent one has the rate."""
        eur_deposits = deposits.normalize_deposits(self.raw("deposit_exports"))
        recent_payloads = market.filter_recent_payloads(
            self.raw("spot_payloads"), timedelta(days=7)
        )
        try:
            return deposits.convert_deposits(
                eur_deposits, market.parse_spot_prices(recent_payloads)
            )
        except market.MissingPriceError:
            return deposits.convert_deposits(eur_deposits, self.spot)

    @cached_property
    def summary(self) -> DataFrame:
        """Holdings at current prices, ranked within their account."""
        return holdings.summarize_holdings(*self.together("holdings", "market"))

    @cached_property
    def active(self) -> DataFrame:
        """The holdings summary, excluding dust positions."""
        return holdings.drop_dust(self.summary)

    @cached_property
    def overview(self) -> DataFrame:
        """Deposits, holdings and gains per account."""
        holdings_df, market_df, deposits_df = self.together(
            "holdings", "market", "deposits"
        )
        return portfolios.account_overview(
            holdings.summarize_holdings(holdings_df, market_df, blank_unlisted=False),
            deposits_df,
        )

    def ledger_quarantine(self) -> dict[str, DataFrame]:
        """Return the records excluded from the ledger, keyed by quarantine table name."""
        return {
            "order_rejects": orders.rejected_orders(self.screened),
            "price_conflicts": prices.find_conflicting_prices(
                self.raw("price_history")
            ),
            **self.strays("order_exports"),
        }


class EditedLedgerTables(LedgerTables):
    """Ledger tables with edits applied to the manually maintained inputs. Inputs without an edit table are unchanged."""

    def _has_edits(self, name: str) -> bool:
        return name in EDIT_TABLES and (
            EDIT_TABLES[name] in self.landing.paths
            or files.exists(self.spark, self.landing.path(EDIT_TABLES[name]))
        )

    def raw(self, name: str) -> DataFrame:
        """Return an input table with any edits applied."""
        df = super().raw(name)
        return (
            edits.apply_edits(df, self.raw(EDIT_TABLES[name]), name)
            if self._has_edits(name)
            else df
        )

    def edit_quarantine(self) -> dict[str, DataFrame]:
        """Return edits without a key and invalid manual trades, keyed by quarantine table name."""
        edited_inputs = filter(self._has_edits, EDIT_TABLES)
        return {
            "manual_rejects": trades.find_invalid_manual_trades(
                self.raw("manual_trades")
            ),
            **{
                f"{EDIT_TABLES[name]}_rejects": edits.find_edits_without_key(
                    self.raw(EDIT_TABLES[name]), name
                )
                for name in edited_inputs
            },
        }
