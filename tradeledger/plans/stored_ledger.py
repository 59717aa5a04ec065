"""A persisted ledger that is loaded once and then updated incrementally as its legs change."""

from __future__ import annotations

import json
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from tradeledger.functions.expressions import derive, literal, aliased_columns, is_in
from tradeledger.operators import orders, restatements, trades
from tradeledger.operators.ledger import HOLDING_KEY
from tradeledger.operators.legs import LEG_COLUMNS, trade_legs
from tradeledger.operators.orders import BookingConfig
from tradeledger.operators.restatements import IS_LEG, LEDGER_KEY, restore_ledger_rows
from tradeledger.plans.books import LedgerTables
from tradeledger.scratch import materialize, ensure_materialized
from tradeledger.sieves import anti_join
from tradeledger.sources.stored import StoredTable

# A ledger's swap rules are treated as configuration and stored in its commit metadata.
MAX_SWAP_RULES = 10_000


def collect_swap_rules(tables: LedgerTables) -> dict[str, list]:
    """Collect the valid swap rules to the driver as ``{old_coin: [new_coin, ratio]}``."""
    rules = (
        trades.filter_valid_rules(tables.raw("swap_rules"))
        .limit(MAX_SWAP_RULES + 1)
        .collect()
    )
    if len(rules) > MAX_SWAP_RULES:
        raise ValueError(f"A stored ledger takes at most {MAX_SWAP_RULES} swap rules.")
    return {old_coin: [new_coin, ratio] for old_coin, new_coin, ratio in rules}


class StoredLedger:
    """Persisted ``restatements.build_resumable_ledger`` rows, each with the number of the merge that last wrote it.

    Each merge is a single commit and scans the table only from the date of its earliest leg onward.
    """

    def __init__(self, spark: SparkSession, folder: str, booking: BookingConfig):
        self.table = StoredTable(spark, folder, LEDGER_KEY, time="ts")
        self._booking = json.dumps(
            {name: sorted(coins) for name, coins in asdict(booking).items()}
        )
        if self.table.notes.get("booking", self._booking) != self._booking:
            raise ValueError(
                f"The ledger in {folder} is booked with other settings: {self.table.notes['booking']}."
            )

    def start(self, legs_df: DataFrame, **notes) -> None:
        """Build and persist the initial ledger from ``legs_df``."""
        ledger_df = restatements.build_resumable_ledger(
            derive(legs_df, change_kind="'kept'")
        )
        self.table.replace(
            derive(ledger_df, merge_no="0"), **notes, merges=0, booking=self._booking
        )

    def legs(self) -> DataFrame:
        """Return the currently booked legs."""
        return self.read().select(*LEG_COLUMNS)

    def unknown(self, legs_df: DataFrame) -> DataFrame:
        """Return the legs in ``legs_df`` that are not yet in the ledger, as inserts for ``merge``."""
        legs_df = restatements.restore_legs(
            ensure_materialized(restatements.compact_legs(legs_df))
        )
        existing_keys_df = materialize(
            self.table.read_keys(legs_df).select(*LEDGER_KEY)
        )
        return restatements.to_insert_changes(
            anti_join(legs_df, existing_keys_df, LEDGER_KEY, is_reused=True)
        )

    def merge(self, changes_df: DataFrame, **notes) -> None:
        """Apply ``changes_df``, which pairs each leg's ``old`` and ``new`` versions, and restate subsequent rows."""
        (start_date,) = changes_df.selectExpr(
            "date(min(least(old.ts, new.ts)))"
        ).first()
        merge_count = self.table.notes["merges"] + (start_date is not None)
        notes = {**self.table.notes, **notes, "merges": merge_count}
        if notes != self.table.notes:
            updates_df = restatements.ledger_changes(
                self.table.read_span(start_date, is_reused=True), changes_df
            )
            if "position" in self.table.columns:
                # A table created with every metric stored explicitly keeps that schema.
                updates_df = restore_ledger_rows(updates_df)
            self.table.upsert(
                derive(updates_df, merge_no=literal(merge_count)),
                removed="is_gone",
                **notes,
            )

    def restate(
        self, tables: LedgerTables, prices_df: DataFrame, orders_df: DataFrame, **notes
    ) -> None:
        """Book ``orders_df`` and reconcile with ``prices_df`` and the manual trades and swap rules in ``tables``.

        All booked legs are checked. Other orders are read only for pairs whose swap rule has changed.
        """
        booking = tables.booking
        old_rules = self.table.notes.get("swap_rules", {})
        rules = collect_swap_rules(tables)
        if changed_coins := sorted(
            coin for coin in old_rules | rules if old_rules.get(coin) != rules.get(coin)
        ):
            pairs = (coin + quote for coin in changed_coins for quote in booking.quotes)
            orders_df = orders_df.unionByName(
                tables.raw("order_exports").where(is_in("pair", pairs))
            )
        booked_df = materialize(tables.book(orders.bookable_trades(orders_df, booking)))
        rebooked_df = materialize(trade_legs(booked_df, prices_df, booking.usd_quotes))
        self.merge(
            materialize(
                restatements.find_leg_corrections(self.legs(), rebooked_df, prices_df)
            ),
            **notes,
            swap_rules=rules,
        )

    def last_merged(self) -> DataFrame:
        """Return the ledger rows written by the last commit. They extend through their holdings' latest legs."""
        return restore_ledger_rows(self.table.last_written().where(IS_LEG))

    def last_shortened(self) -> DataFrame:
        """Return the holdings for which the last commit wrote no legs because it only deleted their latest ones."""
        written_df = (
            self.table.last_written()
            .groupBy(*HOLDING_KEY)
            .agg(*aliased_columns(has_leg=f"bool_or({IS_LEG})"))
        )
        return written_df.where("NOT has_leg").select(*HOLDING_KEY)

    def read(self) -> DataFrame:
        """Return all ledger rows, with ``change_kind`` showing how the last merge affected each."""
        ledger_df = restore_ledger_rows(self.table.read().where(IS_LEG))
        return derive(
            ledger_df,
            change_kind=f"if(merge_no = {self.table.notes['merges']}, change_kind, 'kept')",
        )
