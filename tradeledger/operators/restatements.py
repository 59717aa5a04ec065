"""Incrementally restate an existing ledger for late-arriving, backdated and corrected trades."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    struct_expr,
)
from tradeledger.operators.ledger import (
    HOLDING_KEY,
    TOTAL_COLUMNS,
    advance_totals,
    closing_holdings,
    running_ledger,
)
from tradeledger.operators.legs import LEG_COLUMNS, LEG_ORDER, revalue_legs
from tradeledger.operators.timeline import RunningAggregate
from tradeledger.scratch import (
    is_broadcastable,
    prepare_lookup,
    materialize,
    materialize_if_large,
)
from tradeledger.sieves import BloomFilter, semi_join, anti_join

LEG_KEY = ["origin", "seq", "leg_rank"]
# The key includes the holding and timestamp, so changing either deletes a leg's row and inserts a new one.
LEDGER_KEY = [*HOLDING_KEY, "ts", *LEG_KEY]
IS_LEG = "origin <> 'end'"

_END_SENTINEL = {
    "ts": literal(datetime.max),
    "origin": "'end'",
    "seq": "0L",
    "leg_rank": "0",
}
_LEG_STRUCT = struct_expr(LEG_COLUMNS)
# Columns stored for a leg. The USD total, and usually the pair and price, can be derived from the rest.
_COMPACT_LEG_COLUMNS = [column for column in LEG_COLUMNS if column != "usd_total"]
_COMPACT_EXPRS = {
    "pair": "if(origin = 'export' AND pair = coin || quote, NULL, pair)",
    "price": "if(leg_rank = 1, price, NULL)",
}
_RESTORE_EXPRS = {
    "pair": "if(origin = 'export', coalesce(pair, coin || quote), pair)",
    "price": "if(leg_rank = 1, price, usd_unit_price)",
    "usd_total": "qty * usd_unit_price",
}


def compact_legs(legs: DataFrame, *extra_columns: str) -> DataFrame:
    """Drop the values that ``restore_legs`` can derive, keeping the other leg columns and ``extra_columns``."""
    return derive(legs, **_COMPACT_EXPRS).select(*_COMPACT_LEG_COLUMNS, *extra_columns)


def restore_legs(compacted: DataFrame) -> DataFrame:
    """Restore the values dropped by ``compact_legs``."""
    return derive(compacted, **_RESTORE_EXPRS)


def build_resumable_ledger(
    legs: DataFrame,
    opening_totals: DataFrame | None = None,
    holdings: DataFrame | None = None,
) -> DataFrame:
    """Build a ledger that can be resumed from any timestamp without reading earlier rows.

    Each row holds a compacted leg, its ``change_kind`` and the totals ``before`` it, which ``restore_ledger_rows``
    expands. ``restated`` legs that precede every other kind in their holding count toward totals but are not returned.
    Each of ``holdings`` (by default, those in ``legs``) also gets a sentinel row at the maximum timestamp.
    If ``holdings`` is provided, all inputs must be cheap to rescan.
    """
    legs = compact_legs(legs, "change_kind")
    if holdings is None:
        legs = materialize_if_large(legs)
        holdings = materialize_if_large(legs.select(*HOLDING_KEY).distinct())
    rows = legs.unionByName(
        holdings.select(*HOLDING_KEY, *aliased_columns(**_END_SENTINEL)),
        allowMissingColumns=True,
    )
    ledger = running_ledger(
        rows, opening_totals, keep=["price", "change_kind"], is_settled=True
    ).scan(
        before=RunningAggregate("nearest", struct_expr(TOTAL_COLUMNS), "before"),
        is_due=RunningAggregate("max", "change_kind <> 'restated'"),
    )
    return (
        ledger.frame()
        .where("ts IS NOT NULL AND is_due")
        .select(*_COMPACT_LEG_COLUMNS, "before", "change_kind")
    )


def restore_ledger_rows(ledger: DataFrame) -> DataFrame:
    """Expand ``build_resumable_ledger`` rows to all leg and ledger columns. Each row is restored independently."""
    return advance_totals(restore_legs(ledger), "before")


def to_insert_changes(legs: DataFrame) -> DataFrame:
    """Convert ``legs`` to insert change records, with the leg in ``new`` and a null ``old``."""
    return legs.select(
        *aliased_columns(old=f"if(false, {_LEG_STRUCT}, NULL)", new=_LEG_STRUCT)
    )


def find_leg_corrections(
    booked_legs: DataFrame, rebooked_legs: DataFrame, prices: DataFrame
) -> DataFrame:
    """Return the ``old`` and ``new`` version of each changed leg. ``old`` is null for inserts, ``new`` for deletes.

    ``rebooked_legs`` covers all manual trades and some exported ones. The remaining ``booked_legs``
    can change only through ``prices``, and those quoted in dollars cannot change at all.
    """
    rebooked_keys = materialize_if_large(rebooked_legs.select(*LEG_KEY))
    exported = booked_legs.where("origin = 'export'")
    legs_to_reprice = anti_join(exported.where("leg_rank > 0"), rebooked_keys, LEG_KEY)
    valuation_columns = ("price", "usd_unit_price", "usd_total")
    old_leg_struct = struct_expr(
        f"old_{column} AS {column}" if column in valuation_columns else column
        for column in LEG_COLUMNS
    )
    repriced = revalue_legs(
        derive(
            legs_to_reprice, **{f"old_{column}": column for column in valuation_columns}
        ),
        prices,
    )
    repriced = repriced.select(*aliased_columns(old=old_leg_struct, new=_LEG_STRUCT))

    replaced = booked_legs.where("origin = 'manual'").unionByName(
        semi_join(exported, rebooked_keys, LEG_KEY)
    )
    old_legs = replaced.select(*LEG_KEY, *aliased_columns(old=_LEG_STRUCT))
    new_legs = rebooked_legs.select(*LEG_KEY, *aliased_columns(new=_LEG_STRUCT))
    return (
        old_legs.join(new_legs, LEG_KEY, "full")
        .select("old", "new")
        .union(repriced)
        .where("NOT old <=> new")
    )


def ledger_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Compute the upserts and tombstones (flagged ``is_gone``) that apply ``changes`` to a resumable ``ledger``.

    A leg with a new version is ``inserted`` or ``corrected``. Any other leg that follows either version
    of a changed leg is ``restated``. ``ledger`` may omit all rows before the day of the first change.
    Both inputs are scanned several times, but the rows of the changed holdings are shuffled only once.
    """
    old_legs = changes.where("old IS NOT NULL").select("old.*")
    upserts = derive(
        changes.where("new IS NOT NULL"),
        change_kind="if(old IS NULL, 'inserted', 'corrected')",
    )
    is_same_key = " AND ".join(
        f"old.{column} <=> new.{column}" for column in LEDGER_KEY
    )
    tombstones = changes.where(f"old IS NOT NULL AND NOT ({is_same_key})").select(
        "old.*"
    )
    tombstones = tombstones.selectExpr(*LEDGER_KEY, "'gone' AS change_kind")
    versions = upserts.select("new.*", "change_kind").unionByName(
        tombstones, allowMissingColumns=True
    )

    affected_holdings = materialize(
        versions.groupBy(*HOLDING_KEY).agg(*aliased_columns(first_change="min(ts)"))
    )
    if is_broadcastable(affected_holdings):
        affected_rows = materialize(
            ledger.join(affected_holdings, HOLDING_KEY)
            .where("ts >= first_change")
            .select(*_COMPACT_LEG_COLUMNS, "before")
        )
    else:
        affected_rows, _ = BloomFilter.of(affected_holdings, HOLDING_KEY).split(ledger)
    first_rows = affected_rows.groupBy(*HOLDING_KEY).agg(
        *aliased_columns(before=f"min_by(before, {struct_expr(LEG_ORDER)})")
    )
    opening_totals = materialize_if_large(
        first_rows.where("before IS NOT NULL").select(*HOLDING_KEY, "before.*")
    )
    restated = affected_rows.where(IS_LEG).selectExpr(
        *_COMPACT_LEG_COLUMNS, "'restated' AS change_kind"
    )
    if not old_legs.isEmpty():
        restated = anti_join(restated, old_legs, LEG_KEY, is_reused=True)
    rows = build_resumable_ledger(
        versions.select(*restated.columns).union(restated),
        opening_totals,
        affected_holdings,
    )
    return derive(rows, is_gone="change_kind <=> 'gone'")


def restatements_at(legs: DataFrame, cutoff: datetime) -> DataFrame:
    """Compare the originally reported and final position and realized PnL at ``cutoff`` for holdings with late legs.

    ``legs`` must include the ``landed_at`` of their source line, which is null for manual trades.
    """
    legs_before_cutoff = legs.where(f"ts < {literal(cutoff)}")
    is_late = f"landed_at >= {literal(cutoff)}"
    affected_holdings = prepare_lookup(
        legs_before_cutoff.where(is_late)
        .groupBy(*HOLDING_KEY)
        .agg(*aliased_columns(n_late_legs="count(*)"))
    )
    versioned_legs = derive(
        legs_before_cutoff.join(affected_holdings, HOLDING_KEY),
        is_final=f"explode(if({is_late}, array(true), array(true, false)))",
    )
    closing_totals = closing_holdings(
        versioned_legs, keys=[*HOLDING_KEY, "n_late_legs", "is_final"]
    )
    return closing_totals.groupBy(*HOLDING_KEY, "n_late_legs").agg(
        *aliased_columns(
            reported_position="max(position) FILTER (WHERE NOT is_final)",
            final_position="max(position) FILTER (WHERE is_final)",
            reported_pnl="max(realized_pnl) FILTER (WHERE NOT is_final)",
            final_pnl="max(realized_pnl) FILTER (WHERE is_final)",
        )
    )
