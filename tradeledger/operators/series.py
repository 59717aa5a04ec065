"""Skew-tolerant time-series operators that handle groups too large for a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    struct_expr,
)
from tradeledger.functions.times import period_number, period_offset
from tradeledger.operators.timeline import (
    RunningAggregate,
    SkewSplit,
    Timeline,
    merge_aggregate_expr,
)
from tradeledger.scratch import is_broadcastable, ensure_materialized

# Entries that ``rolling_aggregates`` sorts per input row: the original and its copy in the next period.
ROLLING_ENTRIES_PER_ROW = 2


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    default: str | float | None = None,
) -> DataFrame:
    """Fill nulls in ``cols`` with the group's previous non-null value, or ``default`` if there is none."""
    fill_aggs = {f"_last_{col}": RunningAggregate("nearest", col) for col in cols}
    fill_exprs = {col: f"coalesce(_last_{col}, {literal(default)})" for col in cols}
    return (
        Timeline.of(df, keys, order)
        .scan(**fill_aggs)
        .derive(**fill_exprs)
        .frame()
        .drop(*fill_aggs)
    )


def rolling_aggregates(
    df: DataFrame,
    ts_col: str,
    keys: Sequence[str],
    duration: timedelta,
    tiebreakers: Sequence[str],
    aggregates: Mapping[str, tuple[str, str]],
    split: SkewSplit | None = None,
) -> DataFrame:
    """Add a column for each ``name: (aggregate, expression)``, computed over a trailing time window.

    A row's window contains the rows in its group that are less than ``duration`` older and do not
    sort after it by ``ts_col`` and ``tiebreakers``. Supported aggregates are sum, count, min and max.
    ``ts_col`` must be a non-null timestamp without time zone. ``split`` is the ``SkewSplit`` that
    ``df`` was derived from, if any.

    Time is bucketed into periods of length ``duration``, so each window covers the end of the
    previous period and the start of the current one. Each row is copied to the same offset in the
    next period. One scan then aggregates the original rows up to the current row, and another
    aggregates the copies after it. Unlike a sliding window, this runs in linear time, and unlike
    subtracting cumulative sums, it loses no precision.
    """
    if duration <= timedelta(0):
        raise ValueError("The duration must be positive.")
    period = period_number(ts_col, duration)
    needs_copy = "true"
    is_large = split.n_slices > 0 if split else not is_broadcastable(df)
    if is_large:
        # Materialize before the explode doubles the rows. The last period has no successor, so skip its copies.
        df = ensure_materialized(df)
        needs_copy = f"{period} < {literal(df.selectExpr(f'max({period})').first()[0])}"
    entries = df.selectExpr(
        "*", f"explode(if({needs_copy}, array(true, false), array(true))) AS _own"
    ).select(
        *keys,
        *aliased_columns(
            _period=f"{period} + if(_own, 0, 1)",
            _offset=period_offset(ts_col, duration),
            _own="_own",
            **{f"_tie{i}": expr for i, expr in enumerate(tiebreakers)},
            **{f"_value_{name}": value for name, (_, value) in aggregates.items()},
            _row=f"if(_own, {struct_expr(col for col in df.columns if col not in keys)}, NULL)",
        ),
    )
    order = ["_offset", "_own", *(f"_tie{i}" for i in range(len(tiebreakers)))]
    partial_aggs, merge_exprs = {}, {}
    for name, (agg_func, _) in aggregates.items():
        partial_aggs[f"_recent_{name}"] = RunningAggregate(
            agg_func, f"if(_own, _value_{name}, NULL)"
        )
        partial_aggs[f"_older_{name}"] = RunningAggregate(
            agg_func, f"if(_own, NULL, _value_{name})", "from"
        )
        merge_exprs[name] = merge_aggregate_expr(
            agg_func, f"_recent_{name}", f"_older_{name}"
        )
    build_timeline = split.arrange if split else partial(Timeline.of, is_settled=True)
    scanned = (
        build_timeline(entries, [*keys, "_period"], order)
        .scan(**partial_aggs)
        .frame()
        .where("_own")
    )
    return scanned.select(
        *(col if col in keys else f"_row.{col}" for col in df.columns),
        *aliased_columns(**merge_exprs),
    )


def rolling_agg(
    df: DataFrame,
    ts_col: str,
    keys: Sequence[str],
    agg: str,
    duration: timedelta,
    col: str,
    tiebreakers: Sequence[str],
) -> DataFrame:
    """Add a single rolling aggregate named ``<col>_roll_<agg>``. See ``rolling_aggregates``."""
    return rolling_aggregates(
        df, ts_col, keys, duration, tiebreakers, {f"{col}_roll_{agg}": (agg, col)}
    )


def as_of_join(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    row_time: str,
    event_time: str,
    event_id: str = "0",
    previous: str | None = None,
    following: str | None = None,
) -> DataFrame:
    """Join each row to the nearest events with the same keys, as structs that are null when there is no match.

    ``previous`` names the output column for the last event at or before ``row_time``, and
    ``following`` the column for the first event at or after it. If both are requested, an event at
    exactly ``row_time`` counts as previous. The integer ``event_id`` breaks ties between events
    with the same timestamp. Null keys and timestamps never match.

    Both inputs are unioned into one timeline, which avoids a many-to-many join of rows and events.
    """
    not_null_condition = " AND ".join(
        f"{expr} IS NOT NULL" for expr in [*keys, event_time]
    )
    event_rows = events.where(not_null_condition).select(
        *keys,
        *aliased_columns(
            _at=event_time,
            _turn="0" if previous else "2",
            _tie=f"bigint({event_id})",
            _event=struct_expr(col for col in events.columns if col not in keys),
        ),
    )
    # The hash is only there so that many rows with the same timestamp can be split across slices.
    probe_rows = derive(
        rows, _at=row_time, _turn="1", _tie=f"xxhash64({', '.join(rows.columns)})"
    )
    timeline = Timeline.of(
        probe_rows.unionByName(event_rows, allowMissingColumns=True),
        keys,
        ["_at", "_turn", "_tie"],
    )
    spans = {
        name: span
        for name, span in ((previous, "through"), (following, "from"))
        if name
    }
    scanned = timeline.scan(
        **{
            name: RunningAggregate("nearest", "_event", span)
            for name, span in spans.items()
        }
    )
    match_cols = aliased_columns(
        **{name: f"if(_at IS NULL, NULL, {name})" for name in spans}
    )
    return scanned.frame().where("_turn = 1").select(*rows.columns, *match_cols)
