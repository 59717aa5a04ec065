"""Sessionization: group each account's trades into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import derive, aliased_columns
from tradeledger.functions.times import interval, period_number


def session_changes(
    stored_sessions: DataFrame | None, trades: DataFrame, gap: timedelta
) -> DataFrame:
    """Return the sessions created, extended or merged by new ``trades``.

    Stored session end times that have been superseded are also returned, flagged ``merged_away``.
    Trades in the same time bucket of length ``gap`` always share a session, so they are
    pre-aggregated before the shuffle. Even a trading bot then has only a few dozen rows per day to sort.
    """
    partial_sessions = trades.groupBy(
        "account_id", *aliased_columns(period=period_number("ts", gap))
    ).agg(
        *aliased_columns(
            first_ts="min(ts)",
            last_ts="max(ts)",
            n_trades="count(*)",
            n_buys="count_if(side = 'BUY')",
            coins="collect_set(coin)",
            is_stored="false",
        )
    )
    partial_sessions = partial_sessions.drop("period")
    if stored_sessions is not None:
        time_bounds = trades.groupBy("account_id").agg(
            *aliased_columns(
                since=f"min(ts) - {interval(gap)}", until=f"max(ts) + {interval(gap)}"
            )
        )
        overlapping = stored_sessions.join(time_bounds, "account_id").where(
            "last_ts > since AND first_ts < until"
        )
        partial_sessions = partial_sessions.unionByName(
            derive(overlapping, is_stored="true").select(*partial_sessions.columns)
        )

    window_prefix = "PARTITION BY account_id ORDER BY first_ts, is_stored ROWS BETWEEN UNBOUNDED PRECEDING AND"
    flagged = derive(
        partial_sessions,
        goes_on=f"first_ts < max(last_ts) OVER ({window_prefix} 1 PRECEDING) + {interval(gap)}",
    )
    numbered = derive(
        flagged,
        session=f"count_if(goes_on IS NOT TRUE) OVER ({window_prefix} CURRENT ROW)",
    )
    sessions = numbered.groupBy("account_id", "session").agg(
        *aliased_columns(
            first_ts="min(first_ts)",
            finish="max(last_ts)",
            n_trades="sum(n_trades)",
            n_buys="sum(n_buys)",
            coins="sort_array(array_distinct(flatten(collect_set(coins))))",
            stored_ends="collect_list(last_ts) FILTER (WHERE is_stored)",
            is_changed="bool_or(NOT is_stored)",
        )
    )
    changes = derive(
        sessions.where("is_changed"),
        last_ts="explode(array_union(stored_ends, array(finish)))",
    )
    return changes.selectExpr(
        "account_id",
        "first_ts",
        "last_ts",
        "n_trades",
        "n_buys",
        "coins",
        "last_ts <> finish AS merged_away",
    )
