"""Test the sort order guarantees of job results and their output files."""

from __future__ import annotations

from itertools import groupby

import pyarrow.parquet as pq
import pytest

from tradeledger.jobs import JOBS


def leg_sort_key(row: dict) -> tuple:
    return row["leg_rank"], row["origin"] == "export", row["seq"]


def time_and_coin_sort_key(row: dict) -> tuple:
    return row["ts"], row["coin"], leg_sort_key(row)


def descending(column: str):
    return lambda row: (row[column] is None, -round(row[column] or 0, 6), row["coin"])


SORT_KEYS = {
    "transaction_ledger": time_and_coin_sort_key,
    "rolling_ledger": lambda row: (
        row["ts"],
        row["coin"],
        row["side"],
        leg_sort_key(row),
    ),
    "valued_trade_history": lambda row: (
        row["ts"],
        row["coin"] is not None,
        row["coin"],
    ),
    "portfolio_summary": descending("market_value"),
    "active_holdings": descending("market_value"),
    "gain_ranking_report": descending("unrealized_pnl"),
}


def assert_accounts_contiguous_and_sorted(rows: list[dict], sort_key) -> None:
    accounts = [
        (account, list(map(sort_key, group)))
        for account, group in groupby(rows, lambda row: row["account_id"])
    ]
    assert len(accounts) == len(dict(accounts)) > 5
    assert all(keys == sorted(keys) for _, keys in accounts)


@pytest.mark.parametrize(
    "name, session",
    [
        *((name, "spark") for name in SORT_KEYS),
        ("transaction_ledger", "strained"),
        ("rolling_ledger", "strained"),
    ],
)
def test_output_files_are_sorted_within_each_account(
    request, messy, tmp_path, name, session
):
    JOBS[name](request.getfixturevalue(session), messy, str(tmp_path))
    files = sorted(tmp_path.glob(f"{name}*/**/part-*.parquet"))
    rows = [row for file in files for row in pq.read_table(file).to_pylist()]
    assert_accounts_contiguous_and_sorted(rows, SORT_KEYS[name])


@pytest.mark.parametrize(
    "name, like",
    [("sort_ledger", "transaction_ledger"), ("sort_holdings", "portfolio_summary")],
)
def test_sort_jobs_order_rows_within_each_account(spark, messy, name, like):
    assert_accounts_contiguous_and_sorted(
        JOBS[name](spark, messy).toArrow().to_pylist(), SORT_KEYS[like]
    )
