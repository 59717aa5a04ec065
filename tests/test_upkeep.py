"""Tests that the stored ledger applies late orders and edits incrementally, without rescanning the full history."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tests.scans import capture_scan_metrics
from tests.stops import Stopped, fail_at_commit
from tradeledger.jobs import JOBS
from tradeledger.operators.orders import BookingConfig
from tradeledger.plans.sql import build_query
from tradeledger.plans.upkeep import ledger_incremental_update, ledger_price_restatement
from tradeledger.sources.schemas import EDIT_TABLES
from tradeledger.sources.stored import StoredTable

NOON = datetime(2024, 1, 1, 12)
TARGET_KEY_LENGTHS = {"price_history": 2, "manual_trades": 1, "swap_rules": 1}


def test_incremental_update_merges_new_batches_and_recovers_from_failure(
    spark, land, tmp_path
):
    tables = inputs.generate_messy_tables()
    cutoff = datetime(2024, 6, 1)
    lines = tables.pop("order_exports")
    landing_dir = land(
        **tables, order_exports=[line for line in lines if line["landed_at"] < cutoff]
    )
    job_args = (spark, landing_dir, str(tmp_path), datetime(2023, 6, 1))
    ledger_incremental_update(*job_args)

    inputs.deliver(
        landing_dir,
        "order_exports",
        [line for line in lines if line["landed_at"] >= cutoff] + lines[:50],
    )
    for commit in (1, 2):
        with fail_at_commit(commit), pytest.raises(Stopped):
            ledger_incremental_update(*job_args)
    expected = run_sql(build_query("ledger_incremental_update"), landing_dir)
    assert_same_rows(ledger_incremental_update(*job_args), expected)
    with fail_at_commit(1):
        assert_same_rows(ledger_incremental_update(*job_args), expected)
    with pytest.raises(ValueError, match="other settings"):
        ledger_incremental_update(*job_args, booking=BookingConfig(excluded=[]))


def test_file_arriving_mid_update_is_merged_next_run_regardless_of_timestamp(
    spark, land, tmp_path, monkeypatch
):
    landing_dir = land(order_exports=[inputs.order(1, NOON, "AUSDT", "BUY", 1, 1)])
    late = [
        inputs.order(2, NOON, "AUSDT", "BUY", 2, 1),
        inputs.order(3, NOON, "AUSDT", "BUY", 4, 1, landed_at=NOON),
    ]
    original_replace = StoredTable.replace

    def deliver_then_replace(table, rows, **metadata):
        inputs.deliver(landing_dir, "order_exports", late)
        return original_replace(table, rows, **metadata)

    monkeypatch.setattr(StoredTable, "replace", deliver_then_replace)
    assert ledger_incremental_update(spark, landing_dir, str(tmp_path)).count() == 1
    updated_df = ledger_incremental_update(spark, landing_dir, str(tmp_path))
    assert sorted(row.position for row in updated_df.collect()) == [1, 3, 7]


def generate_edits(tables: dict[str, list], seed: int) -> dict[str, list[tuple]]:
    """Generate inserts, updates and deletes for each manually maintained table.

    Includes multiple edits per key, duplicates and out-of-order edits.
    """
    rng = random.Random(seed)
    prices = [
        line
        for line in tables["price_history"]
        if line[1] in ("ETH", "BTC") and len(line[0] or "") == 19
    ]
    prices = [
        line
        for line in prices
        if line[0][4] == "-" and line[0][10] == " " and "02-30" not in line[0]
    ]
    timestamps = [line[0] for line in prices[:25]]
    trades = tables["manual_trades"]
    rows_by_table = {
        "price_history": [
            (ts, rng.choice(["ETH", "BTC"]), rng.choice(["3", "3.0", ""]))
            for ts in timestamps * 2
        ],
        "manual_trades": [
            (rng.choice([trade[0], 9000 + seed]), *rng.choice(trades)[1:])
            for trade in trades[:16] * 2
        ],
        "swap_rules": [
            (coin, f"TO{seed}", rng.choice([2.0, 0.0]))
            for coin in ("OLD", "AAA", "AAA", "CCC", "NONE")
        ],
    }
    return {
        name: [
            (
                100 * seed + n,
                NOON + timedelta(days=seed, hours=rng.randint(0, 1)),
                rng.random() < 0.25,
                *row,
            )
            for n, row in enumerate(changed_rows)
        ]
        * 2
        for name, changed_rows in rows_by_table.items()
    }


def apply_reference_edits(
    tables: dict[str, list], edits: dict[str, list[tuple]]
) -> dict[str, list]:
    tables = dict(tables)
    for name, key_length in TARGET_KEY_LENGTHS.items():
        for _, _, is_deleted, *row in sorted(
            edits[name], key=lambda edit: (edit[1], edit[0])
        ):
            unmatched_rows = [
                line
                for line in tables[name]
                if list(line[:key_length]) != row[:key_length]
            ]
            tables[name] = (
                unmatched_rows if is_deleted else [*unmatched_rows, tuple(row)]
            )
    return tables


def expected_restated_ledger(old_dir: str, new_dir: str) -> list[dict]:
    """Return the ledger for the inputs in ``new_dir``, with each row's ``change_kind`` relative to ``old_dir``."""

    def leg_key(leg: dict) -> tuple:
        return leg["origin"], leg["seq"], leg["leg_rank"]

    def sort_key(leg: dict) -> tuple:
        return (
            leg["account_id"],
            leg["coin"],
            leg["ts"],
            leg["leg_rank"],
            leg["origin"] == "export",
            leg["seq"],
        )

    old, new = (
        {
            leg_key(leg): leg
            for leg in run_sql(build_query("trade_legs"), path).to_pylist()
        }
        for path in (old_dir, new_dir)
    )
    changed = [
        sort_key(leg)
        for leg in (*old.values(), *new.values())
        if old.get(leg_key(leg)) != new.get(leg_key(leg))
    ]

    def classify_change(row: dict) -> str:
        if old.get(leg_key(row)) != new[leg_key(row)]:
            return "corrected" if leg_key(row) in old else "inserted"
        return (
            "restated"
            if any(
                sort_key(row)[:2] < changed_key < sort_key(row)
                for changed_key in changed
            )
            else "kept"
        )

    return [
        {**row, "change_kind": classify_change(row)}
        for row in run_sql(build_query("transaction_ledger"), new_dir).to_pylist()
    ]


def test_restatement_applies_edits_and_writes_only_affected_rows(
    either_session, land, tmp_path
):
    tables = inputs.generate_messy_tables()
    edits = generate_edits(tables, 1)
    invalid_edit = (99, NOON, True, "Date", "Transaction_coin", None)
    landing_dir = land(
        **tables, **{EDIT_TABLES[name]: rows for name, rows in edits.items()}
    )
    inputs.deliver(landing_dir, "price_edits", [invalid_edit])
    expected = expected_restated_ledger(
        landing_dir, land(**apply_reference_edits(tables, edits))
    )
    assert {row["change_kind"] for row in expected} == {
        "inserted",
        "corrected",
        "restated",
        "kept",
    }

    assert_same_rows(
        ledger_price_restatement(either_session, landing_dir, str(tmp_path)), expected
    )
    written_df = (
        StoredTable(either_session, str(tmp_path / "ledger"))
        .last_written()
        .where("origin <> 'end'")
    )
    assert written_df.count() == sum(row["change_kind"] != "kept" for row in expected)
    assert either_session.read.parquet(
        str(tmp_path / "price_edits_rejects")
    ).collect() == [invalid_edit]


def test_restatement_picks_up_table_changes_and_new_orders_after_failure(
    spark, land, tmp_path
):
    versions = [inputs.generate_messy_tables()]
    for seed in (2, 3):
        versions.append(
            apply_reference_edits(versions[-1], generate_edits(versions[-1], seed))
        )
    versions[2]["order_exports"] = [
        *versions[2]["order_exports"],
        inputs.order(-1, NOON, "OLDBTC", "BUY", 1, 1),
    ]
    v1_dir, v2_dir, v3_dir = (land(**tables) for tables in versions)

    ledger_price_restatement(spark, v1_dir, str(tmp_path))
    with fail_at_commit(1), pytest.raises(Stopped):
        ledger_price_restatement(spark, v2_dir, str(tmp_path))
    assert_same_rows(
        ledger_price_restatement(spark, v3_dir, str(tmp_path)),
        expected_restated_ledger(v1_dir, v3_dir),
    )
    with fail_at_commit(1):
        assert_same_rows(
            ledger_price_restatement(spark, v3_dir, str(tmp_path)),
            expected_restated_ledger(v1_dir, v3_dir),
        )


LINES_PER_DAY, DAYS = 1440, 100


def write_daily_trades(spark, landing_dir: str, start_day: int, end_day: int) -> None:
    """Append one trade per minute across 50 accounts, backdated by 12 hours if ``start_day`` is nonzero."""
    ts = f"TIMESTAMP_NTZ'2023-01-01 00:00:00' + INTERVAL 1 MINUTE * (id - {720 if start_day else 0})"
    spark.range(start_day * LINES_PER_DAY, end_day * LINES_PER_DAY, 1, 1).selectExpr(
        *(
            "id AS line_id",
            "id % 50 AS account_id",
            f"{ts} + INTERVAL 1 DAY AS landed_at",
            f"string({ts}) AS date_utc",
        ),
        *("'AUSDT' AS pair", "'BUY' AS side", "'Filled' AS status"),
        *(
            f"'1' AS {column}"
            for column in (
                "order_price",
                "order_amount",
                "avg_trading_price",
                "filled",
                "total",
            )
        ),
    ).write.parquet(f"{landing_dir}/order_exports.parquet", mode="append")


@pytest.mark.parametrize(
    "name",
    [
        "ledger_incremental_update",
        "stream_holdings",
        "stream_trading_sessions",
        "order_history_upsert",
    ],
)
def test_daily_increment_scans_only_a_few_days_of_history(spark, land, tmp_path, name):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 2)
    landing_dir = land()
    write_daily_trades(session, landing_dir, 0, DAYS)
    JOBS[name](session, landing_dir, str(tmp_path / "stored"))
    write_daily_trades(session, landing_dir, DAYS, DAYS + 1)
    with capture_scan_metrics(session) as scans:
        JOBS[name](session, landing_dir, str(tmp_path / "stored"))
    assert 0 < max(scans.of("/stored/")) < 8 * LINES_PER_DAY
    assert max(scans.of("order_exports"), default=0) <= LINES_PER_DAY
