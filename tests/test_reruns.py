"""Tests for batch job outputs, idempotent reruns and failure recovery."""

from __future__ import annotations

from datetime import date, datetime
from pathlib import Path

import pytest

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tests.stops import Stopped, fail_at_commit
from tests.test_worked_portfolio import TABLES
from tradeledger.jobs import JOBS, STREAM_JOBS
from tradeledger.operators.market import MissingPriceError
from tradeledger.plans import prices, reports
from tradeledger.plans.books import LedgerTables
from tradeledger.plans.sql import build_query
from tradeledger.sources.landing import LandingZone
from tradeledger.sources.reports import ReportStore
from tradeledger.sources.stored import StoredTable

NOON = datetime(2024, 1, 1, 12)
# Each input table has one valid row plus synthetic malformed rows.
MALFORMED_TABLES = {
    "manual_trades": [
        (1, 1, "01/01/2024 12:00:00", "AUSDT", "BUY", 1.0, 1.0, 1.0, None, "A", "USDT"),
        (2, 1, "30/02/2024 12:00:00", "AUSDT", "BUY", 1.0, 1.0, 1.0, None, "A", "USDT"),
        (
            3,
            1,
            "01/01/2024 12:00:00",
            "AUSDT",
            "BUY",
            1.0,
            1.0,
            1.0,
            None,
            None,
            "USDT",
        ),
    ],
    "price_history": [
        *[(str(NOON), "ETH", price) for price in ("1", "1.0", "2", "", "1,5")],
        *[("Date", "Transaction_coin", "USD_price"), (str(NOON), "", "1")],
    ],
    "quote_payloads": [
        (1, "ETH", 0, NOON, '{"USD":{"ETH":2}}'),
        (2, "ETH", 0, NOON, '{"USD":{"ETH":0}}'),
    ],
    "spot_payloads": [
        (1, NOON, inputs.spot_json("EURUSDT", 1)),
        (2, NOON, None),
        (2, NOON, None),
    ],
    "ticker_payloads": [
        (1, NOON, inputs.ticker_json(AUSDT=(1, 1))),
        (2, NOON, "{}"),
        (3, NOON, "[]"),
        (4, NOON, None),
    ],
    "listing_pages": [
        (1, "u", NOON, inputs.listing_html(("A", "A", "1 $"))),
        (
            2,
            "u",
            NOON,
            inputs.listing_html(("A", "A", "1 $")).replace("td-price", "td-volume"),
        ),
    ],
    "swap_rules": [("A", "B", 1.0), ("B", "B", 1.0)],
}


@pytest.mark.parametrize(
    "job, table, column, expected",
    [
        ("booked_trades", "manual_rejects", "reason", ["bad_time", "no_coin"]),
        (
            "price_table_load",
            "price_rejects",
            "reason",
            ["bad_price", "bad_time", "no_coin"],
        ),
        ("transaction_ledger", "price_conflicts", "usd_price", [1, 2]),
        ("historical_quotes", "quote_rejects", "request_id", [2]),
        ("spot_prices", "spot_rejects", "fetch_id", [2]),
        ("ticker_snapshot_export", "ticker_rejects", "snapshot_id", [2, 4]),
        ("stream_latest_ticker", "latest_prices_rejects", "snapshot_id", [2, 4]),
        ("listing_prices", "page_rejects", "page_id", [2]),
        ("swap_chain_resolution", "cyclic_swap_rules", "old_coin", ["B"]),
    ],
)
def test_rerun_does_not_duplicate_quarantined_rows(
    spark, land, tmp_path, job, table, column, expected
):
    landing_dir = land(**MALFORMED_TABLES)
    for _ in range(2):
        JOBS[job](spark, landing_dir, str(tmp_path))
    path = str(tmp_path / table)
    rejects_df = (
        StoredTable(spark, path).read()
        if job in STREAM_JOBS
        else spark.read.parquet(path)
    )
    assert sorted(row[column] for row in rejects_df.collect()) == expected


@pytest.mark.parametrize("missing", ["ticker_payloads", "spot_payloads"])
def test_daily_report_writes_nothing_without_current_prices(
    spark, land, tmp_path, missing
):
    with pytest.raises(MissingPriceError):
        reports.daily_report(spark, land(**{**TABLES, missing: []}), str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_interrupted_daily_report_is_not_published_until_rerun(spark, land, tmp_path):
    job_args = (spark, land(**TABLES), str(tmp_path), date(2020, 1, 1))
    report_store = ReportStore(spark, str(tmp_path / "daily_report"))
    with fail_at_commit(1), pytest.raises(Stopped):
        reports.daily_report(*job_args)
    reports.gain_ranking_report(*job_args)
    assert report_store.dates() == []
    reports.daily_report(*job_args)
    reports.gain_ranking_report(*job_args)
    assert report_store.dates() == [date(2020, 1, 1)]
    counts = {
        "transaction_ledger": 12,
        "active_holdings": 4,
        "order_rejects": 1,
        "price_conflicts": 2,
    }
    assert {table: report_store.read(table).count() for table in counts} == counts
    assert {
        table: spark.read.parquet(f"{report_store.folder}/{table}").count()
        for table in counts
    } == counts


def test_sliced_ledger_is_deterministic_after_shuffle_output_loss(strained, messy):
    ledger_df = LedgerTables(strained, messy).ledger
    original_rows = ledger_df.collect()
    spark_env = strained._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert set(ledger_df.collect()) == set(original_rows)


def test_backfill_resumes_and_rebuilds_only_requested_dates(spark, land, tmp_path):
    landing_dir = land(**inputs.generate_messy_tables())
    with fail_at_commit(3), pytest.raises(Stopped):
        reports.report_history_backfill(
            spark, landing_dir, str(tmp_path), dates_per_step=4
        )
    report_store = ReportStore(spark, str(tmp_path / "report_history"))
    committed_files = set(report_store.read("holdings_history").inputFiles())
    assert len(report_store.dates()) == 4

    history_df = reports.report_history_backfill(spark, landing_dir, str(tmp_path))
    all_files = set(history_df.inputFiles())
    assert committed_files < all_files
    assert_same_rows(
        history_df, run_sql(build_query("report_history_backfill"), landing_dir)
    )

    inputs.deliver(
        landing_dir,
        "order_exports",
        [inputs.order(-1, NOON, "ETHUSDT", "BUY", 1, 1, account_id=99)],
    )
    rebuilt_df = reports.report_history_backfill(
        spark, landing_dir, str(tmp_path), rebuild=[date(2024, 6, 7)]
    )
    assert {
        Path(file).parent.name for file in all_files ^ set(rebuilt_df.inputFiles())
    } == {"report_date=2024-06-07"}
    assert [
        row.report_date for row in rebuilt_df.where("account_id = 99").collect()
    ] == [date(2024, 6, 7)]


def test_price_upsert_is_idempotent(spark, messy, tmp_path):
    with fail_at_commit(2), pytest.raises(Stopped):
        prices.price_table_upsert(spark, messy, str(tmp_path))
    for _ in range(2):
        merged_df = prices.price_table_upsert(spark, messy, str(tmp_path))
        assert_same_rows(merged_df, run_sql(build_query("price_table_upsert"), messy))


def test_price_upsert_applies_price_file_changes(spark, land, tmp_path):
    quotes = [
        (n, coin, inputs.epoch(NOON), NOON, f'{{"USD":{{"{coin}":0.125}}}}')
        for n, coin in enumerate("ABC")
    ]
    for manual_prices in (
        {"A": "1", "B": "", "C": "3", "D": "4"},
        {"A": "5", "B": "6", "C": "", "E": ""},
    ):
        landing_dir = land(
            price_history=[(str(NOON), *line) for line in manual_prices.items()],
            quote_payloads=quotes,
        )
        merged_df = prices.price_table_upsert(spark, landing_dir, str(tmp_path))
    expected = [
        ("A", 5, "kept"),
        ("B", 6, "kept"),
        ("C", 8, "updated"),
        ("E", None, "pending"),
    ]
    assert sorted(merged_df.drop("ts").collect()) == expected


def test_price_request_append_is_idempotent(spark, messy, tmp_path):
    export_dir = tmp_path / "price_history.txt"

    def read_part_files() -> list[str]:
        return [file.read_text() for file in sorted(export_dir.glob("part-*"))]

    assert (
        prices.price_request_append(spark, messy, str(tmp_path)).where("is_new").count()
        > 0
    )
    initial_contents = read_part_files()
    assert initial_contents and all(
        text.startswith("Date;Transaction_coin;USD_price\n")
        for text in initial_contents
    )

    rerun_source = LandingZone(
        messy, {"price_history": str(export_dir)}, {"price_history": "txt"}
    )
    assert (
        prices.price_request_append(spark, rerun_source, str(tmp_path))
        .where("is_new")
        .count()
        == 0
    )
    assert read_part_files() == initial_contents
