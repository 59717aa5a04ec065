"""Tests for the export file readers. All exports and malformed rows are synthetic."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from tests import inputs
from tests.comparison import assert_same_rows
from tests.scans import capture_scan_metrics, capture_stage_metrics
from tests.stops import Stopped, fail_at_commit
from tradeledger.plans import orders, prices, upkeep
from tradeledger.sources import folders
from tradeledger.sources.account_exports import read_exports
from tradeledger.sources.landing import (
    LandingZone,
    read_deposits,
    read_orders,
    read_price_history,
)
from tradeledger.sources.stored import StoredTable

HEADER = "Pair,Date(UTC),Type,Order Price,Order Amount,AvgTrading Price,Filled,Total,status\n"


def as_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def trade_csv_line(qty: float | str, pair: str = "ETHUSDT") -> str:
    return f"{pair},2023-01-02 03:04:05,BUY,0,{qty},10,2,20,Filled\n"


def write_landing_file(
    path: Path, text: str, landed_at: datetime = datetime(2024, 1, 1)
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, (inputs.epoch(landed_at),) * 2)


def run_ingest(
    spark, folder: Path, fmt: str = "CSV", output: Path | None = None
) -> list[tuple]:
    landing = LandingZone(
        "unused", {"order_exports": str(folder)}, {"order_exports": fmt}
    )
    return as_tuples(orders.order_ingest(spark, landing, output and str(output)))


def test_csv_ingest_adds_account_id_landing_time_and_stable_ids(
    either_session, tmp_path
):
    write_landing_file(
        tmp_path / "account_id=7/a.csv",
        HEADER + trade_csv_line(2) * 2 + '"A notice,\nin two lines",,,,"1,5"\n',
    )
    initial_rows = run_ingest(either_session, tmp_path, "csv-multiline")
    parsed_values = (
        datetime(2023, 1, 2, 3, 4, 5),
        "ETHUSDT",
        "BUY",
        2,
        10,
        2,
        20,
        "Filled",
        False,
    )
    first_id = initial_rows[0][0]
    assert initial_rows == [
        (first_id, 7, datetime(2024, 1, 1), *parsed_values),
        (first_id + 1, 7, datetime(2024, 1, 1), *parsed_values),
        (
            first_id + 2,
            7,
            datetime(2024, 1, 1),
            None,
            "A notice,\nin two lines",
            *[None] * 6,
            True,
        ),
    ]
    write_landing_file(
        tmp_path / "5/b.csv",
        (HEADER + trade_csv_line(2)).replace("\n", "\r\n"),
        datetime(2023, 2, 1),
    )
    (new_row,) = set(run_ingest(either_session, tmp_path, "csv-multiline")) ^ set(
        initial_rows
    )
    assert new_row[1:] == (5, datetime(2023, 2, 1), *parsed_values)


def test_unclosed_quote_corrupts_only_one_row_of_multi_partition_file(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    write_landing_file(
        tmp_path / "1/a.csv",
        "Title\n"
        + HEADER
        + "".join(trade_csv_line('"6' if n == 6 else n) for n in range(1, 107)),
    )
    lines = read_exports(session, str(tmp_path), "csv", "order_exports").lines.where(
        "row_no > 0"
    )
    amounts_by_row = {row.row_no: row.order_amount for row in lines.collect()}
    assert amounts_by_row == {
        n: amounts_by_row[6] if n == 6 else str(n) for n in range(1, 107)
    }
    assert len(run_ingest(session, tmp_path)) == 107


def test_file_without_line_ids_does_not_change_ids_in_other_files(spark, tmp_path):
    write_landing_file(
        tmp_path / "1/a.csv", f"line_id,{HEADER}" + f"500,{trade_csv_line(1)}" * 3
    )
    write_landing_file(tmp_path / "2/a.csv", HEADER + trade_csv_line(2))
    with_id, without_id = run_ingest(spark, tmp_path)
    assert (with_id[:2], without_id[1]) == ((500, 1), 2)


def test_notice_without_account_id_is_quarantined(spark, tmp_path):
    write_landing_file(
        tmp_path / "in/all.csv",
        f"account_id,{HEADER}4,{trade_csv_line(1)}Trading is paused on Sunday.\n5,{trade_csv_line(2)}",
    )
    assert sorted(
        row[1] for row in run_ingest(spark, tmp_path / "in", output=tmp_path / "out")
    ) == [4, 5]
    quarantined = spark.read.parquet(str(tmp_path / "out/order_exports_strays"))
    assert as_tuples(quarantined.select("file", "row_no")) == [("all.csv", 2)]


def test_readers_handle_bom_extra_fields_and_empty_files(spark, tmp_path):
    write_landing_file(tmp_path / "orders/1/a.csv", "")
    write_landing_file(tmp_path / "orders/2/a.csv", HEADER)
    write_landing_file(
        tmp_path / "orders/3/a.csv",
        "\ufeff" + HEADER + "ETHUSDT,,BUY,0,2,10,2,20,Filled,one cell too many\n",
    )
    lines = read_orders(spark, str(tmp_path / "orders"), "csv")
    assert as_tuples(lines.select("account_id", "pair", "status")) == [
        (3, "ETHUSDT", "Filled")
    ]
    write_landing_file(
        tmp_path / "prices.txt",
        "\ufeffDate;Transaction_coin;USD_price\n2023-01-01 00:00:00;ETH;\n",
    )
    assert as_tuples(read_price_history(spark, str(tmp_path / "prices.txt"))) == [
        ("2023-01-01 00:00:00", "ETH", None)
    ]


def test_csv_reader_handles_schema_drift_and_repeated_headers(spark, tmp_path):
    write_landing_file(
        tmp_path / "1/a.csv", "Date(UTC),Coin,Amount\n2023-01-01 00:00:00,EUR,5\n"
    )
    write_landing_file(
        tmp_path / "2/a.csv",
        'Amount,Date(UTC)\n"1,5",2023-01-02 00:00:00\nAmount,Date(UTC)\n',
    )
    write_landing_file(
        tmp_path / "shared/a.csv",
        '"Fee, EUR",Status,account_id,"Amount",Date(UTC)\n0,Failed,3,7,\n',
    )
    assert as_tuples(
        read_deposits(spark, str(tmp_path), "csv").drop("deposit_id", "landed_at")
    ) == [
        (1, "2023-01-01 00:00:00", "5"),
        (2, "2023-01-02 00:00:00", "1,5"),
        (3, None, "7"),
    ]


def test_parquet_reader_handles_typed_columns(spark, tmp_path):
    (tmp_path / "account_id=3").mkdir()
    export = pa.table(
        {
            "Coin": ["EUR"],
            "Amount": [12.5],
            "Date(UTC)": [datetime(2023, 1, 2)],
            "deposit_id": [9],
        }
    )
    pq.write_table(export, tmp_path / "account_id=3/a.parquet")
    deposits = read_deposits(spark, str(tmp_path), "parquet").drop("landed_at")
    assert as_tuples(deposits) == [(9, 3, "2023-01-02 00:00:00", "12.5")]


def test_parquet_reader_handles_different_column_types_across_files(spark, tmp_path):
    for account_id, amount in enumerate([12.5, "1,5", 7]):
        (tmp_path / str(account_id)).mkdir()
        export = pa.table({"Amount": [amount], "Date(UTC)": ["2023-01-02 00:00:00"]})
        pq.write_table(export, tmp_path / f"{account_id}/a [1].parquet")
    deposits = read_deposits(spark, str(tmp_path), "parquet")
    assert as_tuples(deposits.select("account_id", "amount")) == [
        (0, "12.5"),
        (1, "1,5"),
        (2, "7"),
    ]


def test_rejects_missing_account_id_missing_columns_and_unknown_table(spark, tmp_path):
    write_landing_file(tmp_path / "loose/a.csv", HEADER + "ETHUSDT\n")
    with pytest.raises(PySparkException, match="No account_id"):
        read_orders(spark, str(tmp_path / "loose"), "csv").collect()
    write_landing_file(tmp_path / "short/a.csv", "Pair\nETHUSDT\n")
    with pytest.raises(PySparkException, match="short/a.csv lacks .*Order Amount"):
        read_orders(spark, str(tmp_path / "short"), "csv").collect()
    with pytest.raises(ValueError, match="orders"):
        LandingZone("unused", paths={"orders": "misspelt"})


def test_unclosed_quote_in_price_file_corrupts_only_one_row(spark, tmp_path):
    lines = [
        "Date;Transaction_coin;USD_price",
        '2023-01-01 00:00:00;ETH;"12',
        "2023-01-01 00:00:01;ETH;13",
    ]
    write_landing_file(tmp_path / "prices.txt", "\r\n".join(lines))
    landing = LandingZone(
        "unused",
        {"price_history": str(tmp_path / "prices.txt")},
        {"price_history": "txt"},
    )
    next_price = prices.price_table_load(spark, landing).where("second(ts) = 1")
    assert_same_rows(
        next_price.select("coin", "usd_price"), [{"coin": "ETH", "usd_price": 13}]
    )


def test_sync_applies_new_overwritten_and_truncated_files_after_failed_commit(
    spark, tmp_path
):
    folder = tmp_path / "account exports"
    output = tmp_path / "out"

    def sync() -> list[tuple]:
        trades = upkeep.export_folder_sync(spark, str(folder), str(output))
        return as_tuples(
            trades.select("account_id", "file_name", "row_no", "qty", "loaded_in")
        )

    write_landing_file(
        folder / "1/kept [a+b].csv",
        HEADER + trade_csv_line(1) + "\n" + trade_csv_line('"2') + trade_csv_line(1),
    )
    write_landing_file(
        folder / "1/2023.csv",
        HEADER + trade_csv_line(3) + trade_csv_line("--") + trade_csv_line(4),
    )
    write_landing_file(folder / "2/2023.csv", HEADER + trade_csv_line(5))
    unchanged_rows = [(1, "kept [a+b].csv", 1, 1, 1), (1, "kept [a+b].csv", 4, 1, 1)]
    assert sync() == [
        (1, "2023.csv", 1, 3, 1),
        (1, "2023.csv", 3, 4, 1),
        *unchanged_rows,
        (2, "2023.csv", 1, 5, 1),
    ]

    write_landing_file(
        folder / "1/2023.csv",
        HEADER + trade_csv_line(6, "ETHZLM") + trade_csv_line(7),
        datetime(2020, 1, 1),
    )
    write_landing_file(folder / "2/2023.csv", "")
    write_landing_file(
        folder / "3/old.csv", HEADER + trade_csv_line(8), datetime(1999, 1, 1)
    )
    write_landing_file(folder / "3/notes.csv", "no header\n")
    with fail_at_commit(3), pytest.raises(Stopped):
        sync()
    expected = [(1, "2023.csv", 2, 7, 2), *unchanged_rows, (3, "old.csv", 1, 8, 2)]
    assert sync() == expected
    with fail_at_commit(1), capture_scan_metrics(spark) as scans:
        assert sync() == expected
    assert not scans.of("FileScan text")
    rejects = StoredTable(spark, str(output / "synced_rejects")).read()
    assert as_tuples(rejects.select("file", "row_no")) == [
        ("1/2023.csv", 1),
        ("3/notes.csv", 1),
    ]


def test_sync_of_many_small_files_has_bounded_task_count(spark, tmp_path):
    n_files = 200 * spark.sparkContext.defaultParallelism
    for account_id in range(n_files):
        write_landing_file(
            tmp_path / f"in/{account_id}/2023.csv", HEADER + trade_csv_line(account_id)
        )
    with capture_stage_metrics(spark) as stages:
        trades = upkeep.export_folder_sync(
            spark, str(tmp_path / "in"), str(tmp_path / "out")
        )
    assert as_tuples(trades.select("account_id", "row_no", "qty")) == [
        (n, 1, n) for n in range(n_files)
    ]
    assert (
        max(stage.numTasks() for stage in stages)
        <= 4 * spark.sparkContext.defaultParallelism
    )


@pytest.mark.parametrize("is_reachable", [True, False])
def test_distributed_listing_and_reads_match_spark_readers(
    spark, tmp_path, monkeypatch, is_reachable
):
    monkeypatch.setattr(folders, "WHOLE_FILE_BYTES", 1000)
    if not is_reachable:
        monkeypatch.setattr(folders, "_arrow_address", lambda *_: None)
    folder = tmp_path / "déjà 100%"
    contents = {
        "1/a b%20+.csv": "\ufeff"
        + (HEADER + trade_csv_line(1) + "\n" + trade_csv_line("2\x0b\u2028")).replace(
            "\n", "\r\n"
        ),
        "1/large.csv": HEADER + trade_csv_line(3) * 50,
        "old/_year=1/2/a.csv": (
            "Title\n" + HEADER + trade_csv_line('"4') + trade_csv_line(5)
        )
        .replace("\n", "\r")
        .rstrip(),
        "3/wider.csv": f"Note,{HEADER}x,{trade_csv_line(6)}",
        "3/notes.csv": "no header",
        "3/empty.csv": "",
        **dict.fromkeys(
            ["3/.a.csv", "3/_a.csv", "_hidden/3/a.csv", "3/a.txt", "4/a.csv"],
            HEADER + trade_csv_line(7),
        ),
    }
    for name, text in contents.items():
        write_landing_file(folder / name, text)
    (folder / "4/latin.csv").write_bytes(
        (HEADER + trade_csv_line(8, "ÉUSDT")).encode("latin-1")
    )
    listing = folders.list_files(spark, str(folder), "*.csv")
    assert as_tuples(listing) == as_tuples(
        folders.scan_file_listing(spark, str(folder), "*.csv")
    )
    rows_from_listing, rows_from_names = (
        as_tuples(
            read_exports(
                spark, str(folder), "csv", "order_exports", selected_files
            ).lines
        )
        for selected_files in (listing, folders.collect_file_names(listing))
    )
    assert (len(rows_from_listing), rows_from_listing) == (59, rows_from_names)
