"""Tests for stored tables, exports and date-partitioned reports."""

from __future__ import annotations

from datetime import date, datetime
from unittest import mock

import pyarrow.parquet as pq
import pytest

from tests.scans import capture_scan_metrics
from tests.stops import Stopped
from tradeledger import files
from tradeledger.sources import stored
from tradeledger.sources.exports import resolve_export_formats, export_table
from tradeledger.sources.published import superseded
from tradeledger.sources.reports import ReportStore, write_report
from tradeledger.sources.stored import StoredTable


def as_tuples(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()))


def create_failing_df(spark):
    return spark.range(100).selectExpr("if(id = 99, raise_error('stopped'), id) AS id")


def test_failed_write_preserves_previous_version(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        table.read()
    previous_df = table.replace(spark.range(2), cut="first")
    with pytest.raises(Exception, match="stopped"):
        table.replace(create_failing_df(spark), cut="second")
    reopened = StoredTable(spark, str(tmp_path))
    assert (as_tuples(reopened.read()), reopened.notes) == (
        [(0,), (1,)],
        {"cut": "first"},
    )
    assert reopened.replace(spark.range(5)).count() == 5
    assert previous_df.count() == 2
    assert set(table.paths) <= set(reopened.superseded())
    assert not set(reopened.paths) & set(reopened.superseded())


def test_stale_writer_is_rejected(spark, tmp_path):
    writer = StoredTable(spark, str(tmp_path))
    stale_writer = StoredTable(spark, str(tmp_path))
    writer.replace(spark.range(1))
    with pytest.raises(FileExistsError):
        stale_writer.replace(spark.range(2))


@pytest.mark.parametrize("n_other_rows, is_rewritten", [(10, True), (50_000, False)])
def test_compaction_preserves_upserts_and_deletes(
    spark, tmp_path, monkeypatch, n_other_rows, is_rewritten
):
    monkeypatch.setattr(stored, "WRITES_PER_MERGE", 3)
    initial_table = StoredTable(spark, str(tmp_path), key=["id"])
    initial_table.replace(spark.range(-n_other_rows, 3).selectExpr("id", "-1 AS step"))
    expected = dict.fromkeys(range(3), -1)
    for step in range(6):
        changes_df = spark.range(step, step + 4).selectExpr(
            "id", f"{step} AS step", f"(id + {step}) % 3 = 0 AS gone"
        )
        StoredTable(spark, str(tmp_path)).upsert(changes_df, removed="gone", step=step)
        expected |= {
            key: None if (key + step) % 3 == 0 else step
            for key in range(step, step + 4)
        }
        table = StoredTable(spark, str(tmp_path))
        assert as_tuples(table.read().where("id >= 0")) == [
            row for row in expected.items() if row[1] is not None
        ]
    assert table.read().where("id < 0").count() == n_other_rows
    assert (table.paths != initial_table.paths, table.notes) == (
        is_rewritten,
        {"step": 5},
    )


def test_appends_are_compacted_into_few_directories(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_MERGE", 3)
    for step in range(14):
        StoredTable(spark, str(tmp_path)).append(spark.range(step, step + 1, 1, 1))
    table = StoredTable(spark, str(tmp_path))
    assert (as_tuples(table.read()), as_tuples(table.last_written())) == (
        [(n,) for n in range(14)],
        [(13,)],
    )
    assert [spark.read.parquet(path).count() for path in table.paths] == [9, 3, 1, 1]


def test_read_days_returns_only_requested_days(either_session, tmp_path, monkeypatch):
    monkeypatch.setattr(stored, "WRITES_PER_MERGE", 1)
    hourly_df = either_session.range(240).selectExpr(
        "TIMESTAMP_NTZ'2023-03-20' + INTERVAL 1 HOUR * id AS ts", "id"
    )
    table = StoredTable(either_session, str(tmp_path), key=["ts"], time="ts")
    for batch_index in range(3):
        table.upsert(hourly_df.where(f"id % 3 = {batch_index}"))
    result_df = table.read_days(hourly_df.where("id IN (0, 143, 144, 239)"))
    assert [row.id for row in result_df.orderBy("id").collect()] == [
        *range(24),
        *range(120, 168),
        *range(216, 240),
    ]
    assert table.read_days(hourly_df.limit(0)).count() == 0


def test_read_days_prunes_scan_to_about_one_day(spark, tmp_path):
    ticks_df = spark.range(864_000).selectExpr(
        "TIMESTAMP_NTZ'2023-01-01' + INTERVAL 10 SECOND * id AS ts", "id"
    )
    table = StoredTable(spark, str(tmp_path / "ticks"), key=["ts"], time="ts")
    table.replace(ticks_df)
    with capture_scan_metrics(spark) as scans:
        assert len(table.read_days(ticks_df.where("id = 400000")).toArrow()) == 8640
    assert 8640 <= sum(scans.of("ticks")) < 2 * 8640


def test_upsert_replaces_all_rows_for_matching_key(spark, tmp_path):
    table = StoredTable(spark, str(tmp_path), key=["key"])
    for start, end in ((0, 9), (3, 5), (7, 8)):
        table.upsert(spark.range(start, end).selectExpr("id DIV 3 AS key", "id"))
    assert sorted(row.id for row in table.read().collect()) == [0, 1, 2, 3, 4, 7]


def test_resolves_export_names_and_formats():
    assert resolve_export_formats("history", ["CSV", "Parquet"]) == {
        "history.csv": "csv",
        "history.parquet": "parquet",
    }
    assert resolve_export_formats("copy.TXT", "parquet") == {"copy.txt": "txt"}
    assert resolve_export_formats("a.b.c", "csv") == {"a.b.c.csv": "csv"}


@pytest.mark.parametrize(
    "name, formats",
    [("history", ["csv", "doc"]), ("history.doc", ["csv"]), ("history", [])],
)
def test_invalid_export_format_fails_before_writing(spark, tmp_path, name, formats):
    with pytest.raises(ValueError):
        export_table(spark.range(1), str(tmp_path), name, formats)
    assert not list(tmp_path.iterdir())


def test_exports_round_trip_and_are_overwritten_on_rerun(either_session, tmp_path):
    texts = [
        "a;b",
        'say "hi"',
        "two\nlines",
        "cr\r\nlf",
        "  padded ",
        "",
        None,
        "back\\",
        "#not a comment",
        "é😀",
        '"',
    ]
    rows = [
        (text, datetime(2023, 3, 26, 2, 30, 0, n), 0.1 * n, n % 2 == 0)
        for n, text in enumerate(texts)
    ]
    df = either_session.createDataFrame(
        rows, "text string, ts timestamp_ntz, amount double, flag boolean"
    )
    export_table(df.limit(3), str(tmp_path), "out", ["csv", "parquet"])
    for export in export_table(
        df, str(tmp_path), "out", ["csv", "txt", "parquet"]
    ).values():
        assert (
            sorted(map(tuple, export.read().collect()), key=lambda row: row[1]) == rows
        )


def failing_rename(call_number: int):
    """Patch ``files.rename`` to raise ``Stopped`` on the given call (1-based)."""
    side_effects = [*[mock.DEFAULT] * (call_number - 1), Stopped, *[mock.DEFAULT] * 9]
    return mock.patch.object(
        files, "rename", wraps=files.rename, side_effect=side_effects
    )


def test_external_readers_see_one_export_version_after_reruns_and_failures(
    spark, tmp_path
):
    def write_exports(df) -> None:
        for name in ("out.csv", "out.parquet"):
            export_table(df, str(tmp_path), name)

    def get_export_counts() -> tuple[int, int, int]:
        csv_df = spark.read.csv(str(tmp_path / "out.csv"), sep=";", header=True)
        return (
            csv_df.count(),
            len(pq.read_table(tmp_path / "out.parquet")),
            len(superseded(spark, str(tmp_path))),
        )

    write_exports(spark.range(13))
    write_exports(spark.range(13).repartition(3))
    assert get_export_counts() == (13, 13, 0)
    with pytest.raises(Exception, match="stopped"):
        write_exports(create_failing_df(spark))
    with failing_rename(2), pytest.raises(Stopped):
        write_exports(spark.range(5))
    assert get_export_counts()[:2] == (13, 13)
    write_exports(spark.range(5))
    assert get_export_counts()[:2] == (5, 5)
    assert not list((tmp_path / "_staging").rglob("part-*"))


def test_renamed_columns_or_moved_nulls_create_new_export_version(spark, tmp_path):
    projections = [
        "1 AS a, int(NULL) AS b",
        "int(NULL) AS a, 1 AS b",
        "int(NULL) AS a, 1 AS c",
    ]
    for projection in projections:
        export_table(spark.sql(f"SELECT {projection}"), str(tmp_path), "out.csv")
    assert len(superseded(spark, str(tmp_path))) == 2


def test_report_publish_recovers_from_failure_between_renames(spark, tmp_path):
    report_date = date(2024, 6, 1)
    with ReportStore(spark, str(tmp_path)).draft([report_date]) as draft:
        for table in ("dropped", "b", "a"):
            draft.add({table: spark.range(1)})
    with failing_rename(3), pytest.raises(Stopped):
        write_report(
            {"a": spark.range(2), "b": spark.range(2)}, str(tmp_path), report_date
        )
    assert [
        ReportStore(spark, str(tmp_path)).read(table).count()
        for table in ("a", "b", "dropped")
    ] == [2, 2, 0]
    assert sorted(len(pq.read_table(tmp_path / table)) for table in ("a", "b")) == [
        1,
        2,
    ]
    write_report({"a": spark.range(0)}, str(tmp_path), date(2024, 6, 2))
    assert [
        len(pq.read_table(tmp_path / table)) for table in ("a", "b", "dropped")
    ] == [2, 2, 0]


def test_report_write_is_atomic_and_overwrites_only_its_partition(spark, tmp_path):
    first_date = date(2024, 6, 1)
    second_date = date(2024, 6, 2)
    write_report({"a": spark.range(1), "b": spark.range(0)}, str(tmp_path), first_date)
    write_report({"a": spark.range(5), "b": spark.range(5)}, str(tmp_path), second_date)
    report_store = write_report(
        {"a": spark.range(7, 8), "b": spark.range(1)}, str(tmp_path), second_date
    )
    with pytest.raises(Exception, match="stopped"):
        write_report(
            {"a": spark.range(3), "b": create_failing_df(spark)},
            str(tmp_path),
            second_date,
        )
    with pytest.raises(Stopped), report_store.draft([date(2024, 6, 3)]) as draft:
        draft.add({"a": spark.range(3)})
        raise Stopped
    write_report({"a": spark.range(1), "b": spark.range(0)}, str(tmp_path), first_date)
    assert report_store.dates() == [first_date, second_date]
    assert len(superseded(spark, str(tmp_path))) == 2
    assert as_tuples(spark.read.parquet(str(tmp_path / "a"))) == [
        (0, first_date),
        (7, second_date),
    ]
    assert as_tuples(report_store.read("a")) == [(0, first_date), (7, second_date)]
    assert (
        report_store.read("b", first_date).count()
        == report_store.read("a", date(2024, 6, 3)).count()
        == 0
    )
    with pytest.raises(FileNotFoundError):
        ReportStore(spark, str(tmp_path / "nothing")).read("a")
