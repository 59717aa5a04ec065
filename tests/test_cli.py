"""Tests for the command-line interface."""

from __future__ import annotations

import subprocess
import sys
from datetime import date, timedelta
from pathlib import Path

import pytest

from tests.comparison import assert_same_rows, run_sql
from tradeledger.cli import build_parser
from tradeledger.plans.sql import with_dependencies


def parse(command: str) -> dict:
    return vars(build_parser().parse_args(command.split()))


def test_parses_job_arguments_into_typed_options():
    options = parse(
        "rolling_report --input in --output out --report-date 2024-06-30 --duration 90d"
    )
    assert (options["report_date"], options["duration"]) == (
        date(2024, 6, 30),
        timedelta(days=90),
    )
    options = parse(
        "executed_trades --input in --quotes USDT ZLM --no-require-fill --input-format order_exports=csv"
    )
    assert (options["quotes"], options["require_fill"], options["require_status"]) == (
        ["USDT", "ZLM"],
        False,
        True,
    )
    assert options["input_format"] == [("order_exports", "csv")]
    options = parse(
        "daily_report --input in --output out --usd-quotes USDT USDC --excluded"
    )
    assert (options["usd_quotes"], options["excluded"], "BTC" in options["quotes"]) == (
        ["USDT", "USDC"],
        [],
        True,
    )


@pytest.mark.parametrize(
    "command",
    ["daily_report --input in", "rolling_agg --input in --duration 3", "nothing"],
)
def test_rejects_invalid_commands(command):
    with pytest.raises(SystemExit):
        parse(command)


def test_run_writes_result_and_cleans_up_only_its_own_scratch_files(
    spark, messy, tmp_path
):
    checkpoint_dir = tmp_path / "shared"
    checkpoint_dir.mkdir()
    (checkpoint_dir / "kept.parquet").touch()
    command = [
        sys.executable,
        "-m",
        "tradeledger",
        "approx_busiest_traders",
        "--input",
        messy,
        "--one-line-in",
        "10",
    ]
    command += ["--result", str(tmp_path / "result")]
    command += [
        "--master",
        "local[2]",
        "--conf",
        f"spark.checkpoint.dir={checkpoint_dir}",
    ]
    subprocess.run(command, cwd=Path(__file__).parents[1], check=True, timeout=300)
    expected_sql = with_dependencies(
        "SELECT * FROM approx_busiest_traders WHERE approx_lines * 10 >= n_all_lines"
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")), run_sql(expected_sql, messy)
    )
    assert [file.name for file in checkpoint_dir.rglob("*.parquet")] == ["kept.parquet"]
