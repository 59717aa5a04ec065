"""Check the jobs' shuffle volume and rows per task using synthetic orders."""

from __future__ import annotations

from datetime import datetime

import pytest

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tests.scans import capture_stage_metrics
from tradeledger.functions.expressions import derive
from tradeledger.jobs import JOBS
from tradeledger.operators import costing, rolling
from tradeledger.plans.books import LedgerTables
from tradeledger.plans.sql import build_query
from tradeledger.scratch import materialize

N_LINES, TASK_ROWS = 6000, 1000


@pytest.fixture
def large(spark):
    """Return a session with automatic broadcast joins disabled to simulate large inputs."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", 2)
    return session


def write_hourly_orders(
    spark, folder: str, predicate: str = "true", account: str = "id % 50"
) -> str:
    """Append one order per hour starting in late 2023, with the last few landing in June 2024."""
    ts = "TIMESTAMP_NTZ'2023-09-28 00:00:00' + INTERVAL 1 HOUR * id"
    numeric_columns = (
        "order_price",
        "order_amount",
        "avg_trading_price",
        "filled",
        "total",
    )
    spark.range(0, N_LINES, 1, 1).where(predicate).selectExpr(
        *(
            "id AS line_id",
            f"{account} AS account_id",
            f"{ts} AS landed_at",
            f"string({ts}) AS date_utc",
        ),
        *("'AUSDT' AS pair", "if(id % 7 < 2, 'SELL', 'BUY') AS side"),
        *(
            f"string(1 + id % {11 + i}) AS {column}"
            for i, column in enumerate(numeric_columns)
        ),
        "'Filled' AS status",
    ).write.parquet(f"{folder}/order_exports.parquet", mode="append")
    return folder


def run_with_stage_metrics(spark, job_name: str, *args):
    """Run a job and return its result as an Arrow table, along with its stage metrics."""
    with capture_stage_metrics(spark) as stages:
        rows = JOBS[job_name](spark, *args).toArrow()
    return rows, stages


def count_shuffled_rows(stages) -> int:
    return sum(stage.shuffleWriteRecords() for stage in stages)


def test_backdated_trades_shuffle_holding_history_once(large, land, tmp_path):
    folder = write_hourly_orders(large, land(), "id >= 100")
    JOBS["stream_holdings"](large, folder, str(tmp_path))
    holdings, stages = run_with_stage_metrics(
        large,
        "stream_holdings",
        write_hourly_orders(large, folder, "id < 120"),
        str(tmp_path),
    )
    expected = run_sql(build_query("latest_per_coin"), folder).rename_columns(
        {"ts": "last_ts"}
    )
    assert_same_rows(holdings, expected.select(holdings.column_names))
    assert count_shuffled_rows(stages) < 1.5 * N_LINES


def max_avg_rows_per_task(spark, folder: str, operator) -> float:
    """Apply ``operator`` to the legs and return the highest average shuffle rows read per task of any stage."""
    spark.conf.set("spark.tradeledger.taskRows", TASK_ROWS)
    legs_df = materialize(LedgerTables(spark, folder).legs)
    with capture_stage_metrics(spark) as stages:
        materialize(operator(legs_df))
    return max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)


def test_moving_average_costs_respect_task_row_limit(large, land):
    assert (
        max_avg_rows_per_task(
            large, write_hourly_orders(large, land()), costing.moving_average_costs
        )
        <= TASK_ROWS
    )


def test_restatement_does_not_shuffle_unaffected_holdings(large, land, tmp_path):
    JOBS["ledger_price_restatement"](
        large, write_hourly_orders(large, folder := land()), str(tmp_path)
    )
    manual_trade = (
        1,
        7,
        "01/01/2023 00:00:00",
        "AUSDT",
        "BUY",
        2.0,
        3.0,
        2.0,
        6.0,
        "A",
        "USDT",
    )
    inputs.deliver(
        folder, "manual_trade_edits", [(1, datetime(2024, 7, 1), False, *manual_trade)]
    )
    ledger, stages = run_with_stage_metrics(
        large, "ledger_price_restatement", folder, str(tmp_path)
    )
    inputs.deliver(folder, "manual_trades", [manual_trade])
    assert_same_rows(
        ledger.drop_columns("change_kind"),
        run_sql(build_query("transaction_ledger"), folder),
    )
    assert count_shuffled_rows(stages) < N_LINES / 2


def test_fifo_gains_respect_task_row_limit(large, land):
    assert (
        max_avg_rows_per_task(
            large, write_hourly_orders(large, land()), costing.fifo_gains
        )
        <= TASK_ROWS
    )


def test_sales_aggregation_respects_task_row_limit_for_skewed_holding(large, land):
    legs_df = LedgerTables(large, write_hourly_orders(large, land(), account="1L")).legs
    legs_df = materialize(derive(legs_df, side="if(seq % 10 = 0, 'BUY', 'SELL')"))
    large.conf.set("spark.tradeledger.taskRows", TASK_ROWS)
    with capture_stage_metrics(large) as stages:
        sales = costing.fifo_gains(legs_df).toArrow()
    assert sales.num_rows == 0.9 * N_LINES
    assert (
        max(stage.shuffleReadRecords() / stage.numTasks() for stage in stages)
        <= TASK_ROWS
    )


def test_rolling_windows_respect_task_row_limit(large, land):
    assert (
        max_avg_rows_per_task(
            large, write_hourly_orders(large, land()), rolling.rolling_ledger
        )
        <= TASK_ROWS
    )


def test_rolling_windows_reserve_capacity_for_replicated_rows_without_skew(large, land):
    # These legs are replicated after the shuffle, doubling the row count.
    assert (
        max_avg_rows_per_task(
            large, write_hourly_orders(large, land()), rolling.rolling_ledger
        )
        <= TASK_ROWS / 2
    )


def test_replicated_rows_of_skewed_account_count_toward_task_row_limit(large, land):
    assert (
        max_avg_rows_per_task(
            large,
            write_hourly_orders(large, land(), account="1L"),
            rolling.rolling_ledger,
        )
        <= TASK_ROWS
    )


def test_skewed_account_is_sorted_across_multiple_tasks(large, land):
    folder = write_hourly_orders(large, land(), account="1L")
    assert (
        max_avg_rows_per_task(
            large, folder, lambda legs_df: rolling.rolling_ledger(legs_df, ordered=True)
        )
        <= 2 * TASK_ROWS
    )


def test_rolling_report_respects_task_row_limit(large, land):
    folder = write_hourly_orders(
        large,
        land(
            ticker_payloads=[
                (1, datetime(2024, 7, 1), inputs.ticker_json(AUSDT=(2, 1)))
            ]
        ),
    )
    market_df = materialize(LedgerTables(large, folder).market)

    def build_report(legs_df):
        return rolling.rolling_report(
            materialize(rolling.rolling_ledger(legs_df, ordered=True)), market_df
        )

    assert max_avg_rows_per_task(large, folder, build_report) <= TASK_ROWS


def test_single_version_orders_are_written_and_read_without_sorting_by_key(
    large, land, tmp_path
):
    folder = land()
    for batch in range(3):
        write_hourly_orders(large, folder, f"id % 3 = {batch} OR id < 20")
    second_version = inputs.order(
        -1, datetime(2023, 9, 28), "AUSDT", "SELL", 1, 5, account_id=0
    )
    inputs.deliver(folder, "order_exports", [second_version])
    history_df = JOBS["order_history_upsert"](
        large, folder, str(tmp_path), files_per_batch=1
    )
    with capture_stage_metrics(large) as stages:
        rows = history_df.toArrow()
    assert_same_rows(rows, run_sql(build_query("latest_order_states"), folder))
    assert max(rows["n_versions"].to_pylist()) == 2
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 30 * N_LINES


def test_merged_ledger_is_read_without_shuffling_unchanged_rows(large, land, tmp_path):
    folder = write_hourly_orders(large, land())
    JOBS["ledger_incremental_update"](large, folder, str(tmp_path))
    ledger, stages = run_with_stage_metrics(
        large, "ledger_incremental_update", folder, str(tmp_path)
    )
    assert_same_rows(ledger, run_sql(build_query("ledger_incremental_update"), folder))
    assert count_shuffled_rows(stages) < N_LINES / 4


def test_history_backfill_writes_daily_rows_without_shuffling_them(spark, land):
    snapshots = [
        (day, datetime(2024, 7, day), inputs.ticker_json(AUSDT=(day, 1)))
        for day in range(1, 21)
    ]
    folder = write_hourly_orders(
        spark, land(ticker_payloads=snapshots), "id < 500", account="id"
    )
    history, stages = run_with_stage_metrics(spark, "report_history_backfill", folder)
    assert_same_rows(history, run_sql(build_query("report_history_backfill"), folder))
    assert count_shuffled_rows(stages) < history.num_rows / 2


def test_export_shuffles_only_ids_for_non_duplicate_lines(large, land):
    folder = write_hourly_orders(large, write_hourly_orders(large, land()), "id < 20")
    totals, stages = run_with_stage_metrics(large, "multi_format_export", folder)
    assert_same_rows(totals, run_sql(build_query("multi_format_export"), folder))
    assert sum(stage.shuffleWriteBytes() for stage in stages) < 20 * N_LINES
