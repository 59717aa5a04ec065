"""Check that each deterministic job returns the same rows as its reference SQL query."""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tradeledger.jobs import BATCH_JOBS, JOBS
from tradeledger.operators.market import MissingPriceError
from tradeledger.plans.sql import build_query, list_statement_names

JOBS_WITH_SQL = [name for name in JOBS if name in list_statement_names()]
# Jobs whose ordered scans use a different code path for skewed keys.
TIME_SLICED_JOBS = [
    *(
        "transaction_ledger",
        "portfolio_summary",
        "rolling_ledger",
        "rolling_price_range",
        "holding_episodes",
    ),
    *(
        "ledger_incremental_update",
        "year_end_restatements",
        "month_end_positions",
        "price_forward_fill",
    ),
    *(
        "deposits_at_historic_rate",
        "unpriced_leg_estimates",
        "pair_listing_spans",
        "order_fill_breakdown",
    ),
    "benchmark_coin_comparison",
]


@pytest.fixture(scope="module")
def runs(request, spark, strained, messy, tmp_path_factory):
    """Map each selected test case to its input folder and result future. Jobs run concurrently to save time."""
    setups = {
        "messy": (spark, messy),
        "sliced": (strained, messy),
        "empty": (spark, inputs.write_tables(tmp_path_factory.mktemp("empty"), {})),
    }
    if "TEST_DATA_DIR" in os.environ:
        setups["sample"] = (spark, str(request.getfixturevalue("data_dir") / "sf0.001"))
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:

        def submit_job(name: str, setup: str):
            return setups[setup][1], pool.submit(
                lambda: JOBS[name](*setups[setup]).toArrow()
            )

        yield {
            (case["name"], case["setup"]): submit_job(**case)
            for case in cases
            if case["setup"] in setups
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name, setup",
    [
        *((name, "messy") for name in JOBS_WITH_SQL),
        *((name, "sliced") for name in TIME_SLICED_JOBS),
        *((name, "sample") for name in JOBS_WITH_SQL if name in BATCH_JOBS),
    ],
)
def test_job_matches_reference_sql(request, runs, name, setup):
    if setup == "sample":
        request.getfixturevalue("data_dir")
    folder, future = runs[name, setup]
    assert setup == "sample" or future.result().num_rows > 0
    assert_same_rows(future.result(), run_sql(build_query(name), folder))
