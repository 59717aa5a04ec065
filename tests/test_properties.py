"""Property-based and invariant tests. All generated values are synthetic."""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from itertools import combinations

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import inputs
from tests.comparison import assert_same_rows
from tests.test_functions import evaluate
from tradeledger.functions import cells
from tradeledger.operators.correlations import return_correlations
from tradeledger.operators.ledger import latest_per_coin
from tradeledger.plans import orders
from tradeledger.plans.books import LedgerTables

batch_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


@batch_settings
@given(st.lists(st.text("0129+-.eE fd,", max_size=6), min_size=150, max_size=150))
def test_number_parsing_matches_python(spark, texts):
    def parse_number(text: str) -> float | None:
        try:
            return float(text) if math.isfinite(float(text)) else None
        except ValueError:
            return None

    assert evaluate(spark, cells.number("x"), texts) == {
        text: parse_number(text) for text in texts
    }


@batch_settings
@given(
    st.lists(
        st.tuples(*(st.integers(0, upper) for upper in (9999, 13, 32, 24, 60, 60))),
        min_size=60,
        max_size=60,
    )
)
def test_timestamp_parsing_matches_python(spark, datetime_tuples):
    def format_timestamp(parts: tuple) -> str | None:
        try:
            return str(datetime(*parts))
        except ValueError:
            return None

    expected = {
        "{:04}-{:02}-{:02} {:02}:{:02}:{:02}".format(*parts): format_timestamp(parts)
        for parts in datetime_tuples
    }
    assert (
        evaluate(spark, f"string({cells.parse_utc_timestamp('x')})", expected)
        == expected
    )


def test_ledger_is_invariant_to_row_order_file_boundaries_and_redelivery(
    spark, land, messy
):
    tables = inputs.generate_messy_tables()
    rng = random.Random(1)
    landing_dir = land(
        **{name: rng.sample(rows, len(rows)) for name, rows in tables.items()}
    )
    for name in ("order_exports", "price_history") * 3:
        inputs.deliver(landing_dir, name, rng.sample(tables[name], 100))
    assert_same_rows(
        LedgerTables(spark, landing_dir).ledger,
        LedgerTables(spark, messy).ledger,
        atol=0,
    )


def test_accounts_do_not_affect_each_other(spark, land, messy):
    tables = inputs.generate_messy_tables()
    tables["order_exports"] = [
        row for row in tables["order_exports"] if row["account_id"] == 3
    ]
    isolated_df, baseline_df = (
        LedgerTables(spark, landing_dir).summary.where("account_id = 3")
        for landing_dir in (land(**tables), messy)
    )
    assert_same_rows(isolated_df, baseline_df, atol=0)


def test_swaps_preserve_trade_values(spark, messy):
    ledger_tables = LedgerTables(spark, messy)
    before_df, after_df = (
        df.selectExpr("origin", "seq", "qty * price AS value")
        for df in (ledger_tables.unswapped, ledger_tables.booked)
    )
    assert ledger_tables.booked.where("coin = 'NEW'").count() > 0
    assert_same_rows(after_df, before_df)


def test_usdt_quoted_trades_have_one_leg_and_others_have_two(either_session, messy):
    ledger_tables = LedgerTables(either_session, messy)
    assert (
        ledger_tables.legs.count()
        == ledger_tables.booked.count()
        + ledger_tables.booked.where("quote <> 'USDT'").count()
    )


def test_closing_holdings_match_latest_ledger_rows(spark, messy):
    ledger_tables = LedgerTables(spark, messy)
    closing_df = ledger_tables.holdings.drop("first_ts").withColumnRenamed(
        "last_ts", "ts"
    )
    assert_same_rows(
        closing_df,
        latest_per_coin(ledger_tables.ledger).select(*closing_df.columns),
        atol=0,
    )


def test_export_reconciliation_accounts_for_every_input_row(spark, messy):
    counts = (
        orders.export_reconciliation(spark, messy)
        .drop("account_id", "landing_month")
        .toPandas()
        .sum()
    )
    assert (
        counts.pop("n_rows")
        == counts.sum()
        == len(inputs.generate_messy_tables()["order_exports"])
    )
    assert counts["n_booked"] == LedgerTables(spark, messy).executed.count()


def test_blockwise_correlations_match_pandas(spark):
    rng = random.Random(4)
    days = [date(2024, 1, 1) + timedelta(days=n) for n in range(12)]
    returns_by_coin = {
        f"C{n}": {day: rng.gauss(0, 3) for day in rng.sample(days, 2 + n % 11)}
        for n in range(20)
    }
    returns_by_coin["FLAT"] = {day: 1 + rng.random() * 1e-7 for day in days}
    returns_pdf = pd.DataFrame(returns_by_coin)
    expected = []
    for coin_a, coin_b in combinations(sorted(returns_by_coin), 2):
        overlap_pdf = returns_pdf[[coin_a, coin_b]].dropna()
        if len(overlap_pdf) >= 3:
            correlation = (
                None
                if coin_b == "FLAT"
                else overlap_pdf[coin_a].corr(overlap_pdf[coin_b])
            )
            expected.append(
                {
                    "coin_a": coin_a,
                    "coin_b": coin_b,
                    "n_days": len(overlap_pdf),
                    "correlation": correlation,
                }
            )
    rows = [
        (coin, day, returns.get(day))
        for coin, returns in returns_by_coin.items()
        for day in days
    ]
    daily_returns_df = spark.createDataFrame(
        rows, "coin string, price_date date, return_pct double"
    )
    assert_same_rows(return_correlations(daily_returns_df, coins_per_block=4), expected)
