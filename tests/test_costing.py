"""Tests for FIFO gains, moving-average cost and money-weighted returns against reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict, deque
from datetime import datetime, timedelta
from fractions import Fraction

import pytest

from tests import inputs
from tests.comparison import assert_same_rows, run_sql
from tradeledger.operators.growth import money_weighted_returns
from tradeledger.plans import ledger, portfolio
from tradeledger.plans.sql import build_query, with_dependencies

VALUED_AT = datetime(2024, 7, 1)


@pytest.fixture(scope="module")
def tenths(tmp_path_factory) -> str:
    """Write orders that repeatedly close and oversell holdings, in quantities doubles cannot represent exactly."""
    rng = random.Random(5)
    orders = [
        inputs.order(
            line_id,
            datetime(2023, 1, 1) + timedelta(hours=line_id // 2),
            "ETHUSDT",
            rng.choice(["BUY", "SELL"]),
            rng.choice([0.1, 0.2, 0.3, 0.7]),
            rng.randint(900, 1100) / 10,
            account_id=rng.choice([1, rng.randint(2, 30)]),
        )
        for line_id in range(600)
    ]
    return inputs.write_tables(
        tmp_path_factory.mktemp("tenths"), {"order_exports": orders}
    )


@pytest.fixture(
    params=[("spark", "messy"), ("spark", "tenths"), ("strained", "tenths")],
    ids="-".join,
)
def setting(request):
    return [request.getfixturevalue(name) for name in request.param]


def load_trade_histories(input_dir: str) -> dict[tuple, list[dict]]:
    """Return each holding's buy and sell legs in order, adding the quantity as an exact ``Fraction``."""
    sql = "SELECT * FROM numbered_legs WHERE qty > 0 AND side IN ('BUY', 'SELL')"
    legs_by_holding = defaultdict(list)
    for leg in run_sql(with_dependencies(sql), input_dir).sort_by("leg_no").to_pylist():
        legs_by_holding[leg["account_id"], leg["coin"]].append(
            {**leg, "exact": Fraction(str(leg["qty"]))}
        )
    return legs_by_holding


def reference_fifo(input_dir: str) -> list[dict]:
    sales = []
    for legs in load_trade_histories(input_dir).values():
        open_lots = deque()
        for leg in legs:
            if leg["side"] == "BUY":
                open_lots.append(leg)
                continue
            remaining_qty, matches = leg["exact"], []
            while remaining_qty and open_lots:
                lot = open_lots.popleft()
                qty = min(remaining_qty, lot["exact"])
                remaining_qty -= qty
                if qty < lot["exact"]:
                    open_lots.appendleft({**lot, "exact": lot["exact"] - qty})
                if qty >= leg["exact"] / 10**6:
                    matches.append(
                        (
                            float(qty),
                            lot["usd_unit_price"],
                            (leg["ts"] - lot["ts"]) / timedelta(days=1),
                        )
                    )
            matched_qty = sum(qty for qty, _, _ in matches)
            sale_price = leg["usd_unit_price"]
            has_cost_basis = matches and all(
                unit_cost is not None for _, unit_cost, _ in matches
            )
            cost = (
                sum(qty * unit_cost for qty, unit_cost, _ in matches)
                if has_cost_basis
                else None
            )
            sales.append(
                {
                    **{
                        name: leg[name]
                        for name in (
                            "account_id",
                            "coin",
                            "origin",
                            "seq",
                            "leg_rank",
                            "ts",
                            "qty",
                        )
                    },
                    "matched_qty": matched_qty,
                    "n_lots": len(matches),
                    "fifo_cost": cost,
                    "gain": (
                        None
                        if None in (cost, sale_price)
                        else matched_qty * sale_price - cost
                    ),
                    "holding_days": (
                        sum(qty * days_held for qty, _, days_held in matches)
                        / matched_qty
                        if matches
                        else None
                    ),
                }
            )
    return sales


def reference_moving_average(input_dir: str) -> list[dict]:
    states = []
    for (account_id, coin), legs in load_trade_histories(input_dir).items():
        legs = [leg for leg in legs if leg["usd_unit_price"] is not None]
        held_qty, avg_cost, gain, uncovered_qty = 0, None, 0, 0
        for leg in legs:
            qty, price = leg["exact"], leg["usd_unit_price"]
            if leg["side"] == "BUY":
                avg_cost, held_qty = (
                    (held_qty * avg_cost + qty * price) / (held_qty + qty)
                    if held_qty
                    else price
                ), held_qty + qty
            else:
                covered_qty = min(qty, held_qty)
                gain += covered_qty * (price - avg_cost) if covered_qty else 0
                held_qty, uncovered_qty = (
                    held_qty - covered_qty,
                    uncovered_qty + qty - covered_qty,
                )
        if legs:
            tolerance = sum(leg["exact"] for leg in legs) / 10**9
            held_qty, uncovered_qty = (
                float(qty) if qty >= tolerance else 0
                for qty in (held_qty, uncovered_qty)
            )
            state = {
                "held_qty": held_qty,
                "avg_cost": avg_cost,
                "realized_gain": gain,
                "uncovered_qty": uncovered_qty,
            }
            states.append({"account_id": account_id, "coin": coin, **state})
    return states


def test_fifo_matches_reference(setting):
    assert_same_rows(ledger.fifo_realized_gains(*setting), reference_fifo(setting[1]))


def test_moving_average_matches_reference(setting):
    assert_same_rows(
        ledger.moving_average_cost(*setting), reference_moving_average(setting[1])
    )


def test_fifo_preserves_precision_for_small_sale_after_large_turnover(
    either_session, land
):
    history = [
        ("BUY", 6e10, 1),
        ("BUY", 4e10, 1),
        ("SELL", 1e11, 1),
        ("BUY", 0.01, 30_000),
        ("BUY", 0.01, 60_000),
    ]
    trades_by_account = {
        1: [*history, ("SELL", 0.01, 40_000)],
        2: [("BUY", 1e300, 1), ("SELL", 1e299, 1)],
    }
    trades_by_account[3] = [("BUY", 3e-20, 1e20), ("SELL", 1e-20, 1)]
    orders = [
        inputs.order(
            10 * account_id + n,
            datetime(2023, 1, 1 + n),
            "AUSDT",
            *trade,
            account_id=account_id,
        )
        for account_id, trades in trades_by_account.items()
        for n, trade in enumerate(trades)
    ]
    # Add enough buys for the first holding to be split into multiple slices.
    orders += [
        inputs.order(100 + n, datetime(2024, 1, 1), "AUSDT", "BUY", 1, 1)
        for n in range(100)
    ]
    sales = ledger.fifo_realized_gains(either_session, land(order_exports=orders))
    assert {
        row.seq: (row.matched_qty, row.n_lots, row.fifo_cost) for row in sales.collect()
    } == {
        12: (1e11, 2, 1e11),
        15: (0.01, 1, 300),
        21: (1e299, 1, 1e299),
        31: (1e-20, 1, pytest.approx(1)),
    }


def test_growth_factor_reproduces_the_end_value(spark, messy):
    deposits = defaultdict(list)
    for row in run_sql(build_query("deposit_conversion"), messy).to_pylist():
        if row["ts"] and row["ts"] < VALUED_AT and (row["usdt_amount"] or 0) > 0:
            deposits[row["account_id"]].append(
                (row["usdt_amount"], (VALUED_AT - row["ts"]) / timedelta(days=365))
            )
    overview = {
        row["account_id"]: row
        for row in run_sql(build_query("account_overview"), messy).to_pylist()
    }

    def compound_deposits(account_id: int, growth: float) -> float:
        return sum(amount * growth**years for amount, years in deposits[account_id])

    accounts = portfolio.money_weighted_return(spark, messy).collect()
    assert {row.account_id: row.n_deposits for row in accounts} == {
        key: len(account_deposits) for key, account_deposits in deposits.items()
    }
    for account_id, _, total_deposited, end_value, growth in accounts:
        gain = (
            overview[account_id]["realized_pnl"]
            + overview[account_id]["unrealized_pnl"]
        )
        assert (total_deposited, end_value) == pytest.approx(
            (compound_deposits(account_id, 1), compound_deposits(account_id, 1) + gain)
        )
        if (
            compound_deposits(account_id, 0.01)
            <= end_value
            <= compound_deposits(account_id, 100)
        ):
            assert compound_deposits(account_id, growth) == pytest.approx(
                end_value, rel=1e-12
            )
        else:
            assert growth is None


def test_growth_factor_is_solved_within_bounds_and_null_outside(spark):
    growth_factors = {1: 1.1, 2: 0.0101, 3: 99.0, 4: 0.009, 5: 101.0}
    two_years_ago = VALUED_AT - timedelta(days=730)
    deposits = [
        *((account_id, two_years_ago, 100.0) for account_id in growth_factors),
        (6, datetime(1700, 1, 1), 5.0),
    ]
    gains = [
        *(
            (account_id, 100 * growth**2, -100.0)
            for account_id, growth in growth_factors.items()
        ),
        (6, 0.0, 0.0),
    ]
    returns_df = money_weighted_returns(
        spark.createDataFrame(
            deposits, "account_id long, ts timestamp_ntz, usdt_amount double"
        ),
        spark.createDataFrame(
            gains, "account_id long, realized_pnl double, unrealized_pnl double"
        ),
        VALUED_AT,
    )
    actual = {row.account_id: row.annual_growth for row in returns_df.collect()}
    assert (actual.pop(4), actual.pop(5)) == (None, None)
    assert actual == pytest.approx({1: 1.1, 2: 0.0101, 3: 99, 6: 1}, rel=1e-10)
