"""Test Timeline and the operators built on it against Python reference results, with and without slicing."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import numpy as np
import pytest

from tests.comparison import assert_same_rows
from tradeledger.operators.quantiles import exact_quantiles
from tradeledger.operators.series import (
    as_of_join,
    forward_fill,
    rolling_agg,
    rolling_aggregates,
)
from tradeledger.operators.timeline import RunningAggregate, Timeline
from tradeledger.scratch import materialize

START = datetime(1969, 12, 20)
AGGREGATORS = {"sum": sum, "min": min, "max": max, "nearest": lambda values: values[-1]}


def aggregate_rows(agg: str, rows: list[dict]):
    values = [row["value"] for row in rows if row["value"] is not None]
    return (
        len(values) if agg == "count" else AGGREGATORS[agg](values) if values else None
    )


def make_rows(seed: int, n_rows: int = 400) -> list[dict]:
    """Generate sorted rows with two hot keys (one null), many tied timestamps and a long run of null values."""
    rng = random.Random(seed)
    rows = []
    for row_id in range(n_rows):
        day = rng.randint(0, 30)
        value = (
            None if 8 < day < 20 or rng.random() < 0.3 else float(rng.randint(-20, 20))
        )
        key = rng.choice(["hot", None, f"cold{rng.randint(1, 30)}"])
        rows.append(
            {
                "key": key,
                "ts": START + timedelta(days=day),
                "id": row_id,
                "value": value,
            }
        )
    return sorted(rows, key=lambda row: (row["ts"], row["id"]))


def materialize_rows(session, rows: list[dict]):
    shuffled = random.Random(0).sample(rows, len(rows))
    return materialize(
        session.createDataFrame(
            shuffled, "key string, ts timestamp_ntz, id long, value double"
        )
    )


def rows_before_and_after(row: dict, rows: list[dict]) -> tuple[list[dict], list[dict]]:
    group = [other for other in rows if other["key"] == row["key"]]
    return group[: group.index(row)], group[group.index(row) + 1 :]


ROWS = make_rows(1)


def test_running_aggregates_over_each_window_frame(either_session):
    cases = [
        (agg, frame)
        for agg in (*AGGREGATORS, "count")
        for frame in ("through", "before", "from", "after")
    ]
    expected = []
    for row in ROWS:
        preceding, following = rows_before_and_after(row, ROWS)
        frames = {
            "before": preceding,
            "through": [*preceding, row],
            "after": following[::-1],
            "from": [*following[::-1], row],
        }
        expected.append(
            {
                **row,
                **{
                    f"{agg}_{frame}": aggregate_rows(agg, frames[frame])
                    for agg, frame in cases
                },
            }
        )
    timeline = Timeline.of(
        materialize_rows(either_session, ROWS), ["key"], ["ts", "id"]
    )
    scanned = timeline.scan(
        **{
            f"{agg}_{frame}": RunningAggregate(agg, "value", frame)
            for agg, frame in cases
        }
    )
    assert_same_rows(scanned.frame(), expected)


def test_aggregates_over_unbounded_window(either_session):
    agg_names = ("sum", "count", "min", "max")
    expected = []
    for row in ROWS:
        preceding, following = rows_before_and_after(row, ROWS)
        expected.append(
            {
                **row,
                **{
                    f"{agg}_whole": aggregate_rows(agg, [*preceding, row, *following])
                    for agg in agg_names
                },
            }
        )
    timeline = Timeline.of(
        materialize_rows(either_session, ROWS), ["key"], ["ts", "-id"]
    )
    scanned = timeline.scan(
        **{f"{agg}_whole": RunningAggregate(agg, "value", "whole") for agg in agg_names}
    )
    assert_same_rows(scanned.frame(), expected)
    with pytest.raises(ValueError, match="one direction"):
        RunningAggregate("nearest", "value", "whole")


def test_sums_aggregate_across_slices(either_session):
    timeline = Timeline.of(
        materialize_rows(either_session, ROWS), ["key"], ["ts", "id"]
    ).scan(number=RunningAggregate("count", "1"))
    sums = (
        timeline.derive(turn="number % 2")
        .where("id > 9")
        .sums(["turn"], value="value", n_rows="1")
    )
    groups = {}
    for row in ROWS:
        if row["id"] > 9:
            groups.setdefault(
                (row["key"], (len(rows_before_and_after(row, ROWS)[0]) + 1) % 2), []
            ).append(row)
    expected = [
        {
            "key": key,
            "turn": parity,
            "value": aggregate_rows("sum", rows),
            "n_rows": len(rows),
        }
        for (key, parity), rows in groups.items()
    ]
    assert_same_rows(sums, expected)


def test_skewed_key_is_detected_and_sliced(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "1k")
    df = session.range(900_000).selectExpr("id", "if(id % 3 = 0, -1, id % 1000) AS key")
    timeline = Timeline.of(df, ["key"], ["id"]).scan(
        number=RunningAggregate("count", "1")
    )
    max_slice_rows = (
        timeline.rows.groupBy("key", "_slice").count().agg({"count": "max"}).first()[0]
    )
    assert max_slice_rows < 900_000 / 16
    assert timeline.frame().where("key = -1 AND number = id / 3 + 1").count() == 300_000


def test_output_is_clustered_by_first_key_and_sorted_within_it(either_session):
    df = materialize_rows(either_session, ROWS).selectExpr("*", "id % 3 AS part")
    timeline = Timeline.of(df, ["key", "part"], ["ts", "id"], output_order=["ts", "id"])
    output_rows = (
        timeline.scan(total=RunningAggregate("sum", "value")).frame().collect()
    )
    keys = list(dict.fromkeys(row.key for row in output_rows))
    assert [row.id for row in output_rows] == [
        row["id"] for key in keys for row in ROWS if row["key"] == key
    ]


def test_forward_fill_stays_within_its_group(either_session):
    filled_values = [
        aggregate_rows("nearest", [*rows_before_and_after(row, ROWS)[0], row])
        for row in ROWS
    ]
    expected = [
        {**row, "value": -99.0 if value is None else value}
        for row, value in zip(ROWS, filled_values)
    ]
    assert_same_rows(
        forward_fill(
            materialize_rows(either_session, ROWS),
            ["key"],
            ["ts", "id"],
            ["value"],
            -99.0,
        ),
        expected,
    )


@pytest.mark.parametrize("days", [1, 9, 360])
def test_rolling_window_aggregates(either_session, days):
    agg_names = ("sum", "min", "max", "count")
    duration = timedelta(days=days)
    expected = []
    for row in ROWS:
        window_rows = [
            other
            for other in [*rows_before_and_after(row, ROWS)[0], row]
            if other["ts"] > row["ts"] - duration
        ]
        expected.append(
            {**row, **{agg: aggregate_rows(agg, window_rows) for agg in agg_names}}
        )
    aggregates = {agg: (agg, "value") for agg in agg_names}
    actual = rolling_aggregates(
        materialize_rows(either_session, ROWS),
        "ts",
        ["key"],
        duration,
        ["id"],
        aggregates,
    )
    assert_same_rows(actual, expected)


@pytest.mark.parametrize(
    "values_by_day, sums",
    [
        ([(0, 1), (10, 2), (10, 4), (360, 8), (370, 16)], [1, 3, 7, 14, 24]),
        ([(0, 1e30), (400, 0.1), (401, 0.2)], [1e30, 0.1, 0.1 + 0.2]),
    ],
    ids=["boundaries and ties", "an expired giant leaves no trace"],
)
def test_rolling_sum_matches_known_values(spark, values_by_day, sums):
    rows = [
        {
            "key": "k",
            "ts": START + timedelta(days=day),
            "id": row_id,
            "value": float(value),
        }
        for row_id, (day, value) in enumerate(values_by_day)
    ]
    actual = rolling_agg(
        materialize_rows(spark, rows),
        "ts",
        ["key"],
        "sum",
        timedelta(days=360),
        "value",
        ["id"],
    )
    assert [row.value_roll_sum for row in actual.orderBy("id").collect()] == sums


@pytest.mark.parametrize(
    "sides", [["previous"], ["following"], ["previous", "following"]]
)
def test_as_of_join(either_session, sides):
    events = make_rows(2, 40)
    rows = [*ROWS, {"key": "hot", "ts": None, "id": -1, "value": None}]
    expected = []
    for row in rows:
        candidates = [
            event
            for event in events
            if row["key"] and row["ts"] and event["key"] == row["key"]
        ]
        preceding = [event for event in candidates if event["ts"] <= row["ts"]]
        following = [
            event
            for event in candidates
            if event["ts"] >= row["ts"] and not (len(sides) == 2 and event in preceding)
        ]
        matched_ids = {
            "previous": preceding[-1]["id"] if preceding else None,
            "following": following[0]["id"] if following else None,
        }
        expected.append(
            {"id": row["id"], **{side: matched_ids[side] for side in sides}}
        )
    left = materialize_rows(either_session, rows)
    right = materialize_rows(either_session, events)
    joined = as_of_join(
        left,
        right,
        ["key"],
        "ts",
        "ts",
        "id",
        **{side: f"{side}_event" for side in sides},
    )
    assert_same_rows(
        joined.selectExpr("id", *(f"{side}_event.id AS {side}" for side in sides)),
        expected,
    )


def test_exact_quantiles(either_session):
    rows = [
        {**row, "value": row["value"] and row["value"] + row["id"] % 7 / 8}
        for row in make_rows(3, 900)
    ]
    probabilities = {"least": 0, "middle": 0.5, "p95": 0.95, "top": 1}
    expected = []
    for key in {row["key"] for row in rows if row["value"] is not None}:
        values = [
            row["value"]
            for row in rows
            if row["key"] == key and row["value"] is not None
        ]
        quantiles = {
            name: np.quantile(values, probability)
            for name, probability in probabilities.items()
        }
        expected.append(
            {
                "key": key,
                "n": len(values),
                "greatest": max(values),
                "summed": sum(values),
                **quantiles,
            }
        )
    actual = exact_quantiles(
        materialize_rows(either_session, rows),
        ["key"],
        "value",
        probabilities,
        summed="value",
    )
    assert_same_rows(actual, expected)
