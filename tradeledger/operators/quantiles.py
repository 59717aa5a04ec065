"""Exact quantiles computed without collecting a group's values in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tradeledger.functions.expressions import literal, aliased_columns, total
from tradeledger.operators.timeline import RunningAggregate, Timeline


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probabilities: Mapping[str, float],
    **sum_exprs: str,
) -> DataFrame:
    """Compute the count (``n``), maximum (``greatest``) and named quantiles of non-null ``value`` per group.

    Quantile p is linearly interpolated at position p * (n - 1) of the values in ascending order. Equal
    values are counted before the shuffle, and running counts give each value its positions. Each keyword
    argument adds the sum of an expression over the same rows, which avoids a second pass.
    """
    value_counts = (
        df.where(f"({value}) IS NOT NULL")
        .groupBy(*keys, *aliased_columns(_value=value))
        .agg(
            *aliased_columns(
                _n="count(*)", **{name: total(expr) for name, expr in sum_exprs.items()}
            )
        )
    )
    ranked = (
        Timeline.of(value_counts, keys, ["_value"])
        .scan(
            _end=RunningAggregate("sum", "_n"),
            _rest=RunningAggregate("sum", "_n", "after"),
        )
        .derive(_last="_end + coalesce(_rest, 0) - 1")
        .frame()
    )
    bound_exprs, quantile_exprs = {}, {}
    for name, probability in probabilities.items():
        position = f"({literal(float(probability))} * _last)"
        low = f"_low_{name}"
        high = f"_high_{name}"
        weight = f"({position} - floor({position}))"
        bound_exprs[low] = f"min(_value) FILTER (WHERE _end > floor({position}))"
        bound_exprs[high] = f"min(_value) FILTER (WHERE _end > ceil({position}))"
        quantile_exprs[name] = (
            f"if({low} = {high}, {low}, {low} * (1 - {weight}) + {high} * {weight})"
        )
    group_stats = ranked.groupBy(*keys).agg(
        *aliased_columns(
            _last="max(_last)",
            greatest="max(_value)",
            **bound_exprs,
            **{name: total(name) for name in sum_exprs},
        )
    )
    return group_stats.select(
        *keys,
        *aliased_columns(n="_last + 1"),
        "greatest",
        *aliased_columns(**quantile_exprs),
        *sum_exprs,
    )
