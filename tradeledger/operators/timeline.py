"""Skew-tolerant running aggregates over ordered groups.

A standard window function sends each group to a single task, which fails when one trading bot or
coin accounts for a large fraction of the rows. A ``Timeline`` range-partitions these hot groups
into consecutive slices, evaluates the window within each slice, and merges in the partial
aggregates of the other slices. Non-skewed groups are not split, and without hot groups the plan
is a standard window.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from tradeledger.functions.expressions import (
    derive,
    aliased_columns,
    is_in,
    struct_expr,
)
from tradeledger.scratch import is_broadcastable, materialize, ensure_materialized

# Approximate maximum number of rows to sort per task, regardless of table size.
TASK_ROWS = "spark.tradeledger.taskRows"
_USUAL_TASK_ROWS = 250_000
_LEAST_TASK_ROWS = 10_000
# Row count above which a group is hot. Defaults to the average rows per shuffle partition, capped at the rows per task.
HOT_GROUP_ROWS = "spark.tradeledger.hotGroupRows"
_LEAST_HOT_GROUP_ROWS = 50_000
_SAMPLED_ROWS_PER_HOT_GROUP = 200
_SLICES_PER_SHARE = 4

# SQL template per aggregate for merging a row's within-slice result with the result from the other slices.
_COMBINED = {
    "sum": "coalesce({others} + {own}, {others}, {own})",
    "count": "coalesce({others}, 0) + {own}",
    "min": "least({others}, {own})",
    "max": "greatest({others}, {own})",
    "nearest": "coalesce({own}, {others})",
}
_FRAME_ENDS = {
    "before": "1 PRECEDING",
    "after": "1 PRECEDING",
    "whole": "UNBOUNDED FOLLOWING",
}


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of the expression ``of`` over a window frame within a row's group. Nulls are ignored.

    ``nearest`` returns the non-null value closest to the current row. ``span`` selects the frame:
    from the start of the group to the current row (``through`` includes it, ``before`` excludes it),
    from the current row to the end (``from`` includes it, ``after`` excludes it), or the ``whole`` group.
    """

    how: Literal["sum", "count", "min", "max", "nearest"]
    of: str
    span: Literal["through", "before", "from", "after", "whole"] = "through"

    def __post_init__(self):
        if self.how not in _COMBINED:
            raise ValueError(
                f"Unknown aggregate {self.how!r}; choose from {', '.join(_COMBINED)}."
            )
        if (self.how, self.span) == ("nearest", "whole"):
            raise ValueError(
                "The nearest value is sought in one direction, not in the whole group."
            )

    @property
    def looks_ahead(self) -> bool:
        """Whether the frame covers following rows rather than preceding rows."""
        return self.span in ("from", "after")

    def over(self, keys: Sequence[str], order: Sequence[str]) -> str:
        """Build the SQL window expression. It uses an expanding frame, which Spark evaluates in linear time."""
        agg_expr = (
            f"last({self.of}, true)"
            if self.how == "nearest"
            else f"{self.how}({self.of})"
        )
        partition_clause = f"PARTITION BY {', '.join(keys)}" if keys else ""
        ordering = ", ".join(
            f"{expr} DESC" if self.looks_ahead else expr for expr in order
        )
        frame_end = _FRAME_ENDS.get(self.span, "CURRENT ROW")
        return f"{agg_expr} OVER ({partition_clause} ORDER BY {ordering} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end})"

    def of_slice(self, order: Sequence[str]) -> str:
        """Build the SQL expression for the partial aggregate of an entire slice."""
        if self.how != "nearest":
            return f"{self.how}({self.of})"
        agg_func = "min_by" if self.looks_ahead else "max_by"
        return f"{agg_func}({self.of}, {struct_expr(order)}) FILTER (WHERE ({self.of}) IS NOT NULL)"

    def across_slices(self, partial_col: str) -> RunningAggregate:
        """Return the aggregate that computes a slice's carry-in value from the other slices' partial aggregates."""
        agg_func = "sum" if self.how == "count" else self.how
        return RunningAggregate(
            agg_func,
            partial_col,
            {"through": "before", "from": "after"}.get(self.span, self.span),
        )

    def completed(self, own: str, carry_in: str) -> str:
        """Build the SQL expression for a row's final value from its within-slice result and nullable carry-in."""
        return (
            f"coalesce({carry_in}, {own})"
            if self.span == "whole"
            else merge_aggregate_expr(self.how, own, carry_in)
        )


def merge_aggregate_expr(agg_func: str, own: str, others: str) -> str:
    """Build the SQL expression that merges partial ``agg_func`` results from two disjoint sets of rows."""
    return _COMBINED[agg_func].format(own=own, others=others)


@dataclass(frozen=True)
class Timeline:
    """Rows grouped by the ``keys`` columns, with each group in ascending order of the ``order`` expressions."""

    rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    output_order: Sequence[str] = ()
    sliced: bool = False
    shuffled: bool = False
    n_tasks: int | None = None
    n_hot_tasks: int | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        output_order: Sequence[str] = (),
        is_settled: bool = False,
    ) -> Timeline:
        """Build a timeline from ``df``. Unless its sources are small, this triggers jobs to find and slice hot groups.

        Rows that tie on ``order`` always go to the same slice, so ``order`` should be unique per row.
        If ``output_order`` is set, ``frame`` returns rows clustered by the first key and sorted in
        that order, which needs a second shuffle only for hot groups. Set ``is_settled`` if ``df``
        is cheap to recompute and does not need to be materialized first.
        """
        if is_broadcastable(df):
            return cls(df, keys, order, output_order)
        rows = df if is_settled else ensure_materialized(df)
        group_hash = f"xxhash64({', '.join(keys[:1] if output_order else keys) or 0})"
        stats = _census(rows, group_hash)
        if not stats.hot_groups:
            return cls(rows, keys, order, output_order, n_tasks=stats.n_tasks)
        is_hot = is_in(group_hash, stats.hot_groups)
        hot = _range_partition(rows.where(is_hot), stats.n_slices, [*keys, *order])
        non_skewed = derive(rows.where(f"NOT {is_hot}"), _slice="CAST(NULL AS int)")
        task_counts = {"n_tasks": stats.n_tasks, "n_hot_tasks": stats.n_hot_tasks}
        return cls(
            non_skewed.unionByName(hot),
            keys,
            order,
            output_order,
            sliced=True,
            **task_counts,
        )

    def scan(self, **aggregates: RunningAggregate) -> Timeline:
        """Add a column for each running aggregate. Chained scans share one shuffle and one sort per direction."""
        slice_cols = ["_slice"] if self.sliced else []
        rows, partition_cols = self.rows, [*self.keys, *slice_cols]
        if partition_cols and not self.shuffled:
            # Repartition explicitly, because the window's own shuffle would also include every aggregate's argument.
            shuffle_cols = [
                *(self.keys[:1] if self.output_order else self.keys),
                *slice_cols,
            ]
            rows = (
                rows.repartition(self.n_tasks, *shuffle_cols)
                if self.n_tasks
                else rows.repartition(*shuffle_cols)
            )
        order_aliases = self._order_columns()
        rows = derive(
            rows,
            **{
                column: expr
                for expr, column in order_aliases.items()
                if column not in rows.columns
            },
        )
        order = [order_aliases.get(expr, expr) for expr in self.order]
        rows = derive(
            rows,
            **{
                name: agg.over(partition_cols, order)
                for name, agg in aggregates.items()
            },
        )
        if self.sliced:
            rows = derive(rows, _part=struct_expr(partition_cols)).join(
                self._inherited(aggregates), "_part", "left"
            )
            merge_exprs = {
                name: agg.completed(name, f"_others.{name}")
                for name, agg in aggregates.items()
            }
            rows = derive(rows, **merge_exprs).drop("_part", "_others")
        return replace(self, rows=rows, shuffled=True)

    def derive(self, **expressions: str) -> Timeline:
        """Add or replace columns using row-level expressions, preserving the keys and sort order."""
        return replace(self, rows=derive(self.rows, **expressions))

    def where(self, condition: str) -> Timeline:
        """Filter rows by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def sums(self, group_by: Sequence[str], **expressions: str) -> DataFrame:
        """Sum each expression, grouped by the timeline keys and the ``group_by`` columns.

        Scanned rows are aggregated within their existing partitions. Per-slice partial sums are
        then merged using the same number of tasks as the scans.
        """
        group_cols = [*self.keys, *group_by]
        sum_cols = aliased_columns(
            **{name: f"sum({expr})" for name, expr in expressions.items()}
        )
        if not self.sliced:
            return self.rows.groupBy(*group_cols).agg(*sum_cols)
        partial_sums = (
            self.rows.groupBy(*group_cols, "_slice")
            .agg(*sum_cols)
            .repartition(self.n_tasks, *group_cols)
        )
        return partial_sums.groupBy(*group_cols).agg(
            *aliased_columns(**{name: f"sum({name})" for name in expressions})
        )

    def frame(self) -> DataFrame:
        """Return the DataFrame with all columns added so far."""
        rows = self.rows.drop(*self._order_columns().values())
        if not self.output_order:
            return rows.drop("_slice") if self.sliced else rows
        sort_cols = [F.expr(expr) for expr in (self.keys[0], *self.output_order)]
        if not self.sliced:
            return rows.sortWithinPartitions(*sort_cols)
        non_skewed, hot = (
            rows.where(f"_slice {null_check}")
            for null_check in ("IS NULL", "IS NOT NULL")
        )
        partitioned_hot = hot.repartitionByRange(self.n_hot_tasks, *sort_cols)
        return (
            non_skewed.sortWithinPartitions(*sort_cols)
            .union(partitioned_hot.sortWithinPartitions(*sort_cols))
            .drop("_slice")
        )

    def _order_columns(self) -> dict[str, str]:
        """Map each computed sort expression to a column alias.

        Spark only tracks sort order by column, so ordering by an expression would re-sort on every scan.
        """
        return {
            expr: f"_order{i}"
            for i, expr in enumerate(self.order)
            if not expr.isidentifier()
        }

    def _inherited(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each slice's carry-in values from the other slices of the same hot group.

        Slices are range partitions, so only the first and last group in each can span other slices.
        With at most two rows per slice and a few slices per shuffle partition, the result is safe to broadcast.
        """
        partition_cols = [*self.keys, "_slice"]
        partial_aggs = (
            self.rows.where("_slice IS NOT NULL")
            .groupBy(*partition_cols)
            .agg(
                *aliased_columns(
                    **{
                        name: agg.of_slice(self.order)
                        for name, agg in aggregates.items()
                    }
                )
            )
        )
        carry_in_expr = struct_expr(
            f"{agg.across_slices(name).over(self.keys, ['_slice'])} AS {name}"
            for name, agg in aggregates.items()
        )
        n_slices = " + ".join(
            RunningAggregate("count", "1", span).over(self.keys, ["_slice"])
            for span in ("through", "after")
        )
        carry_in = partial_aggs.select(
            *aliased_columns(
                _part=struct_expr(partition_cols),
                _others=carry_in_expr,
                _n_slices=n_slices,
            )
        )
        return broadcast(materialize(carry_in.where("_n_slices > 1").drop("_n_slices")))


@dataclass(frozen=True)
class SkewSplit:
    """The hot or non-skewed subset of a table, reused by consecutive timelines whose keys include the split key.

    If ``n_slices`` is zero, it holds the non-skewed groups, already partitioned by that key, so its
    timelines need no further shuffle. Otherwise it holds the hot groups, and its timelines skip skew detection.
    """

    rows: DataFrame
    n_slices: int = 0
    n_tasks: int | None = None

    def arrange(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        output_order: Sequence[str] = (),
    ) -> Timeline:
        """Like ``Timeline.of``, for a ``df`` derived from this split's rows. A hot split reads ``df`` twice."""
        if not self.n_slices:
            return Timeline(df, keys, order, output_order, shuffled=True)
        rows = _range_partition(df, self.n_slices, [*keys, *order])
        return Timeline(
            rows,
            keys,
            order,
            output_order,
            sliced=True,
            n_tasks=self.n_tasks,
            n_hot_tasks=self.n_tasks,
        )


def split_hot_groups(
    df: DataFrame, key: str, entries_per_row: int = 1
) -> list[SkewSplit]:
    """Detect skew on ``key`` once, and return a split for the non-skewed groups and another for any hot groups.

    Tasks and slices are sized for the largest timeline, which has up to ``entries_per_row`` entries per input row.
    """
    if is_broadcastable(df):
        return [SkewSplit(df.repartition(key))]
    rows = ensure_materialized(df)
    group_hash = f"xxhash64({key})"
    stats = _census(rows, group_hash, entries_per_row)
    is_hot = is_in(group_hash, stats.hot_groups)
    non_skewed = SkewSplit(rows.where(f"NOT {is_hot}").repartition(stats.n_tasks, key))
    hot = SkewSplit(rows.where(is_hot), stats.n_slices, stats.n_hot_tasks)
    return [non_skewed, hot] if stats.hot_groups else [non_skewed]


def _range_partition(rows: DataFrame, n_slices: int, order: Sequence[str]) -> DataFrame:
    partitioned = rows.repartitionByRange(n_slices, *map(F.expr, order))
    # Range boundaries are non-deterministic across evaluations, so materialize to keep slice IDs stable.
    return materialize(derive(partitioned, _slice="spark_partition_id()"))


@dataclass(frozen=True)
class _SkewStats:
    hot_groups: list[int]
    n_slices: int
    n_tasks: int
    n_hot_tasks: int


def _get_rows_per_task(spark: SparkSession) -> int:
    return int(spark.conf.get(TASK_ROWS, None) or _USUAL_TASK_ROWS)


def _estimate_task_count(spark: SparkSession, n_rows: float) -> int:
    """Estimate the number of tasks needed to sort ``n_rows``, preferring a multiple of the core count.

    Spark would size tasks by compressed bytes and cap their number at ``spark.sql.shuffle.partitions``,
    even though a task holds its rows uncompressed, once per sort order.
    """
    n_cores = spark.sparkContext.defaultParallelism
    min_tasks = math.ceil(n_rows / _get_rows_per_task(spark))
    return max(
        1,
        min_tasks,
        min(n_cores * math.ceil(min_tasks / n_cores), int(n_rows / _LEAST_TASK_ROWS)),
    )


def _census(rows: DataFrame, group: str, entries_per_row: int = 1) -> _SkewStats:
    """Detect hot groups and return their hashes, their slice count, and the task counts for all rows and hot rows.

    Group sizes are estimated from a sample of a few hundred rows per shuffle partition. Estimation
    errors affect performance but not correctness. At most ``n_rows / threshold`` groups can exceed the threshold.
    """
    spark, n_rows = rows.sparkSession, rows.count()
    rows_per_partition = max(
        n_rows // int(spark.conf.get("spark.sql.shuffle.partitions")),
        _LEAST_HOT_GROUP_ROWS,
    )
    threshold = int(
        spark.conf.get(HOT_GROUP_ROWS, None)
        or min(
            rows_per_partition, math.ceil(_get_rows_per_task(spark) / entries_per_row)
        )
    )
    fraction = min(1.0, _SAMPLED_ROWS_PER_HOT_GROUP / threshold)
    sample_counts = (
        rows.select(*aliased_columns(id=group))
        .sample(fraction, seed=0)
        .groupBy("id")
        .count()
    )
    hot_counts = dict(
        sample_counts.where(col("count") > threshold * fraction).collect()
    )
    n_hot_rows = sum(hot_counts.values()) / fraction
    n_slices = math.ceil(_SLICES_PER_SHARE * n_hot_rows / threshold)
    n_tasks, n_hot_tasks = (
        _estimate_task_count(spark, entries_per_row * count)
        for count in (n_rows, n_hot_rows)
    )
    return _SkewStats(list(hot_counts), n_slices, n_tasks, n_hot_tasks)
