"""DataFrame transformations shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate
from math import inf

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count_distinct,
    desc,
    floor,
    lit,
    log2,
    min_by,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tradeledger.scratch import materialize, ensure_materialized

MAX_BROADCAST_ROWS = 1_000_000


def shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def deduplicate_by_id(rows: DataFrame, id_col: str = "id") -> DataFrame:
    """Deduplicate ``rows`` by id and drop null ids. The result is materialized, so it is cheap to rescan.

    Among duplicates, the row with the lowest content hash is kept, regardless of input order.
    The initial check for duplicates shuffles only the ids.
    """
    rows = ensure_materialized(rows.where(col(id_col).isNotNull()))
    n_rows, n_ids = rows.agg(F.count(id_col), count_distinct(id_col)).first()
    if n_rows == n_ids:
        return rows
    keyed = rows.select(col(id_col).alias("id"), struct("*").alias("row"))
    deduplicated = keyed.groupBy("id").agg(
        min_by("row", xxhash64(to_json("row"))).alias("row")
    )
    return materialize(deduplicated.select("row.*"))


def select_id_and_text(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Project ``docs`` to ``id`` and ``text`` columns and deduplicate by id."""
    return deduplicate_by_id(
        docs.select(col(id_col).alias("id"), col(text_col).cast("string").alias("text"))
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize a narrow per-document DataFrame for a join, adding a broadcast hint if it is small.

    Up to ``MAX_BROADCAST_ROWS`` rows are broadcast to avoid shuffling document text. Larger inputs are shuffled.
    """
    df = materialize(df)
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def exclude_ids(rows: DataFrame, id_col: str, excluded_ids: DataFrame) -> DataFrame:
    """Anti-join ``rows`` on ``id_col`` against the single-column DataFrame ``excluded_ids``."""
    ids = broadcast_if_small(excluded_ids.toDF("id"))
    return rows.join(ids, rows[id_col] == ids["id"], "left_anti")


def top_k_by_count(
    rows: DataFrame, count: str, k: int, tie_break_col: str
) -> DataFrame:
    """Return the top ``k`` rows by the positive ``count`` column, in descending order.

    A plain limit would send ``k`` rows from every partition to a single task. A histogram of a few
    hundred bins is used to find a count threshold first, so only about ``k`` rows in total reach it.
    """
    rows = ensure_materialized(rows)
    log_bin = floor(8 * log2(count))
    histogram = dict(sorted(rows.groupBy(log_bin).count().collect(), reverse=True))
    min_bin = next(
        (
            bin_id
            for bin_id, n_rows in zip(histogram, accumulate(histogram.values()))
            if n_rows >= k
        ),
        0,
    )
    return rows.where(log_bin >= min_bin).orderBy(desc(count), tie_break_col).limit(k)


def with_row_numbers(rows: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a zero-based global ``row_number`` ordered by ``order_cols``. ``rows`` must have a deterministic scan order.

    Scan position is the final sort key, so even rows that tie on ``order_cols`` are spread across
    tasks. Each task numbers its own range partition, and only one count per partition is collected.
    """
    row_id = monotonically_increasing_id()
    ordered = rows.withColumn("place", row_id).orderBy(*order_cols, "place")
    indexed = materialize(
        ordered.withColumns({"slice": spark_partition_id(), "place": row_id})
    )
    partition_stats = sorted(
        indexed.groupBy("slice").agg(F.min("place"), F.count("*")).collect()
    )
    starts = accumulate((n_rows for _, _, n_rows in partition_stats), initial=0)
    shifts = [
        (partition_id, start - min_id)
        for (partition_id, min_id, _), start in zip(partition_stats, starts)
    ]
    shifted = indexed.join(
        broadcast(rows.sparkSession.createDataFrame(shifts, "slice int, shift long")),
        "slice",
    )
    return shifted.select(
        *rows.columns, (col("place") + col("shift")).alias("row_number")
    )


def with_offsets(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    amount: Column,
) -> DataFrame:
    """Add ``offset``, the exclusive prefix sum of ``amount`` within each group.

    Groups are bucketed by quantiles of the first column in ``order_cols``, which must be numeric.
    Buckets are summed in parallel, and only the bucket totals are accumulated sequentially.
    ``group_cols`` must not contain nulls. ``rows`` is scanned three times, twice for these columns only.
    """
    n_buckets = 4 * shuffle_partitions(rows)
    keyed = rows.withColumn(
        "place", coalesce(col(order_cols[0]).cast("double"), lit(-inf))
    )
    quantiles = keyed.approxQuantile(
        "place", [i / n_buckets for i in range(1, n_buckets)], 0.25 / n_buckets
    )
    bucketed = Bucketizer(
        splits=sorted({-inf, 0.0, *quantiles, inf}), inputCol="place", outputCol="slice"
    ).transform(keyed)

    def prefix_sum(
        value: Column, keys: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        window = (
            Window.partitionBy(*keys)
            .orderBy(*order_by)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        return F.sum(value).over(window) - value

    keys = [*group_cols, "slice"]
    totals = bucketed.groupBy(*keys).agg(F.sum(amount).alias("total"))
    starts = totals.select(
        *keys, prefix_sum(col("total"), group_cols, ["slice"]).alias("offset")
    )
    offsets = bucketed.join(starts, keys).withColumn(
        "offset", col("offset") + prefix_sum(amount, keys, order_cols)
    )
    return offsets.select(*rows.columns, "offset")
