"""Skew-resistant alternatives to window functions for groups that may be too large for one task.

A single date, index, ticker or file can account for a large share of all rows. Windows are used directly only where
the number of dates bounds the partition size, or where a rank filter lets Spark limit it before the shuffle.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
MAX_BROADCAST_KEYS = 1_000_000
# Up to this many keys, checking whether the complement of the key set is smaller is not worth an extra scan.
_FEW_KEYS = 100_000
_OPPOSITE = {"left_semi": "left_anti", "left_anti": "left_semi"}


def join_summary(
    rows: DataFrame, summary: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join rows to a per-group summary using null-safe equality on the join keys.

    Spark broadcasts the summary if it is small enough; a left join never broadcasts ``rows``. Otherwise adaptive query
    execution (AQE) splits skewed partitions, but only when each side has its own shuffle: a regular equi-join
    would reuse the shuffle that built the summary, while the null-safe join hashes on different expressions.
    """
    aliases = {name: f"_summary_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in aliases.items()
    ]
    joined = rows.join(
        summary.withColumnsRenamed(aliases),
        functools.reduce(operator.and_, conditions),
        how,
    )
    return joined.drop(*aliases.values())


def repartition_by_row_count(
    rows: DataFrame, partition_cols: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition by ``partition_cols``, using the approximate ``row_count`` to bound the rows per task.

    Use this before an aggregation with nearly as many groups as rows. Spark would otherwise run a partial aggregation
    before the shuffle, with a hash table for all of a task's rows, and a well-compressed Parquet split holds millions.
    """
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        math.ceil(row_count / ROWS_PER_TASK),
    )
    return rows.repartition(num_partitions, *partition_cols)


def filter_by_keys(
    rows: DataFrame, keys: DataFrame, how: str = "left_semi", count: int | None = None
) -> DataFrame:
    """Semi-join (or, with ``left_anti``, anti-join) ``rows`` to ``keys`` on all columns of ``keys``.

    AQE detects a small key set only after shuffling the rows, so the keys are counted first unless ``count`` is given.
    Either the keys or their complement in ``rows`` is broadcast; the rows are shuffled only if both are too large.
    """
    on = keys.columns
    count = keys.count() if count is None else count
    if count > _FEW_KEYS:
        complement = join_summary(rows.select(*on).distinct(), keys, on, "left_anti")
        if (complement_count := complement.count()) < count:
            keys = complement
            count = complement_count
            how = _OPPOSITE[how]
    return join_summary(
        rows, F.broadcast(keys) if count <= MAX_BROADCAST_KEYS else keys, on, how
    )


def with_position(
    rows: DataFrame,
    group_cols: Sequence[str],
    bucket: Column,
    order: Sequence[str | Column],
    size: Column | None = None,
) -> DataFrame:
    """Add ``preceding`` and ``total``: the sum of ``size`` over earlier rows in the group and over the whole group.

    Each group is ordered by ``bucket`` and then ``order``; ``size`` defaults to 1 per row.
    Buckets are pre-aggregated, so a task sorts one bucket rather than the whole group.
    """
    bucketed = rows.withColumns(
        {"_band": bucket, "_size": F.lit(1) if size is None else size}
    )
    group_window = Window.partitionBy(*group_cols)
    offsets = (
        bucketed.groupBy(*group_cols, "_band")
        .agg(F.sum("_size").alias("_size"))
        .select(
            *group_cols,
            "_band",
            _sum_before(group_window.orderBy("_band")).alias("_offset"),
            F.sum("_size").over(group_window).alias("total"),
        )
    )
    local_offset = _sum_before(Window.partitionBy(*group_cols, "_band").orderBy(*order))
    joined = join_summary(bucketed, offsets, [*group_cols, "_band"]).withColumn(
        "preceding", F.col("_offset") + local_offset
    )
    return joined.drop("_band", "_size", "_offset")


def with_next_value(
    rows: DataFrame, group_cols: Sequence[str], bucket: Column, column: str, name: str
) -> DataFrame:
    """Add column ``name`` with the next value of ``column`` in each group, or null for the last row.

    ``bucket`` must be non-decreasing in ``column``. The last row of a bucket takes the first value of the next
    bucket, so a task sorts one bucket rather than the whole group.
    """
    bucketed = rows.withColumn("_band", bucket)
    next_bucket_min = F.lead(F.min(column)).over(
        Window.partitionBy(*group_cols).orderBy("_band")
    )
    buckets = bucketed.groupBy(*group_cols, "_band").agg(next_bucket_min.alias("_next"))
    next_in_bucket = F.lead(column).over(
        Window.partitionBy(*group_cols, "_band").orderBy(column)
    )
    joined = join_summary(bucketed, buckets, [*group_cols, "_band"]).withColumn(
        name, F.coalesce(next_in_bucket, "_next")
    )
    return joined.drop("_band", "_next")


def _sum_before(window: WindowSpec) -> Column:
    return F.sum("_size").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ) - F.col("_size")
