"""Holdings and snapshots, the two grains used to analyse index composition.

A snapshot is one index on one valid date. A holding is one ticker in a snapshot; if the ticker has
multiple rows, the maximum weight is used. Rows for the same holding are partially aggregated before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import is_valid_date, parse_partition_date
from snapshot_lake.operators.skew import repartition_by_row_count, join_summary
from snapshot_lake.schemas import DATE, HOLDING_KEY, SNAPSHOT_KEY


def snapshot_date() -> Column:
    return parse_partition_date(F.col(DATE))


def index_date_window() -> WindowSpec:
    """Return a date-ordered window per index. With one row per snapshot, its size is bounded by the number of dates."""
    return Window.partitionBy("indice").orderBy(DATE)


def member_date_window() -> WindowSpec:
    """Return a date-ordered window over holdings per index and ticker. Its size is bounded by the number of dates."""
    return Window.partitionBy("indice", "codigo").orderBy(DATE)


def filter_snapshot_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null index and a valid partition date."""
    return raw_df.where(F.col("indice").isNotNull() & is_valid_date(F.col(DATE)))


def filter_holding_rows(raw_df: DataFrame) -> DataFrame:
    """Keep snapshot rows with a non-null ticker."""
    return filter_snapshot_rows(raw_df).where(F.col("codigo").isNotNull())


def repartition_by_member(raw_df: DataFrame) -> DataFrame:
    """Repartition holding rows by the ``member_date_window`` keys into partitions of bounded size."""
    return repartition_by_row_count(
        filter_holding_rows(raw_df), ["indice", "codigo"], raw_df.count()
    )


def holdings(raw_df: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per holding with its maximum ``weight`` and any additional ``aggregates``."""
    return (
        filter_holding_rows(raw_df)
        .groupBy(*HOLDING_KEY)
        .agg(F.max("part_percent").alias("weight"), *aggregates)
    )


def get_positive_holdings(raw_df: DataFrame) -> DataFrame:
    return holdings(raw_df.where(F.col("part_percent") > 0))


def get_distinct_snapshots(df: DataFrame) -> DataFrame:
    return df.select(*SNAPSHOT_KEY).distinct()


def filter_by_snapshots(df: DataFrame, snapshots_df: DataFrame) -> DataFrame:
    """Keep rows that belong to ``snapshots_df``, a small set of snapshots with valid dates.

    The distinct dates have low cardinality and are broadcast first. This prunes other date partitions so their
    rows are neither read nor shuffled, even if there are too many snapshots to broadcast.
    """
    pruned_df = df.join(
        F.broadcast(snapshots_df.select(DATE).distinct()), DATE, "left_semi"
    )
    return join_summary(
        pruned_df, snapshots_df.select(*SNAPSHOT_KEY), SNAPSHOT_KEY, "left_semi"
    )


def filter_to_latest_date(df: DataFrame, *periods: Column) -> DataFrame:
    """Keep rows from each index's latest date, either overall or grouped by ``periods``."""
    return filter_by_snapshots(
        df,
        get_distinct_snapshots(df)
        .groupBy("indice", *periods)
        .agg(F.max(DATE).alias(DATE)),
    )


def get_latest_holdings(raw_df: DataFrame) -> DataFrame:
    """Return the latest holdings of each index."""
    return holdings(filter_to_latest_date(filter_holding_rows(raw_df)))


def get_composition_as_of(
    raw_df: DataFrame, as_of_dates: Sequence[dt.date]
) -> DataFrame:
    """Return each index's holdings from its latest snapshot on or before each date in ``as_of_dates``."""
    holding_rows_df = filter_holding_rows(raw_df).where(
        F.col(DATE) <= f"{max(as_of_dates):%Y%m%d}"
    )
    as_of = F.col("as_of")
    snapshots_df = (
        get_distinct_snapshots(holding_rows_df)
        .withColumn("as_of", F.explode(F.lit(sorted(set(as_of_dates)))))
        .where(snapshot_date() <= as_of)
        .groupBy("indice", as_of)
        .agg(F.max(DATE).alias(DATE))
    )
    holdings_df = join_summary(
        holdings(filter_by_snapshots(holding_rows_df, snapshots_df)),
        snapshots_df,
        SNAPSHOT_KEY,
    )
    return holdings_df.select(
        as_of,
        "indice",
        "codigo",
        DATE,
        "weight",
        F.datediff(as_of, snapshot_date()).alias("age_days"),
    )


def pair_consecutive_snapshots(df: DataFrame) -> DataFrame:
    """Pair each snapshot with the previous snapshot's date (``previous_dt``), dropping each index's first snapshot."""
    return (
        get_distinct_snapshots(df)
        .withColumn("previous_dt", F.lag(DATE).over(index_date_window()))
        .dropna(subset="previous_dt")
    )


def compare_snapshots(
    df: DataFrame, pairs_df: DataFrame, measures: Mapping[str, Column]
) -> DataFrame:
    """Compare each snapshot in ``pairs_df`` with its ``previous_dt`` snapshot, by ticker.

    Return one row per pair and ticker in either snapshot, with ``held`` and ``previous_held`` flags and the
    maximum of each measure on each side as ``NAME`` and ``previous_NAME``. Each row is replicated for every
    pair it belongs to, which avoids a self-join of the holdings.
    """
    sides = F.array(
        F.struct(F.col(DATE).alias(DATE), F.lit(True).alias("later")),
        F.struct(F.col("previous_dt").alias(DATE), F.lit(False).alias("later")),
    )
    pair_sides_df = pairs_df.select(
        "indice", F.col(DATE).alias("compared_dt"), "previous_dt", F.inline(sides)
    )
    measures_df = df.select(
        *HOLDING_KEY, *[expr.alias(name) for name, expr in measures.items()]
    )
    # A sort-merge join would sort all rows in a partition. A shuffle hash join hashes only its snapshots and streams the rows.
    joined_df = join_summary(
        measures_df, pair_sides_df.hint("shuffle_hash"), SNAPSHOT_KEY, "inner"
    )
    is_later = F.col("later")
    return (
        repartition_by_row_count(
            joined_df, ["indice", "compared_dt", "codigo"], 2 * df.count()
        )
        .groupBy("indice", F.col("compared_dt").alias(DATE), "previous_dt", "codigo")
        .agg(
            F.bool_or(is_later).alias("held"),
            F.bool_or(~is_later).alias("previous_held"),
            *[F.max(F.when(is_later, F.col(name))).alias(name) for name in measures],
            *[
                F.max(F.when(~is_later, F.col(name))).alias(f"previous_{name}")
                for name in measures
            ],
        )
    )
