"""Detect stale, missing and late-arriving snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import utc_date
from snapshot_lake.operators.holdings import (
    filter_snapshot_rows,
    index_date_window,
    snapshot_date,
    get_distinct_snapshots,
)
from snapshot_lake.operators.skew import repartition_by_row_count, join_summary
from snapshot_lake.schemas import DATE, SNAPSHOT_KEY


def find_stale_snapshots(raw: DataFrame) -> DataFrame:
    """Return snapshots whose tickers, quantities and weights are identical to the index's previous snapshot.

    Each entry is tagged with the date of its previous occurrence. Two snapshots are equal if they have the same size
    and every entry of the later one last occurred in the earlier one. This avoids collecting sets or relying on hashes.
    """
    entry_key = ["indice", "codigo", "qtde_teorica", "part_percent"]
    entries = repartition_by_row_count(
        filter_snapshot_rows(raw).select(*entry_key, DATE), entry_key, raw.count()
    ).distinct()
    last_seen = F.lag(F.col(DATE).cast("int"), default=0).over(
        Window.partitionBy(*entry_key).orderBy(DATE)
    )
    snapshot_stats = (
        entries.withColumn("last_seen", last_seen)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            F.count("*").alias("entry_count"),
            F.min("last_seen").alias("all_seen_since"),
        )
    )
    with_previous = snapshot_stats.withColumns(
        {
            "previous_dt": F.lag(DATE).over(index_date_window()),
            "previous_count": F.lag("entry_count").over(index_date_window()),
        }
    )
    all_in_previous = F.col("all_seen_since") == F.col("previous_dt").cast("int")
    stale = with_previous.where(
        all_in_previous & (F.col("entry_count") == F.col("previous_count"))
    )
    return stale.select(*SNAPSHOT_KEY, "previous_dt", "entry_count")


def build_trading_calendar(snapshots: DataFrame) -> DataFrame:
    """Return one row per snapshot date, flagged as a session if at least half of the active indices have a snapshot.

    ``snapshots`` must flag each index's first and last snapshot. The unpartitioned windows see only one row per date.
    """
    daily_counts = snapshots.groupBy(DATE).agg(
        F.count("*").alias("present"),
        F.count_if("is_first").alias("opened"),
        F.count_if("is_last").alias("closed"),
    )
    cumulative_window = Window.orderBy(DATE).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    preceding_window = Window.orderBy(DATE).rowsBetween(Window.unboundedPreceding, -1)
    following_window = Window.orderBy(F.desc(DATE)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    active_count = F.sum(F.col("opened") - F.col("closed")).over(
        cumulative_window
    ) + F.col("closed")
    session_date = F.when(F.col("is_session"), snapshot_date())
    return daily_counts.withColumn(
        "is_session", 2 * F.col("present") >= active_count
    ).select(
        DATE,
        "is_session",
        F.count(session_date).over(preceding_window).alias("sessions_before"),
        F.count(session_date).over(cumulative_window).alias("sessions_through"),
        F.max(session_date).over(preceding_window).alias("previous_session"),
        F.min(session_date).over(following_window).alias("next_session"),
    )


def find_missing_sessions(raw: DataFrame) -> DataFrame:
    """Return gaps of consecutive trading sessions with no snapshot, between each index's first and last snapshot.

    Gap length is the difference in session numbers between adjacent snapshots, which avoids a cross join of
    indices and sessions.
    """
    index_window = index_date_window()
    snapshots = filter_snapshot_rows(get_distinct_snapshots(raw)).withColumns(
        {
            "is_first": F.lag(DATE).over(index_window).isNull(),
            "is_last": F.lead(DATE).over(index_window).isNull(),
        }
    )
    boundaries = join_summary(
        snapshots, build_trading_calendar(snapshots), [DATE]
    ).where("is_session OR is_first OR is_last")
    gaps = boundaries.select(
        "indice",
        F.lag("next_session").over(index_window).alias("first_missing"),
        F.col("previous_session").alias("last_missing"),
        (F.col("sessions_before") - F.lag("sessions_through").over(index_window)).alias(
            "session_count"
        ),
    )
    return gaps.where(F.col("session_count") > 0)


def find_late_uploads(raw: DataFrame) -> DataFrame:
    """Return snapshots uploaded after their date, with a count of the index's later snapshots that arrived first."""
    arrivals = (
        filter_snapshot_rows(raw)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min("uploaded_at").alias("arrived_at"))
    )
    delay = F.datediff(utc_date(F.col("arrived_at")), snapshot_date()).alias(
        "delay_days"
    )
    # The collected list has one entry per date, so its size is bounded.
    histories = arrivals.groupBy("indice").agg(
        F.collect_list(F.struct(DATE, "arrived_at", delay)).alias("history")
    )
    late_arrivals = histories.select(
        "*", F.inline(F.filter("history", lambda arrival: arrival["delay_days"] > 0))
    )

    def is_out_of_order(other: Column) -> Column:
        return (other[DATE] > F.col(DATE)) & (other["arrived_at"] < F.col("arrived_at"))

    out_of_order_count = F.size(F.filter("history", is_out_of_order)).cast("bigint")
    return late_arrivals.select(
        *SNAPSHOT_KEY,
        "arrived_at",
        "delay_days",
        out_of_order_count.alias("overtaken_by"),
    )
