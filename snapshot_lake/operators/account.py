"""Build entries for the ingest audit table, where ``plans.accounting`` records the outcome of each download."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import schemas
from snapshot_lake.operators import landing
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import SNAPSHOT_KEY

FILE_STATE_COLUMNS = ["path", "size_bytes", "modified_at"]


def get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest audit entry for each path, by run."""
    rank = F.row_number().over(Window.partitionBy("path").orderBy(F.desc("run")))
    return entries_df.withColumn("rank", rank).where(F.col("rank") == 1).drop("rank")


def unsettled(files_df: DataFrame, audit_df: DataFrame) -> DataFrame:
    """Return finished downloads that are missing from the audit table or were modified after being recorded."""
    return join_summary(
        files_df.where(~landing.is_unfinished()),
        audit_df.select(*FILE_STATE_COLUMNS),
        FILE_STATE_COLUMNS,
        "left_anti",
    )


def get_candidate_snapshots(statuses_df: DataFrame) -> DataFrame:
    return (
        statuses_df.where(F.col("status") == landing.SOUND)
        .select(*SNAPSHOT_KEY)
        .distinct()
    )


def build_new_entries(
    statuses_df: DataFrame, listed_df: DataFrame, audit_df: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Build audit entries for the checked files and for any previously stored files they supersede.

    ``listed_df`` contains the paths from earlier listings. ``raw_df`` contains the candidate snapshots' stored rows.
    """
    seen_paths_df = (
        listed_df.select("path").distinct().withColumn("listed_before", F.lit(True))
    )
    checked_df = statuses_df.join(seen_paths_df, "path", "left").fillna(
        {"listed_before": False}
    )
    stored_df = audit_df.where(F.col("outcome") == "stored").join(
        statuses_df, "path", "left_anti"
    )
    affected_df = join_summary(
        stored_df, get_candidate_snapshots(statuses_df), SNAPSHOT_KEY, "left_semi"
    )
    files_df = checked_df.unionByName(
        affected_df.select(*FILE_STATE_COLUMNS, *SNAPSHOT_KEY, "listed_before"),
        allowMissingColumns=True,
    )

    counts_df = raw_df.groupBy(F.col("download_path").alias("path")).count()
    status = F.col("status")
    outcome = (
        F.when(status.isin(landing.VANISHED, "empty"), status)
        .when(status.isin(*landing.REJECTED_STATUSES), "rejected")
        .when(F.col("count") > 0, "stored")
        .otherwise("superseded")
    )
    entries_df = files_df.join(counts_df, "path", "left").where(
        status.isNotNull() | (outcome != "stored")
    )
    stored_rows = F.when(outcome == "stored", F.col("count")).otherwise(0)
    return entries_df.withColumns(
        {"outcome": outcome, "stored_rows": stored_rows}
    ).select(*schemas.INGEST_AUDIT.names)
