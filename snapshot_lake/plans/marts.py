"""Data marts: small derived tables that serve recurring queries without rescanning the source data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas, storage
from snapshot_lake.operators import issuers, restatements, sketches
from snapshot_lake.sinks.catalog import publish_table
from snapshot_lake.sinks.dated_table import DatePartitionedTable


def update_class_sketches(raw_df: DataFrame, location: str) -> None:
    """Overwrite the daily share class sketches for the dates in ``raw_df``.

    ``raw_df`` must contain all rows for those dates. Other partitions are left unchanged, so a daily run only
    needs the new or corrected dates.
    """
    table = DatePartitionedTable(raw_df.sparkSession, location, schemas.CLASS_SKETCHES)
    table.replace_dates(
        sketches.build_daily_class_sketches(raw_df), table.dates_shared_with(raw_df)
    )


def estimate_class_counts(spark: SparkSession, location: str) -> DataFrame:
    """Estimate monthly and all-time distinct ticker and name counts per share class from the stored sketches."""
    return sketches.estimate_distinct_counts(
        DatePartitionedTable(spark, location, schemas.CLASS_SKETCHES).read()
    )


def publish_ticker_dimension(raw_df: DataFrame, table: str, location: str) -> None:
    """Rebuild and register the SCD Type 2 dimension of ticker names and share classes."""
    publish_table(
        issuers.build_ticker_name_history(raw_df), table, location, mode="overwrite"
    )


def publish_report_history(versions_df: DataFrame, table: str, location: str) -> None:
    """Rebuild and register the revision history of each date's class report from the raw rows of all uploads."""
    spark = versions_df.sparkSession
    with storage.own_folder(spark, storage.scratch_root(spark)) as scratch_dir:
        changes_df = storage.materialize(
            restatements.compute_ticker_count_changes(versions_df),
            f"{scratch_dir}/changes",
        )
        publish_table(
            restatements.report_history(changes_df), table, location, mode="overwrite"
        )
