"""Audits of the lake's data, event notifications and storage layout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators import (
    arrivals,
    audits,
    inventory,
    profiling,
    timeliness,
    uploads,
)
from snapshot_lake.plans.maintenance import quarantine_rows
from snapshot_lake.queries.inputs import read_history, read_raw
from snapshot_lake.sources.exports import export_location, read_export


def schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the file schema and column completeness of the raw and refined tables."""
    raw_profile_df, refined_profile_df = (
        profiling.profile_columns(
            spark.read.parquet(export_location(data_dir, table_name))
        ).select(F.lit(table_name).alias("table_name"), "*")
        for table_name in ("raw_holdings", "refined_history")
    )
    return raw_profile_df.union(refined_profile_df)


def raw_file_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw file's row count, null counts and share classes."""
    return audits.profile_files(read_raw(spark, data_dir))


def snapshot_weight_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each snapshot's weights sum to 100."""
    return audits.check_weight_totals(read_raw(spark, data_dir))


def repeated_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate tickers within each snapshot."""
    return audits.find_duplicate_holdings(read_raw(spark, data_dir))


def quarantine_raw_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the invalid raw rows that would be dropped or lose values in the refine job."""
    return quarantine_rows(
        read_raw(spark, data_dir), storage.scratch_folder(spark, "quarantine")
    )


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that are unchanged from the index's previous snapshot."""
    return timeliness.find_stale_snapshots(read_raw(spark, data_dir))


def missing_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of consecutive trading sessions for which an index has no snapshot."""
    return timeliness.find_missing_sessions(read_raw(spark, data_dir))


def late_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find snapshots that arrived after their snapshot date."""
    return timeliness.find_late_uploads(read_raw(spark, data_dir))


def reconcile_raw_refined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the raw and refined zones, marking each snapshot as unrefined, orphaned, mismatched or in sync."""
    return audits.reconcile_zones(
        read_raw(spark, data_dir), read_history(spark, data_dir)
    )


def reupload_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-ticker differences between the raw zone and pending re-uploads."""
    return uploads.diff_uploads(
        read_raw(spark, data_dir), read_export(spark, data_dir, "raw_reuploads")
    )


def event_object_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each notification's object key and flag whether it triggers the refine job."""
    return arrivals.with_object_key(
        read_export(spark, data_dir, "arrival_events")
    ).drop("body")


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw files that never triggered a refine run and notifications with no matching file."""
    objects_df, events_df = (
        read_export(spark, data_dir, name)
        for name in ("lake_objects", "arrival_events")
    )
    return arrivals.reconcile_arrivals(objects_df, events_df)


def partition_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files a recursive scan of both zones would read, with the partition date parsed from each path."""
    objects_df = read_export(spark, data_dir, "lake_objects")
    return inventory.list_scanned_files(
        objects_df, ["raw/", "refined/"], ["raw/dt_particao=latest/"]
    )


def small_file_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report file counts, directory counts and file sizes per zone and date partition."""
    return inventory.build_small_file_report(
        read_export(spark, data_dir, "lake_objects")
    )
