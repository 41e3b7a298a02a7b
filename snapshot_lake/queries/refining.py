"""Jobs that build and maintain the refined table, and the share class reports derived from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas
from snapshot_lake.operators import class_reports, profiling, uploads
from snapshot_lake.operators.refine import keep_share_classes, on_date
from snapshot_lake.plans import by_class, maintenance, marts, refine, report
from snapshot_lake.queries.inputs import (
    create_lake_with_history,
    create_lake_with_raw_zone,
    read_raw,
    refined_rows,
)
from snapshot_lake.queries.parameters import AS_OF, NOW, REPORT_DATE
from snapshot_lake.schemas import HOLDING_FIELDS, SNAPSHOT_KEY
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.sources.exports import read_export
from snapshot_lake.zones import Lake


def refine_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the main refine job over the whole raw zone and return the registered refined table."""
    lake = create_lake_with_raw_zone(spark, data_dir)
    refined = lake.refined
    refine.refine_snapshots(
        spark,
        lake.raw.location,
        refined.location,
        refined.summary_location,
        refined.table,
        AS_OF,
    )
    return refined_rows(spark, refined.table)


def refine_append_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append two consecutive daily runs to the refined history and return the counts per run."""
    refined = create_lake_with_history(spark, data_dir).refined
    for as_of in (AS_OF, AS_OF + dt.timedelta(days=1)):
        refine.refine_into(refined, read_raw(spark, data_dir), as_of, mode="append")
    return class_reports.count_rows_per_run(spark.table(refined.table))


def refine_append_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the raw zone into date/ticker partitions, apply re-uploads, and append it again a day later."""
    lake = Lake.scratch(spark, by_ticker=True)
    lake.raw.append(read_raw(spark, data_dir))
    refine.refine_zone(lake.raw, lake.refined, AS_OF, mode="append")
    maintenance.apply_reuploads(lake.raw, read_export(spark, data_dir, "raw_reuploads"))
    refine.refine_zone(
        lake.raw, lake.refined, AS_OF + dt.timedelta(days=1), mode="append"
    )
    return refined_rows(spark, lake.refined.table)


def merge_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append three consecutive daily runs, compact the small files and return the refined table."""
    refined = Lake.scratch(spark).refined
    for day in range(3):
        refine.refine_into(
            refined,
            read_raw(spark, data_dir),
            AS_OF + dt.timedelta(days=day),
            mode="append",
        )
    maintenance.merge_small_files(refined)
    return refined_rows(spark, refined.table)


def refine_replace_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the refined history after overwriting the date partitions present in the raw zone."""
    refined = create_lake_with_history(spark, data_dir).refined
    refine.refine_into(refined, read_raw(spark, data_dir), AS_OF)
    return refined_rows(spark, refined.table)


def refine_day_by_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one day partitioned by date and ticker, then republish it with its re-uploads applied."""
    refined = Lake.scratch(spark, by_ticker=True).refined
    raw_df = read_raw(spark, data_dir)
    corrected_df = uploads.with_uploads_applied(
        raw_df, read_export(spark, data_dir, "raw_reuploads")
    )
    for df in (raw_df, corrected_df):
        refine.refine_into(
            refined, on_date(df, REPORT_DATE), AS_OF, dates=[REPORT_DATE]
        )
    return refined_rows(spark, refined.table)


def refine_notified_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the files named in notifications and return the event, raw row and refined row counts per file."""
    lake = Lake.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    events_df = read_export(spark, data_dir, "arrival_events")
    return refine.refine_notified_files(
        lake.refined, raw_df, events_df, lake.path("notifications"), AS_OF
    )


def refine_file_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine one file into a target partitioned by class and return row counts and quantity totals per class."""
    return by_class.refine_file_by_class(
        spark, data_dir, "raw_holdings.parquet", Lake.scratch(spark).path("by_class")
    )


def publish_class_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the distinct issuer name count for each class value in the raw zone, including null."""
    lake = create_lake_with_raw_zone(spark, data_dir)
    table = lake.table("class_summary")
    by_class.publish_class_summary(
        spark, [lake.raw.location], lake.path("class_summary"), table, now=NOW
    )
    return spark.table(table).select(*schemas.CLASS_SUMMARY.names)


def apply_reuploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the previous version of each re-uploaded file and return the raw zone."""
    raw_zone = create_lake_with_raw_zone(spark, data_dir).raw
    maintenance.apply_reuploads(raw_zone, read_export(spark, data_dir, "raw_reuploads"))
    return raw_zone.read().select(
        "upload_id", "object_key", *SNAPSHOT_KEY, *HOLDING_FIELDS
    )


def compact_refined_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the refined history to the latest run of each snapshot and return it."""
    refined = create_lake_with_history(spark, data_dir).refined
    maintenance.compact_refined(refined)
    return refined_rows(spark, refined.table)


def recover_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the partition list and return the status of each date/ticker partition: added, kept or stale."""
    objects_df, partitions_df = (
        read_export(spark, data_dir, name)
        for name in ("lake_objects", "catalog_partitions")
    )
    return maintenance.recover_partitions(
        objects_df, partitions_df, Lake.scratch(spark).path("partition_list"), NOW
    )


def tickers_per_class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the main report (ticker counts per class for one date) from the refined table and read it back."""
    lake = Lake.scratch(spark)
    refine.refine_into(lake.refined, read_raw(spark, data_dir), AS_OF)
    report.export_class_report(
        spark, lake.refined.table, REPORT_DATE, lake.path("reports/classes")
    )
    return report.read_class_report(spark, lake.path("reports/classes"))


def ticker_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up all rows for a low-, median- and high-frequency ticker in a refined table sorted by ticker."""
    raw_df = read_raw(spark, data_dir)
    refined = Lake.scratch(
        spark, layout=FileLayout.suited_to(raw_df.count(), sort_by="codigo")
    ).refined
    refine.refine_into(refined, raw_df, AS_OF)
    ticker_rows = profiling.pick_values_by_frequency(
        keep_share_classes(raw_df), "codigo"
    ).collect()
    matched_df = report.lookup_tickers(
        spark, refined.table, [ticker for (ticker,) in ticker_rows]
    )
    return matched_df.select(*schemas.REFINED_HOLDINGS.names)


def class_report_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each date's class report, reflecting late-arriving and corrected files."""
    lake = Lake.scratch(spark)
    versions_df = read_raw(spark, data_dir).unionByName(
        read_export(spark, data_dir, "raw_reuploads")
    )
    marts.publish_report_history(
        versions_df, lake.table("report_history"), lake.path("report_history")
    )
    return spark.table(lake.table("report_history"))


def tickers_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct tickers per class on the report date, directly from the raw rows."""
    return class_reports.count_tickers_per_class(
        keep_share_classes(on_date(read_raw(spark, data_dir), REPORT_DATE))
    )


def names_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the distinct issuer name counts per class across all dates and read them back."""
    refined = Lake.scratch(spark).refined
    valid_df = keep_share_classes(read_raw(spark, data_dir))
    write_parquet(
        class_reports.count_names_per_class(valid_df), refined.summary_location
    )
    return refined.read_summary()


def rows_per_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per allowed share class, including duplicates."""
    return class_reports.rows_per_class(keep_share_classes(read_raw(spark, data_dir)))


def distinct_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct class values in the raw zone."""
    return class_reports.get_distinct_classes(read_raw(spark, data_dir))


def tickers_per_class_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up ticker, issuer name and row counts per class by day, month and all time, with totals."""
    return class_reports.build_class_rollup(read_raw(spark, data_dir))
