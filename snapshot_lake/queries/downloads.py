"""Landing zone queries and ingestion jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.functions import classes, keys, numbers
from snapshot_lake.functions.dates import to_partition_value
from snapshot_lake.operators import landing
from snapshot_lake.plans import end_to_end, ingest
from snapshot_lake.queries.parameters import AS_OF
from snapshot_lake.schemas import DATE, HOLDING_FIELDS, SNAPSHOT_KEY
from snapshot_lake.sources.exports import export_location, read_export
from snapshot_lake.zones import Lake


def _read_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "downloads")


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return landing.scan_records(_read_downloads(spark, data_dir))


def landing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List completed downloads without their content."""
    return landing.filter_finished_files(_read_downloads(spark, data_dir)).drop(
        "content"
    )


def new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find downloads that were added, modified or deleted since the previous listings."""
    return landing.diff_listings(
        _read_downloads(spark, data_dir), read_export(spark, data_dir, "seen_downloads")
    )


def decode_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each download to text, trying the strictest encoding first."""
    return landing.decode_files(
        _read_downloads(spark, data_dir), ["utf-8", "cp1252", "latin-1"]
    )


def preview_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five lines of each download."""
    return landing.preview_lines(_read_downloads(spark, data_dir))


def framed_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each downloaded record into five string fields, with its file path and line number."""
    return _read_records(spark, data_dir).select("path", "line_no", *HOLDING_FIELDS)


def positional_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-null values in each of the five fields per download to reveal truncated or misaligned records."""
    non_null_counts = [
        F.count(field).alias(f"{field}_count") for field in HOLDING_FIELDS
    ]
    return (
        _read_records(spark, data_dir)
        .groupBy("path")
        .agg(F.count("*").alias("record_count"), *non_null_counts)
    )


def decimal_comma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct weight string with its record count and parsed value (null if invalid)."""
    by_weight_text = _read_records(spark, data_dir).groupBy(
        F.col("part_percent").alias("weight_text")
    )
    counts_df = by_weight_text.agg(F.count("*").alias("record_count"))
    return counts_df.withColumn("weight", numbers.decimal_comma(F.col("weight_text")))


def share_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each downloaded record's raw share class string and the parsed value that ingestion stores."""
    class_text = F.col("tipo")
    return _read_records(spark, data_dir).select(
        "path",
        "line_no",
        class_text.alias("class_text"),
        classes.parse_share_class(class_text).alias("tipo"),
    )


def share_class_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare prefix and whole-word parsing for each share class string."""
    return landing.build_class_mappings(_read_records(spark, data_dir))


def snapshot_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date partition value and object key for each download's snapshot."""
    snapshot_date = F.col("snapshot_date")
    return _read_downloads(spark, data_dir).select(
        "path",
        to_partition_value(snapshot_date).alias(DATE),
        keys.snapshot_key(F.col("indice"), snapshot_date).alias("snapshot_key"),
    )


def unexpected_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return downloaded share class tokens that are not in the allowed set, and log them as a warning."""
    unexpected_df = landing.find_unexpected_classes(_read_records(spark, data_dir))
    return ingest.warn_about_classes(
        unexpected_df, storage.scratch_folder(spark, "classes")
    )


def reject_bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each download's validation status and quarantine rejected files with their content."""
    lake = Lake.scratch(spark)
    checked_df = storage.materialize(
        landing.check_files(_read_downloads(spark, data_dir)), lake.path("checked")
    )
    ingest.quarantine_files(checked_df, lake.file_quarantine)
    return landing.resolve_final_statuses(checked_df)


def ingest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all downloads and return the resulting raw zone rows."""
    lake = Lake.scratch(spark)
    ingest.ingest_snapshots(
        spark,
        export_location(data_dir, "downloads"),
        lake.raw.location,
        lake.file_quarantine,
    )
    return lake.raw.read().select(
        F.col("object_key").alias("snapshot_key"), *SNAPSHOT_KEY, *HOLDING_FIELDS
    )


def ingest_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ingestion and return its diagnostic log: each file's first lines, shape and first cleaned rows."""
    lake = Lake.scratch(spark)
    source = export_location(data_dir, "downloads")
    ingest.ingest_snapshots(
        spark,
        source,
        lake.raw.location,
        lake.file_quarantine,
        log_location=lake.ingest_log,
    )
    return spark.read.parquet(lake.ingest_log)


def verify_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each download's total quantity with its footer control total and quarantine mismatched files."""
    lake = Lake.scratch(spark)
    downloads_df = _read_downloads(spark, data_dir)
    return ingest.verify_control_totals(
        downloads_df, lake.path("reports/totals"), lake.path("quarantine/totals")
    )


def ingest_new_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest downloads absent from previous listings and summarize the stored snapshots."""
    lake = Lake.scratch(spark)
    seen_df = read_export(spark, data_dir, "seen_downloads")
    ingest.ingest_new_downloads(
        _read_downloads(spark, data_dir),
        lake.raw,
        lake.file_quarantine,
        lake.path("manifest"),
        seen=seen_df,
    )
    return landing.summarize_stored_snapshots(lake.raw.read())


def landing_to_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end pipeline on the downloads and return the class report for each index and date."""
    return end_to_end.run_landing_to_report(
        Lake.scratch(spark), export_location(data_dir, "downloads"), AS_OF
    )
