"""Round-trip queries that demonstrate the lake's sources and sinks by writing an export and reading it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import schemas, storage
from snapshot_lake.functions import keys
from snapshot_lake.operators import class_reports, refine, uploads
from snapshot_lake.queries.inputs import (
    create_lake_with_history,
    create_lake_with_raw_zone,
    read_history,
    read_raw,
    refined_rows,
)
from snapshot_lake.queries.parameters import AS_OF, REPORT_DATE, START_OF_JULY
from snapshot_lake.schemas import DATE, HOLDING_FIELDS, SNAPSHOT_KEY
from snapshot_lake.sinks import catalog, files, quality
from snapshot_lake.sources.exports import read_export
from snapshot_lake.sources.files import (
    read_parquet_file,
    read_parquet_tree,
    read_quoted_csv,
)
from snapshot_lake.zones import Lake


def parquet_file_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a single Parquet file by name, using the file's own schema."""
    return read_parquet_file(spark, data_dir, "raw_holdings.parquet")


def partitioned_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all date partitions of the raw zone, taking each row's date from its partition directory."""
    return (
        create_lake_with_raw_zone(spark, data_dir)
        .raw.read()
        .select(*schemas.RAW_HOLDINGS.names)
    )


def recursive_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the lake recursively, excluding the refined zone, and count rows per path-derived date and class."""
    lake = create_lake_with_raw_zone(spark, data_dir)
    lake.refined.append(read_history(spark, data_dir))
    raw_df = read_parquet_tree(
        spark, [lake.root], schemas.RAW_ZONE, [lake.refined.location]
    )
    dated_df = refine.with_plain_names(raw_df).withColumn(
        DATE, keys.partition_from_path(F.col("source_file"))
    )
    return class_reports.rows_per_class(dated_df, DATE)


def source_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the partition directory and row count of each snapshot in the raw zone."""
    raw_df = create_lake_with_raw_zone(spark, data_dir).raw.read()
    per_file_df = raw_df.groupBy("indice", keys.source_file().alias("file")).count()
    partition_dir = F.element_at(F.split("file", "/"), -2)
    return per_file_df.groupBy("indice", partition_dir.alias("folder")).agg(
        F.sum("count").alias("row_count")
    )


def catalog_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the refined history by its catalog table name."""
    return refined_rows(spark, create_lake_with_history(spark, data_dir).refined.table)


def register_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register an external table over existing files and count its rows per date and class."""
    lake = Lake.scratch(spark)
    history_df = read_history(spark, data_dir)
    location = lake.path("history")
    table = lake.table("history")
    files.write_parquet(history_df, location, [DATE])
    catalog.register_table(spark, table, location, history_df.schema, [DATE])
    return class_reports.rows_per_class(spark.table(table), DATE)


def raw_snapshot_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the report date's partition with its re-uploads applied and return the raw zone."""
    raw_zone = create_lake_with_raw_zone(spark, data_dir).raw
    corrected_df = uploads.with_uploads_applied(
        read_raw(spark, data_dir), read_export(spark, data_dir, "raw_reuploads")
    )
    raw_zone.replace_dates(refine.on_date(corrected_df, REPORT_DATE), [REPORT_DATE])
    return raw_zone.read().select(*SNAPSHOT_KEY, *HOLDING_FIELDS)


def refined_append_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the history and newly refined rows to date/ticker partitions and return the registered table."""
    refined = Lake.scratch(spark, by_ticker=True).refined
    refined.append(read_history(spark, data_dir))
    refined.append(refine.refine_rows(read_raw(spark, data_dir), AS_OF))
    refined.register()
    return refined_rows(spark, refined.table)


def class_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write newly refined rows partitioned by class, overwrite them with the history and read the result."""
    history_df = read_history(spark, data_dir)
    location = storage.scratch_folder(spark, "by-class")
    for df in (refine.refine_rows(read_raw(spark, data_dir), AS_OF), history_df):
        files.write_parquet(df, location, ["tipo"])
    return (
        spark.read.schema(history_df.schema)
        .parquet(location)
        .select(*history_df.columns)
    )


def summary_overwrite_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw class summary, overwrite it with the refined history's summary and read the result."""
    refined = Lake.scratch(spark).refined
    for df in (read_raw(spark, data_dir), read_history(spark, data_dir)):
        files.write_parquet(
            class_reports.count_names_per_class(df), refined.summary_location
        )
    return refined.read_summary()


def catalog_update_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish issuer name counts per snapshot and class to a catalog table.

    The history summary creates the table; the raw summary then adds files and partitions.
    """
    lake = Lake.scratch(spark)
    for df in (read_history(spark, data_dir), read_raw(spark, data_dir)):
        summary_df = class_reports.count_names_per_class(df, *SNAPSHOT_KEY)
        catalog.publish_table(
            summary_df, lake.table("names"), lake.path("names"), ["tipo"]
        )
    return spark.table(lake.table("names")).select(*summary_df.columns)


def catalog_schema_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evolve a published daily summary's schema with a ticker count from July on (null for earlier rows)."""
    lake = Lake.scratch(spark)
    raw_df = read_raw(spark, data_dir)
    table = lake.table("daily_summary")
    location = lake.path("daily_summary")
    before_july = F.col(DATE) < f"{START_OF_JULY:%Y%m%d}"
    catalog.publish_table(
        class_reports.count_names_per_class(raw_df.where(before_july), DATE),
        table,
        location,
        ["tipo"],
    )
    evolved_df = class_reports.count_names_and_tickers_per_class(
        raw_df.where(~before_july), DATE
    )
    catalog.publish_table(evolved_df, table, location, ["tipo"])
    return spark.table(table).select(*evolved_df.columns)


def report_csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ticker counts per snapshot and class as CSV and return the lines, deduplicating per-file headers."""
    location = storage.scratch_folder(spark, "report")
    files.write_quoted_csv(
        class_reports.count_tickers_per_class(
            read_history(spark, data_dir), *SNAPSHOT_KEY
        ),
        location,
    )
    lines_df = spark.read.text(location).toDF("line")
    is_header = F.col("line").startswith('"indice","dt_particao",')
    return lines_df.where(is_header).distinct().union(lines_df.where(~is_header))


def export_quoted_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the refined history as fully quoted CSV and read it back."""
    history_df = read_history(spark, data_dir)
    location = storage.scratch_folder(spark, "export")
    files.write_quoted_csv(history_df, location)
    return read_quoted_csv(spark, location, history_df.schema)


def quality_on_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all raw rows and return the share class quality check results collected during the write."""
    return quality.write_with_quality_checks(
        read_raw(spark, data_dir), Lake.scratch(spark).path("holdings"), [DATE]
    )
