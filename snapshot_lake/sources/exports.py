"""Read table exports from a directory that contains one ``NAME.parquet`` per lake table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas

EXPORT_SCHEMAS = {
    "downloads": schemas.DOWNLOADS,
    "seen_downloads": schemas.SEEN_DOWNLOADS,
    "raw_holdings": schemas.RAW_HOLDINGS,
    "raw_reuploads": schemas.RAW_HOLDINGS,
    "arrival_events": schemas.ARRIVAL_EVENTS,
    "refined_history": schemas.REFINED_HOLDINGS,
    "lake_objects": schemas.LAKE_OBJECTS,
    "catalog_partitions": schemas.CATALOG_PARTITIONS,
}


def export_location(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}.parquet"


def read_export(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.schema(EXPORT_SCHEMAS[table]).parquet(
        export_location(data_dir, table)
    )
