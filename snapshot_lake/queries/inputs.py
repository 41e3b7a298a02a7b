"""Shared inputs for the predefined queries: exports and the scratch lakes restored from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas
from snapshot_lake.sources.exports import read_export
from snapshot_lake.zones import Lake


def read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "raw_holdings")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_export(spark, data_dir, "refined_history")


def create_lake_with_raw_zone(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake and load its raw zone from the export."""
    lake = Lake.scratch(spark)
    lake.raw.append(read_raw(spark, data_dir))
    return lake


def create_lake_with_history(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake, load its refined table from the export and register the table."""
    lake = Lake.scratch(spark)
    lake.refined.append(read_history(spark, data_dir))
    lake.refined.register()
    return lake


def refined_rows(spark: SparkSession, table: str) -> DataFrame:
    """Read the registered refined table without its lineage columns."""
    return spark.table(table).select(*schemas.REFINED_HOLDINGS.names)
