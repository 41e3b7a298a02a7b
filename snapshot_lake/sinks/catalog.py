"""External Parquet tables in the session catalog."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from snapshot_lake import storage
from snapshot_lake.schemas import quote_name, quote_string_literal
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.partitions import alter_partitions, sync_partitions


def _quote_table(table: str) -> str:
    return ".".join(map(quote_name, table.split(".")))


def _column_list(fields: Iterable[StructField]) -> str:
    return ", ".join(
        f"{quote_name(field.name)} {field.dataType.simpleString()}" for field in fields
    )


def create_database(
    spark: SparkSession, database: str, location: str | None = None
) -> None:
    location_clause = f" LOCATION {quote_string_literal(location)}" if location else ""
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_table(database)}{location_clause}"
    )


def register_table(
    spark: SparkSession,
    table: str,
    location: str,
    schema: StructType,
    partition_by: Sequence[str] = (),
    changed_folders: Sequence[str] | None = None,
) -> None:
    """Register ``table`` as an external table over the files at ``location``.

    Creates the database and table if needed, adds missing columns, and syncs the catalog partitions with storage.
    For an existing table, ``changed_folders`` limits the sync to those top-level partition directories.
    This operation is idempotent.
    """
    database, _, _ = table.rpartition(".")
    if database:
        create_database(spark, database)
    storage.make_folder(spark, location)
    quoted_table = _quote_table(table)
    existed = spark.catalog.tableExists(quoted_table)
    if existed and spark.catalog.getTable(quoted_table).tableType != "EXTERNAL":
        raise ValueError(
            f"{table} is no external table, so dropping a partition of it would take its files too."
        )
    partition_clause = (
        f"PARTITIONED BY ({', '.join(map(quote_name, partition_by))})"
        if partition_by
        else ""
    )
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quoted_table} ({_column_list(schema)}) USING parquet {partition_clause} "
        f"LOCATION {quote_string_literal(storage.qualify(spark, location))}"
    )
    existing_columns = {column.lower() for column in spark.table(quoted_table).columns}
    missing_fields = [
        field for field in schema if field.name.lower() not in existing_columns
    ]
    if missing_fields:
        spark.sql(
            f"ALTER TABLE {quoted_table} ADD COLUMNS ({_column_list(missing_fields)})"
        )
    if partition_by:
        sync_partitions(
            spark,
            quoted_table,
            location.rstrip("/"),
            partition_by,
            changed_folders if existed else None,
        )
    spark.catalog.refreshTable(quoted_table)


def add_partitions(table: str, paths_df: DataFrame) -> None:
    """Register partitions without listing storage. ``paths_df`` has a single column of paths such as ``a=1/b=2``."""
    paths = paths_df.hint("rebalance").toLocalIterator()
    alter_partitions(
        paths_df.sparkSession, _quote_table(table), ((path, True) for (path,) in paths)
    )


def publish_table(
    df: DataFrame,
    table: str,
    location: str,
    partition_by: Sequence[str] = (),
    mode: str = "append",
) -> None:
    """Write ``df`` and create or update its catalog table. New columns read as null from older files."""
    write_parquet(df, location, partition_by, mode)
    register_table(df.sparkSession, table, location, df.schema, partition_by)
