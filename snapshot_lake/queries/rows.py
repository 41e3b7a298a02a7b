"""Queries that apply each row-level refine step to the whole raw table, to inspect one rule at a time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.functions import dates, numbers
from snapshot_lake.operators import profiling, refine, steps
from snapshot_lake.queries.inputs import read_raw
from snapshot_lake.queries.parameters import AS_OF, NOW, REPORT_DATE
from snapshot_lake.schemas import (
    DATE,
    HOLDING_FIELDS,
    HOLDING_KEY,
    SNAPSHOT_KEY,
    NORMALIZED_TO_SOURCE_NAMES,
)
from snapshot_lake.sources.exports import export_location, read_export

_AGES = f"""
    SELECT indice, dt_particao, codigo, acao, tipo, qtde_teorica, part_percent, processed_at,
           datediff(:today, {steps.utc_date_sql("t.processed_at")}) AS dias_desde_pregao,
           datediff(:today, {steps.utc_date_sql("t.uploaded_at")}) AS days_since_upload
    FROM t
"""

_PENDING_FILES = """
    SELECT pending.dt_particao, count(*) AS pending_files, count(stored.object_key) AS replacing_files
    FROM (SELECT DISTINCT dt_particao, object_key FROM uploads) AS pending
    LEFT JOIN (SELECT DISTINCT object_key FROM raw) AS stored ON stored.object_key = pending.object_key
    GROUP BY pending.dt_particao
"""


def _read_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_raw(spark, data_dir).select(*SNAPSHOT_KEY, *HOLDING_FIELDS)


def rename_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename the raw columns to the exchange's source column names."""
    return steps.rename_columns(
        _read_holdings(spark, data_dir), NORMALIZED_TO_SOURCE_NAMES
    )


def select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the snapshot key, ticker and weight from the raw rows; other columns are pruned from the scan."""
    return steps.select_columns(
        read_raw(spark, data_dir), [*HOLDING_KEY, "part_percent"]
    )


def derive_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the quantity as a number and add the snapshot age to every raw row."""
    return refine.with_age(
        refine.with_numeric_quantity(_read_holdings(spark, data_dir)), AS_OF
    )


def valid_class_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rows to the allowed share classes."""
    return refine.keep_share_classes(_read_holdings(spark, data_dir))


def drop_null_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop raw rows with a null share class."""
    return refine.drop_null_class(_read_holdings(spark, data_dir))


def snapshot_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the raw rows to the report date."""
    return refine.on_date(_read_holdings(spark, data_dir), REPORT_DATE)


def grouped_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct quantity string with its row count and parsed value (null if invalid)."""
    grouped = _read_holdings(spark, data_dir).groupBy(
        F.col("qtde_teorica").alias("quantity_text")
    )
    counts_df = grouped.agg(F.count("*").alias("row_count"))
    return counts_df.withColumn(
        "quantity", numbers.grouped_integer(F.col("quantity_text"))
    )


def _rows_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        _read_holdings(spark, data_dir)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.count("*").alias("row_count"))
    )


def parse_partition_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with its parsed partition date (null if invalid)."""
    return _rows_per_snapshot(spark, data_dir).withColumn(
        "snapshot_date", dates.parse_partition_date(F.col(DATE))
    )


def days_since_session(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each snapshot with its age in days."""
    return refine.with_age(_rows_per_snapshot(spark, data_dir), AS_OF)


def days_since_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each upload with its age in calendar days."""
    uploads_df = (
        read_raw(spark, data_dir).select("object_key", "uploaded_at").distinct()
    )
    return uploads_df.withColumn(
        "days_since_upload", dates.days_since_timestamp(F.col("uploaded_at"), AS_OF)
    )


def processing_timestamp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing timestamp to every raw row."""
    return steps.stamp_processing_time(_read_holdings(spark, data_dir), NOW)


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refine the raw rows with a pipeline of named steps, adding the processing timestamp in a custom column."""
    df = _read_holdings(spark, data_dir)
    pipeline = {
        "keep_share_classes": {},
        "numeric_quantity": {},
        "age": {"as_of": AS_OF},
        "stamp_processing_time": {"now": NOW, "column": "refined_at"},
    }
    for step_name, parameters in pipeline.items():
        df = steps.apply_step(df, step_name, **parameters)
    return df


def sql_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run SQL over two aliased inputs to count, per date, pending files and those replacing an existing file."""
    inputs = {
        "raw": read_raw(spark, data_dir),
        "uploads": read_export(spark, data_dir, "raw_reuploads"),
    }
    return steps.apply_sql(_PENDING_FILES, inputs)


def stamp_and_age_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the processing timestamp to every raw row with a named step, then compute the age columns in SQL."""
    return steps.add_processing_time_and_age(
        read_raw(spark, data_dir), _AGES, NOW, AS_OF
    )


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row and column counts of the raw table's files."""
    return profiling.get_table_shape(
        spark.read.parquet(export_location(data_dir, "raw_holdings"))
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five raw rows, sorted by all columns."""
    return profiling.preview_rows(_read_holdings(spark, data_dir))
