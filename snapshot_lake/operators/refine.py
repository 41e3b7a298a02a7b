"""Row-level transformations from the raw zone to the refined zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import schemas
from snapshot_lake.functions.classes import is_share_class
from snapshot_lake.functions.dates import days_since_session
from snapshot_lake.functions.numbers import grouped_integer
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE, SNAPSHOT_KEY


def with_plain_names(rows: DataFrame) -> DataFrame:
    """Rename the exchange's source columns to their normalized names, leaving other columns unchanged."""
    return rows.withColumnsRenamed(schemas.SOURCE_TO_NORMALIZED_NAMES)


def with_source_names(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(schemas.NORMALIZED_TO_SOURCE_NAMES)


def keep_share_classes(rows: DataFrame) -> DataFrame:
    return rows.where(is_share_class(F.col("tipo")))


def drop_null_class(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("tipo").isNotNull())


def on_date(rows: DataFrame, date: str) -> DataFrame:
    """Filter to one ``yyyyMMdd`` date, compared as a string to allow partition pruning."""
    return rows.where(F.col(DATE) == date)


def with_numeric_quantity(rows: DataFrame) -> DataFrame:
    return rows.withColumn("qtde_teorica", grouped_integer(F.col("qtde_teorica")))


def with_age(rows: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    return rows.withColumn("dias_desde_pregao", days_since_session(F.col(DATE), as_of))


def refine_rows(raw: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Filter to valid share classes, parse the quantity as a number and add the snapshot's age in days.

    Invalid quantities or dates produce nulls without dropping the row. Supports batch and streaming DataFrames.
    """
    refined = with_age(
        with_numeric_quantity(keep_share_classes(with_plain_names(raw))), as_of
    )
    return refined.select(
        [name for name in schemas.REFINED_ZONE.names if name in refined.columns]
    )


def get_latest_run_rows(history: DataFrame) -> DataFrame:
    """Return each snapshot's deduplicated rows from the latest run that appended it.

    Later runs write a greater age, so the age identifies the run. Rows that differ only in their lineage columns
    also count as duplicates; the row with the maximum lineage is kept.
    """
    latest_runs = history.groupBy(*SNAPSHOT_KEY).agg(
        F.max("dias_desde_pregao").alias("dias_desde_pregao")
    )
    latest_rows = join_summary(history, latest_runs, latest_runs.columns, "left_semi")
    lineage_columns = [
        name for name in schemas.LINEAGE.names if name in history.columns
    ]
    if not lineage_columns:
        return latest_rows.distinct()
    data_columns = [name for name in history.columns if name not in lineage_columns]
    return (
        latest_rows.groupBy(*data_columns)
        .agg(F.max(F.struct(*lineage_columns)).alias("lineage"))
        .select(*data_columns, "lineage.*")
    )
