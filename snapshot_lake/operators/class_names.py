"""Incremental distinct name counts per share class, with support for deletes.

Distinct counts are not additive, but row counts are. A name counts toward its class while the sum of its
``row_count`` is positive, so an update only needs the counts of the inserted and deleted rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.schemas import DATE

_DETAIL_KEY = [DATE, "tipo", "acao"]
# Aggregation levels as grouping IDs. Set bits mark which of date, class and name have been aggregated out.
PER_DATE_AND_NAME = 0b000
PER_DATE = 0b001
PER_NAME = 0b100


def count_names(df: DataFrame) -> DataFrame:
    """Count rows by date, class and name."""
    return df.groupBy(*_DETAIL_KEY).agg(F.count("*").alias("row_count"))


def negate_counts(counts_df: DataFrame) -> DataFrame:
    return counts_df.withColumn("row_count", -F.col("row_count"))


def sum_signed_counts(counts_df: DataFrame) -> DataFrame:
    """Sum signed counts by date, class and name, dropping groups that net to zero."""
    return (
        counts_df.groupBy(*_DETAIL_KEY)
        .agg(F.sum("row_count").alias("row_count"))
        .where(F.col("row_count") != 0)
    )


def compute_count_deltas(added_df: DataFrame, removed_df: DataFrame) -> DataFrame:
    """Compute net row count deltas from added and removed rows in a single shuffle."""
    return sum_signed_counts(
        added_df.select(*_DETAIL_KEY, F.lit(1).alias("row_count")).union(
            removed_df.select(*_DETAIL_KEY, F.lit(-1))
        )
    )


def roll_up(counts_df: DataFrame) -> DataFrame:
    """Roll up each class's counts to the per-date and per-name ``level``, dropping groups that net to zero."""
    grouped_counts = counts_df.groupingSets(
        [_DETAIL_KEY[:2], _DETAIL_KEY[1:]], *_DETAIL_KEY
    )
    rollup_df = grouped_counts.agg(
        F.sum("row_count").alias("row_count"),
        F.grouping_id().cast("int").alias("level"),
    )
    return rollup_df.where(F.col("row_count") != 0)


def compute_class_deltas(previous_df: DataFrame, deltas_df: DataFrame) -> DataFrame:
    """Compute each class's distinct count deltas from per-name counts. ``entries`` includes null; ``names`` does not.

    ``previous_df`` only needs to contain the names present in ``deltas_df``.
    """
    combined_df = previous_df.withColumn("old", F.col("row_count")).unionByName(
        deltas_df.withColumn("old", F.lit(0))
    )
    presence_delta = (F.sum("row_count") > 0).cast("int") - (F.sum("old") > 0).cast(
        "int"
    )
    per_name_df = combined_df.groupBy("tipo", "acao").agg(presence_delta.alias("gain"))
    non_null_name_delta = F.when(F.col("acao").isNotNull(), F.col("gain")).otherwise(0)
    return per_name_df.groupBy("tipo").agg(
        F.sum("gain").alias("entries"), F.sum(non_null_name_delta).alias("names")
    )
