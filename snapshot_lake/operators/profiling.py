"""First looks at any table: its shape, its columns and its first rows."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.operators.skew import with_position
from snapshot_lake.schemas import quote_name


def get_table_shape(rows: DataFrame) -> DataFrame:
    return rows.agg(
        F.count("*").alias("row_count"), F.lit(len(rows.columns)).alias("column_count")
    )


def preview_rows(rows: DataFrame, count: int = 5) -> DataFrame:
    """The first rows in the order of all columns, which makes the preview repeatable. Plans as a top-k."""
    return rows.orderBy(
        *[F.asc_nulls_last(quote_name(name)) for name in rows.columns]
    ).limit(count)


def profile_columns(rows: DataFrame) -> DataFrame:
    """Each column's position, type, nulls and exact number of distinct values.

    Every column has its own aggregate. Columnar files are still read just once in all, and rows are not
    multiplied as they are for several distinct counts in one aggregate.
    """
    reports = [
        rows.groupBy(F.col(quote_name(field.name)).alias("value"))
        .count()
        .agg(
            F.lit(field.name).alias("column_name"),
            F.lit(ordinal).alias("ordinal"),
            F.lit(field.dataType.simpleString()).alias("data_type"),
            F.zeroifnull(F.sum("count")).alias("row_count"),
            F.zeroifnull(F.sum(F.when(F.col("value").isNull(), F.col("count")))).alias(
                "null_count"
            ),
            F.count("value").alias("distinct_count"),
        )
        for ordinal, field in enumerate(rows.schema, start=1)
    ]
    return functools.reduce(DataFrame.union, reports)


def pick_values_by_frequency(rows: DataFrame, column: str) -> DataFrame:
    """The first, middle and last of a text column's values, ordered by their number of rows and then by themselves."""
    counts = rows.dropna(subset=column).groupBy(column).count()
    ranked = with_position(
        counts, [], F.struct("count", F.left(column, F.lit(2)).alias("start")), [column]
    )
    last = F.col("total") - 1
    return ranked.where(
        F.col("preceding").isin(F.lit(0), F.floor(last / 2), last)
    ).select(column)
