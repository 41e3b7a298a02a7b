"""Counts per share class.

Distinct counts are exact. The shuffle key includes the counted value, so low class cardinality does not cause skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import partition_month
from snapshot_lake.operators.holdings import filter_snapshot_rows
from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.operators.skew import repartition_by_row_count
from snapshot_lake.schemas import DATE

TOTAL = "all"


def count_names_per_class(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct issuer names per class as ``num_acoes``."""
    return df.groupBy(*group_cols, "tipo").agg(
        F.count_distinct("acao").alias("num_acoes")
    )


def count_tickers_per_class(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct tickers per class as ``num_acoes``."""
    return df.groupBy(*group_cols, "tipo").agg(
        F.count_distinct("codigo").alias("num_acoes")
    )


def count_names_and_tickers_per_class(df: DataFrame, *group_cols: str) -> DataFrame:
    """Count distinct names (``num_acoes``) and distinct tickers (``num_codigos``) per class."""
    return df.groupBy(*group_cols, "tipo").agg(
        F.count_distinct("acao").alias("num_acoes"),
        F.count_distinct("codigo").alias("num_codigos"),
    )


def rows_per_class(df: DataFrame, *group_cols: str) -> DataFrame:
    return df.groupBy(*group_cols, "tipo").agg(F.count("*").alias("row_count"))


def get_distinct_classes(df: DataFrame) -> DataFrame:
    return df.select("tipo").distinct()


def sum_quantities_per_class(df: DataFrame) -> DataFrame:
    """Return the row count, non-null quantity count and exact quantity sum per class. The sum may exceed 64 bits."""
    return df.groupBy("tipo").agg(
        F.count("*").alias("row_count"),
        F.count("qtde_teorica").alias("quantity_count"),
        F.sum(F.col("qtde_teorica").cast("decimal(28,0)")).alias("quantity_sum"),
    )


def count_rows_per_run(refined_df: DataFrame) -> DataFrame:
    """Count the rows and tickers each run appended per date and class, identifying runs by ``dias_desde_pregao``."""
    return refined_df.groupBy(DATE, "tipo", "dias_desde_pregao").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("codigo").alias("ticker_count"),
    )


def build_class_rollup(raw_df: DataFrame) -> DataFrame:
    """Count distinct tickers, distinct names and rows by day, month and all time, per class and across all classes.

    Daily counts are repartitioned by ticker or name before being exploded into the rollup levels.
    """
    group_cols = [DATE, "tipo", "codigo", "acao"]
    row_count = raw_df.count()
    is_ticker = F.col("is_ticker")
    daily_df = (
        repartition_by_row_count(
            keep_share_classes(filter_snapshot_rows(raw_df)), group_cols, row_count
        )
        .groupBy(*group_cols)
        .count()
    )
    unpivot_expr = F.stack(F.lit(2), F.lit(True), "codigo", F.lit(False), "acao").alias(
        "is_ticker", "value"
    )
    periods = F.array(F.col(DATE), partition_month(F.col(DATE)), F.lit(TOTAL))
    return (
        repartition_by_row_count(
            daily_df.select(DATE, "tipo", "count", unpivot_expr),
            ["value"],
            2 * row_count,
        )
        .withColumn("period", F.explode(periods))
        .withColumn("tipo", F.explode(F.array("tipo", F.lit(TOTAL))))
        .groupBy("period", "tipo", is_ticker, "value")
        .agg(F.sum("count").alias("count"))
        .groupBy("period", "tipo")
        .agg(
            F.count(F.when(is_ticker, F.col("value"))).alias("ticker_count"),
            F.count(F.when(~is_ticker, F.col("value"))).alias("name_count"),
            F.sum(F.when(is_ticker, F.col("count"))).alias("row_count"),
        )
    )
