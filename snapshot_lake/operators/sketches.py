"""Approximate aggregations using mergeable, bounded-size sketches, for when exact results are too expensive."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import partition_month
from snapshot_lake.operators.class_reports import TOTAL
from snapshot_lake.operators.holdings import filter_snapshot_rows
from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.schemas import DATE

# 2**14 registers take at most 16 KiB and give a standard error of 0.8 percent.
HLL_PRECISION = 14
# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
# A frequent-items sketch with m counters has an error of at most 3.5 / m times the row count.
_FREQUENT_ITEMS_ERROR = 3.5
_MERGE_GROUPS = 256


def _distinct_sketch(column: str) -> Column:
    # Hash the values first because the sketch would otherwise ignore empty strings.
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), HLL_PRECISION
    )


def build_daily_class_sketches(raw: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of tickers and names, plus an exact row count, per valid date and class."""
    return (
        keep_share_classes(filter_snapshot_rows(raw))
        .groupBy(DATE, "tipo")
        .agg(
            _distinct_sketch("codigo").alias("tickers"),
            _distinct_sketch("acao").alias("names"),
            F.count("*").alias("row_count"),
        )
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and all-time distinct ticker and name counts per class, using only the daily sketches."""
    return (
        sketches.withColumn(
            "period", F.explode(F.array(partition_month(F.col(DATE)), F.lit(TOTAL)))
        )
        .groupBy("period", "tipo")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg("tickers")).alias("ticker_estimate"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("name_estimate"),
            F.sum("row_count").alias("row_count"),
        )
    )


def compute_weight_quantiles(raw: DataFrame) -> DataFrame:
    """Compute the approximate median, 90th and 99th percentile weights per date and class."""
    percentiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    quantiles = F.percentile_approx(
        "part_percent", list(percentiles.values()), QUANTILE_ACCURACY
    )
    return (
        keep_share_classes(raw)
        .where(F.col("part_percent").isNotNull())
        .groupBy(DATE, "tipo")
        .agg(
            F.count("*").alias("weight_count"),
            *[quantiles[i].alias(name) for i, name in enumerate(percentiles)],
        )
    )


def frequent_tickers(raw: DataFrame, min_support: float = 0.005) -> DataFrame:
    """Return every ticker found in at least a ``min_support`` fraction of rows, and none below half that fraction.

    Each task builds a frequent-items sketch with a fixed number of counters. The sketches are merged in two
    stages so that no single task receives them all.
    """
    max_error = min_support / 4
    num_counters = 2 ** math.ceil(math.log2(_FREQUENT_ITEMS_ERROR / max_error))
    sketches = (
        raw.where(F.col("codigo").isNotNull())
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("codigo"), F.lit(num_counters)
            ).alias("sketch"),
            F.count("*").alias("rows"),
        )
    )
    merged = sketches.groupBy(F.lit(TOTAL)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), F.lit(num_counters)
        ).alias("sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_tickers = F.call_function(
        "approx_top_k_estimate", F.col("sketch"), F.lit(num_counters)
    )
    return merged.select(
        F.inline(top_tickers).alias("codigo", "row_estimate"), "total_rows"
    ).where(F.col("row_estimate") >= (min_support - max_error) * F.col("total_rows"))
