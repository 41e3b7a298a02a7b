"""Data quality checks for the raw zone and reconciliation against the refined table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions.classes import is_share_class
from snapshot_lake.functions.numbers import grouped_integer
from snapshot_lake.operators.holdings import snapshot_date
from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.schemas import DATE, HOLDING_FIELDS, HOLDING_KEY, SNAPSHOT_KEY

# Weights are published to three decimals, so each has a rounding error of up to 0.0005 percentage points.
HALF_THOUSANDTHS_PER_POINT = 2_000

_NULL_COUNTS = {
    "codigo": "null_tickers",
    "acao": "null_names",
    "tipo": "null_classes",
    "qtde_teorica": "null_quantities",
    "part_percent": "null_weights",
}


def profile_files(raw_df: DataFrame) -> DataFrame:
    """Return the row count, per-field null counts and distinct classes for each raw file."""
    per_class_df = raw_df.groupBy("object_key", "tipo").agg(
        F.count("*").alias("row_count"),
        *[
            F.count_if(F.col(field).isNull()).alias(name)
            for field, name in _NULL_COUNTS.items()
        ],
    )
    return per_class_df.groupBy("object_key").agg(
        *[F.sum(name).alias(name) for name in ["row_count", *_NULL_COUNTS.values()]],
        F.sort_array(F.collect_list("tipo")).alias("classes"),
    )


def check_weight_totals(raw_df: DataFrame) -> DataFrame:
    """Check that each snapshot's weights sum to 100 within rounding tolerance, using exact decimal arithmetic."""
    weight = F.col("part_percent")
    exact_sum = F.col("exact_sum")
    weight_count = F.col("weight_count")
    decimal_weight = weight.try_cast("decimal(21,3)")
    totals_df = raw_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("row_count"),
        F.count(weight).alias("weight_count"),
        F.when(F.count(decimal_weight) == F.count(weight), F.sum(decimal_weight)).alias(
            "exact_sum"
        ),
        F.sum(weight).alias("float_sum"),
    )
    is_balanced = F.abs(exact_sum - 100) * HALF_THOUSANDTHS_PER_POINT <= weight_count
    return totals_df.select(
        *SNAPSHOT_KEY,
        "row_count",
        weight_count,
        # Fall back to the float sum, which is only needed when a weight overflows the decimal type.
        F.coalesce(exact_sum.cast("double"), "float_sum").alias("weight_sum"),
        F.coalesce(is_balanced, F.lit(False)).alias("balanced"),
    )


def find_duplicate_holdings(raw_df: DataFrame) -> DataFrame:
    """Find tickers that occur more than once in a snapshot. A ``version_count`` of 1 means exact duplicates."""
    versions_df = (
        raw_df.where(F.col("codigo").isNotNull())
        .groupBy(*SNAPSHOT_KEY, *HOLDING_FIELDS)
        .count()
    )
    return (
        versions_df.groupBy(*HOLDING_KEY)
        .agg(
            F.sum("count").alias("row_count"),
            F.count("*").alias("version_count"),
            F.min("part_percent").alias("min_weight"),
            F.max("part_percent").alias("max_weight"),
        )
        .where(F.col("row_count") >= 2)
    )


def find_invalid_rows(raw_df: DataFrame) -> DataFrame:
    """Find rows the refine step would drop, partly null out or write without a ticker, listing all ``reasons``."""
    share_class = F.col("tipo")
    quantity = F.col("qtde_teorica")
    failure_conditions = {
        "bad_date": snapshot_date().isNull(),
        "no_ticker": F.col("codigo").isNull(),
        "bad_class": share_class.isNull() | ~is_share_class(share_class),
        "bad_quantity": quantity.isNotNull() & grouped_integer(quantity).isNull(),
    }
    reasons = F.array_compact(
        F.array(
            *[
                F.when(condition, reason)
                for reason, condition in failure_conditions.items()
            ]
        )
    )
    return raw_df.where(F.greatest(*failure_conditions.values())).select(
        "object_key", DATE, *HOLDING_FIELDS, reasons.alias("reasons")
    )


def reconcile_zones(raw_df: DataFrame, refined_df: DataFrame) -> DataFrame:
    """Compare each snapshot's tickers in the refined table with those expected from the raw zone."""
    in_raw = F.col("in_raw")
    in_refined = F.col("in_refined")
    has_ticker = F.col("codigo").isNotNull()
    combined_df = keep_share_classes(raw_df).select(
        *HOLDING_KEY, F.lit(True).alias("in_raw")
    )
    combined_df = combined_df.unionByName(
        refined_df.select(*HOLDING_KEY, F.lit(False).alias("in_raw"))
    )
    tickers_df = combined_df.groupBy(*HOLDING_KEY).agg(
        F.bool_or(in_raw).alias("in_raw"), F.bool_or(~in_raw).alias("in_refined")
    )
    status = (
        F.when(~F.bool_or(in_refined), "not_refined")
        .when(~F.bool_or(in_raw), "no_raw")
        .when(F.bool_or(has_ticker & (in_raw != in_refined)), "differs")
        .otherwise("same")
    )
    return tickers_df.groupBy(*SNAPSHOT_KEY).agg(
        F.count_if(has_ticker & in_raw).alias("raw_tickers"),
        F.count_if(has_ticker & in_refined).alias("refined_tickers"),
        F.count_if(has_ticker & ~in_refined).alias("missing_tickers"),
        F.count_if(has_ticker & ~in_raw).alias("extra_tickers"),
        status.alias("status"),
    )
