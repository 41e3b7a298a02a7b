"""Index weight distribution across members, share classes and issuers."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from snapshot_lake.functions.classes import SHARE_CLASSES, is_share_class
from snapshot_lake.operators.holdings import (
    repartition_by_member,
    filter_holding_rows,
    holdings,
    get_positive_holdings,
    snapshot_date,
)
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE, HOLDING_KEY, SNAPSHOT_KEY

FULL_WEIGHT = 100.0


def _weight_desc_window() -> WindowSpec:
    return Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("weight"), "codigo")


def _top_n_by_weight(holding_rows: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` holdings per snapshot. Spark applies the limit within each task before the shuffle."""
    ranked = holding_rows.withColumn(
        "place", F.row_number().over(_weight_desc_window())
    ).where(F.col("place") <= n)
    cumulative_window = _weight_desc_window().rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return ranked.withColumn("running_weight", F.sum("weight").over(cumulative_window))


def get_top_holdings(raw: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` holdings by weight per snapshot, with their rank and cumulative weight."""
    weighted_holdings = holdings(raw.where(F.col("part_percent").isNotNull()))
    return _top_n_by_weight(weighted_holdings, n).select(
        *SNAPSHOT_KEY, "place", "codigo", "weight", "running_weight"
    )


def compute_class_weights(raw: DataFrame) -> DataFrame:
    """Pivot each snapshot's weight by share class, with one column per class and ``weight_other`` for the rest."""
    share_class = F.col("tipo")
    members = (
        filter_holding_rows(raw)
        .groupBy(*HOLDING_KEY, share_class)
        .agg(F.max("part_percent").alias("weight"))
    )
    conditions = {name.lower(): share_class == name for name in SHARE_CLASSES} | {
        "other": share_class.isNull() | ~is_share_class(share_class)
    }
    return members.groupBy(*SNAPSHOT_KEY).agg(
        *[
            F.coalesce(F.sum(F.when(condition, F.col("weight"))), F.lit(0.0)).alias(
                f"weight_{name}"
            )
            for name, condition in conditions.items()
        ]
    )


def compute_issuer_weights(raw: DataFrame) -> DataFrame:
    """Return issuers with multiple tickers in a snapshot, along with those tickers and their combined weight.

    Holdings are deduplicated first, so the only list a task collects is the one in the result.
    """
    issuer_holdings = holdings(raw, F.min("acao").alias("acao")).dropna(subset="acao")
    issuers = issuer_holdings.groupBy(*SNAPSHOT_KEY, "acao").agg(
        F.sort_array(F.collect_list("codigo")).alias("tickers"),
        F.sum("weight").alias("total_weight"),
    )
    return issuers.where(F.size("tickers") >= 2)


def compute_weight_concentration(raw: DataFrame) -> DataFrame:
    """Compute each snapshot's Herfindahl index and the weight shares of its largest and five largest holdings."""
    positive_holdings = get_positive_holdings(raw)
    weight = F.col("weight")
    total = F.col("total")
    totals = positive_holdings.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("holding_count"),
        F.sum(weight).alias("total"),
        F.sum(weight * weight).alias("squares"),
    )
    top_weights = (
        _top_n_by_weight(positive_holdings, 5)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.max(weight).alias("top1"), F.sum(weight).alias("top5"))
    )
    return totals.join(top_weights, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "holding_count",
        (F.col("squares") / total / total).alias("hhi"),
        (F.col("top1") / total).alias("max_share"),
        (F.col("top5") / total).alias("top5_share"),
    )


def compute_capped_weights(raw: DataFrame, cap: float = 10.0) -> DataFrame:
    """Reweight every snapshot so that no member exceeds ``cap`` percent and the total is 100.

    Repeatedly capping members and redistributing the excess converges to ``min(cap, k * weight)``.
    If the top m members are capped, k is ``(100 - m * cap) / (remaining weight)``, and the true k is the
    maximum over m. Fewer than ``100 / cap`` members can be capped, so no iteration is needed and only
    that many are ranked. A snapshot with too few members to reach 100 is equal-weighted.
    """
    if not 0 < cap <= FULL_WEIGHT:
        raise ValueError("The cap must be above 0 and at most 100.")
    positive_holdings = get_positive_holdings(raw)
    weight = F.col("weight")
    member_count = F.col("members")
    top_holdings = _top_n_by_weight(positive_holdings, math.ceil(FULL_WEIGHT / cap))
    # Sum the remaining weight directly, smallest first: subtracting the top holdings from the total would lose precision.
    by_snapshot = join_summary(
        positive_holdings, top_holdings.select(*HOLDING_KEY, "place"), HOLDING_KEY
    ).groupBy(*SNAPSHOT_KEY)
    totals = by_snapshot.agg(
        F.count("*").alias("members"),
        F.sum(F.when(F.col("place").isNull(), weight)).alias("tail"),
    )
    weight_asc_window = Window.partitionBy(*SNAPSHOT_KEY).orderBy(F.desc("place"))
    uncapped_weight = F.zeroifnull("tail") + F.col("lighter_leaders")
    scale_factors = (
        top_holdings.withColumn(
            "lighter_leaders", F.sum(weight).over(weight_asc_window)
        )
        .join(totals, SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, member_count)
        .agg(
            F.max((FULL_WEIGHT - cap * (F.col("place") - 1)) / uncapped_weight).alias(
                "factor"
            )
        )
    )
    capped = F.when(
        member_count * cap <= FULL_WEIGHT, FULL_WEIGHT / member_count
    ).otherwise(F.least(F.lit(cap), F.col("factor") * weight))
    return join_summary(positive_holdings, scale_factors, SNAPSHOT_KEY).select(
        *HOLDING_KEY, weight, capped.alias("capped_weight")
    )


def compute_ticker_breadth(raw: DataFrame) -> DataFrame:
    """Compute the index count, mean and max weight, and the index with the highest weight per ticker and date."""
    weight = F.col("weight")
    top_index = F.min(
        F.when(weight.isNotNull(), F.struct((-weight).alias("rank"), "indice"))
    )
    return (
        holdings(raw)
        .groupBy(DATE, "codigo")
        .agg(
            F.count("*").alias("index_count"),
            F.avg(weight).alias("mean_weight"),
            F.max(weight).alias("max_weight"),
            top_index["indice"].alias("top_indice"),
        )
    )


def compute_rolling_weights(raw: DataFrame, days: int = 30) -> DataFrame:
    """Compute the rolling count, mean, min and max of each holding's weight over the last ``days`` calendar days."""
    rolling_window = (
        Window.partitionBy("indice", "codigo")
        .orderBy("day")
        .rangeBetween(1 - days, Window.currentRow)
    )
    return (
        holdings(repartition_by_member(raw))
        .withColumn("day", F.unix_date(snapshot_date()))
        .select(
            "indice",
            "codigo",
            DATE,
            "weight",
            F.count("weight").over(rolling_window).alias("weight_count"),
            F.avg("weight").over(rolling_window).alias("mean_weight"),
            F.min("weight").over(rolling_window).alias("min_weight"),
            F.max("weight").over(rolling_window).alias("max_weight"),
        )
    )
