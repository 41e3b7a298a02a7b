"""Point-in-time anomaly detection that distinguishes corrupted snapshots from normal days and rebalances."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.functions.numbers import grouped_integer
from snapshot_lake.operators.audits import HALF_THOUSANDTHS_PER_POINT
from snapshot_lake.operators.holdings import (
    compare_snapshots,
    filter_snapshot_rows,
    filter_holding_rows,
    index_date_window,
)
from snapshot_lake.operators.membership import turnover
from snapshot_lake.operators.timeliness import find_stale_snapshots
from snapshot_lake.schemas import DATE, SNAPSHOT_KEY

# Minimum number of usable prior snapshots required to estimate typical turnover.
MIN_HISTORY_SIZE = 5
# Turnover is anomalous when it exceeds the index's median by more than this many robust standard deviations.
ANOMALY_SCORE_THRESHOLD = 8.0
# All in percentage points: the deviation from a total weight of 100 allowed for any index, the minimum spread
# assumed for a low-variance index, and the turnover above which a file likely belongs to a different index.
GAP_TOLERANCE = 0.5
MIN_SPREAD = 0.05
WRONG_INDEX_TURNOVER_THRESHOLD = 75.0

_MAD_TO_SIGMA = 1.4826
_TURNOVER_COLUMNS = ["turnover", "baseline_dt", "changed_members"]


def snapshot_anomalies(raw_df: DataFrame, history: int = 20) -> DataFrame:
    """Assign each snapshot a ``verdict``: normal, rebalanced, stale, corrupted, or new if history is insufficient.

    Each snapshot is compared with the index's latest prior valid snapshot, i.e. one whose weights sum to 100 and whose
    tickers are well formed. ``movement_score`` is the robust z-score of that turnover over the index's previous
    ``history`` snapshots. High turnover is a rebalance if the snapshot is valid and its members or quantities also
    changed. A valid snapshot that duplicates the previous one is stale.
    ``reason`` identifies the check that a corrupted snapshot failed:

    - weights_off: the total weight deviates from 100 by more than the rounding tolerance (e.g. a truncated file,
      duplicate rows or a misplaced decimal separator);
    - garbled_tickers: the weight on missing, padded or lowercase tickers exceeds the same tolerance;
    - foreign_portfolio: nearly all the weight turned over (another index's file);
    - unexplained_move: turnover is anomalous although no member or quantity changed.
    """
    scratch_dir = storage.scratch_folder(raw_df.sparkSession, "anomalies")
    stale_df = find_stale_snapshots(raw_df).select(
        *SNAPSHOT_KEY, F.lit(True).alias("is_repeat")
    )
    totals_df = storage.materialize(
        _compute_totals_and_baselines(raw_df).join(stale_df, SNAPSHOT_KEY, "left"),
        f"{scratch_dir}/totals",
    )
    turnover_df = storage.materialize(
        _compute_turnover(raw_df, totals_df), f"{scratch_dir}/moves"
    )

    # A bad file can pass validation and become the baseline, causing a false positive the next day. To avoid this,
    # also compare each flagged snapshot with the preceding baseline and use the lower turnover.
    flagged_df = _with_verdicts(totals_df, turnover_df, history).where(
        F.col("is_sound") & F.col("reason").isNotNull()
    )
    flagged_df = flagged_df.select(
        *SNAPSHOT_KEY, F.col("fallback_dt").alias("previous_dt")
    )
    fallback_turnover_df = _compute_turnover(
        raw_df, storage.materialize(flagged_df, f"{scratch_dir}/suspects")
    )
    min_turnover_df = (
        turnover_df.union(fallback_turnover_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(F.min(F.struct(*_TURNOVER_COLUMNS)).alias("move"))
    )
    return _with_verdicts(
        totals_df, min_turnover_df.select(*SNAPSHOT_KEY, "move.*"), history
    ).select(
        *SNAPSHOT_KEY,
        "baseline_dt",
        "weight_sum",
        "turnover",
        "usual_turnover",
        "movement_score",
        "verdict",
        "reason",
    )


def _compute_totals_and_baselines(raw_df: DataFrame) -> DataFrame:
    """Compute each snapshot's validation metrics and the dates of its index's two latest prior valid snapshots."""
    weight_sum = F.round(F.sum("part_percent"), 6)
    is_valid_ticker = F.col("codigo") == F.upper(F.trim("codigo"))
    totals_df = (
        filter_snapshot_rows(raw_df)
        .groupBy(*SNAPSHOT_KEY)
        .agg(
            weight_sum.alias("weight_sum"),
            F.abs(F.zeroifnull(weight_sum) - 100).alias("weight_gap"),
            F.sum(
                F.when(is_valid_ticker, 0.0).otherwise(
                    F.abs(F.zeroifnull("part_percent"))
                )
            ).alias("garbled_weight"),
            F.greatest(
                F.lit(GAP_TOLERANCE),
                F.count("part_percent") / HALF_THOUSANDTHS_PER_POINT,
            ).alias("tolerance"),
        )
        .withColumn(
            "is_sound", F.greatest("weight_gap", "garbled_weight") <= F.col("tolerance")
        )
    )
    preceding_window = index_date_window().rowsBetween(Window.unboundedPreceding, -1)

    def get_last_valid_value(column: str) -> Column:
        return F.max(F.when(F.col("is_sound"), F.col(column))).over(preceding_window)

    return totals_df.withColumn("previous_dt", get_last_valid_value(DATE)).withColumn(
        "fallback_dt", get_last_valid_value("previous_dt")
    )


def _compute_turnover(raw_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    measures = {
        "weight": F.col("part_percent"),
        "quantity": grouped_integer(F.col("qtde_teorica")),
    }
    comparison_df = compare_snapshots(
        filter_holding_rows(raw_df), pairs_df.dropna(subset="previous_dt"), measures
    )
    has_changed = (F.col("held") != F.col("previous_held")) | (
        F.col("quantity") != F.col("previous_quantity")
    )
    turnover_df = comparison_df.groupBy(
        *SNAPSHOT_KEY, F.col("previous_dt").alias("baseline_dt")
    ).agg(
        F.round(turnover(), 6).alias("turnover"),
        F.count_if(has_changed).alias("changed_members"),
    )
    return turnover_df.select(*SNAPSHOT_KEY, *_TURNOVER_COLUMNS)


def _with_verdicts(
    totals_df: DataFrame, turnover_df: DataFrame, history: int
) -> DataFrame:
    current_turnover = F.col("turnover")
    median_turnover = F.col("usual_turnover")
    is_outlier = F.col("movement_score") > ANOMALY_SCORE_THRESHOLD
    reason = (
        F.when(F.col("weight_gap") > F.col("tolerance"), "weights_off")
        .when(F.col("garbled_weight") > F.col("tolerance"), "garbled_tickers")
        .when(current_turnover > WRONG_INDEX_TURNOVER_THRESHOLD, "foreign_portfolio")
        .when(is_outlier & (F.col("changed_members") == 0), "unexplained_move")
    )
    verdict = (
        F.when(F.col("reason").isNotNull(), "corrupted")
        .when(F.col("is_repeat"), "stale")
        .when(median_turnover.isNull() | current_turnover.isNull(), "new")
        .when((current_turnover == 0) & (median_turnover > 0), "stale")
        .when(is_outlier, "rebalanced")
        .otherwise("normal")
    )
    scored_df = _with_turnover_baseline(
        totals_df.join(turnover_df, SNAPSHOT_KEY, "left"), history
    )
    return scored_df.withColumn("reason", reason).withColumn("verdict", verdict)


def _with_turnover_baseline(turnover_df: DataFrame, history: int) -> DataFrame:
    current_turnover = F.col("turnover")
    recent_turnovers = F.col("recent")
    median_turnover = F.col("usual_turnover")
    turnover_history = F.collect_list(F.when(F.col("is_sound"), current_turnover)).over(
        index_date_window().rowsBetween(-history, -1)
    )
    robust_stddev = _MAD_TO_SIGMA * _median(
        F.transform(recent_turnovers, lambda value: F.abs(value - median_turnover))
    )
    return (
        turnover_df.withColumn("recent", turnover_history)
        .withColumn(
            "usual_turnover",
            F.when(
                F.size(recent_turnovers) >= MIN_HISTORY_SIZE, _median(recent_turnovers)
            ),
        )
        .withColumn(
            "movement_score",
            (current_turnover - median_turnover)
            / F.greatest(robust_stddev, median_turnover / 4, F.lit(MIN_SPREAD)),
        )
    )


def _median(values: Column) -> Column:
    return F.get(F.sort_array(values), F.floor(F.size(values) / 2).cast("int"))
