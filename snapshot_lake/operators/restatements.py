"""Point-in-time history of each date's class report, as restated by late-arriving and corrected uploads.

Individual report versions are never computed. Each ticker's validity periods are converted to +1 and -1 deltas, and
the report history is their running sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.operators.skew import (
    repartition_by_row_count,
    join_summary,
    with_next_value,
    with_position,
)
from snapshot_lake.schemas import DATE

_UPLOAD_KEY = ["object_key", "upload_id"]
_REPORT_KEY = [DATE, "tipo"]
_TICKER_KEY = [*_REPORT_KEY, "codigo"]


def compute_upload_validity_periods(versions: DataFrame) -> DataFrame:
    """Compute each upload's validity period, from its earliest timestamp until its file gets a higher ``upload_id``.

    ``valid_to`` is null for the current upload. Uploads that arrived with or after a higher ``upload_id`` are excluded.
    """
    higher_ids_window = (
        Window.partitionBy("object_key")
        .orderBy(F.desc("upload_id"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    uploads = versions.groupBy(*_UPLOAD_KEY).agg(
        F.min("uploaded_at").alias("valid_from")
    )
    periods = uploads.withColumn(
        "valid_to", F.min("valid_from").over(higher_ids_window)
    )
    return periods.where(
        F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))
    )


def compute_ticker_count_changes(versions: DataFrame) -> DataFrame:
    """Return each ``change`` in the distinct ticker count per date and class, with its timestamp.

    ``versions`` holds the raw rows of all uploads. Periods with the same end are merged before sorting, so a ticker
    that appears in many files has one period for all current uploads, plus one for each correction of that date.
    """
    tickers = (
        keep_share_classes(versions)
        .where(F.col("codigo").isNotNull())
        .select(*_UPLOAD_KEY, *_TICKER_KEY)
    )
    ticker_periods = join_summary(
        tickers, compute_upload_validity_periods(versions), _UPLOAD_KEY
    ).where(F.col("valid_from").isNotNull())
    ticker_periods = repartition_by_row_count(
        ticker_periods, _TICKER_KEY, versions.count()
    )
    merged_periods = ticker_periods.groupBy(*_TICKER_KEY, "valid_to").agg(
        F.min("valid_from").alias("valid_from")
    )
    boundaries = F.stack(F.lit(2), "valid_from", F.lit(1), "valid_to", F.lit(-1)).alias(
        "at", "step"
    )
    deltas = merged_periods.select(*_TICKER_KEY, boundaries).where(
        F.col("at").isNotNull()
    )

    # Deltas with the same timestamp need no tie-breaker, since the resulting changes are summed.
    running_window = (
        Window.partitionBy(*_TICKER_KEY)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    active_count = F.col("holders")
    change = (active_count > 0).cast("int") - (active_count - F.col("step") > 0).cast(
        "int"
    )
    return (
        deltas.withColumn("holders", F.sum("step").over(running_window))
        .groupBy(*_REPORT_KEY, F.col("at").alias("valid_from"))
        .agg(F.sum(change).alias("change"))
        .where(F.col("change") != 0)
    )


def report_history(changes: DataFrame) -> DataFrame:
    """Accumulate ``compute_ticker_count_changes`` output into ticker counts (``num_acoes``) with validity periods."""
    minute = F.floor(F.unix_seconds("valid_from") / 60)
    running_totals = with_position(
        changes, _REPORT_KEY, minute, ["valid_from"], F.col("change")
    )
    return with_next_value(
        running_totals, _REPORT_KEY, minute, "valid_from", "valid_to"
    ).select(
        *_REPORT_KEY,
        "valid_from",
        "valid_to",
        (F.col("preceding") + F.col("change")).alias("num_acoes"),
    )
