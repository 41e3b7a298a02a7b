"""Index membership changes between consecutive snapshots, regardless of the time gap between them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.functions.numbers import grouped_integer
from snapshot_lake.operators.holdings import (
    repartition_by_member,
    compare_snapshots,
    pair_consecutive_snapshots,
    filter_holding_rows,
    index_date_window,
    member_date_window,
    snapshot_date,
    get_distinct_snapshots,
)
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE, HOLDING_KEY, SNAPSHOT_KEY


def _compare_consecutive_snapshots(raw: DataFrame) -> DataFrame:
    holdings = filter_holding_rows(raw)
    return compare_snapshots(
        holdings,
        pair_consecutive_snapshots(holdings),
        {"weight": F.col("part_percent")},
    )


def membership_changes(raw: DataFrame) -> DataFrame:
    """Return tickers that entered or left an index, with their weight from the snapshot that contains them."""
    return (
        _compare_consecutive_snapshots(raw)
        .where(F.col("held") != F.col("previous_held"))
        .select(
            *HOLDING_KEY,
            "previous_dt",
            F.when(F.col("held"), "entered").otherwise("left").alias("change_kind"),
            F.coalesce("weight", "previous_weight").alias("weight"),
        )
    )


def turnover() -> Column:
    """Return the turnover aggregate for a snapshot comparison: half the sum of absolute weight changes."""
    return F.sum(F.abs(F.zeroifnull("weight") - F.zeroifnull("previous_weight"))) / 2


def index_turnover(raw: DataFrame) -> DataFrame:
    """Compute turnover in percentage points and count ticker entries and exits since the previous snapshot."""
    return (
        _compare_consecutive_snapshots(raw)
        .groupBy(*SNAPSHOT_KEY, "previous_dt")
        .agg(
            turnover().alias("turnover"),
            F.count_if(~F.col("previous_held")).alias("entered_count"),
            F.count_if(~F.col("held")).alias("left_count"),
        )
    )


def compute_membership_periods(raw: DataFrame) -> DataFrame:
    """Return each period of consecutive snapshots in which an index holds a ticker."""
    holdings = filter_holding_rows(raw).select(*HOLDING_KEY)
    calendar = get_distinct_snapshots(holdings).select(
        *SNAPSHOT_KEY,
        F.unix_date(snapshot_date()).alias("day"),
        F.row_number().over(index_date_window()).alias("ordinal"),
        F.lead(DATE).over(index_date_window()).isNull().alias("is_latest"),
    )
    # Gaps and islands: the snapshot ordinal minus the ticker's row number is constant within a period.
    ticker_row_number = F.row_number().over(
        Window.partitionBy("indice", "codigo").orderBy("day")
    )
    return (
        join_summary(holdings.distinct(), calendar, SNAPSHOT_KEY)
        .withColumn("spell", F.col("ordinal") - ticker_row_number)
        .groupBy("indice", "codigo", "spell")
        .agg(
            F.date_from_unix_date(F.min("day")).alias("first_date"),
            F.date_from_unix_date(F.max("day")).alias("last_date"),
            F.count("*").alias("snapshot_count"),
            F.bool_or("is_latest").alias("is_current"),
        )
        .drop("spell")
    )


def find_quantity_changes(raw: DataFrame) -> DataFrame:
    """Return holdings whose theoretical quantity differs from the previous non-null value for that index and ticker."""
    quantity = F.col("quantity")
    previous_quantity = F.col("previous_quantity")
    return (
        repartition_by_member(raw)
        .groupBy(*HOLDING_KEY)
        .agg(F.max(grouped_integer(F.col("qtde_teorica"))).alias("quantity"))
        .where(quantity.isNotNull())
        .select(
            "indice",
            "codigo",
            DATE,
            F.lag(DATE).over(member_date_window()).alias("previous_dt"),
            quantity,
            F.lag(quantity).over(member_date_window()).alias("previous_quantity"),
        )
        .where(quantity != previous_quantity)
        .withColumn("ratio", F.try_divide(quantity, previous_quantity))
    )
