"""Incrementally maintained materialized views over the raw stream."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshot_lake import storage
from snapshot_lake.operators.holdings import filter_holding_rows, get_latest_holdings
from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE, HOLDING_KEY
from snapshot_lake.sinks.dated_table import DatePartitionedTable, distinct_dates
from snapshot_lake.sinks.files import parquet_writer, write_parquet
from snapshot_lake.streaming.runtime import Schedule

_VALUE_COUNTS_SCHEMA = f"{DATE} string, tipo string, kind string, value string, occurrences long, batch long, attempt string"


def maintain_class_report(
    raw_df: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain exact counts of distinct tickers, distinct names and rows per date and class at ``location``.

    Spark does not support distinct counts on a stream, so the tickers and names seen so far are stored as state under
    the checkpoint, partitioned by date. Each micro-batch reads only the partitions for its own dates and adds its new
    values to the previous batch's report.
    """
    group_cols = [DATE, "tipo"]
    kind = F.col("kind")
    state_path = f"{schedule.checkpoint}/values"
    unpivot_expr = F.stack(
        F.lit(3),
        F.lit("ticker"),
        "codigo",
        F.lit("name"),
        "acao",
        F.lit("row"),
        F.lit(""),
    )
    # Hash the date: it can be any string, including one that is not a valid directory name.
    date_hash = F.xxhash64(DATE).alias("day")

    def read_state(spark: SparkSession, partitions: set[str]) -> DataFrame:
        existing = sorted(
            partitions.intersection(storage.list_names(spark, state_path))
        )
        return spark.read.schema(_VALUE_COUNTS_SCHEMA).parquet(
            *(f"{state_path}/{partition}" for partition in existing)
        )

    def store_new_values(batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Store and return the batch's previously unseen values and its row counts, each with its ``occurrences``."""
        spark = batch_df.sparkSession
        attempt_id = uuid.uuid4().hex
        partitions = {
            f"day={value}"
            for (value,) in batch_df.select(DATE).distinct().select(date_hash).collect()
        }
        incoming_df = batch_df.select(
            *group_cols,
            unpivot_expr.alias("kind", "value"),
            F.lit(False).alias("is_known"),
        )
        state_df = read_state(spark, partitions).where(
            (F.col("batch") < batch_id) & (kind != "row")
        )
        combined_df = incoming_df.dropna(subset="value").union(
            state_df.select(*group_cols, "kind", "value", F.lit(True))
        )
        value_counts_df = combined_df.groupBy(*group_cols, "kind", "value").agg(
            F.count("*").alias("occurrences"), F.bool_or("is_known").alias("is_known")
        )
        # A failed attempt may have written the same values already; such duplicates do not affect later batches.
        lineage_cols = F.lit(batch_id).cast("long").alias("batch"), F.lit(
            attempt_id
        ).alias("attempt")
        new_df = (
            value_counts_df.where(~F.col("is_known"))
            .drop("is_known")
            .select("*", *lineage_cols, date_hash)
        )
        parquet_writer(new_df, "append", ["day"]).parquet(state_path)
        return read_state(spark, partitions).where(F.col("attempt") == attempt_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        previous_path, current_path = (
            schedule.carried_over("report", i) for i in (batch_id - 1, batch_id)
        )
        counts_df = store_new_values(batch_df, batch_id).select(
            *group_cols,
            (kind == "ticker").cast("bigint").alias("ticker_count"),
            (kind == "name").cast("bigint").alias("name_count"),
            F.when(kind == "row", F.col("occurrences")).alias("row_count"),
        )
        if batch_id > 0:
            counts_df = counts_df.union(
                batch_df.sparkSession.read.schema(counts_df.schema).parquet(
                    previous_path
                )
            )
        report_df = counts_df.groupBy(*group_cols).agg(
            *(F.sum(c).alias(c) for c in counts_df.columns[len(group_cols) :])
        )
        # The report has only one row per date and class, so write a single file.
        write_parquet(
            storage.materialize(report_df.repartition(1), current_path), location
        )

    return schedule.start(
        keep_share_classes(raw_df).select(*group_cols, "codigo", "acao"), process_batch
    )


def maintain_latest_compositions(
    raw_df: DataFrame, table: DatePartitionedTable, schedule: Schedule
) -> StreamingQuery:
    """Maintain each index's holdings as of its latest date in ``table`` (``schemas.COMPOSITIONS``).

    Each micro-batch is merged with the stored holdings by taking the latest date and the maximum weight, so the result
    is independent of row order, batch boundaries and duplicates. Only the old and new date partitions of changed
    indices are rewritten; a batch that changes no index writes nothing.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.recover()
        with storage.own_folder(
            table.spark, f"{schedule.checkpoint}/merges"
        ) as temp_dir:
            incoming_df = storage.materialize(
                get_latest_holdings(batch_df).select(*table.schema.names),
                f"{temp_dir}/offered",
            )
            existing_df = _filter_by_indices(table.read(), incoming_df)
            merged_df = get_latest_holdings(
                incoming_df.union(existing_df).withColumnRenamed(
                    "weight", "part_percent"
                )
            )
            merged_df = storage.materialize(
                merged_df.select(*table.schema.names), f"{temp_dir}/merged"
            )
            changed_df = storage.materialize(
                merged_df.subtract(existing_df).select("indice").distinct(),
                f"{temp_dir}/changed",
            )
            updates_df = _filter_by_indices(merged_df, changed_df)
            if dates := distinct_dates(
                updates_df.union(_filter_by_indices(existing_df, changed_df))
            ):
                table.rewrite(
                    lambda df: _filter_by_indices(
                        df, changed_df, "left_anti"
                    ).unionByName(updates_df),
                    dates,
                )

    return schedule.start(
        filter_holding_rows(raw_df).select(*HOLDING_KEY, "part_percent"), process_batch
    )


def _filter_by_indices(
    df: DataFrame, indices_df: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return join_summary(df, indices_df.select("indice").distinct(), ["indice"], how)
