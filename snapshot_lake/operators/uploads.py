"""Handle re-uploaded files. Each upload is a whole file, and the highest ``upload_id`` per key supersedes the rest."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.functions.keys import extract_partition_value
from snapshot_lake.operators.lookup import KeyFilter
from snapshot_lake.operators.skew import filter_by_keys, join_summary
from snapshot_lake.schemas import DATE, HOLDING_FIELDS

_UPLOAD_KEY = ["object_key", "upload_id"]


def get_uploaded_keys(uploads: DataFrame) -> DataFrame:
    return uploads.select("object_key").distinct()


def filter_by_files_with_pruning(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Like ``filter_by_files``, but prune a date-partitioned table to the partitions that the keys refer to.

    Keys outside the date partitions are handled separately, with a filter that allows Parquet data skipping.
    """
    partition_date = extract_partition_value(F.col("object_key"))
    dates = {date for (date,) in keys.select(partition_date).distinct().collect()}
    matched = filter_by_files(
        rows.where(F.col(DATE).isin(sorted(dates - {None}))),
        keys.where(partition_date.isNotNull()),
    )
    if None not in dates:
        return matched
    return matched.union(
        KeyFilter(keys.where(partition_date.isNull()).select("object_key")).matching(
            rows
        )
    )


def filter_by_files(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows whose ``object_key`` appears in ``keys``."""
    return filter_by_keys(rows, keys.select("object_key"))


def _get_latest_upload_ids(uploads: DataFrame) -> DataFrame:
    return uploads.groupBy("object_key").agg(F.max("upload_id").alias("upload_id"))


def _get_superseded_upload_ids(uploads: DataFrame) -> DataFrame:
    """Return the IDs of all but the latest upload per key. Most keys are uploaded once, so there are usually few."""
    is_latest = F.col("upload_id").eqNullSafe(
        F.max("upload_id").over(Window.partitionBy("object_key"))
    )
    return (
        uploads.select(*_UPLOAD_KEY)
        .distinct()
        .withColumn("is_last", is_latest)
        .where(~F.col("is_last"))
        .select(*_UPLOAD_KEY)
    )


def get_latest_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rows of the latest upload per key."""
    return filter_by_keys(uploads, _get_superseded_upload_ids(uploads), "left_anti")


def get_superseded_uploads(uploads: DataFrame) -> DataFrame:
    """Return the rows of all but the latest upload per key."""
    return filter_by_keys(uploads, _get_superseded_upload_ids(uploads))


def split_by_upload_time(
    uploads: DataFrame, cutoff: dt.datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into the uploads whose earliest ``uploaded_at`` is before ``cutoff`` and the remaining uploads."""
    earlier_ids = (
        uploads.where(F.col("uploaded_at") < cutoff).select(*_UPLOAD_KEY).distinct()
    )
    return join_summary(uploads, earlier_ids, _UPLOAD_KEY, "left_semi"), join_summary(
        uploads, earlier_ids, _UPLOAD_KEY, "left_anti"
    )


def exclude_superseded_uploads(uploads: DataFrame, applied: DataFrame) -> DataFrame:
    """Drop uploads whose key already has a higher ``upload_id`` in ``applied``."""
    applied_ids = _get_latest_upload_ids(
        KeyFilter(get_uploaded_keys(uploads)).matching(applied)
    ).withColumnRenamed("upload_id", "applied_id")
    should_apply = F.col("applied_id").isNull() | (
        F.col("upload_id") >= F.col("applied_id")
    )
    return (
        join_summary(uploads, applied_ids, ["object_key"])
        .where(should_apply)
        .drop("applied_id")
    )


def count_row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Count ``rows_removed`` and ``rows_added`` per date and share class when ``new`` replaces ``old``."""
    is_new = F.col("is_new")
    combined = old.select(DATE, "tipo", F.lit(False).alias("is_new")).union(
        new.select(DATE, "tipo", F.lit(True))
    )
    counts = F.count_if(~is_new).alias("rows_removed"), F.count_if(is_new).alias(
        "rows_added"
    )
    return combined.groupBy(DATE, "tipo").agg(*counts)


def with_row_counts(keys: DataFrame, **tables: DataFrame) -> DataFrame:
    """Add a column named after each table, containing that table's row count per ``object_key``."""
    for name, rows in tables.items():
        counts = rows.groupBy("object_key").agg(F.count("*").alias(name))
        keys = keys.join(counts, "object_key", "left").fillna({name: 0})
    return keys


def with_uploads_applied(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return ``raw`` with the latest upload per key upserted, replacing all existing rows for that key."""
    unchanged = join_summary(
        raw, get_uploaded_keys(uploads), ["object_key"], "left_anti"
    )
    return unchanged.unionByName(get_latest_uploads(uploads), allowMissingColumns=True)


def diff_uploads(raw: DataFrame, uploads: DataFrame) -> DataFrame:
    """Return the tickers that pending uploads would add, remove or change, with their old and new weights."""
    in_old = F.col("old")
    in_new = F.col("new")
    weight = F.col("part_percent")
    before = filter_by_files(raw, get_uploaded_keys(uploads)).select(
        "object_key", *HOLDING_FIELDS, F.lit(False).alias("new")
    )
    after = get_latest_uploads(uploads).select(
        "object_key", *HOLDING_FIELDS, F.lit(True).alias("new")
    )
    entries = (
        before.unionByName(after)
        .where(F.col("codigo").isNotNull())
        .groupBy("object_key", *HOLDING_FIELDS)
        .agg(F.bool_or(~in_new).alias("old"), F.bool_or(in_new).alias("new"))
    )
    change_kind = (
        F.when(~F.bool_or(in_old), "added")
        .when(~F.bool_or(in_new), "removed")
        .when(F.bool_or(in_old != in_new), "changed")
    )
    return (
        entries.groupBy("object_key", "codigo")
        .agg(
            change_kind.alias("change_kind"),
            F.max(F.when(in_old, weight)).alias("old_weight"),
            F.max(F.when(in_new, weight)).alias("new_weight"),
        )
        .dropna(subset="change_kind")
    )
