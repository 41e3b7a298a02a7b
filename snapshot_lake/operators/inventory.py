"""Storage inventory reports built from the lake's object listing, without reading file contents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import parse_partition_date
from snapshot_lake.functions.keys import folder_of, is_data_file, partition_from_path
from snapshot_lake.operators.skew import with_position
from snapshot_lake.schemas import DATE

PARTITION = [DATE, "codigo"]

_SIZE_BAND_BYTES = 65_536


def _starts_with_any(key: Column, prefixes: Sequence[str]) -> Column:
    has_prefix = F.lit(False)
    for prefix in prefixes:
        has_prefix |= key.startswith(prefix)
    return has_prefix


def list_scanned_files(
    objects_df: DataFrame, roots: Sequence[str], exclusions: Sequence[str] = ()
) -> DataFrame:
    """List the files a recursive scan of ``roots`` would read, with the partition date parsed from each path."""
    key = F.col("object_key")
    in_scope = _starts_with_any(key, roots) & ~_starts_with_any(key, exclusions)
    return (
        objects_df.where(in_scope & is_data_file(key) & (F.col("size_bytes") > 0))
        .select(key, partition_from_path(key).alias(DATE))
        .withColumn("snapshot_date", parse_partition_date(F.col(DATE)))
    )


def build_small_file_report(objects_df: DataFrame) -> DataFrame:
    """Report file counts, folder counts and file size statistics per zone and date."""
    key = F.col("object_key")
    group_cols = ["zone_name", DATE]
    files_df = objects_df.where(
        key.rlike(r"\A(?:raw|refined)/dt_particao=[0-9]+/") & is_data_file(key)
    ).select(
        F.substring_index(key, "/", 1).alias("zone_name"),
        F.substring_index(F.substring_index(key, "/", 2), "=", -1).alias(DATE),
        folder_of(key).alias("folder"),
        "size_bytes",
    )
    folders_df = files_df.groupBy(*group_cols, "folder").agg(
        F.count("*").alias("files"), F.sum("size_bytes").alias("bytes")
    )
    summary_df = folders_df.groupBy(*group_cols).agg(
        F.sum("files").alias("file_count"),
        F.count("*").alias("folder_count"),
        F.max("files").alias("max_folder_files"),
        F.sum("bytes").alias("total_bytes"),
    )
    return summary_df.join(_median_size(files_df, group_cols), group_cols)


def _median_size(files_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact median file size from a histogram, since Spark's median buffers a whole group in one task."""
    size = F.col("size_bytes")
    count = F.col("count")
    total = F.col("total")
    histogram_df = files_df.groupBy(*group_cols, size).count()
    ranked_df = with_position(
        histogram_df, group_cols, F.floor(size / _SIZE_BAND_BYTES), [size], count
    )
    is_median_bin = (2 * F.col("preceding") <= total) & (
        2 * (F.col("preceding") + count) >= total
    )
    return (
        ranked_df.where(is_median_bin)
        .groupBy(*group_cols)
        .agg(F.avg(size).alias("median_bytes"))
    )


def reconcile_partitions(
    objects_df: DataFrame, catalog_partitions_df: DataFrame
) -> DataFrame:
    """Classify each (date, ticker) partition as added (storage only), stale (catalog only) or kept (both)."""
    key = F.col("object_key")
    path_pattern = (
        r"\Arefined/dt_particao=([^/]+)/codigo=([^/]+)/[^/_.][^/]*\.parquet\z"
    )
    stored_df = objects_df.where(
        (F.col("size_bytes") > 0) & key.rlike(path_pattern)
    ).select(
        F.regexp_extract(key, path_pattern, 1).alias(DATE),
        F.regexp_extract(key, path_pattern, 2).alias("codigo"),
        F.lit(True).alias("is_file"),
    )
    combined_df = stored_df.unionByName(
        catalog_partitions_df.select(*PARTITION, F.lit(False).alias("is_file"))
    )
    is_file = F.col("is_file")
    status = (
        F.when(F.bool_and(is_file), "added")
        .when(F.bool_or(is_file), "kept")
        .otherwise("stale")
    )
    return combined_df.groupBy(*PARTITION).agg(
        status.alias("status"), F.count_if(is_file).alias("file_count")
    )
