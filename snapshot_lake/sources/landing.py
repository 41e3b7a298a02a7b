"""Read the landing area as one row per downloaded file (``schemas.DOWNLOADS``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import schemas
from snapshot_lake.functions.dates import utc_date
from snapshot_lake.functions.keys import DATA_SUFFIX, extract_or_null

# Validating a whole file in one task takes roughly 20 times the file size in memory.
MAX_WHOLE_FILE_BYTES = 16 * 2**20


def is_packed(location: str) -> bool:
    """Return True if ``location`` is a Parquet table of packed files, a format suited to many small files."""
    return location.rstrip("/").endswith(DATA_SUFFIX)


def read_landing(
    spark: SparkSession,
    location: str,
    *,
    index: str | None = None,
    snapshot_date: dt.date | None = None,
    skip_missing: bool = False,
    whole_file_bytes: int | None = None,
) -> DataFrame:
    """Read downloads recursively from a directory, or from a packed Parquet table.

    The options apply only to directories. ``index`` and ``snapshot_date`` override the values derived from paths. With
    ``skip_missing``, files deleted before they are read are ignored. Files larger than ``whole_file_bytes``
    are returned with null content, and ingestion later reads them in byte ranges.
    """
    if is_packed(location):
        return spark.read.schema(schemas.DOWNLOADS).parquet(location)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, ignoreMissingFiles=skip_missing
    )
    downloads_df = as_downloads(
        reader.load(location), index=index, snapshot_date=snapshot_date
    )
    return (
        downloads_df
        if whole_file_bytes is None
        else omit_large_file_content(downloads_df, whole_file_bytes)
    )


def omit_large_file_content(
    downloads_df: DataFrame, whole_file_bytes: int
) -> DataFrame:
    """Set ``content`` to null for large files. The size filter is pushed down to the scan, so they are never loaded."""
    is_small = F.col("size_bytes") <= whole_file_bytes
    # Making content non-nullable lets Spark skip the small files when filtering for null content.
    small_files_df = downloads_df.where(is_small).withColumn(
        "content", F.coalesce("content", F.lit(b""))
    )
    return small_files_df.union(
        downloads_df.where(~is_small).withColumn("content", F.lit(None).cast("binary"))
    )


def as_downloads(
    files_df: DataFrame,
    *,
    index: str | None = None,
    snapshot_date: dt.date | None = None,
) -> DataFrame:
    """Map binary files at ``yyyy-MM-dd/INDEX.csv`` or ``yyyy-MM-dd/INDEX (1).csv`` to the downloads schema.

    For files outside a date directory, the snapshot date falls back to the UTC modification date.
    """
    path = F.col("path")
    modified_at = F.col("modificationTime")
    index_from_name = F.regexp_extract(
        F.substring_index(path, "/", -1), r"\A[^ ._]*", 0
    )
    date_from_path = extract_or_null(
        path, r"/([0-9]{4}-[0-9]{2}-[0-9]{2})/[^/]*\z"
    ).try_cast("date")
    return files_df.select(
        path,
        F.coalesce(F.lit(index), index_from_name).alias("indice"),
        F.coalesce(F.lit(snapshot_date), date_from_path, utc_date(modified_at)).alias(
            "snapshot_date"
        ),
        modified_at.alias("modified_at"),
        F.col("length").alias("size_bytes"),
        "content",
    )
