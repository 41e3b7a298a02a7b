"""Ingest downloads as they land."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from snapshot_lake import schemas, storage
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.functions.keys import source_file
from snapshot_lake.plans.ingest import ingest_downloads
from snapshot_lake.sources.landing import (
    MAX_WHOLE_FILE_BYTES,
    as_downloads,
    is_packed,
    omit_large_file_content,
)
from snapshot_lake.streaming.runtime import Schedule, file_reader, watch_parquet
from snapshot_lake.zones import RawZone


def watch_landing(
    spark: SparkSession, location: str, whole_file_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read downloads like ``read_landing``, but as a stream and with each download's ``source_file``.

    Spark reads each path once, so a download must only get its final name once complete. Files deleted before they
    are read are skipped, as are unpacked files larger than ``whole_file_bytes``; the caller must handle both cases.
    """
    if is_packed(location):
        packed_df = watch_parquet(spark, location, schemas.DOWNLOADS, skip_missing=True)
        return packed_df.withColumn("source_file", source_file())
    storage.make_folder(spark, location)
    reader = file_reader(spark, schemas.BINARY_FILES).options(
        recursiveFileLookup=True, ignoreMissingFiles=True
    )
    files_df = (
        reader.format("binaryFile")
        .load(location)
        .where(F.col("length") <= whole_file_bytes)
    )
    return as_downloads(files_df).withColumn("source_file", F.col("path"))


def ingest_on_arrival(
    landing_location: str,
    raw: RawZone,
    quarantine_location: str,
    schedule: Schedule,
    file_format: FileFormat = EXCHANGE_FORMAT,
    *,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> StreamingQuery:
    """Upsert the latest valid download of each snapshot into the raw zone, regardless of arrival order.

    Each micro-batch is reconciled with its file listing in the checkpoint. A listed file that has been deleted,
    whether during the batch or before a restart, is quarantined as ``vanished``.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with storage.own_folder(
            raw.spark, f"{schedule.checkpoint}/downloads"
        ) as staging_dir:
            # Materialize the batch because downloads are read twice, and a file could be deleted between reads.
            staged_df = storage.materialize(batch_df, f"{staging_dir}/arrived")
            listed_files_df = schedule.listed_files(raw.spark, batch_id)
            unread_paths = [
                path
                for (path,) in listed_files_df.subtract(
                    staged_df.select("source_file")
                ).collect()
            ]
            downloads_df = staged_df.drop("source_file")
            if unread_paths:
                downloads_df = downloads_df.union(
                    _recheck_missing_downloads(
                        raw.spark, unread_paths, landing_location, whole_file_bytes
                    )
                )
            ingest_downloads(
                downloads_df,
                raw,
                f"{quarantine_location}/batch={batch_id}",
                file_format,
                keep_newer=True,
            )

    return schedule.start(
        watch_landing(raw.spark, landing_location, whole_file_bytes), process_batch
    )


def _recheck_missing_downloads(
    spark: SparkSession, paths: list[str], landing_location: str, whole_file_bytes: int
) -> DataFrame:
    """Build download records for files that produced no rows because they are empty, too large or deleted."""
    existing_paths = {path for path in paths if storage.exists(spark, path)}
    missing_table = pa.table(
        {
            "path": pa.array(
                [path for path in paths if path not in existing_paths], pa.string()
            )
        }
    )
    missing_df = spark.createDataFrame(missing_table).to(schemas.DOWNLOADS)
    if is_packed(landing_location):
        return missing_df
    reader = (
        spark.read.format("binaryFile")
        .schema(schemas.BINARY_FILES)
        .option("recursiveFileLookup", True)
    )
    existing_df = as_downloads(
        reader.load([storage.literal_path(path) for path in existing_paths])
    )
    return missing_df.union(omit_large_file_content(existing_df, whole_file_bytes))
