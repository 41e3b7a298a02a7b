"""Write Parquet files with custom file names, which Spark's built-in writer does not support."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.functions.keys import extract_or_null
from snapshot_lake.sinks.files import parquet_writer
from snapshot_lake.sinks.small_files import write_small_files


def write_named_files(df: DataFrame, location: str) -> None:
    """Write each row to the new file named by its ``path`` column, relative to ``location``.

    On a mounted file system, tasks write and rename the files. On other stores, Spark writes one file per path
    to a staging directory, and the files are then renamed in batches.
    """
    spark = df.sparkSession
    if storage.mounted_path(spark, location):
        write_small_files(df.repartition("path"), location, ["path"], lambda path: path)
        return
    hashed_df = df.withColumn("draft", F.sha2("path", 256))
    with storage.own_folder(spark, f"{location}/_drafts") as staging_dir:
        writer = parquet_writer(
            hashed_df.drop("path").repartition("draft"), "append", ["draft"]
        )
        writer.option("maxRecordsPerFile", 0).parquet(staging_dir)
        files_df = storage.list_files(spark, [staging_dir]).select(
            F.col("path").alias("file")
        )
        files_df = files_df.withColumn(
            "draft", extract_or_null(F.col("file"), r"/draft=([0-9a-f]+)/[^/]+\z")
        )
        moves_df = files_df.join(
            hashed_df.select("draft", "path").distinct(), "draft"
        ).select("file", "path")
        storage.move_all(
            spark,
            ((file, f"{location}/{path}") for file, path in moves_df.toLocalIterator()),
        )
