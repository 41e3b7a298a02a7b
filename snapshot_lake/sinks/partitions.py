"""Sync a catalog table's partitions with its directories in storage, for any number of partitions.

There are few top-level (date) directories. Spark lists their contents one wave (a group of dates) at a time and
compares them with the catalog's partitions for those dates. Only the differences are collected, and they are applied
to the catalog in batches. The Spark driver therefore holds one wave's listing, and this process holds one batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.schemas import quote_name, quote_string_literal
from snapshot_lake.session import in_small_splits

PARTITIONS_PER_STATEMENT = 500
PARTITIONS_PER_WAVE = 100_000
# Maximum growth factor in directory count between waves, since later dates may have far more partitions.
_WAVE_GROWTH = 8


def sync_partitions(
    spark: SparkSession,
    name: str,
    location: str,
    partition_by: Sequence[str],
    folders: Sequence[str] | None = None,
) -> None:
    """Add the partitions that have data and drop those that have none, within the top-level ``folders`` (default all).

    ``name`` must be quoted for SQL. The next run completes an interrupted sync. Data files are never deleted.
    """
    existing_dirs = {
        folder
        for folder in storage.list_names(spark, location)
        if folder.startswith(f"{partition_by[0]}=")
    }
    if len(partition_by) == 1:
        registered_dirs = {
            path for (path,) in spark.sql(f"SHOW PARTITIONS {name}").collect()
        }
        selected_dirs = (
            existing_dirs | registered_dirs if folders is None else set(folders)
        )
        dirs_with_data = {
            folder
            for folder in selected_dirs & existing_dirs
            if storage.holds_data(spark, f"{location}/{folder}")
        }
        changes = [
            (path, path in dirs_with_data)
            for path in sorted(dirs_with_data ^ (registered_dirs & selected_dirs))
        ]
        alter_partitions(spark, name, changes)
        return

    # Track potentially registered dates in a manifest, since getting them from the catalog means listing every partition.
    manifest_path = f"{location}/_registered.json"
    known_dirs = existing_dirs.union(storage.read_json(spark, manifest_path) or [])
    storage.write_json(spark, manifest_path, sorted(known_dirs))
    pending_dirs = sorted(known_dirs if folders is None else set(folders))
    wave_size = 1
    while pending_dirs:
        wave, pending_dirs = pending_dirs[:wave_size], pending_dirs[wave_size:]
        stored_df = _stored(
            spark,
            [f"{location}/{folder}" for folder in wave if folder in existing_dirs],
            partition_by,
        )
        partition_count = _sync_wave(stored_df, name, wave)
        wave_size = max(
            1,
            min(
                wave_size * _WAVE_GROWTH,
                wave_size * PARTITIONS_PER_WAVE // max(partition_count, 1),
            ),
        )


def alter_partitions(
    spark: SparkSession, name: str, changes: Iterable[tuple[str, bool]]
) -> None:
    """Apply ``(path, is_stored)`` changes in batches, adding each partition if it is stored and dropping it otherwise."""
    for batch in storage.batches(changes, PARTITIONS_PER_STATEMENT):
        _alter(spark, name, batch)


def _stored(
    spark: SparkSession, folders: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Return the ``partition`` of each data file, as a path such as ``a=1/b=2``."""
    partition_pattern = "/".join(rf"\Q{column}\E=[^/]+" for column in partition_by)
    partition = F.regexp_extract("path", rf"/({partition_pattern})/[^/]+\z", 1).alias(
        "partition"
    )
    return (
        storage.list_files(spark, folders)
        .select(partition)
        .where(F.col("partition") != "")
    )


def _sync_wave(stored: DataFrame, name: str, folders: Sequence[str]) -> int:
    """Sync the partitions under ``folders`` and return the number of partitions compared."""
    spark = stored.sparkSession
    partition_dfs = (
        spark.sql(f"SHOW PARTITIONS {name} {_partition_spec(folder)}")
        for folder in folders
    )
    registered_df = functools.reduce(DataFrame.union, partition_dfs).withColumn(
        "is_stored", F.lit(False)
    )
    grouped = (
        stored.withColumn("is_stored", F.lit(True))
        .union(registered_df)
        .groupBy("partition")
    )
    flags = F.max("is_stored").alias("is_stored"), (
        F.min("is_stored") == F.max("is_stored")
    ).alias("differs")
    with in_small_splits(spark), storage.cached(grouped.agg(*flags)) as comparison_df:
        partition_count = comparison_df.count()
        alter_partitions(
            spark,
            name,
            comparison_df.where("differs")
            .select("partition", "is_stored")
            .toLocalIterator(),
        )
    return partition_count


def _alter(spark: SparkSession, name: str, changes: Sequence[tuple[str, bool]]) -> None:
    if specs_to_add := [
        _partition_spec(path) for path, is_stored in changes if is_stored
    ]:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(specs_to_add)}")
    if specs_to_drop := [
        _partition_spec(path) for path, is_stored in changes if not is_stored
    ]:
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS {', '.join(specs_to_drop)}")


def _partition_spec(path: str) -> str:
    """Build the SQL ``PARTITION`` clause for the partition directory ``path``."""
    key_values = (segment.split("=", 1) for segment in path.split("/"))
    return f"PARTITION ({', '.join(f'{quote_name(key)} = {quote_string_literal(unquote(value))}' for key, value in key_values)})"
