"""Writers for plain Parquet and CSV files."""

from __future__ import annotations

import secrets
from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter

from snapshot_lake import storage

# Quoted fields may contain line breaks, so CSV files are not splittable and must be small enough for a single task.
CSV_ROWS_PER_FILE = 2_000_000

# A page is the smallest unit a Parquet reader decodes, so smaller pages let predicate pushdown skip more data.
SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 500}


def rebalance_partitions(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Rebalance by the partition columns to write fewer, evenly sized files. AQE splits large partitions."""
    return rows.hint("rebalance", *partition_by)


def parquet_writer(
    rows: DataFrame, mode: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Return a Snappy Parquet writer whose ``overwrite`` replaces the whole target, regardless of session config."""
    return (
        rows.write.mode(mode)
        .partitionBy(*partition_by)
        .option("compression", "snappy")
        .option("partitionOverwriteMode", "static")
        # With the default attempt ID, this job would also commit files left behind by a killed job.
        .option("mapreduce.job.application.attempt.id", secrets.randbelow(2**31))
    )


def write_parquet(
    rows: DataFrame,
    location: str,
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    output_df = rebalance_partitions(rows, partition_by) if partition_by else rows
    parquet_writer(output_df, mode, partition_by).parquet(location)


def write_once(rows: DataFrame, location: str) -> DataFrame:
    """Atomically write ``rows`` to ``location`` if it does not exist, and return the data stored there."""
    spark = rows.sparkSession
    if not storage.exists(spark, location):
        with storage.own_folder(
            spark, f"{location.rpartition('/')[0]}/_drafts"
        ) as staging:
            write_parquet(rows, f"{staging}/rows")
            storage.move_all(spark, [(f"{staging}/rows", location)])
    return spark.read.schema(rows.schema).parquet(location)


def write_for_lookups(
    rows: DataFrame,
    location: str,
    sort_by: Sequence[str],
    partition_by: Sequence[str] = (),
    mode: str = "overwrite",
) -> None:
    """Write sorted rows in small Parquet pages so that filters on the ``sort_by`` columns can skip most data."""
    sorted_df = rows.repartitionByRange(*sort_by).sortWithinPartitions(*sort_by)
    parquet_writer(sorted_df, mode, partition_by).options(**SMALL_PAGE_OPTIONS).parquet(
        location
    )


def write_quoted_csv(rows: DataFrame, location: str) -> None:
    """Overwrite ``location`` with UTF-8 CSV files, each with a header and all fields quoted.

    Embedded quotes are doubled, nulls become empty fields, and all other values are written unchanged.
    """
    rows.write.mode("overwrite").options(
        header=True,
        quoteAll=True,
        escape='"',
        lineSep="\n",
        emptyValue="",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=CSV_ROWS_PER_FILE,
    ).csv(location)
