"""Build the share class report from the registered refined table and export it for external tools."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake.operators.class_reports import count_tickers_per_class
from snapshot_lake.operators.lookup import isin_with_pushdown
from snapshot_lake.operators.refine import on_date, with_plain_names, with_source_names
from snapshot_lake.schemas import SNAPSHOT_KEY
from snapshot_lake.sinks.files import write_quoted_csv
from snapshot_lake.sources.files import read_quoted_csv


def export_class_report(
    spark: SparkSession, table: str, date: str, location: str
) -> None:
    """Export distinct ticker counts per share class for one ``yyyyMMdd`` date, reading only that partition."""
    report_df = count_tickers_per_class(on_date(spark.table(table), date))
    # The report has at most one row per allowed share class, so write a single file.
    write_quoted_csv(
        with_source_names(report_df).repartition(1).sortWithinPartitions("Tipo"),
        location,
    )


def read_class_report(spark: SparkSession, location: str) -> DataFrame:
    """Read an exported class report with schema inference, as a charting tool or notebook would."""
    report_df = with_plain_names(read_quoted_csv(spark, location))
    return report_df.select("tipo", F.col("num_acoes").cast("bigint"))


def export_snapshot_reports(
    spark: SparkSession, table: str, location: str
) -> DataFrame:
    """Export distinct ticker counts by index, date and share class, and return the exported rows."""
    report_df = with_source_names(
        count_tickers_per_class(spark.table(table), *SNAPSHOT_KEY)
    )
    write_quoted_csv(report_df, location)
    return with_plain_names(read_quoted_csv(spark, location, report_df.schema))


def lookup_tickers(
    spark: SparkSession, table: str, tickers: Iterable[str]
) -> DataFrame:
    """Return the rows for ``tickers`` across all dates and indices. Matching is exact, and nulls never match.

    The result does not depend on the table layout. If the table is sorted by ticker, predicate pushdown skips
    most non-matching Parquet pages.
    """
    return spark.table(table).where(isin_with_pushdown(F.col("codigo"), tickers))
