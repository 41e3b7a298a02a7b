"""Test the two layouts for fast ticker lookups: files sorted by ticker, and catalog partitions per ticker."""

import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators.profiling import pick_values_by_frequency
from snapshot_lake.plans.report import lookup_tickers
from snapshot_lake.sinks import partitions
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.sinks.small_files import write_small_files
from snapshot_lake.zones import Lake
from tests.support import list_data_files, create_raw_df, raw_row, collect_sorted_rows


def holdings(spark, row_count, dates, tickers):
    row_id = F.col("id")
    return spark.range(row_count).select(
        F.format_string("I%05d", F.floor(row_id / 50)).alias("indice"),
        F.format_string("202507%02d", row_id % dates + 1).alias("dt_particao"),
        F.format_string("T%04d", row_id % tickers).alias("codigo"),
    )


def count_scanned_rows(df):
    """Execute ``df`` and return the number of rows decoded by the Parquet reader."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .collectLeaves()
        .head()
        .metrics()
        .apply("numOutputRows")
        .value()
    )


def test_lookup_skips_most_row_groups_and_pages(spark):
    refined = Lake.scratch(spark, layout=FileLayout("codigo", 64_000)).refined
    df = holdings(spark, 200_000, dates=2, tickers=2001)
    refined.append(df)
    refined.register()

    root = Path(refined.location.removeprefix("file:"))
    footers = [pq.read_metadata(root / name) for name in list_data_files(root)]
    row_groups = [
        footer.row_group(i) for footer in footers for i in range(footer.num_row_groups)
    ]
    ticker_stats = [
        row_group.column(footers[0].schema.names.index("codigo")).statistics
        for row_group in row_groups
    ]
    assert (
        len(ticker_stats) >= 50
        and sum(stats.min <= "T1000" <= stats.max for stats in ticker_stats) <= 4
    )

    for tickers in (["T1000"], [f"T{i:04}" for i in range(0, 2001, 170)]):
        result_df = lookup_tickers(spark, refined.table, tickers)
        assert collect_sorted_rows(result_df, *df.columns) == collect_sorted_rows(
            df.where(F.col("codigo").isin(tickers))
        )
        assert count_scanned_rows(result_df) <= 2_000 * len(tickers)
    assert count_scanned_rows(lookup_tickers(spark, refined.table, ["T1000x"])) == 0


def test_tickers_are_compared_exactly(spark):
    refined = Lake.scratch(spark, layout=FileLayout("codigo")).refined
    df = create_raw_df(
        spark,
        [
            raw_row(codigo=ticker)
            for ticker in ("A3", "A3", "A3", "a3", "a3", "A3 ", "É3", None)
        ],
    )
    refined.append(df.drop("qtde_teorica"))
    refined.register()
    missing_tickers = [f"T{i}" for i in range(500)]
    assert (
        collect_sorted_rows(
            lookup_tickers(spark, refined.table, ["a3", None, *missing_tickers]),
            "codigo",
        )
        == [("a3",)] * 2
    )
    assert collect_sorted_rows(lookup_tickers(spark, refined.table, [])) == []
    assert collect_sorted_rows(pick_values_by_frequency(df, "codigo")) == [
        ("A3",),
        ("A3 ",),
        ("É3",),
    ]


def test_ticker_partition_registration_respects_wave_and_batch_limits(
    spark, monkeypatch
):
    refined = Lake.scratch(spark, by_ticker=True).refined
    batch_sizes = []
    wave_sizes = []
    root = Path(refined.location.removeprefix("file:"))
    refined.append(holdings(spark, 42, dates=6, tickers=7))
    original_alter = partitions._alter
    original_sync_wave = partitions._sync_wave

    def flaky_alter(spark, name, changes):
        batch_sizes.append(len(changes))
        if len(batch_sizes) == 3:
            raise ConnectionError("the catalog is away")
        original_alter(spark, name, changes)

    monkeypatch.setattr(partitions, "PARTITIONS_PER_STATEMENT", 5)
    monkeypatch.setattr(partitions, "PARTITIONS_PER_WAVE", 15)
    monkeypatch.setattr(partitions, "_alter", flaky_alter)
    monkeypatch.setattr(
        partitions,
        "_sync_wave",
        lambda *args: wave_sizes.append(original_sync_wave(*args)) or wave_sizes[-1],
    )

    def get_registered_partitions():
        return {
            path for (path,) in spark.sql(f"SHOW PARTITIONS {refined.table}").collect()
        }

    with pytest.raises(ConnectionError):
        refined.register()
    assert len(get_registered_partitions()) == 7
    refined.register()
    assert len(get_registered_partitions()) == spark.table(refined.table).count() == 42
    assert (max(batch_sizes), max(wave_sizes)) == (5, 14)

    for partition_dir in ("dt_particao=20250701", "dt_particao=20250702/codigo=T0003"):
        shutil.rmtree(root / partition_dir)
    (root / "dt_particao=20250703/codigo=EMPTY").mkdir()
    refined.register()
    assert (
        get_registered_partitions()
        == {name.rpartition("/")[0] for name in list_data_files(root)}
        and len(get_registered_partitions()) == 34
    )


def test_direct_writes_match_spark_writer_partition_layout(spark, monkeypatch):
    tickers = [None, "A/B=%3", "A3", "a3 ", " É3", "x:y#\t{}", *["HOT3"] * 5]
    df = create_raw_df(spark, [raw_row(codigo=ticker) for ticker in tickers]).drop(
        "qtde_teorica"
    )
    direct_write_lake, spark_write_lake = (
        Lake.scratch(spark, by_ticker=True, layout=FileLayout(rows_per_file=2))
        for _ in range(2)
    )
    direct_write_lake.refined.replace_dates(df, [])
    monkeypatch.setattr(storage, "mounted_path", lambda spark, location: None)
    spark_write_lake.refined.replace_dates(df, [])

    def list_partition_dirs(lake):
        return sorted(
            name.rpartition("/")[0] for name in list_data_files(lake.refined.location)
        )

    assert (
        list_partition_dirs(direct_write_lake) == list_partition_dirs(spark_write_lake)
        and len(list_partition_dirs(direct_write_lake)) == 9
    )
    assert collect_sorted_rows(direct_write_lake.refined.read()) == collect_sorted_rows(
        spark_write_lake.refined.read()
    )
    # Verify that Hadoop's writer, which is slow for many small files, was bypassed: it adds a .crc checksum per file.
    assert not list(
        Path(direct_write_lake.refined.location.removeprefix("file:")).glob(
            "dt_particao=*/*/.*.crc"
        )
    )


def test_append_by_ticker_commits_all_files_or_none(spark):
    refined = Lake.scratch(spark, by_ticker=True).refined
    df = holdings(spark, 42, dates=6, tickers=7)
    refined.append(df)
    initial_files = list_data_files(refined.location)
    # Tickers are not numeric, so int(ticker) fails each task after it has written a file.
    with pytest.raises(PythonException):
        write_small_files(
            df, refined.location, ["codigo"], lambda ticker: f"{int(ticker)}.parquet"
        )
    assert (
        list_data_files(refined.location) == initial_files and len(initial_files) == 42
    )
    refined.append(df)
    assert (
        initial_files.items() < list_data_files(refined.location).items()
        and refined.read().count() == 84
    )
    assert not list(
        Path(refined.location.removeprefix("file:")).glob("dt_particao=*/*/.*.crc")
    )
