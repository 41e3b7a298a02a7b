"""Tests for bulk loads, which shuffle rows as compressed blocks."""

import itertools

import pytest
from pyspark.sql import functions as F

from snapshot_lake.sinks import ranges
from snapshot_lake.sinks.layout import FileLayout
from tests.support import create_raw_df, raw_row, collect_sorted_rows
from tests.test_plans import get_executed_plan


@pytest.fixture(autouse=True)
def few_rows_are_a_bulk(monkeypatch):
    monkeypatch.setattr(ranges, "FEWEST_PACKED_ROWS", 1)
    monkeypatch.setattr(ranges, "BUFFER_BYTES", 1)
    monkeypatch.setattr(ranges, "_SAMPLES_PER_RANGE", 10**6)


def create_unsorted_df(spark):
    """Create an unsorted DataFrame with nulls, duplicates and non-ASCII text."""
    tickers = [None, "ALFA3", "ALFA3", "alfa3", "Ç3", "\U0001f4c8"]
    dates = ["20250725", "20250724", "25/07"]
    keys = itertools.product(tickers, range(20), dates)
    return create_raw_df(
        spark,
        [
            raw_row(f"I{index * 7 % 20:02}", date, ticker)
            for ticker, index, date in keys
        ],
    )


def test_bulk_load_shuffles_blocks_and_writes_all_rows(spark, lake):
    df = create_unsorted_df(spark)
    assert "rangepartitioning" not in get_executed_plan(FileLayout().arrange(df, False))
    lake.raw.append(df)
    assert collect_sorted_rows(lake.raw.read(), *df.columns) == collect_sorted_rows(df)


@pytest.mark.parametrize("most_samples", [1000, 100])
def test_range_partitions_are_ordered_and_near_target_size(
    spark, monkeypatch, most_samples
):
    monkeypatch.setattr(ranges, "_MAX_SAMPLES", most_samples)
    df = create_unsorted_df(spark)
    columns = ["codigo", "dt_particao", "indice"]
    actual = collect_sorted_rows(
        ranges.repartition_by_key_range(df, columns, 60).select(
            F.spark_partition_id(), *columns
        )
    )
    assert [row[1:] for row in actual] == collect_sorted_rows(df, *columns)
    partition_sizes = [
        len(list(rows)) for _, rows in itertools.groupby(actual, lambda row: row[0])
    ]
    assert 4 <= len(partition_sizes) <= 8 and max(partition_sizes) <= 120
