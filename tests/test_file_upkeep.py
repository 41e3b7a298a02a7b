"""Tests for file-level maintenance: indexing bulk-loaded files and compacting small files."""

import datetime as dt
import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapshot_lake.operators.class_reports import count_names_per_class
from snapshot_lake.operators.refine import refine_rows
from snapshot_lake.sinks import dated_table, file_index
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.zones import Lake
from tests.support import create_raw_df, raw_row, collect_sorted_rows

AS_OF = dt.date(2025, 7, 31)


def create_small_file_lake(spark, root_dir, **options):
    return Lake(
        spark,
        str(root_dir),
        Lake.scratch(spark).database,
        layout=FileLayout(rows_per_file=100),
        **options,
    )


@pytest.fixture
def lake(spark, tmp_path):
    return create_small_file_lake(spark, tmp_path / "a lake+%")


def create_snapshots_df(spark, indices, members=10, **overrides):
    rows = [
        raw_row(f"I{index:03}", codigo=f"T{i}", acao=f"N{index}")
        for index in indices
        for i in range(members)
    ]
    return create_raw_df(spark, [row | overrides for row in rows]).coalesce(1)


def lookup_tickers(table, index):
    return collect_sorted_rows(
        table.lookup(create_raw_df(table.spark, [raw_row(index)]).select("indice")),
        "codigo",
    )


def corrupt_preserving_metadata(path):
    """Zero out a file but preserve its size and mtime, so the corruption is only detectable by reading it."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_mtime_ns, original_stat.st_mtime_ns))


def stop(*args, **options):
    raise ConnectionError("stopped")


def test_lookup_finds_files_added_or_modified_after_indexing(spark, lake):
    def write_external_file(index):
        Path(lake.raw.folder("20250725")).mkdir(parents=True, exist_ok=True)
        with open(f"{lake.raw.folder('20250725')}/upload.parquet", "wb") as file:
            pq.write_table(pa.table({"indice": [index], "Código": ["A3"]}), file)

    assert lake.raw.index_files() == 0
    write_external_file("ONE")
    assert lake.raw.index_files() == 1
    write_external_file("ANOTHER")
    lake.raw.append(
        create_snapshots_df(spark, [1], members=1).union(
            create_snapshots_df(spark, [1], members=1, dt_particao="25/07")
        )
    )
    for num_unindexed in (3, 0):
        tickers = [
            lookup_tickers(lake.raw, index) for index in ("ONE", "ANOTHER", "I001")
        ]
        assert tickers == [[], [("A3",)], [("T0",), ("T0",)]]
        assert lake.raw.index_files() == num_unindexed


def test_indexing_resumes_after_failure(spark, lake, monkeypatch):
    lake.raw.append(
        create_snapshots_df(spark, [1], members=1).union(
            create_snapshots_df(spark, [2], members=1, dt_particao="20250728")
        )
    )
    monkeypatch.setattr(dated_table, "DATES_INDEXED_AT_ONCE", 1)
    assert lake.raw.index_files(["20250725"]) == 1
    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(file_index, "write_parquet", stop)
        lake.raw.index_files()
    assert lookup_tickers(lake.raw, "I002") == [("T0",)] and lake.raw.index_files() == 1
    assert collect_sorted_rows(lake.raw.indexed_keys(), "indice") == [
        ("I001",),
        ("I002",),
    ]
