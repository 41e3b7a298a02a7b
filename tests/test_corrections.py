"""Tests that corrections are applied incrementally and without silent data loss."""

import datetime as dt
import logging
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from snapshot_lake import schemas
from snapshot_lake.plans import ingest
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.zones import Lake
from tests.support import composition_file, list_data_files, make_download, create_df

AS_OF = dt.date(2025, 7, 31)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), Lake.scratch(spark).database)


def corrupt_partition(table, date):
    """Write a corrupt file to a date partition so that any job that reads the partition fails."""
    file = Path(table.folder(date).removeprefix("file:"), "corrupt.parquet")
    file.write_text("not Parquet")
    return file


def downloads(spark, *rows):
    return create_df(spark, rows, schemas.DOWNLOADS)


def test_all_unexpected_classes_are_stored_and_samples_are_logged(spark, lake, caplog):
    content = composition_file(*(f"T{i};Name;ODD{i};1;1" for i in range(25)))
    with caplog.at_level(logging.DEBUG, logger=ingest.log.name):
        ingest.ingest_downloads(
            downloads(spark, make_download("a", content)),
            lake.raw,
            lake.file_quarantine,
        )
    assert (
        spark.read.parquet(
            f"{lake.file_quarantine}/{ingest.UNEXPECTED_CLASSES_PATH}"
        ).count()
        == 25
    )
    assert all(
        text in caplog.text
        for text in ("25 unexpected", "IDX - Carteira", "row_count=25", "codigo='T0'")
    )


def test_already_ingested_download_is_not_rewritten(spark, lake):
    downloads_df = downloads(
        spark, make_download("a", composition_file("A3;A;ON;1;1", "B3;B;ON;1;1"))
    )
    ingest.ingest_downloads(
        downloads_df, lake.raw, lake.file_quarantine, keep_newer=True
    )
    files_before = list_data_files(lake.raw.location)
    ingest.ingest_downloads(
        downloads_df, lake.raw, lake.file_quarantine, keep_newer=True
    )
    assert list_data_files(lake.raw.location) == files_before
