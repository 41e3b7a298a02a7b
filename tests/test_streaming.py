import datetime as dt
import os

import pytest

from snapshot_lake import schemas
from snapshot_lake.operators.class_reports import count_names_per_class
from snapshot_lake.operators.refine import refine_rows
from snapshot_lake.plans.ingest import ingest_downloads
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.zones import Lake
from tests.support import (
    list_data_files,
    create_raw_df,
    raw_row,
    collect_sorted_rows,
    utc,
)

AS_OF = dt.date(2025, 7, 31)
KEY = "raw/dt_particao=20250725/IDX.parquet"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), Lake.scratch(spark).database)


def collect_catalog_rows(lake, *columns):
    return collect_sorted_rows(lake.spark.table(lake.refined.table), *columns)


def test_summary_reflects_corrections_and_avoids_unnecessary_full_scans(
    spark, lake, monkeypatch
):
    refined, full_scan_flags = lake.refined, []
    original_read = refined.read
    monkeypatch.setattr(
        refined,
        "read",
        lambda dates=None: full_scan_flags.append(dates is None)
        or original_read(dates),
    )

    def overwrite_partition(date, *names):
        refined.replace_dates(
            refine_rows(
                create_raw_df(spark, [raw_row(date=date, acao=name) for name in names])
            ),
            [date],
        )

    def run_batch(date, *names):
        """Overwrite and publish a date partition; return the summary rows and whether a full table scan occurred."""
        overwrite_partition(date, *names)
        full_scan_flags.clear()
        refined.publish([date])
        return collect_sorted_rows(refined.read_summary()), any(full_scan_flags)

    assert run_batch("20250701", "KEPT", "TYPO", "MOVED") == ([("ON", 3)], True)
    assert run_batch("20250702", "MOVED", "NEW", None) == ([("ON", 4)], False)
    assert run_batch("20250701", "KEPT", "MOVED") == ([("ON", 3)], False)
    assert run_batch("20250701", "KEPT") == ([("ON", 3)], False)
    assert run_batch("20250702", None) == ([("ON", 1)], False)

    overwrite_partition("20250601", "FROM ANOTHER JOB")
    write_parquet(count_names_per_class(refined.read()), refined.summary_location)
    assert run_batch("20250701") == ([("ON", 1)], True)
    assert run_batch("20250601") == ([("ON", 0)], False)


def list_partition_files(table, date):
    return list_data_files(table.folder(date))


def test_object_keys_cannot_escape_date_partition_directory(spark, lake):
    rows = [
        raw_row(object_key=key)
        for key in ("../../up.parquet", "raw/dt_particao=20250725/_hidden.parquet")
    ]
    rows += [raw_row(date="a/b c%"), *[raw_row(codigo=f"T{i}") for i in range(12_000)]]
    lake.raw.put_files(create_raw_df(spark, rows))
    assert (
        len(list_data_files(lake.root)) == len(list_data_files(lake.raw.location)) == 4
    )
    assert collect_sorted_rows(
        lake.raw.read(), *schemas.RAW_HOLDINGS.names
    ) == collect_sorted_rows(create_raw_df(spark, rows))
