"""Tests that ingestion records an outcome for every download it has listed."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from snapshot_lake import schemas
from snapshot_lake.plans import accounting
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.streaming import end_to_end, ingest
from snapshot_lake.zones import Lake
from tests.support import (
    composition_file,
    list_data_files,
    make_download,
    create_df,
    collect_sorted_rows,
)

FILE_NAME_EXPR = "substring_index(path, '/', -1)"


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, str(tmp_path), Lake.scratch(spark).database)


def write_landing_file(lake, name, *weights):
    file = Path(lake.path("landing/2025-07-25"), name)
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(composition_file(*(f"A3;A;ON;1;{weight}" for weight in weights)))
    return file


def test_restart_reconciles_files_listed_by_failed_run(spark, lake, monkeypatch):
    def run_ingest():
        ledger_df = accounting.ingest_with_ledger(lake, lake.path("landing"))
        return collect_sorted_rows(
            ledger_df.selectExpr(
                FILE_NAME_EXPR, "listed_before", "outcome", "stored_rows"
            )
        )

    deleted_file = write_landing_file(lake, "GONE.csv", 1)
    partial_file = write_landing_file(lake, "HALF.csv.part", 1)
    write_landing_file(lake, "IDX.csv", 1, 2)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(accounting, "ingest_downloads", lambda *_, **__: 1 / 0)
        run_ingest()
    deleted_file.unlink()
    partial_file.rename(partial_file.with_suffix(""))
    write_landing_file(lake, "BAD.csv", "x")
    outcomes = [
        ("BAD.csv", False, "rejected", 0),
        ("GONE.csv", True, "vanished", 0),
        ("HALF.csv", False, "stored", 1),
    ]
    assert run_ingest() == [*outcomes, ("IDX.csv", True, "stored", 2)]
    quarantined_df = spark.read.parquet(lake.path("quarantine/runs")).selectExpr(
        FILE_NAME_EXPR, "reason"
    )
    assert collect_sorted_rows(quarantined_df) == [
        ("BAD.csv", "bad_weight"),
        ("GONE.csv", "vanished"),
    ]

    files_before = list_data_files(lake.root)
    assert (
        run_ingest() == [*outcomes, ("IDX.csv", True, "stored", 2)]
        and list_data_files(lake.root) == files_before
    )

    write_landing_file(lake, "IDX (1).csv", 3)
    write_landing_file(lake, "GONE.csv", 1)
    outcomes[1] = ("GONE.csv", True, "stored", 1)
    assert run_ingest() == [
        *outcomes,
        ("IDX (1).csv", False, "stored", 1),
        ("IDX.csv", True, "superseded", 0),
    ]


def test_file_deleted_after_listing_does_not_fail_run(lake, monkeypatch):
    def write_then_delete_source(df, location):
        result = write_once(df, location)
        deleted_file.unlink(missing_ok=True)
        return result

    deleted_file = write_landing_file(lake, "GONE.csv", 1)
    write_once = accounting.write_once
    write_landing_file(lake, "IDX.csv", 1)
    monkeypatch.setattr(accounting, "write_once", write_then_delete_source)
    ledger_df = accounting.ingest_with_ledger(lake, lake.path("landing"))
    assert collect_sorted_rows(ledger_df.selectExpr(FILE_NAME_EXPR, "outcome")) == [
        ("GONE.csv", "vanished"),
        ("IDX.csv", "stored"),
    ]


@pytest.mark.parametrize("packed", [False, True], ids=["loose", "packed"])
def test_restarted_stream_reports_missing_file_from_failed_batch(
    spark, lake, monkeypatch, packed
):
    landing = lake.path("landing.parquet" if packed else "landing")

    def write_download(index):
        if not packed:
            return write_landing_file(lake, f"{index} (1)+é.csv", 1)
        files_before = list_data_files(landing)
        download_df = create_df(
            spark,
            [make_download(index, composition_file("A3;A;ON;1;1"), index)],
            schemas.DOWNLOADS,
        )
        write_parquet(download_df.coalesce(1), landing, mode="append")
        return Path(landing, *list_data_files(landing).keys() - files_before.keys())

    deleted_file = write_download("GONE")
    write_download("IDX")
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(ingest, "ingest_downloads", lambda *_, **__: 1 / 0)
        end_to_end.start_landing_to_refined_streams(landing, lake)
    deleted_file.unlink()
    end_to_end.start_landing_to_refined_streams(landing, lake)[-1].awaitTermination()
    assert collect_sorted_rows(spark.table(lake.refined.table), "indice") == [("IDX",)]
    assert collect_sorted_rows(
        spark.read.parquet(lake.batch_quarantine), "path", "reason"
    ) == [(f"file:{deleted_file}", "vanished")]
