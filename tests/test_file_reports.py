"""Tests for footer control totals and the ingest log. All files, including the corrupt ones, are synthetic."""

from decimal import Decimal

from snapshot_lake import schemas
from snapshot_lake.operators.control_totals import TOTAL_LABEL, check_totals
from snapshot_lake.plans.ingest import ingest_downloads, verify_control_totals
from snapshot_lake.zones import Lake
from tests.support import (
    composition_file,
    make_download,
    create_df,
    collect_sorted_rows,
)

MAX_LONG = 2**63 - 1


def create_downloads_df(spark, files):
    return create_df(
        spark,
        [make_download(path, content) for path, content in files.items()],
        schemas.DOWNLOADS,
    )


def make_file_with_total(total, *quantities, label=TOTAL_LABEL, end="\n"):
    records = [f"A3;A;ON;{quantity};1" for quantity in quantities]
    return (
        "\n".join(["title", "headings", *records, f"{label};;;{total};", "last"]) + end
    ).encode()


def test_control_totals_are_reconciled_with_records(spark, lake):
    files = {
        "sound": make_file_with_total(
            '" 3.000"', "1.000", "1.000", '"1.000"', label=f'"{TOTAL_LABEL}"'
        ),
        "matches despite a gap": make_file_with_total("5", "5", "NA"),
        "gap": make_file_with_total("9", "5", "x", ""),
        "line lost": make_file_with_total("9", "5"),
        "beyond 64 bits": make_file_with_total("1", MAX_LONG, MAX_LONG),
        "no records": make_file_with_total("0"),
        "other label": make_file_with_total("5", "5", label=f" {TOTAL_LABEL}"),
        "blank last line": make_file_with_total("5", "5", end="\n\n"),
        "one line": f"{TOTAL_LABEL};;;0".encode(),
        "unfinished.part": make_file_with_total("9", "5"),
        "empty": b"",
    }
    report_df = verify_control_totals(
        create_downloads_df(spark, files), lake.path("report"), lake.path("aside")
    )
    expected = {
        "sound": (3000, 3000, 3, 0, "matches"),
        "matches despite a gap": (5, 5, 2, 1, "matches"),
        "gap": (9, 5, 3, 2, "unreadable"),
        "line lost": (9, 5, 1, 0, "differs"),
        "beyond 64 bits": (1, Decimal(2 * MAX_LONG), 2, 0, "differs"),
        "no records": (0, 0, 0, 0, "matches"),
        "other label": (None, 5, 1, 0, "no_total"),
        "blank last line": (None, 10, 2, 0, "no_total"),
        "one line": (None, 0, 0, 0, "no_total"),
    }
    assert collect_sorted_rows(report_df) == sorted(
        (path, *row) for path, row in expected.items()
    )
    expected_quarantine = sorted(
        (path, row[-1], files[path])
        for path, row in expected.items()
        if row[-1] != "matches"
    )
    assert (
        collect_sorted_rows(
            spark.read.parquet(lake.path("aside")), "path", "status", "content"
        )
        == expected_quarantine
    )


def test_check_totals_does_not_shuffle(spark):
    checked_df = check_totals(
        create_downloads_df(spark, {"a": make_file_with_total("1", "1")})
    )
    assert "Exchange" not in checked_df._jdf.queryExecution().executedPlan().toString()


def test_ingest_logs_each_file_without_affecting_output(spark, lake):
    long_file = composition_file(
        " A3;;PNA N1;1.000;2,5",
        "",
        *[f"B{i};B;CI;x;NA" for i in range(6)],
        line_end="\r",
    )
    files = {
        "long": long_file,
        "bad": composition_file("A3;A;ON;1;?"),
        "blank": b"\r\n",
        "open.tmp": long_file,
        "empty": b"",
    }
    downloads_df = create_downloads_df(spark, files)
    unlogged_lake = Lake.scratch(spark)
    ingest_downloads(
        downloads_df, lake.raw, lake.file_quarantine, log_location=lake.ingest_log
    )
    ingest_downloads(downloads_df, unlogged_lake.raw, unlogged_lake.file_quarantine)

    log = {
        path: tuple(entry)
        for path, *entry in spark.read.parquet(lake.ingest_log).collect()
    }
    assert log.keys() == {"long", "bad", "blank"}
    assert log["blank"] == ([""], 0, 5, [])
    assert log["bad"] == (files["bad"].decode("latin-1").splitlines(), None, None, None)
    cleaned_rows = [
        (" A3", None, "PN", "1.000", 2.5),
        *[(f"B{i}", "B", None, "x", None) for i in range(4)],
    ]
    assert log["long"] == (
        long_file.decode("latin-1").split("\r")[:5],
        7,
        5,
        cleaned_rows,
    )
    assert collect_sorted_rows(
        lake.raw.read(), *schemas.HOLDING_FIELDS
    ) == collect_sorted_rows(unlogged_lake.raw.read(), *schemas.HOLDING_FIELDS)
    assert (
        spark.read.parquet(lake.file_quarantine).schema
        == spark.read.parquet(unlogged_lake.file_quarantine).schema
    )
