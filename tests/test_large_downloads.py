"""Tests that reading a download in byte ranges gives the same results as reading the whole file."""

import random

import pytest
from snapshot_lake.functions.file_format import FileFormat
from snapshot_lake.operators import landing, landing_lines
from snapshot_lake.operators.control_totals import TOTAL_LABEL, check_totals
from snapshot_lake.plans import ingest
from snapshot_lake.session import overridden
from snapshot_lake.sources.landing import read_landing
from snapshot_lake.sources.large_files import read_lines
from snapshot_lake.zones import Lake
from tests.support import composition_file, collect_sorted_rows

# Synthetic records, including a blank line, quoted fields and a record longer than one byte range.
RECORDS = [
    "A3;AÇÚCAR;ON NM;1.000;1,5;",
    '"B5";"B; ""SUL""";PNA;NA;2',
    "",
    "C34;C;DRN;;",
    "SHORT",
    f"L3;{'x' * 700};ON",
]
# Maximum bytes a task may load from one file. Simulates the task's memory limit.
TASK_BYTES = 2_000
SMALL_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": "601",
    "spark.sql.sources.binaryFile.maxLength": str(TASK_BYTES),
}


@pytest.fixture
def folder(tmp_path):
    rng = random.Random(8)
    date_dir = tmp_path / "landing/2025-07-25"
    date_dir.mkdir(parents=True)

    def sample_records():
        return [*rng.choices(RECORDS, [20, 20, 20, 5, 5, 1], k=150), RECORDS[-1]]

    contents = {
        "CRLF [1].csv": composition_file(*sample_records()),
        "LF (1).csv": composition_file(
            *sample_records(), line_end="\n", charset="utf-8"
        )[:-1],
        "CR.csv": composition_file(*sample_records(), line_end="\r") + b"\r",
        "MIXED.csv": composition_file(*sample_records(), charset="utf-8")
        + b"Latin-1 only in the last line: \xe7",
        "BAD.csv": composition_file(
            *sample_records(), "X3;X;ON;1;1.234,5", "Y3;Y;ON;1;y"
        ),
        "BLANK.csv": composition_file(*[""] * 1500),
        "SMALL.csv": composition_file(RECORDS[0]),
    }
    for name, content in contents.items():
        (date_dir / name).write_bytes(content)
    return str(date_dir.parent)


@pytest.mark.parametrize("charsets", [("utf-8", "latin-1"), ("utf-8",)])
def test_byte_range_reads_preserve_records_line_numbers_and_file_checks(
    spark, folder, tmp_path, charsets
):
    file_format = FileFormat(charsets)
    downloads_df = read_landing(spark, folder)
    with overridden(spark, SMALL_TASK_CONF):
        lines_df = read_lines(
            downloads_df.drop("content"), charsets, str(tmp_path / "work")
        )
    assert spark.read.parquet(str(tmp_path / "work/ranges")).count() > 30
    expected_df = landing.scan_records(downloads_df, file_format)
    assert collect_sorted_rows(
        landing_lines.scan_records(lines_df, file_format), *expected_df.columns
    ) == collect_sorted_rows(expected_df)
    checks_df = landing_lines.check_files(lines_df, file_format).drop("download_digest")
    assert collect_sorted_rows(checks_df) == collect_sorted_rows(
        landing.check_files(downloads_df, file_format), *checks_df.columns
    )


def test_ingest_output_is_unchanged_when_files_exceed_task_limit(spark, folder):
    def run_ingest(**options):
        lake = Lake.scratch(spark)
        locations = folder, lake.raw.location, lake.file_quarantine
        report = ingest.ingest_snapshots(
            spark, *locations, log_location=lake.ingest_log, **options
        )
        audit_paths = (
            lake.file_quarantine,
            f"{lake.file_quarantine}/{ingest.UNEXPECTED_CLASSES_PATH}",
            lake.ingest_log,
        )
        output_dfs = [lake.raw.read(), *map(spark.read.parquet, audit_paths)]
        return report, [
            collect_sorted_rows(df.drop("raw_file", "download_digest", "content"))
            for df in output_dfs
        ]

    expected = run_ingest()
    assert expected[0].files == {"sound": 5, "bad_weight": 1, "no_records": 1}
    with overridden(spark, {"spark.sql.sources.binaryFile.maxLength": str(TASK_BYTES)}):
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            run_ingest()
        assert run_ingest(whole_file_bytes=TASK_BYTES) == expected


def test_control_totals_are_verified_when_files_exceed_task_limit(spark, tmp_path):
    def make_file(total, *records, label=TOTAL_LABEL):
        lines = [
            "IDX;;;7",
            "Código",
            *["A3;A;ON;1.000;1"] * 200,
            *records,
            f"{label};;;{total}",
            "Redutor;;;15",
        ]
        return "\r\n".join(lines).encode()

    # Synthetic downloads, most of them deliberately corrupted.
    files = {
        "SOUND": (make_file('"200.005"', "", '"B;4";B;PN;5'), "matches"),
        "LOST": (make_file("201.000"), "differs"),
        "HUGE": (make_file(1, *[f"H3;H;ON;{2**63 - 1}"] * 2), "differs"),
        "GARBLED": (make_file("200.001", "G3;G;ON;x", "SHORT"), "unreadable"),
        "CUT": (make_file("200.000")[:-20], "no_total"),
        "UNLABELLED": (make_file("200.000", label="Total"), "no_total"),
        "UNDECODABLE": (make_file("200.000") + b"\xff", "no_total"),
        "SMALL": (composition_file(RECORDS[0]), "no_total"),
    }
    (tmp_path / "landing").mkdir()
    for name, (content, _) in files.items():
        (tmp_path / f"landing/{name}.csv").write_bytes(content)
    landing_dir, report_dir, quarantine_dir = (
        str(tmp_path / name) for name in ("landing", "report", "quarantine")
    )
    file_format = FileFormat(["utf-8"])
    with overridden(spark, SMALL_TASK_CONF | {"spark.sql.files.openCostInBytes": "0"}):
        downloads_df = read_landing(spark, landing_dir, whole_file_bytes=TASK_BYTES)
        actual_df = ingest.verify_control_totals(
            downloads_df, report_dir, quarantine_dir, file_format=file_format
        )
    expected_df = check_totals(
        read_landing(spark, landing_dir), file_format=file_format
    ).select(*actual_df.columns)
    assert (actual_df.dtypes, collect_sorted_rows(actual_df)) == (
        expected_df.dtypes,
        collect_sorted_rows(expected_df),
    )
    expected_quarantine = sorted(
        (name, status) for name, (_, status) in files.items() if status != "matches"
    )
    assert (
        collect_sorted_rows(spark.read.parquet(quarantine_dir), "indice", "status")
        == expected_quarantine
    )
