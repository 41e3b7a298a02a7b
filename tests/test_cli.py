import pytest

from snapshot_lake import cli
from snapshot_lake.sinks.files import write_parquet
from tests.support import (
    composition_file,
    list_data_files,
    create_raw_df,
    raw_row,
    collect_sorted_rows,
)


@pytest.fixture
def run(spark, lake, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda command, *options: cli.main(
        [command, "--lake", lake.root, "--database", lake.database, *options]
    )


@pytest.fixture
def landing(tmp_path):
    date_dir = tmp_path / "landing/2025-07-25"
    date_dir.mkdir(parents=True)
    (date_dir / "IDX.csv").write_bytes(
        composition_file("A3;AÇO;ON NM;1;60", "A5;AÇO;PNA N1;1;40", charset="utf-8")
    )
    return str(date_dir.parent)


def refined(lake):
    return collect_sorted_rows(
        lake.spark.table(lake.refined.table),
        "codigo",
        "acao",
        "tipo",
        "dias_desde_pregao",
    )


def test_individual_job_commands(spark, lake, run, landing, tmp_path, capsys):
    run(
        "ingest",
        "--landing",
        landing,
        "--only-new",
        "--charsets",
        "utf-8",
        "latin-1",
        "--class-mode",
        "token",
    )
    run("refine", "--as-of", "2025-07-30", "--resumable-as", "backfill")
    run("refine", "--as-of", "2025-07-31", "--mode", "append")
    assert len(refined(lake)) == 4
    run("compact", "--dates", "2025-07-25")
    assert refined(lake) == [("A3", "AÇO", "ON", 6), ("A5", "AÇO", "PNA", 6)]

    capsys.readouterr()
    run("report", "--date", "2025-07-25")
    assert "| PNA|        1|" in capsys.readouterr().out
    run("publish-summary")
    assert spark.table(lake.table("class_summary")).count() == 2

    correction = raw_row(object_key="raw/dt_particao=20250725/IDX_2025-07-25.parquet")
    write_parquet(create_raw_df(spark, [correction]), str(tmp_path / "uploads"))
    run("apply-reuploads", "--uploads", str(tmp_path / "uploads"))
    (raw_file,) = list_data_files(lake.raw.location)
    cli.main(
        [
            "refine-file",
            "--source",
            lake.raw.location,
            "--file",
            raw_file,
            "--target",
            str(tmp_path / "target"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "target")), "Código", "Tipo"
    ) == [("ALFA3", "ON")]


@pytest.mark.parametrize("streaming", [False, True])
def test_end_to_end_pipeline(lake, run, landing, streaming):
    if streaming:
        run("watch-landing", "--landing", landing, "--charsets", "utf-8")
        run("watch-raw", "--as-of", "2025-07-31")
    else:
        run("run", "--landing", landing, "--charsets", "utf-8", "--as-of", "2025-07-31")
    assert refined(lake) == [("A3", "AÇO", "ON", 6), ("A5", "AÇO", "PN", 6)]


def test_watch_command_runs_both_streams(lake, run, landing):
    run("watch", "--landing", landing, "--charsets", "utf-8", "--as-of", "2025-07-31")
    assert refined(lake) == [("A3", "AÇO", "ON", 6), ("A5", "AÇO", "PN", 6)]


def test_verify_totals_and_ingest_write_file_level_reports(spark, lake, run, landing):
    run("verify-totals", "--landing", landing, "--label", "Total")
    assert collect_sorted_rows(
        spark.read.parquet(lake.path("quarantine/totals")), "status", "stated_total"
    ) == [("differs", 9)]
    run("ingest", "--landing", landing)
    assert collect_sorted_rows(
        spark.read.parquet(lake.ingest_log), "row_count", "column_count"
    ) == [(2, 5)]


def test_correct_lookup_and_restore_commands(
    spark, lake, run, landing, tmp_path, capsys
):
    run("account", "--landing", landing)
    assert "| stored|    1|" in capsys.readouterr().out
    write_parquet(create_raw_df(spark, [raw_row("NEW")]), str(tmp_path / "uploads"))
    run(
        "correct",
        "--uploads",
        str(tmp_path / "uploads"),
        "--run",
        "1",
        "--sort-by",
        "codigo",
    )
    run("lookup", "ALFA3", "NONE3", "--output", str(tmp_path / "found"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "found")), "indice"
    ) == [("NEW",)]
    run("restore", "--moment", "2025-07-25T21:00")
    assert refined(lake) == [] and "|removed|    2|" in capsys.readouterr().out


def test_files_are_indexed_and_merged(lake, run, landing, capsys):
    run("ingest", "--landing", landing)
    for _ in range(3):
        run("refine", "--mode", "append")
    rows_before = refined(lake)
    run("index-files", "--zone", "refined")
    run("merge-files", "--dates", "2025-07-25")
    assert (
        capsys.readouterr().out.endswith("indexed: 3\nmerged: 3\n")
        and refined(lake) == rows_before
    )


@pytest.mark.parametrize(
    "command",
    [
        ["refine"],
        ["compact"],
        ["merge-files"],
        ["index-files", "--zone", "raw"],
        ["report", "--date", "2025-07-25"],
    ],
)
def test_missing_lake_raises_file_not_found(run, command):
    with pytest.raises(FileNotFoundError, match="no table at"):
        run(*command)


def test_query_command_runs_named_query(spark, run, awkward_dir, tmp_path):
    cli.main(
        [
            "query",
            "rows_per_class",
            "--data-dir",
            awkward_dir,
            "--output",
            str(tmp_path / "result"),
        ]
    )
    assert spark.read.parquet(str(tmp_path / "result")).count() == 5
