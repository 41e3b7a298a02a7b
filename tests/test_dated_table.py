import shutil
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from snapshot_lake import schemas
from snapshot_lake.sinks.dated_table import DatePartitionedTable
from snapshot_lake.sinks.journal import CommitJournal
from tests.support import list_data_files, create_df, collect_sorted_rows


@pytest.fixture(params=[False, True], ids=["by_date", "by_ticker"])
def table(request, spark, tmp_path):
    return DatePartitionedTable(
        spark, str(tmp_path / "a table"), schemas.COMPOSITIONS, by_ticker=request.param
    )


def holdings(spark, *rows):
    columns = ["dt_particao", "indice", "codigo"]
    return create_df(
        spark, [dict(zip(columns, row)) for row in rows], schemas.COMPOSITIONS
    )


def content(table):
    return collect_sorted_rows(table.read(), "dt_particao", "indice", "codigo")


def test_unwritten_table_is_empty(table):
    assert (table.dates(), content(table), table.files().count()) == ([], [], 0)


def test_partition_values_round_trip_as_strings(spark, table):
    rows = [
        ("00250101", "I", None),
        ("2025/07:2%5", "I", "a3"),
        ("2025072", "I", "A3 "),
        ("x*[é]", "I", "A/B=%3"),
    ]
    table.append(holdings(spark, *rows))
    assert content(table) == rows
    assert table.dates() == [date for date, _, _ in rows]


def test_replace_dates_drops_rows_missing_from_new_data(spark, table):
    table.append(
        holdings(
            spark, ("1", "I", "A"), ("1", "I", "GONE"), ("2", "I", "A"), ("3", "I", "A")
        )
    )
    files_before = list_data_files(table.folder("3"))
    table.replace_dates(
        holdings(spark, ("1", "J", "A"), ("4", "J", "A")), ["1", "2", "4"]
    )
    assert content(table) == [("1", "J", "A"), ("3", "I", "A"), ("4", "J", "A")]
    assert list_data_files(table.folder("3")) == files_before
    assert not list_data_files(table.folder("2"))
    assert not Path(table.folder("1"), "codigo=GONE").exists()


def test_upsert_rewrites_only_partitions_with_matching_keys(spark, table):
    table.append(
        holdings(
            spark,
            ("1", "I", "OLD"),
            ("1", "J", "A"),
            ("2", "J", "A"),
            ("3", "K", "OLD"),
        )
    )
    files_before = list_data_files(table.folder("2"))
    keys_df = holdings(spark, (None, "I", None), (None, "K", None)).select("indice")
    expected = [("1", "I", "NEW"), ("1", "J", "A"), ("2", "I", "NEW"), ("2", "J", "A")]

    table.upsert(holdings(spark, ("1", "I", "NEW"), ("2", "I", "NEW")), keys_df)
    assert content(table) == expected
    assert files_before.items() < list_data_files(table.folder("2")).items()

    table.upsert(holdings(spark, ("1", "I", "NEW"), ("2", "I", "NEW")), keys_df)
    assert content(table) == expected
    assert not any(Path(table.location, "_rewrites").iterdir())


def test_append_rejects_mismatched_partition_layout(spark, table):
    table.append(holdings(spark, ("1", "I", "A")))
    mismatched_table = DatePartitionedTable(
        spark, table.location, table.schema, by_ticker=not table.by_ticker
    )
    with pytest.raises(ValueError, match=f"by_ticker={table.by_ticker}"):
        mismatched_table.append(holdings(spark, ("2", "I", "A")))


def test_rewrite_failure_before_commit_leaves_table_unchanged(spark, table):
    table.append(holdings(spark, ("1", "I", "A")))
    with pytest.raises(Exception, match="made-up fault"):
        table.rewrite(
            lambda df: df.withColumn("weight", F.raise_error("made-up fault"))
        )
    table.recover()
    assert content(table) == [("1", "I", "A")]


def test_rewrite_interrupted_during_partition_swap_loses_no_data(
    spark, table, monkeypatch
):
    table.append(holdings(spark, ("1", "I", "A"), ("1", "I", "A"), ("2", "I", "B")))

    def interrupt_swap(*_, **__):
        shutil.rmtree(table.folder("1"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(CommitJournal, "_exchange", interrupt_swap)
        table.rewrite(lambda df: df.distinct())

    table.append(holdings(spark, ("1", "I", "LATER")))
    table.recover()
    assert content(table) == [("1", "I", "A"), ("1", "I", "LATER"), ("2", "I", "B")]


def test_failed_replace_dates_preserves_existing_rows(spark, table):
    table.append(holdings(spark, ("1", "I", "A"), ("1", "I", "B")))
    failing_df = holdings(spark, ("1", "I", "A")).withColumn(
        "weight", F.raise_error("made-up fault")
    )
    with pytest.raises(Exception, match="made-up fault"):
        table.replace_dates(failing_df, ["1"])
    assert content(table) == [("1", "I", "A"), ("1", "I", "B")]


def test_recovery_clears_partition_emptied_by_rewrite(spark, table, monkeypatch):
    table.append(holdings(spark, ("1", "I", "A"), ("2", "I", "B")))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitJournal, "_exchange", lambda *_, **__: 1 / 0)
        table.rewrite(lambda df: df.where("codigo = 'A'"))
    table.recover()
    assert content(table) == [("1", "I", "A")]


def test_orphan_files_from_killed_append_are_not_committed(spark, tmp_path):
    aborted_table, table = (
        DatePartitionedTable(spark, str(tmp_path / name), schemas.COMPOSITIONS)
        for name in ("killed", "table")
    )
    aborted_table.append(holdings(spark, ("1", "I", "HALF")))
    shutil.copytree(
        aborted_table.folder("1"),
        Path(
            table.location, "_temporary/0/task_202507250000_0001_m_000000/dt_particao=1"
        ),
    )
    table.append(holdings(spark, ("1", "I", "WHOLE")))
    assert content(table) == [("1", "I", "WHOLE")]
