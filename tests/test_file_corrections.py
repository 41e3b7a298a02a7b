"""Tests that an upsert reads and rewrites only the files that contain its keys."""

import datetime as dt
import itertools
import random
import threading
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapshot_lake import schemas, storage
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.operators.class_reports import count_names_per_class, rows_per_class
from snapshot_lake.operators.refine import refine_rows
from snapshot_lake.plans import ingest
from snapshot_lake.sinks import class_summary, file_index
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.journal import CommitJournal
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.zones import Lake, RawZone
from tests.support import (
    composition_file,
    list_data_files,
    make_download,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted_rows,
)

AS_OF = dt.date(2025, 7, 31)
SMALL_FILE_LAYOUT = FileLayout(rows_per_file=100)


def create_small_file_lake(spark, root_dir):
    return Lake(
        spark, str(root_dir), Lake.scratch(spark).database, layout=SMALL_FILE_LAYOUT
    )


@pytest.fixture
def lake(spark, tmp_path):
    return create_small_file_lake(spark, tmp_path / "a lake+%")


def make_single_date_rows(num_indices, num_members=10):
    """Return shuffled raw rows for multiple indices on a single date."""
    pairs = itertools.product(range(num_indices), range(num_members))
    rows = [
        raw_row(f"I{index:03}", codigo=f"T{i}", acao=f"{index}.{i}")
        for index, i in pairs
    ]
    return random.Random(1).sample(rows, len(rows))


def list_table_files(table):
    return [Path(table.location, name) for name in list_data_files(table.location)]


def list_files_without_index(table, index):
    return [
        file
        for file in list_table_files(table)
        if index not in pq.ParquetFile(file).read()["indice"].to_pylist()
    ]


def count_file_rows(files):
    return sum(pq.ParquetFile(file).metadata.num_rows for file in files)


def test_full_reingest_rewrites_only_changed_files(spark, lake):
    def run_ingest(changed_weight, file_format=EXCHANGE_FORMAT):
        """Ingest and return the number of files replaced. The changed download keeps its path, mtime and size."""
        weights = {index: changed_weight if index == 15 else 1 for index in range(30)}
        contents = {
            index: composition_file(*[f"A5;A;PNA;1;{weight}"] * 10)
            for index, weight in weights.items()
        }
        downloads = [
            make_download(str(index), content, f"I{index:03}")
            for index, content in contents.items()
        ]
        files_before = set(list_table_files(lake.raw))
        ingest.ingest_downloads(
            create_df(spark, downloads, schemas.DOWNLOADS),
            lake.raw,
            lake.file_quarantine,
            file_format,
        )
        return len(files_before - set(list_table_files(lake.raw)))

    assert [
        run_ingest(1),
        run_ingest(1),
        run_ingest(2),
        run_ingest(2, FileFormat(class_mode="token")),
    ] == [0, 0, 1, 3]
    assert collect_sorted_rows(lake.raw.read().groupBy("tipo").sum("part_percent")) == [
        ("PNA", 310)
    ]


@pytest.mark.parametrize("moves_done", [0, 1, 2])
@pytest.mark.parametrize("named", [False, True], ids=["upsert", "put_files"])
def test_recover_completes_file_swap_interrupted_at_any_step(
    spark, lake, monkeypatch, named, moves_done
):
    def write_rows(*rows):
        rows = create_raw_df(spark, rows)
        (
            lake.raw.put_files(rows)
            if named
            else lake.raw.upsert(rows, rows.select("object_key"))
        )

    def failing_exchange(journal, *args):
        allowed_moves = iter([storage.move_all] * moves_done)
        patch.setattr(
            storage,
            "move_all",
            lambda *move_args: next(allowed_moves, lambda *_: 1 / 0)(*move_args),
        )
        original_exchange(journal, *args)

    original_exchange = CommitJournal._exchange
    write_rows(raw_row(codigo="OLD3"), raw_row("OTHER"))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(CommitJournal, "_exchange", failing_exchange)
        write_rows(raw_row(codigo="NEW3", upload_id=2))
    lake.raw.recover()
    assert collect_sorted_rows(lake.raw.versions(), "codigo", "replaced_by") == [
        ("ALFA3", None),
        ("NEW3", None),
        ("OLD3", 2),
    ]


def test_file_index_stays_compact_after_repeated_upserts(spark, lake, monkeypatch):
    monkeypatch.setattr(file_index, "MAX_WRITES", 2)
    for upload_id, indices in enumerate(["AB", "A", "B", "A", "A"]):
        updates_df = create_raw_df(
            spark, [raw_row(index, upload_id=upload_id) for index in indices]
        )
        lake.raw.upsert(updates_df, updates_df.select("object_key"))
    assert collect_sorted_rows(lake.raw.read(), "indice", "upload_id") == [
        ("A", 4),
        ("B", 2),
    ]
    assert (
        count_file_rows(Path(lake.raw.location, file_index.FOLDER).rglob("*.parquet"))
        == 2
    )


def test_put_files_supports_hadoop_only_filesystems(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.named.link./lake", tmp_path.as_uri()
    )
    raw = RawZone(spark, "viewfs://named/lake/raw")
    for ticker in ("OLD3", "NEW3"):
        raw.put_files(create_raw_df(spark, [raw_row(codigo=ticker)]))
    assert list(list_data_files(tmp_path)) == [raw_row()["object_key"]]
    assert collect_sorted_rows(raw.read(), "codigo") == [("NEW3",)]


def test_incremental_summary_matches_full_recompute_after_random_changes(
    spark, lake, monkeypatch
):
    rng, refined = random.Random(4), lake.refined
    monkeypatch.setattr(class_summary, "PARTS_PER_MERGE", 2)
    monkeypatch.setattr(file_index, "MAX_WRITES", 2)
    refined.publish()
    monkeypatch.setattr(refined, "read", lambda dates: lake.refined.read(list(dates)))

    def apply_random_change():
        """Upsert one snapshot or overwrite an entire date partition."""
        index = rng.choice("AB")
        date = rng.choice(["20250724", "20250725"])
        names = rng.choices(["X", "Y", "Z", None], k=rng.choice([0, 2, 4]))
        rows = [
            raw_row(index, date, acao=name, tipo=rng.choice(["ON", "PN"]))
            for name in names
        ]
        rows = refine_rows(create_raw_df(spark, rows))
        if rng.random() < 0.25:
            refined.replace_dates(rows, [date])
        else:
            refined.upsert(
                rows, create_raw_df(spark, [raw_row(index, date)]).select("object_key")
            )

    for num_changes in (2, 1, 2, 1, 2, 1):
        for _ in range(num_changes):
            apply_random_change()
        refined.publish(changed=[])
        assert collect_sorted_rows(refined.read_summary()) == collect_sorted_rows(
            count_names_per_class(lake.refined.read())
        )
        assert collect_sorted_rows(refined.rows_per_date()) == collect_sorted_rows(
            rows_per_class(spark.table(refined.table), "dt_particao")
        )
