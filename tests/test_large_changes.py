"""Tests that bulk loads and upserts avoid unnecessary reads, shuffles and memory use."""

from pathlib import Path

import pytest

from snapshot_lake import storage
from snapshot_lake.operators import skew, uploads
from snapshot_lake.operators.lookup import KeyFilter
from snapshot_lake.sinks.dated_table import DatePartitionedTable
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.zones import Lake
from tests.support import list_data_files, create_raw_df, raw_row, collect_sorted_rows
from tests.test_plans import get_executed_plan, settings


def has_shuffle(df):
    """Return whether the physical plan has an Exchange, following only the first child of each node."""
    node = df._jdf.queryExecution().executedPlan().executedPlan()
    while not node.children().isEmpty() and node.nodeName() != "Exchange":
        node = node.children().head()
    return node.nodeName() == "Exchange"


@pytest.mark.parametrize("is_mounted", [True, False])
def test_put_files_supports_any_storage_and_lookup_copy_avoids_rereads(
    spark, lake, monkeypatch, is_mounted
):
    if not is_mounted:
        monkeypatch.setattr(storage, "mounted_path", lambda spark, location: None)
    df = create_raw_df(
        spark,
        [raw_row(index, codigo=ticker) for index in "AB" for ticker in ("ALFA3", None)],
    )
    lake.raw.put_files(df)
    file_names = sorted(list_data_files(lake.raw.location))
    assert file_names == [f"dt_particao=20250725/{index}.parquet" for index in "AB"]

    result_df = lake.raw.lookup(
        df.select("object_key").distinct(), copy_to=lake.path("copy")
    )
    for name in file_names:
        # Corrupt the source file so that any further read of it would fail.
        Path(lake.raw.location.removeprefix("file:"), name).write_bytes(b"damaged")
    assert collect_sorted_rows(result_df, *df.columns) == collect_sorted_rows(df)


@pytest.mark.parametrize("wanted, shuffles", [(210, False), (790, False), (500, True)])
def test_key_filter_shuffles_only_when_keys_and_complement_exceed_broadcast_limit(
    spark, monkeypatch, wanted, shuffles
):
    monkeypatch.setattr(skew, "_FEW_KEYS", 10)
    monkeypatch.setattr(skew, "MAX_BROADCAST_KEYS", 300)
    df = spark.range(3000).selectExpr("id", "nullif(id * 7 % 1000, 0) AS key")
    key_filter = KeyFilter(
        spark.range(wanted).selectExpr("nullif(id * 7 % 1000, 0) AS key")
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        for result_df, should_match in (
            (key_filter.matching(df), True),
            (key_filter.others(df), False),
        ):
            assert has_shuffle(result_df) == shuffles
            assert collect_sorted_rows(result_df, "id") == [
                (i,) for i in range(3000) if (i % 1000 < wanted) == should_match
            ]


def test_bulk_upsert_shuffles_only_new_rows(spark, monkeypatch):
    raw = Lake.scratch(spark, layout=FileLayout(rows_per_file=2)).raw
    plans = []
    existing_rows = [raw_row(f"I{i:03}") for i in range(100)]
    new_rows = [{**row, "upload_id": 2} for row in existing_rows[::2]]
    raw.append(create_raw_df(spark, existing_rows))
    original_stage = DatePartitionedTable._stage
    monkeypatch.setattr(
        DatePartitionedTable,
        "_stage",
        lambda *args: plans.append(get_executed_plan(args[1])) or original_stage(*args),
    )
    raw.upsert(
        create_raw_df(spark, new_rows),
        create_raw_df(spark, new_rows).select("object_key"),
    )
    assert plans[0].index("Union") < plans[0].index("Exchange rangepartitioning")
    assert collect_sorted_rows(raw.read(), "indice", "upload_id") == [
        (f"I{i:03}", 2 - i % 2) for i in range(100)
    ]


def test_selecting_latest_and_superseded_uploads_does_not_shuffle_rows(spark):
    latest = [("A", 2), ("A", 2), ("B", None), ("C", 1)]
    superseded = [("A", 1), ("C", None)]
    df = create_raw_df(
        spark,
        [
            raw_row(index, upload_id=upload_id)
            for index, upload_id in latest + superseded
        ],
    )
    with settings(spark, autoBroadcastJoinThreshold=-1):
        for result_df, expected in (
            (uploads.get_latest_uploads(df), latest),
            (uploads.get_superseded_uploads(df), superseded),
        ):
            assert (
                not has_shuffle(result_df)
                and collect_sorted_rows(result_df, "indice", "upload_id") == expected
            )


def test_load_uses_small_splits_unless_max_partition_bytes_is_set(
    spark, lake, monkeypatch
):
    conf_key = "spark.sql.files.maxPartitionBytes"
    split_sizes = []
    df = create_raw_df(spark, [raw_row()])
    monkeypatch.setattr(
        DatePartitionedTable,
        "_write",
        lambda *args: split_sizes.append(spark.conf.get(conf_key)),
    )
    lake.raw.append(df, grouped_by_date=True)
    lake.raw.replace_dates(df, [], grouped_by_date=True)
    with settings(spark, files_maxPartitionBytes="1g"):
        lake.raw.append(df, grouped_by_date=True)
    assert (
        split_sizes == ["16m", "16m", "1g"] and spark.conf.get(conf_key, None) is None
    )


def test_filter_by_files_does_not_shuffle_rows(spark):
    df = create_raw_df(spark, [raw_row(index) for index in "AAB"])
    with settings(spark, autoBroadcastJoinThreshold=-1):
        result_df = uploads.filter_by_files_with_pruning(
            df, create_raw_df(spark, [raw_row("A"), raw_row("C")])
        )
        assert not has_shuffle(result_df) and collect_sorted_rows(
            result_df, "indice"
        ) == [("A",), ("A",)]


def test_lookup_decodes_file_paths_per_key_not_per_row(spark, lake, monkeypatch):
    df = create_raw_df(
        spark, [raw_row(index, codigo=f"T{i}") for index in "AB" for i in range(50)]
    )
    lake.raw.append(df.coalesce(1), grouped_by_date=True)
    row_counts = []
    original_matching = KeyFilter.matching
    monkeypatch.setattr(
        KeyFilter,
        "matching",
        lambda self, input_df: row_counts.append(input_df.count())
        or original_matching(self, input_df),
    )
    assert lake.raw.lookup(df.select("indice").distinct()).count() == 100
    assert row_counts[0] == 2
