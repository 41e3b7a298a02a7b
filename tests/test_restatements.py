"""Tests that the class report history matches a chronological replay of the uploads."""

import datetime as dt
import random

import pytest

from snapshot_lake.plans.marts import publish_report_history
from tests.support import create_raw_df, raw_row, collect_sorted_rows, utc


def at(seconds):
    return utc("2025-07-25 21:00") + dt.timedelta(seconds=seconds)


def make_upload_rows(index, upload_id, seconds, *tickers, **overrides):
    return [
        raw_row(
            index,
            codigo=ticker,
            upload_id=upload_id,
            uploaded_at=at(seconds),
            **overrides
        )
        for ticker in tickers
    ]


@pytest.fixture
def history(spark, lake):
    def publish(rows):
        publish_report_history(
            create_raw_df(spark, rows), lake.table("history"), lake.path("history")
        )
        return collect_sorted_rows(
            spark.table(lake.table("history")),
            "tipo",
            "valid_from",
            "valid_to",
            "num_acoes",
        )

    return publish


def replay_uploads(rows):
    upload_times = {}
    for row in sorted(rows, key=lambda row: row["uploaded_at"]):
        upload_times.setdefault(
            (row["object_key"], row["upload_id"]), row["uploaded_at"]
        )
    periods = []
    for share_class in ("ON", "PN"):
        changes = [(None, 0)]
        for as_of in sorted(set(upload_times.values())):
            latest_upload_ids = dict(
                sorted(
                    version for version, time in upload_times.items() if time <= as_of
                )
            )
            current_rows = [
                row
                for row in rows
                if latest_upload_ids.get(row["object_key"]) == row["upload_id"]
            ]
            count = len(
                {row["codigo"] for row in current_rows if row["tipo"] == share_class}
                - {None}
            )
            if count != changes[-1][1]:
                changes.append((as_of, count))
        end_times = [time for time, _ in changes[2:]] + [None]
        periods += [
            (share_class, start, end, count)
            for (start, count), end in zip(changes[1:], end_times)
        ]
    return periods


def test_late_and_corrected_files_restate_the_count(history):
    rows = [
        *make_upload_rows("A", 1, 0, "X", "Y", "Y", None),
        *make_upload_rows("B", 2, 10, "Y"),
        *make_upload_rows("A", 5, 20, "X"),
        *make_upload_rows("A", 4, 30, "P", "Q", "R"),
        *make_upload_rows("B", 6, 400, "Z"),
        *make_upload_rows("A", 7, 500, "X", tipo="on"),
        *make_upload_rows("B", 8, 500, None),
    ]
    assert history(rows) == [("ON", at(0), at(500), 2), ("ON", at(500), None, 0)]
    assert history([]) == []


@pytest.mark.parametrize("seed", [1, 2])
def test_history_matches_upload_replay(history, seed):
    rng, rows = random.Random(seed), []
    for upload_id in range(80):
        index = rng.choice("ABCDEF")
        seconds = (upload_id + rng.randint(-6, 6)) // 2 * 25
        for ticker in rng.choices([*"PQRSTUVWXYZ", None], k=rng.randint(1, 4)):
            rows += make_upload_rows(
                index,
                upload_id,
                seconds + rng.choice([0, 0, 50]),
                ticker,
                tipo=rng.choice(["ON", "PN"]),
            )
    assert history(rows) == replay_uploads(rows) != []
