"""Test analyses and audits on small inputs with hand-computed expected results."""

import datetime as dt
import json
import random
from fractions import Fraction

import pytest

from snapshot_lake import schemas, storage
from snapshot_lake.models import anomalies, exits
from snapshot_lake.operators import (
    audits,
    class_reports,
    holdings,
    inventory,
    issuers,
    landing,
    membership,
    overlap,
    profiling,
    timeliness,
    uploads,
    weights,
)
from snapshot_lake.operators.class_reports import get_distinct_classes
from snapshot_lake.operators.refine import drop_null_class
from tests.support import (
    make_download,
    create_df,
    create_raw_df,
    raw_row,
    collect_sorted_rows,
    utc,
)

D1, D2, D3, D4, D5 = (f"2025070{day}" for day in range(1, 6))


def july(day):
    return dt.date(2025, 7, day)


def held(date, index="IDX", **weights_by_ticker):
    return [
        raw_row(index, date, ticker, part_percent=weight)
        for ticker, weight in weights_by_ticker.items()
    ]


@pytest.fixture
def changing(spark):
    """Return raw holdings where B exits and re-enters, C enters with a null weight, A is duplicated on D2, and D3 has no snapshot."""
    invalid_rows = [raw_row(date="20250732", codigo="Z"), raw_row(date=D3, codigo=None)]
    rows = (
        held(D1, A=60.0, B=40.0)
        + held(D2, A=70.0, C=None)
        + held(D2, A=10.0)
        + held(D4, A=50.0, B=50.0)
    )
    return create_raw_df(spark, rows + invalid_rows)


def test_membership_changes(changing):
    assert collect_sorted_rows(
        membership.membership_changes(changing).drop("indice")
    ) == [
        (D2, "B", D1, "left", 40.0),
        (D2, "C", D1, "entered", None),
        (D4, "B", D2, "entered", 50.0),
        (D4, "C", D2, "left", None),
    ]


def test_turnover_is_half_the_total_absolute_weight_change(changing):
    assert collect_sorted_rows(membership.index_turnover(changing).drop("indice")) == [
        (D2, D1, 25.0, 1, 1),
        (D4, D2, 35.0, 1, 1),
    ]


def test_membership_period_spans_dates_without_snapshots(changing):
    assert collect_sorted_rows(
        membership.compute_membership_periods(changing).drop("indice")
    ) == [
        ("A", july(1), july(4), 3, True),
        ("B", july(1), july(1), 1, False),
        ("B", july(4), july(4), 1, True),
        ("C", july(2), july(2), 1, False),
    ]


def test_composition_as_of_uses_latest_snapshot_on_or_before_date(changing):
    result_df = holdings.get_composition_as_of(
        changing, [dt.date(2025, 6, 30), july(1), july(3)]
    )
    assert collect_sorted_rows(result_df.drop("indice")) == [
        (july(1), "A", D1, 60.0, 0),
        (july(1), "B", D1, 40.0, 0),
        (july(3), "A", D2, 70.0, 1),
        (july(3), "C", D2, None, 1),
    ]


def test_quantity_changes_skip_unparseable_values_and_avoid_division_by_zero(spark):
    quantities = {D1: "0", D2: "1.000", D3: "n/a", D4: "1000", D5: "2.500"}
    raw_df = create_raw_df(
        spark,
        [
            raw_row(date=date, qtde_teorica=quantity)
            for date, quantity in quantities.items()
        ],
    )
    result_df = membership.find_quantity_changes(raw_df).drop("indice", "codigo")
    assert collect_sorted_rows(result_df) == [
        (D2, D1, 1000, 0, None),
        (D5, D4, 2500, 1000, 2.5),
    ]


def test_snapshot_is_stale_only_if_distinct_holdings_match_previous_snapshot(spark):
    rows = (
        held(D1, A=1.0, B=None)
        + held(D2, A=1.0, B=None) * 2
        + held(D3, A=1.0)
        + held(D4, A=2.0)
        + held(D5, A=1.0)
    )
    assert collect_sorted_rows(
        timeliness.find_stale_snapshots(create_raw_df(spark, rows))
    ) == [("IDX", D2, D1, 2)]


def test_date_is_trading_session_if_at_least_half_of_active_indices_report(spark):
    dates_by_index = {
        "A": [D1, D2, D3, D4, D5],
        "B": [D1, D2, D4, D5],
        "C": [D1, D5],
        "D": [D1, D5],
        "ENDED": [D1],
    }
    raw_df = create_raw_df(
        spark,
        [
            raw_row(index, date)
            for index, dates in dates_by_index.items()
            for date in dates
        ],
    )
    assert collect_sorted_rows(timeliness.find_missing_sessions(raw_df)) == [
        ("C", july(2), july(4), 2),
        ("D", july(2), july(4), 2),
    ]


def test_late_uploads_count_only_newer_snapshots_uploaded_strictly_earlier(spark):
    upload_times = [
        (D1, "04 00:00"),
        (D1, "09 00:00"),
        (D2, "02 23:59"),
        (D3, "04 00:00"),
    ]
    raw_df = create_raw_df(
        spark,
        [
            raw_row(date=date, uploaded_at=utc(f"2025-07-{time}"))
            for date, time in upload_times
        ],
    )
    actual = collect_sorted_rows(
        timeliness.find_late_uploads(raw_df),
        "dt_particao",
        "delay_days",
        "overtaken_by",
    )
    assert actual == [(D1, 3, 1), (D3, 1, 0)]


def test_top_holdings_break_ties_by_ticker(spark):
    raw_df = create_raw_df(spark, held(D1, C=30.0, B=30.0, A=40.0, N=None))
    result_df = weights.get_top_holdings(raw_df, 2).drop("indice", "dt_particao")
    assert collect_sorted_rows(result_df) == [
        (1, "A", 40.0, 40.0),
        (2, "B", 30.0, 70.0),
    ]


def test_class_weights_group_unknown_classes_as_other(spark):
    entries = [
        ("A", "ON", 5.0),
        ("A", "ON", 7.0),
        ("B", "PN", None),
        ("C", "on", 2.0),
        ("D", None, 1.0),
    ]
    raw_df = create_raw_df(
        spark,
        [
            raw_row(codigo=ticker, tipo=share_class, part_percent=weight)
            for ticker, share_class, weight in entries
        ],
    )
    assert collect_sorted_rows(
        weights.compute_class_weights(raw_df), "weight_on", "weight_pn", "weight_other"
    ) == [(7.0, 0.0, 3.0)]


def test_issuer_weights_require_multiple_distinct_tickers(spark):
    raw_df = create_raw_df(
        spark, held(D1, ALFA4=2.0, ALFA3=1.0, BETA3=5.0) + held(D1, BETA3=6.0)
    )
    actual = collect_sorted_rows(
        weights.compute_issuer_weights(raw_df), "acao", "tickers", "total_weight"
    )
    assert actual == [("ALFA", ["ALFA3", "ALFA4"], 3.0)]


def test_concentration_counts_only_positive_weights(spark):
    raw_df = create_raw_df(
        spark, held(D1, A=5.0, B=1.0, C=1.0, D=1.0, E=1.0, F=1.0, G=0.0, H=-3.0)
    )
    (actual,) = collect_sorted_rows(
        weights.compute_weight_concentration(raw_df),
        "holding_count",
        "hhi",
        "max_share",
        "top5_share",
    )
    assert actual == pytest.approx((6, 0.3, 0.5, 0.9))


@pytest.mark.parametrize("giant", [1e12, 1e15])
def test_capped_weights_sum_to_100_across_extreme_magnitudes(spark, giant):
    weights_by_ticker = {f"G{i}": giant for i in range(9)} | {
        f"S{i}": 0.001 for i in range(20)
    }
    actual = collect_sorted_rows(
        weights.compute_capped_weights(
            create_raw_df(spark, held(D1, **weights_by_ticker))
        ),
        "capped_weight",
    )
    assert [weight for (weight,) in actual] == pytest.approx([0.5] * 20 + [10.0] * 9)


def test_ticker_breadth_counts_indices_with_null_weight(spark):
    raw_df = create_raw_df(
        spark,
        held(D1, "Y", A=4.0)
        + held(D1, "X", A=4.0)
        + held(D1, "Z", A=1.0)
        + held(D1, "W", A=None),
    )
    assert collect_sorted_rows(weights.compute_ticker_breadth(raw_df)) == [
        (D1, "A", 4, 3.0, 4.0, "X")
    ]


def test_rolling_weights_use_calendar_day_window(spark):
    raw_df = create_raw_df(
        spark, held(D1, A=1.0) + held(D2, A=None) + held(D3, A=3.0) + held(D4, A=7.0)
    )
    actual = collect_sorted_rows(
        weights.compute_rolling_weights(raw_df, 3),
        "dt_particao",
        "weight_count",
        "mean_weight",
        "min_weight",
    )
    assert actual == [
        (D1, 1, 1.0, 1.0),
        (D2, 1, 1.0, 1.0),
        (D3, 2, 2.0, 1.0),
        (D4, 2, 5.0, 3.0),
    ]


def test_weight_totals_allow_rounding_tolerance_per_holding(spark):
    raw_df = create_raw_df(
        spark,
        held(D1, A=50.001, B=50.0) + held(D2, A=50.002, B=50.0) + held(D3, A=None),
    )
    actual = collect_sorted_rows(audits.check_weight_totals(raw_df).drop("indice"))
    assert actual == [
        (D1, 2, 2, 100.001, True),
        (D2, 2, 2, 100.002, False),
        (D3, 1, 0, None, False),
    ]


def test_duplicate_holdings_distinguish_exact_from_conflicting_duplicates(spark):
    raw_df = create_raw_df(
        spark,
        held(D1, A=1.0, B=1.0, C=1.0)
        + held(D1, A=1.0, B=2.0)
        + [raw_row(codigo=None)] * 2,
    )
    result_df = audits.find_duplicate_holdings(raw_df).drop("indice", "dt_particao")
    assert collect_sorted_rows(result_df) == [
        ("A", 2, 1, 1.0, 1.0),
        ("B", 2, 2, 1.0, 2.0),
    ]


def test_profile_files(spark):
    raw_df = create_raw_df(
        spark,
        [raw_row(tipo="PN"), raw_row(), raw_row(), raw_row(codigo=None, tipo=None)],
    )
    assert collect_sorted_rows(audits.profile_files(raw_df).drop("object_key")) == [
        (4, 1, 1, 1, 0, 0, ["ON", "PN"])
    ]


def test_reconcile_raw_and_refined_zones(spark):
    raw_rows = (
        held(D1, A=1.0)
        + held(D2, A=1.0, B=1.0)
        + held(D3, A=1.0)
        + [raw_row(date=D1, codigo="X", tipo="on")]
    )
    refined_rows = held(D1, A=9.0) + held(D2, A=1.0, C=1.0) + held(D4, A=1.0)
    assert collect_sorted_rows(
        audits.reconcile_zones(
            create_raw_df(spark, raw_rows), create_raw_df(spark, refined_rows)
        ).drop("indice")
    ) == [
        (D1, 1, 1, 0, 0, "same"),
        (D2, 2, 2, 1, 1, "differs"),
        (D3, 1, 0, 1, 0, "not_refined"),
        (D4, 0, 1, 0, 1, "no_raw"),
    ]


def test_ticker_name_history_uses_name_reported_by_most_indices(spark):
    reported_names = [
        (D1, "X", "OLD"),
        (D1, "Y", "OLD"),
        *[(D1, "Z", "GARBLED")] * 3,
        (D2, "X", "OLD"),
    ]
    reported_names += [(D4, "X", "OLD"), (D4, "Y", "NEW")]
    raw_df = create_raw_df(
        spark, [raw_row(index, date, acao=name) for date, index, name in reported_names]
    )
    actual = collect_sorted_rows(
        issuers.build_ticker_name_history(raw_df), "valid_from", "valid_to", "acao"
    )
    assert actual == [(july(1), july(4), "OLD"), (july(4), None, "NEW")]


def test_class_rollup_counts_distinct_tickers_per_period(spark):
    rows = [
        raw_row(date=D1),
        raw_row(date=D2),
        raw_row(date=D2, codigo="ALFA4", tipo="PN"),
        raw_row(date="20250630"),
    ]
    rollup_rows = collect_sorted_rows(
        class_reports.build_class_rollup(create_raw_df(spark, rows))
    )
    counts_by_group = {
        (period, share_class): counts for period, share_class, *counts in rollup_rows
    }
    total = class_reports.TOTAL
    assert [
        counts_by_group[key] for key in [(D2, total), ("202507", "ON"), (total, total)]
    ] == [[2, 1, 2], [1, 1, 2], [2, 1, 4]]


def test_diff_uploads_uses_latest_upload(spark):
    latest_rows = [
        {**row, "upload_id": 3} for row in held(D1, SAME=1.0, MOVED=2.0, NEW=3.0)
    ]
    pending_df = create_raw_df(spark, latest_rows + held(D1, SUPERSEDED=1.0))
    raw_df = create_raw_df(
        spark, held(D1, SAME=1.0, MOVED=1.0, GONE=4.0) + held(D2, UNTOUCHED=1.0)
    )
    actual = collect_sorted_rows(
        uploads.diff_uploads(raw_df, pending_df).drop("object_key")
    )
    assert actual == [
        ("GONE", "removed", 4.0, None),
        ("MOVED", "changed", 1.0, 2.0),
        ("NEW", "added", None, 3.0),
    ]


def create_lake_objects_df(spark, sizes_by_key):
    return create_df(
        spark,
        [{"object_key": key, "size_bytes": size} for key, size in sizes_by_key.items()],
        schemas.LAKE_OBJECTS,
    )


def test_small_file_report_computes_exact_medians(spark):
    sizes_by_name = {
        "codigo=A/1": 0,
        "codigo=A/2": 10,
        "codigo=B/1": 200_000,
        "codigo=B/2": 300_000,
        "codigo=B/_hidden": 5,
    }
    listing_df = create_lake_objects_df(
        spark,
        {
            f"refined/dt_particao=1/{name}.parquet": size
            for name, size in sizes_by_name.items()
        },
    )
    assert collect_sorted_rows(inventory.build_small_file_report(listing_df)) == [
        ("refined", "1", 4, 2, 2, 500_010, 100_005.0)
    ]


def test_diff_listings_detects_new_changed_and_deleted_files(spark):
    current_files = [
        make_download(path, b"12") for path in ("same", "grown", "new", "busy.part")
    ] + [make_download("empty", b"")]
    previous_files = [
        make_download("same", b"12"),
        make_download("grown", b"1"),
        make_download("gone", b"1"),
    ]
    seen_df = create_df(
        spark,
        [{**file, "listed_at": utc("2025-07-26 00:00")} for file in previous_files],
        schemas.SEEN_DOWNLOADS,
    )
    actual = collect_sorted_rows(
        landing.diff_listings(
            create_df(spark, current_files, schemas.DOWNLOADS), seen_df
        ),
        "path",
        "status",
        "size_bytes",
    )
    assert actual == [
        ("gone", "gone", None),
        ("grown", "changed", 2),
        ("new", "new", 2),
    ]


def test_profiling_and_preview_helpers(spark):
    df = spark.createDataFrame(
        [("b", 1), (None, 1), ("a", None), ("a", 2)], "`x.y` string, n int"
    )
    assert collect_sorted_rows(profiling.get_table_shape(df)) == [(4, 2)]
    assert list(map(tuple, profiling.preview_rows(df, 3).collect())) == [
        ("a", 2),
        ("a", None),
        ("b", 1),
    ]
    assert collect_sorted_rows(profiling.profile_columns(df)) == [
        ("n", 2, "int", 4, 1, 2),
        ("x.y", 1, "string", 4, 1, 2),
    ]
    downloads_df = create_df(
        spark, [make_download("f", b"one\r\n\rthree\nfour")], schemas.DOWNLOADS
    )
    assert collect_sorted_rows(landing.preview_lines(downloads_df, 3)) == [
        ("f", 1, "one"),
        ("f", 2, ""),
        ("f", 3, "three"),
    ]


def test_exit_features_rank_holdings_by_exact_weight(spark):
    holdings_df = holdings.holdings(
        create_raw_df(spark, held(D1, A=192.0, B=101.0, C=0.0002, D=0.0001, E=-1.0))
    )
    actual = collect_sorted_rows(
        exits.with_features(holdings_df), "codigo", "lightness"
    )
    assert [value for _, value in actual] == [0, 0.2, 0.4, 0.6, 0.8]


def test_anomalies_flag_invalid_total_despite_volatility_and_repeated_snapshot_as_stale(
    spark,
):
    volatile_snapshots = [
        held(f"202507{day:02}", A=40.0 + day % 2 * 20, B=60.0 - day % 2 * 20)
        for day in range(1, 10)
    ]
    rows = [row for snapshot in volatile_snapshots for row in snapshot] + held(
        "20250710", A=40.0, B=56.0
    )
    rows += held(D1, "FROZEN", A=100.0) + held(D2, "FROZEN", A=100.0)
    verdicts = collect_sorted_rows(
        anomalies.snapshot_anomalies(create_raw_df(spark, rows)),
        *schemas.SNAPSHOT_KEY,
        "verdict",
    )
    actual = {(index, date): verdict for index, date, verdict in verdicts}
    assert [
        actual["IDX", "20250709"],
        actual["IDX", "20250710"],
        actual["FROZEN", D2],
    ] == ["normal", "corrupted", "stale"]


def test_candidate_pairs_exclude_indices_with_incidental_overlap(spark):
    rng = random.Random(3)
    members = [
        (f"I{index}", f"T{ticker}")
        for index in range(40)
        for ticker in rng.sample(range(150), 40)
    ]
    members += [("COPY", ticker) for index, ticker in members if index == "I0"]
    scratch_dir = storage.scratch_folder(spark, "overlap")
    candidates_df = overlap.find_candidate_pairs(
        spark.createDataFrame(members, ["indice", "codigo"]),
        Fraction(1, 2),
        scratch_dir,
    )
    assert collect_sorted_rows(candidates_df, "small", "large") == [("COPY", "I0")]


def test_handles_null_empty_and_duplicate_classes(spark):
    df = create_raw_df(
        spark,
        [
            raw_row(tipo=share_class)
            for share_class in ("ON", "ON", "on", "", "null", None, None)
        ],
    )
    assert collect_sorted_rows(drop_null_class(df), "tipo") == [
        ("",),
        ("ON",),
        ("ON",),
        ("null",),
        ("on",),
    ]
    assert collect_sorted_rows(get_distinct_classes(df)) == [
        (None,),
        ("",),
        ("ON",),
        ("null",),
        ("on",),
    ]
