"""Tests that compare operators optimized for scale against brute-force reference implementations."""

import itertools
import random
from fractions import Fraction

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from snapshot_lake.operators import issuers, overlap, weights
from snapshot_lake.operators.skew import join_summary, with_position
from tests.support import create_raw_df, raw_row, collect_sorted_rows


def test_with_position_matches_single_window(spark):
    rng = random.Random(1)
    rows = [
        {"group": group, "value": value, "size": rng.randint(1, 4)}
        for group in ["a", None]
        for value in range(-30, 30, 3)
    ]
    df = spark.createDataFrame(pa.Table.from_pylist(rows))
    result_df = with_position(
        df, ["group"], F.floor(F.col("value") / 10), ["value"], F.col("size")
    )
    for group, value, preceding, total in collect_sorted_rows(
        result_df, "group", "value", "preceding", "total"
    ):
        group_rows = [row for row in rows if row["group"] == group]
        assert preceding == sum(
            row["size"] for row in group_rows if row["value"] < value
        )
        assert total == sum(row["size"] for row in group_rows)
    assert result_df.count() == len(rows)


def test_join_summary_matches_null_keys(spark):
    raw_df = create_raw_df(
        spark, [raw_row(codigo=None), raw_row(codigo=None), raw_row()]
    )
    joined_df = join_summary(raw_df, raw_df.groupBy("codigo").count(), ["codigo"])
    assert collect_sorted_rows(joined_df, "codigo", "count") == [
        (None, 2),
        (None, 2),
        ("ALFA3", 1),
    ]


@pytest.mark.parametrize("threshold", [Fraction(1, 2), Fraction(1, 5), Fraction(1)])
def test_index_overlap_matches_brute_force(spark, monkeypatch, threshold):
    monkeypatch.setattr(overlap, "INDICES_PER_BLOCK", 7)
    rng = random.Random(2)
    members = {
        f"I{i:03}": {
            f"T{int(rng.paretovariate(0.7))}" for _ in range(rng.randint(1, 12))
        }
        for i in range(120)
    }
    rows = [
        raw_row(index, codigo=ticker)
        for index, tickers in members.items()
        for ticker in tickers
    ]
    rows += [raw_row(index, "20250724", "LEFT3") for index in members]
    expected = [
        (a, b, len(members[a] & members[b]))
        for a, b in itertools.combinations(members, 2)
        if Fraction(len(members[a] & members[b]), len(members[a] | members[b]))
        >= threshold
    ]
    assert expected
    pairs_df = overlap.compute_index_overlap(create_raw_df(spark, rows), threshold)
    assert (
        collect_sorted_rows(pairs_df, "indice_a", "indice_b", "shared_count")
        == expected
    )


def test_issuer_lineage_resolves_long_chains_and_shared_names(spark):
    chain = [f"C{i:04}" for i in range(600)]
    random.Random(3).shuffle(chain)
    rows = [
        raw_row(codigo=ticker, acao=f"LINK {i + offset}")
        for i, ticker in enumerate(chain)
        for offset in (0, 1)
    ]
    rows += [raw_row(codigo=f"S{i:04}", acao="COMMON") for i in range(300)]
    rows += [
        raw_row(codigo="NAMELESS3", acao=None),
        raw_row(codigo="NAMELESS4", acao=None),
        raw_row(codigo=None, acao="LINK 1"),
    ]
    lineage_df = (
        issuers.build_issuer_lineage(create_raw_df(spark, rows))
        .groupBy("issuer_key", "ticker_count", "name_count")
        .count()
    )
    assert collect_sorted_rows(lineage_df) == [
        ("C0000", 600, 601, 600),
        ("NAMELESS3", 1, 0, 1),
        ("NAMELESS4", 1, 0, 1),
        ("S0000", 300, 1, 300),
    ]


def cap_and_redistribute(values, cap):
    shares = [100 * value / sum(values) for value in values]
    while max(shares) > cap + 1e-12:
        uncapped_total = sum(share for share in shares if share < cap)
        remaining_weight = 100 - cap * sum(share >= cap for share in shares)
        shares = [
            cap if share >= cap else share * remaining_weight / uncapped_total
            for share in shares
        ]
    return shares


@pytest.mark.parametrize("cap", [10.0, 15.0, 4.5])
def test_capped_weights_match_iterative_redistribution(spark, cap):
    snapshots = {
        "STEEP": [3.0**power for power in range(30)],
        "TIED": [50.0] * 9 + [0.001] * 20,
        "FLAT": [1.0] * 40,
    }
    rows = [
        raw_row(index, codigo=f"T{i:02}", part_percent=value)
        for index, values in snapshots.items()
        for i, value in enumerate(values)
    ]
    capped = collect_sorted_rows(
        weights.compute_capped_weights(create_raw_df(spark, rows), cap),
        "indice",
        "codigo",
        "capped_weight",
    )
    for index, values in snapshots.items():
        assert [weight for name, _, weight in capped if name == index] == pytest.approx(
            cap_and_redistribute(values, cap)
        )
