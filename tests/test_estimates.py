"""Tests that sketch-based queries stay within their documented error bounds."""

import bisect

import pytest
from pyspark.sql import functions as F

from snapshot_lake.operators import sketches
from snapshot_lake.plans import marts
from snapshot_lake.queries import analytics
from snapshot_lake.queries.common_sql import IS_ALLOWED_CLASS
from snapshot_lake.queries.refining_sql import TICKERS_PER_CLASS_ROLLUP
from tests.support import data_dir, create_raw_df, raw_row, collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward", "sf0.1"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir(request.param)


def records(table):
    return [tuple(row.values()) for row in table.to_pylist()]


def test_class_estimates_are_within_five_percent(spark, folder):
    exact = run_sql(
        folder,
        f"FROM ({TICKERS_PER_CLASS_ROLLUP}) WHERE length(period) < 8 AND tipo <> 'all' ORDER BY ALL",
    )
    estimates = collect_sorted_rows(analytics.approx_class_counts(spark, folder))
    assert len(estimates) == exact.num_rows
    for (period, tipo, ticker_count, name_count, row_count), expected in zip(
        estimates, exact.to_pylist()
    ):
        assert (period, tipo, row_count) == (
            expected["period"],
            expected["tipo"],
            expected["row_count"],
        )
        assert (ticker_count, name_count) == pytest.approx(
            (expected["ticker_count"], expected["name_count"]), rel=0.05, abs=1
        )


def test_daily_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    df = spark.range(400_000).select(
        F.format_string("2025070%d", F.col("id") % 2 + 1).alias("dt_particao"),
        F.lit("IDX").alias("indice"),
        F.lit("ON").alias("tipo"),
        F.col("id").cast("string").alias("codigo"),
        F.lit(None).cast("string").alias("acao"),
    )
    sketches_df = sketches.build_daily_class_sketches(df)
    assert sketches_df.agg(F.max(F.length("tickers"))).first()[0] < 17_000
    estimates = collect_sorted_rows(
        sketches.estimate_distinct_counts(sketches_df),
        "ticker_estimate",
        "name_estimate",
    )
    assert estimates == [(pytest.approx(400_000, rel=0.05), 0)] * 2


def test_sketches_are_updated_per_date_partition(spark, tmp_path):
    initial_rows = [
        raw_row(date="20250630", codigo="JUNE3"),
        raw_row(date="20250701", codigo="TYPO3"),
        raw_row(date="20250702"),
    ]
    marts.update_class_sketches(create_raw_df(spark, initial_rows), str(tmp_path))
    corrected_rows = [
        raw_row(date="20250701", codigo="JUNE3"),
        raw_row(date="20250702", tipo=None),
    ]
    marts.update_class_sketches(create_raw_df(spark, corrected_rows), str(tmp_path))
    assert collect_sorted_rows(marts.estimate_class_counts(spark, str(tmp_path))) == [
        ("202506", "ON", 1, 1, 1),
        ("202507", "ON", 1, 1, 1),
        ("all", "ON", 1, 1, 2),
    ]


def test_quantiles_are_observed_weights_within_one_percent_rank_error(spark, folder):
    query = f"""
        SELECT dt_particao, tipo, list(part_percent ORDER BY part_percent) FROM raw_holdings
        WHERE {IS_ALLOWED_CLASS} AND part_percent IS NOT NULL GROUP BY ALL
    """
    groups = {
        (date, tipo): values for date, tipo, values in records(run_sql(folder, query))
    }
    estimates = collect_sorted_rows(analytics.approx_weight_quantiles(spark, folder))
    assert len(estimates) == len(groups)
    for date, tipo, count, *quantiles in estimates:
        values = groups[date, tipo]
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, estimate in zip([0.5, 0.9, 0.99], quantiles):
            assert estimate in values
            assert bisect.bisect_right(values, estimate) >= (probability - 0.01) * count
            assert bisect.bisect_left(values, estimate) <= (probability + 0.01) * count


def assert_frequent_item_estimates(estimates, exact_counts):
    total = sum(exact_counts.values())
    assert {
        ticker for ticker, count in exact_counts.items() if count >= 0.005 * total
    } <= {row[0] for row in estimates}
    for ticker, estimate, total_rows in estimates:
        assert total_rows == total
        assert (
            exact_counts[ticker] >= 0.0025 * total
            and abs(estimate - exact_counts[ticker]) <= 0.0025 * total
        )


def test_frequent_tickers(spark, folder):
    exact_counts = dict(
        records(
            run_sql(
                folder,
                "SELECT codigo, count(*) FROM raw_holdings WHERE codigo IS NOT NULL GROUP BY 1",
            )
        )
    )
    assert_frequent_item_estimates(
        collect_sorted_rows(analytics.frequent_tickers(spark, folder)), exact_counts
    )


def test_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    repeated_ticker = F.when(row_id % 200 == 0, "ON_THE_BOUND").when(
        row_id % 500 == 1, "TOO_RARE"
    )
    df = spark.range(200_000, numPartitions=5).select(
        repeated_ticker.otherwise(row_id.cast("string")).alias("codigo")
    )
    assert_frequent_item_estimates(
        collect_sorted_rows(sketches.frequent_tickers(df)),
        dict(collect_sorted_rows(df.groupBy("codigo").count())),
    )


def test_frequent_tickers_returns_no_rows_for_empty_input(spark):
    assert (
        collect_sorted_rows(sketches.frequent_tickers(create_raw_df(spark, []))) == []
    )
