import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from snapshot_lake.models import anomalies, clusters, exits
from snapshot_lake.queries import analytics
from snapshot_lake.queries.common_sql import HOLDINGS
from snapshot_lake.queries.inputs import read_raw
from tests.awkward_exports import BAD_DATES
from tests.support import data_dir, create_raw_df, raw_row, collect_sorted_rows, run_sql

JUNE_MEMBERS = f"""
    WITH month_ends AS (
        SELECT *, dt_particao[:6] AS month FROM {HOLDINGS} QUALIFY day = max(day) OVER (PARTITION BY indice, month)),
    july AS (SELECT indice, codigo FROM month_ends WHERE month = '202507')
    SELECT indice, codigo, dt_particao, indice IN (SELECT indice FROM july) AS reviewed,
           NOT EXISTS (FROM july WHERE july.indice = june.indice AND july.codigo = june.codigo) AS exited,
           (rank() OVER (PARTITION BY indice ORDER BY coalesce(weight, 0) DESC) - 1)
               / count(*) OVER (PARTITION BY indice) AS heavier
    FROM month_ends june WHERE month = '202506'
"""


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_exit_forecast_holdout_auc_is_comparable_to_rank_baseline(spark):
    input_dir = data_dir("sf0.1")
    members_pdf = run_sql(input_dir, JUNE_MEMBERS).to_pandas()
    scored_pdf = members_pdf.merge(
        analytics.predict_index_exits(spark, input_dir).toPandas(),
        how="outer",
        validate="1:1",
    )
    assert (
        len(scored_pdf) == len(members_pdf)
        and scored_pdf["exit_probability"].between(0, 1).all()
    )
    holdout_pdf = scored_pdf[scored_pdf["reviewed"]]
    baseline_auc = roc_auc(holdout_pdf["heavier"], holdout_pdf["exited"])
    assert baseline_auc > 0.6
    assert (
        roc_auc(holdout_pdf["exit_probability"], holdout_pdf["exited"])
        >= baseline_auc - 0.02
    )


def test_exit_forecasts_do_not_leak_future_data(spark, awkward_dir, tmp_path):
    raw_df = read_raw(spark, awkward_dir)
    with_future, without_future = (
        collect_sorted_rows(
            exits.forecast_exits(df, "202505", "202506", str(tmp_path / name))
        )
        for name, df in {
            "with": raw_df,
            "without": raw_df.where(F.col("dt_particao") < "202507"),
        }.items()
    )
    assert with_future == without_future
    members_df = spark.createDataFrame(run_sql(awkward_dir, JUNE_MEMBERS))
    assert [row[:3] for row in with_future] == collect_sorted_rows(
        members_df, "indice", "codigo", "dt_particao"
    )


def test_exit_forecasts_use_default_probability_without_training_data(spark, tmp_path):
    raw_df = create_raw_df(
        spark,
        [
            raw_row(date="20250630"),
            raw_row(date="20250630", codigo="BETA3", part_percent=None),
        ],
    )
    forecast_df = exits.forecast_exits(
        raw_df, "202505", "202506", str(tmp_path / "model")
    )
    assert collect_sorted_rows(forecast_df, "exit_probability") == [(0.5,)] * 2


def k_means_cost(points, seed):
    """Return the final within-cluster sum of squares of one k-means++ run with k=5."""
    rng = np.random.default_rng(seed)
    centroids = points[[rng.integers(len(points))]]
    while len(centroids) < 5:
        min_sq_dist = ((points[:, None] - centroids) ** 2).sum(2).min(1)
        centroids = np.vstack(
            [
                centroids,
                points[rng.choice(len(points), p=min_sq_dist / min_sq_dist.sum())],
            ]
        )
    for _ in range(200):
        labels = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array(
            [points[labels == label].mean(0) for label in np.unique(labels)]
        )
    return ((points[:, None] - centroids) ** 2).sum(2).min(1).sum()


@pytest.mark.parametrize("scale", ["awkward", "sf0.001", "sf0.1"])
def test_clustering_cost_is_close_to_best_k_means_run(spark, awkward_dir, scale):
    result_pdf = analytics.cluster_indices(
        spark, awkward_dir if scale == "awkward" else data_dir(scale)
    ).toPandas()
    points = result_pdf[clusters.PROFILE_COLUMNS].to_numpy()
    centroids = (
        result_pdf.groupby("cluster_id")[clusters.PROFILE_COLUMNS]
        .transform("mean")
        .to_numpy()
    )
    assert result_pdf["indice"].is_unique and set(result_pdf["cluster_id"]) == set(
        range(5)
    )
    assert result_pdf["distance"].to_numpy() == pytest.approx(
        np.linalg.norm(points - centroids, axis=1)
    )
    assert (result_pdf["distance"] ** 2).sum() <= 1.1 * min(
        k_means_cost(points, seed) for seed in range(30)
    )


def test_clusters_are_independent_of_partitioning(spark):
    raw_df = read_raw(spark, data_dir("sf0.01"))
    original, repartitioned = (
        collect_sorted_rows(clusters.cluster_indices(df), "indice", "cluster_id")
        for df in (raw_df, raw_df.repartition(7))
    )
    assert original == repartitioned


def test_each_distinct_profile_gets_own_cluster_when_fewer_than_k(spark):
    rows = [
        raw_row("A"),
        raw_row("A", "20250724", tipo="UNT"),
        raw_row("B", part_percent=9.0),
        raw_row("NO_WEIGHT", part_percent=0.0),
    ]
    rows += [raw_row("C", tipo="PNA", part_percent=3.0), raw_row("C", tipo=None)]
    assert collect_sorted_rows(
        clusters.cluster_indices(create_raw_df(spark, rows))
    ) == [
        ("A", 1.0, 0.0, 0.0, 1.0, 1, 0.0),
        ("B", 1.0, 0.0, 0.0, 1.0, 1, 0.0),
        ("C", 0.0, 0.75, 0.0, 0.75, 0, 0.0),
    ]
    assert collect_sorted_rows(clusters.cluster_indices(create_raw_df(spark, []))) == []


def test_near_duplicate_profiles_still_produce_five_clusters(spark):
    rows = [raw_row("FAR", tipo="UNT")]
    for i in range(6):
        rows += [
            raw_row(f"NEAR{i}", part_percent=1e6),
            raw_row(f"NEAR{i}", tipo="PN", part_percent=1.0 + i),
        ]
    clustered_df = clusters.cluster_indices(create_raw_df(spark, rows))
    assert {
        cluster_id for (cluster_id,) in collect_sorted_rows(clustered_df, "cluster_id")
    } == set(range(5))


# Synthetic incidents: day offset -> (incident type, expected verdict, expected reason).
INCIDENTS = {
    10: ("cut_off", "corrupted", "weights_off"),
    14: ("review", "rebalanced", None),
    18: ("misplaced_comma", "corrupted", "weights_off"),
    20: ("lower_case", "corrupted", "garbled_tickers"),
    22: ("repeat", "stale", None),
    26: ("other_index", "corrupted", "foreign_portfolio"),
    30: ("shuffled", "corrupted", "unexplained_move"),
}


def generate_index_history(index, volatility, rng):
    prices = {f"{index}-{i}": rng.uniform(1, 10) for i in range(20)}
    for day in range(35):
        incident = INCIDENTS.get(day, [None])[0]
        if incident != "repeat":
            prices = {
                ticker: price * rng.gauss(1, volatility)
                for ticker, price in prices.items()
            }
        if incident == "review":
            prices = {
                f"{ticker}-NEW" if i < 6 else ticker: price
                for i, (ticker, price) in enumerate(prices.items())
            }
        tickers, weights = list(prices), [
            round(100 * price / sum(prices.values()), 3) for price in prices.values()
        ]
        if incident == "cut_off":
            tickers = tickers[:12]
        elif incident == "misplaced_comma":
            weights[0] *= 10
        elif incident == "lower_case":
            tickers[:3] = map(str.lower, tickers[:3])
        elif incident == "other_index":
            tickers = [f"OTHER{i}" for i in range(20)]
        elif incident == "shuffled":
            weights.reverse()
        date = f"{dt.date(2025, 6, 1) + dt.timedelta(days=day):%Y%m%d}"
        yield day, [
            raw_row(index, date, ticker, part_percent=weight)
            for ticker, weight in zip(tickers, weights)
        ]


@pytest.fixture(scope="module")
def histories():
    rng = random.Random(4)
    volatilities = {"CALM": 0.002, "USUAL": 0.01, "WILD": 0.04}
    return [
        snapshot
        for index, volatility in volatilities.items()
        for snapshot in generate_index_history(index, volatility, rng)
    ]


def test_distinguishes_anomalies_from_rebalances_and_normal_days(spark, histories):
    verdicts_df = anomalies.snapshot_anomalies(
        create_raw_df(spark, [row for _, rows in histories for row in rows])
    )
    actual = {
        (index, date): rest
        for index, date, *rest in collect_sorted_rows(
            verdicts_df, "indice", "dt_particao", "verdict", "reason"
        )
    }
    expected = {}
    for day, rows in histories:
        no_incident = (
            None,
            "new" if day <= anomalies.MIN_HISTORY_SIZE else "normal",
            None,
        )
        expected[rows[0]["indice"], rows[0]["dt_particao"]] = list(
            INCIDENTS.get(day, no_incident)[1:]
        )
    assert actual == expected


def test_anomaly_detection_does_not_leak_future_data(spark, histories):
    raw_df = create_raw_df(spark, [row for _, rows in histories for row in rows])
    cutoff_filter = F.col("dt_particao") <= "20250627"
    with_future_df = anomalies.snapshot_anomalies(raw_df).where(cutoff_filter)
    assert collect_sorted_rows(
        anomalies.snapshot_anomalies(raw_df.where(cutoff_filter))
    ) == collect_sorted_rows(with_future_df)


def test_every_snapshot_gets_one_verdict(spark, awkward_dir):
    verdicts_pdf = analytics.snapshot_anomalies(spark, awkward_dir).toPandas()
    snapshots_pdf = (
        read_raw(spark, awkward_dir)
        .select("indice", "dt_particao")
        .distinct()
        .toPandas()
    )
    assert (
        len(verdicts_pdf) == (~snapshots_pdf["dt_particao"].isin(BAD_DATES)).sum()
        and verdicts_pdf["verdict"].notna().all()
    )
