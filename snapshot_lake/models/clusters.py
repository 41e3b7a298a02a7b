"""Cluster indices by share class composition and concentration."""

from __future__ import annotations

from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators.holdings import filter_snapshot_rows, filter_to_latest_date

PROFILE_COLUMNS = ["on_share", "pn_share", "unt_share", "max_share"]

Centroid = Sequence[float]

# Distances below this are floating-point error caused by the order in which weights were summed.
_PROFILE_TOLERANCE = 1e-9


def build_index_profiles(raw_df: DataFrame) -> DataFrame:
    """Compute the fraction of each index's latest weight in common, preferred and unit classes and its largest row."""
    weight = F.col("part_percent")
    share_class = F.col("tipo")

    def compute_share(*classes: str) -> Column:
        return F.sum(F.when(share_class.isin(*classes), weight).otherwise(0.0)) / F.sum(
            weight
        )

    features = [
        compute_share("ON"),
        compute_share("PN", "PNA", "PNB"),
        compute_share("UNT"),
        F.max(weight) / F.sum(weight),
    ]
    latest_df = filter_to_latest_date(filter_snapshot_rows(raw_df).where(weight > 0))
    return latest_df.groupBy("indice").agg(
        *[feature.alias(name) for name, feature in zip(PROFILE_COLUMNS, features)]
    )


def cluster_indices(
    raw_df: DataFrame, clusters: int = 5, restarts: int = 10, partitions: int = 4
) -> DataFrame:
    """Return each index's profile, k-means ``cluster_id`` and ``distance`` from the cluster mean.

    Clusters are never empty; with fewer distinct profiles than ``clusters``, each forms its own cluster. Each of the
    ``restarts`` runs on ``partitions`` tasks; the seeded random sampling depends only on that partition count.
    """
    profiles_df = storage.materialize(
        build_index_profiles(raw_df),
        storage.scratch_folder(raw_df.sparkSession, "profiles"),
    )
    if profiles_df.isEmpty():
        return profiles_df.withColumns({"cluster_id": F.lit(0), "distance": F.lit(0.0)})

    centroids = _fit_best_centroids(profiles_df, partitions, clusters, restarts)
    means = _compute_cluster_means(profiles_df, centroids)
    # k-means can return too few clusters. If so, add the profile farthest from its centroid as a new centroid.
    while len(means) < clusters:
        farthest_row = (
            _assign_clusters(profiles_df, centroids)
            .orderBy(F.desc("distance"), "indice")
            .first()
        )
        if farthest_row["distance"] <= _PROFILE_TOLERANCE:
            break
        centroids = [*centroids, [farthest_row[name] for name in PROFILE_COLUMNS]]
        means = _compute_cluster_means(profiles_df, centroids)

    # Relabel clusters in order of their means so the ids do not depend on which restart was selected.
    sorted_ids = sorted(means, key=means.get)
    stable_id = F.array_position(F.lit(sorted_ids), F.col("cluster_id")).cast("int") - 1
    distances = F.array(*[_distance(means[cluster_id]) for cluster_id in sorted_ids])
    relabeled_df = _assign_clusters(profiles_df, centroids).withColumn(
        "cluster_id", stable_id
    )
    return relabeled_df.withColumn("distance", distances[F.col("cluster_id")])


def _fit_best_centroids(
    profiles_df: DataFrame, partitions: int, clusters: int, restarts: int
) -> list[Centroid]:
    """Fit several seeded k-means models concurrently and return the centroids with the lowest training cost."""
    # Seeded sampling is reproducible only with the same partitioning and row order.
    sorted_df = profiles_df.repartition(partitions, "indice").sortWithinPartitions(
        "indice"
    )
    features_df = (
        VectorAssembler(inputCols=PROFILE_COLUMNS, outputCol="features")
        .transform(sorted_df)
        .select("features")
    )

    @inheritable_thread_target(profiles_df.sparkSession)
    def fit_model(seed: int) -> KMeansModel:
        # The default solver fails when it finds fewer distinct points than clusters.
        return KMeans(k=clusters, seed=seed, maxIter=50, tol=1e-3, solver="row").fit(
            features_df
        )

    with storage.cached(features_df), ThreadPool(restarts) as pool:
        features_df.count()
        models = pool.map(fit_model, range(restarts))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 9))
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _distance(centre: Centroid) -> Column:
    return F.sqrt(
        sum((F.col(name) - value) ** 2 for name, value in zip(PROFILE_COLUMNS, centre))
    )


def _assign_clusters(
    profiles_df: DataFrame, centroids: Sequence[Centroid]
) -> DataFrame:
    distances = F.array(*map(_distance, centroids))
    min_distance = F.array_min(distances)
    return profiles_df.withColumns(
        {
            "cluster_id": F.array_position(distances, min_distance),
            "distance": min_distance,
        }
    )


def _compute_cluster_means(
    profiles_df: DataFrame, centroids: Sequence[Centroid]
) -> dict[int, Centroid]:
    means_df = (
        _assign_clusters(profiles_df, centroids)
        .groupBy("cluster_id")
        .avg(*PROFILE_COLUMNS)
    )
    return {cluster_id: mean for cluster_id, *mean in means_df.collect()}
