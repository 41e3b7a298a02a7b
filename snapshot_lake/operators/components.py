"""Connected components by randomised contraction (Bögeholz et al., ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators.skew import join_summary


def connected_components(edge_list_df: DataFrame, scratch_dir: str) -> DataFrame:
    """Label each ``node`` in a two-column edge list with a representative node of its ``component``.

    Each iteration maps every node to the lowest-hash node among itself and its neighbours. This shrinks the graph by
    a constant factor on average, so even a long chain takes O(log n) iterations, each smaller than the last.
    Nodes with no edge to another node are omitted.
    """
    merge_mappings: list[DataFrame] = []
    edges_df = storage.materialize(
        _normalize_edges(edge_list_df), f"{scratch_dir}/edges-0"
    )
    while not edges_df.isEmpty():
        iteration = len(merge_mappings) + 1
        merge_mappings.append(_find_merge_targets(edges_df, iteration))
        contracted_df = _relabel_nodes(
            _relabel_nodes(edges_df, "a", merge_mappings[-1]), "b", merge_mappings[-1]
        )
        edges_df = storage.materialize(
            _normalize_edges(contracted_df), f"{scratch_dir}/edges-{iteration}"
        )

    # Propagate labels back from the smallest graph so each join is bounded by that iteration's graph size.
    labels_df = (
        merge_mappings.pop() if merge_mappings else edges_df.toDF("node", "component")
    )
    for mapping_df in reversed(merge_mappings):
        labels_df = _relabel_nodes(mapping_df, "component", labels_df)
    return labels_df


def _normalize_edges(edges_df: DataFrame) -> DataFrame:
    pairs_df = edges_df.toDF("a", "b").where(F.col("a") != F.col("b"))
    return pairs_df.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("rank"),
            F.col(endpoint).alias("node"),
        )
        for endpoint in ("a", "b")
    ]
    endpoints_df = edges_df.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(*ranked_endpoints).alias("target"),
    )
    return endpoints_df.groupBy("node").agg(F.min("target")["node"].alias("component"))


def _relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined_df = join_summary(df, labels_df.toDF(column, "label"), [column])
    return joined_df.withColumn(column, F.coalesce("label", column)).drop("label")
