"""Issuer lineage and ticker name history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.operators.components import connected_components
from snapshot_lake.operators.holdings import filter_holding_rows, snapshot_date
from snapshot_lake.operators.refine import keep_share_classes
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE


def build_issuer_lineage(df: DataFrame) -> DataFrame:
    """Group tickers that ever shared a name, directly or transitively, using the minimum ticker as the issuer key.

    Each ticker is linked to the anchor (minimum ticker) of each of its names, so a common name adds one edge per
    ticker rather than one per pair.
    """
    scratch_dir = storage.scratch_folder(df.sparkSession, "issuers")
    ticker_names_df = (
        df.where(F.col("codigo").isNotNull()).select("codigo", "acao").distinct()
    )
    ticker_names_df = storage.materialize(ticker_names_df, f"{scratch_dir}/namings")
    anchors_df = (
        ticker_names_df.dropna(subset="acao")
        .groupBy("acao")
        .agg(F.min("codigo").alias("anchor"))
    )
    edges_df = join_summary(ticker_names_df, anchors_df, ["acao"]).select(
        "codigo", "anchor"
    )
    edges_df = storage.materialize(edges_df, f"{scratch_dir}/links")

    # Count each name only at its anchor ticker to avoid double counting within an issuer.
    tickers_df = edges_df.groupBy("codigo").agg(
        F.count_if(F.col("codigo") == F.col("anchor")).alias("names")
    )
    components_df = connected_components(edges_df, scratch_dir).withColumnRenamed(
        "node", "codigo"
    )
    ticker_components_df = tickers_df.join(components_df, "codigo", "left").withColumn(
        "component", F.coalesce("component", "codigo")
    )
    ticker_components_df = storage.materialize(
        ticker_components_df, f"{scratch_dir}/grouped"
    )
    issuers_df = ticker_components_df.groupBy("component").agg(
        F.min("codigo").alias("issuer_key"),
        F.count("*").alias("ticker_count"),
        F.sum("names").alias("name_count"),
    )
    return join_summary(ticker_components_df, issuers_df, ["component"]).select(
        "codigo", "issuer_key", "ticker_count", "name_count"
    )


def build_ticker_name_history(raw_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 ticker dimension with one row per validity period of a name and class.

    Each date uses the pair reported by the most indices, so a corrupt name in a single file is outvoted.
    """
    valid_df = keep_share_classes(filter_holding_rows(raw_df)).where(
        F.col("acao").isNotNull()
    )
    votes_df = valid_df.groupBy("codigo", DATE, "acao", "tipo").agg(
        F.count_distinct("indice").alias("votes")
    )
    most_common_pair = F.min(F.struct((-F.col("votes")).alias("rank"), "acao", "tipo"))
    daily_pairs_df = votes_df.groupBy("codigo", DATE).agg(
        most_common_pair.dropFields("rank").alias("pair")
    )

    ticker_window = Window.partitionBy("codigo").orderBy(DATE)
    changes_df = daily_pairs_df.withColumn(
        "previous", F.lag("pair").over(ticker_window)
    ).where(~F.col("pair").eqNullSafe(F.col("previous")))
    return changes_df.select(
        "codigo",
        snapshot_date().alias("valid_from"),
        F.lead(snapshot_date()).over(ticker_window).alias("valid_to"),
        "pair.acao",
        "pair.tipo",
    )
