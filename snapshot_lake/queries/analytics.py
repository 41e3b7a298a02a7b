"""Index composition analytics: weights, membership, issuers, approximate aggregates and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import storage
from snapshot_lake.models import anomalies, clusters, exits
from snapshot_lake.operators import (
    holdings,
    issuers,
    membership,
    overlap,
    sketches,
    weights,
)
from snapshot_lake.plans import marts
from snapshot_lake.queries.inputs import read_history, read_raw
from snapshot_lake.queries.parameters import MONTH_ENDS
from snapshot_lake.zones import Lake


def class_weights_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total weight per share class for each snapshot."""
    return weights.compute_class_weights(read_raw(spark, data_dir))


def composition_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the composition of each index as of three month-end dates."""
    return holdings.get_composition_as_of(read_raw(spark, data_dir), MONTH_ENDS)


def top_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten holdings by weight for each snapshot."""
    return weights.get_top_holdings(read_raw(spark, data_dir))


def issuer_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total weight of each issuer with multiple tickers in a snapshot."""
    return weights.compute_issuer_weights(read_raw(spark, data_dir))


def weight_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weight concentration metrics for each snapshot."""
    return weights.compute_weight_concentration(read_raw(spark, data_dir))


def capped_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reweight each snapshot with a 10% cap per holding."""
    return weights.compute_capped_weights(read_raw(spark, data_dir))


def ticker_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the index count and weight statistics for each ticker and date."""
    return weights.compute_ticker_breadth(read_raw(spark, data_dir))


def rolling_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 30-day weight statistics for each holding."""
    return weights.compute_rolling_weights(read_raw(spark, data_dir))


def membership_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that entered or left an index."""
    return membership.membership_changes(read_raw(spark, data_dir))


def membership_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the continuous membership periods for each index and ticker."""
    return membership.compute_membership_periods(read_raw(spark, data_dir))


def quantity_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the dates on which a holding's theoretical quantity changed."""
    return membership.find_quantity_changes(read_raw(spark, data_dir))


def index_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weight turnover between consecutive snapshots of each index."""
    return membership.index_turnover(read_raw(spark, data_dir))


def index_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find index pairs whose ticker sets have a Jaccard similarity of at least 0.5."""
    return overlap.compute_index_overlap(read_raw(spark, data_dir))


def ticker_name_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the ticker dimension, with a validity period for each name and share class."""
    lake = Lake.scratch(spark)
    marts.publish_ticker_dimension(
        read_raw(spark, data_dir), lake.table("tickers"), lake.path("tickers")
    )
    return spark.table(lake.table("tickers"))


def issuer_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers into issuers by shared names across the raw and refined zones."""
    raw_df, history_df = (
        read(spark, data_dir).select("codigo", "acao")
        for read in (read_raw, read_history)
    )
    return issuers.build_issuer_lineage(raw_df.union(history_df))


def approx_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and all-time distinct ticker and name counts per share class from stored daily sketches."""
    location = Lake.scratch(spark).path("class_sketches")
    marts.update_class_sketches(read_raw(spark, data_dir), location)
    return marts.estimate_class_counts(spark, location)


def approx_weight_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of holding weights per date and share class."""
    return sketches.compute_weight_quantiles(read_raw(spark, data_dir))


def frequent_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find tickers that account for at least 0.5% of all rows."""
    return sketches.frequent_tickers(read_raw(spark, data_dir))


def predict_index_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each June constituent's probability of exiting in July, using a model trained on June exits."""
    model_location = storage.scratch_folder(spark, "exit-model")
    return exits.forecast_exits(
        read_raw(spark, data_dir), "202505", "202506", model_location
    )


def cluster_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group indices into five clusters by share class mix and concentration."""
    return clusters.cluster_indices(read_raw(spark, data_dir))


def snapshot_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each snapshot for anomalies relative to its index's typical variation."""
    return anomalies.snapshot_anomalies(read_raw(spark, data_dir))
