"""Forecast which members will leave an index at its next monthly review."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.functions.dates import partition_month
from snapshot_lake.operators.holdings import (
    filter_holding_rows,
    holdings,
    filter_to_latest_date,
)
from snapshot_lake.operators.skew import join_summary, with_position
from snapshot_lake.schemas import DATE

FEATURES = [
    "lightness",
    "tail_lightness",
    "relative_weight",
    "index_size",
    "weight_missing",
]

_REGULARIZATION = 0.01
_TOLERANCE = 1e-4


def get_month_end_holdings(
    raw_df: DataFrame, first_month: str, last_month: str
) -> DataFrame:
    """Return each index's latest holdings per month in an inclusive ``yyyyMM`` range. Other months are pruned."""
    holding_rows_df = filter_holding_rows(
        raw_df.where(F.col(DATE).between(f"{first_month}01", f"{last_month}31"))
    )
    return holdings(
        filter_to_latest_date(holding_rows_df, partition_month(F.col(DATE)))
    )


def with_features(members_df: DataFrame) -> DataFrame:
    """Add features for each member's relative weight in its index, since reviews mostly drop low-weight members.

    ``lightness`` is the fraction of members with a higher weight, treating null weights as 0. Weights are ranked in
    buckets so that no task sorts an entire index.
    """
    weight, count = F.col("level"), F.col("count")
    imputed_df = members_df.withColumn("level", F.zeroifnull("weight"))
    weight_counts_df = imputed_df.groupBy("indice", "level").count()
    bucket = -F.signum(weight) * F.round(F.log1p(F.abs(weight)), 2)
    clipped_weight = F.greatest(weight, F.lit(0.0))
    mean_weights_df = imputed_df.groupBy("indice").agg(
        F.avg(clipped_weight).alias("mean_level")
    )
    ranked_df = with_position(
        weight_counts_df, ["indice"], bucket, [F.desc("level")], count
    )
    features_df = join_summary(ranked_df, mean_weights_df, ["indice"]).select(
        "indice",
        "level",
        (F.col("preceding") / F.col("total")).alias("lightness"),
        F.log1p(F.zeroifnull(F.try_divide(clipped_weight, "mean_level"))).alias(
            "relative_weight"
        ),
        F.log("total").alias("index_size"),
    )
    return join_summary(imputed_df, features_df, ["indice", "level"]).withColumns(
        {
            "tail_lightness": F.pow("lightness", 4),
            "weight_missing": F.col("weight").isNull().cast("double"),
        }
    )


def with_exit_labels(members_df: DataFrame, next_members_df: DataFrame) -> DataFrame:
    """Add the binary ``exited`` label, keeping only indices that have data for the next month-end."""
    reviewed_df = join_summary(
        members_df, next_members_df.select("indice").distinct(), ["indice"], "left_semi"
    )
    retained_df = next_members_df.select("indice", "codigo", F.lit(0.0).alias("exited"))
    return reviewed_df.join(retained_df, ["indice", "codigo"], "left").fillna(
        {"exited": 1.0}
    )


def train_exit_model(
    members_df: DataFrame, next_members_df: DataFrame, model_location: str
) -> None:
    """Train and save the exit model using the month-end holdings before and after one review."""
    examples_df = with_exit_labels(with_features(members_df), next_members_df).select(
        *FEATURES, "exited", F.lit(1.0).alias("trust")
    )
    # A weak prior of one example per class keeps the fit well defined when a review has no exits.
    prior_df = members_df.sparkSession.range(2, numPartitions=1).select(
        *[F.lit(0.0).alias(name) for name in FEATURES],
        F.col("id").cast("double"),
        F.lit(0.01),
    )
    training_df = storage.materialize(
        examples_df.union(prior_df),
        storage.scratch_folder(members_df.sparkSession, "examples"),
    )
    estimator = LogisticRegression(
        labelCol="exited", weightCol="trust", regParam=_REGULARIZATION, tol=_TOLERANCE
    )
    estimator.fit(_vectorize(training_df)).write().overwrite().save(model_location)


def score_exits(members_df: DataFrame, model_location: str) -> DataFrame:
    """Predict each member's ``exit_probability`` using the saved model."""
    scored_df = LogisticRegressionModel.load(model_location).transform(
        _vectorize(with_features(members_df))
    )
    probability = F.round(vector_to_array("probability")[1], 6)
    return scored_df.select(
        "indice", "codigo", DATE, probability.alias("exit_probability")
    )


def _vectorize(members_df: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        members_df
    )


def forecast_exits(
    raw_df: DataFrame, training_month: str, month: str, model_location: str
) -> DataFrame:
    """Train on the review between ``training_month`` and ``month``, then score the members at the end of ``month``."""
    month_ends_df = get_month_end_holdings(raw_df, training_month, month)
    month_ends_df = storage.materialize(
        month_ends_df, storage.scratch_folder(raw_df.sparkSession, "month-ends")
    )
    previous_df, current_df = (
        month_ends_df.where(F.col(DATE).startswith(prefix))
        for prefix in (training_month, month)
    )
    train_exit_model(previous_df, current_df, model_location)
    return score_exits(current_df, model_location)
