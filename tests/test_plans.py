"""Tests for the physical plan properties that the jobs rely on to scale."""

import datetime as dt
import re
from contextlib import contextmanager

import pytest
from pyspark.sql import functions as F

from snapshot_lake.operators import holdings, landing, weights
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.queries.directory import QUERIES
from snapshot_lake.queries.inputs import read_raw


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, **values):
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@pytest.fixture(autouse=True)
def whole_plans(spark):
    with settings(spark, maxMetadataStringLength=10_000):
        yield


def test_top_holdings_applies_partial_limit_before_shuffle(spark, awkward_dir):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_executed_plan(weights.get_top_holdings(read_raw(spark, awkward_dir))),
    )


def test_join_summary_uses_skew_join_when_summary_is_too_large_to_broadcast(
    spark, tmp_path
):
    id_col = F.col("id")
    ticker = F.when(id_col % 3 == 0, "HOT").otherwise(id_col.cast("string"))
    spark.range(60_000, numPartitions=8).select(
        id_col, ticker.alias("codigo")
    ).write.parquet(str(tmp_path / "rows"))
    skewed_df = spark.read.parquet(str(tmp_path / "rows"))
    with settings(
        spark,
        autoBroadcastJoinThreshold=-1,
        adaptive_advisoryPartitionSizeInBytes="16k",
        adaptive_skewJoin_skewedPartitionThresholdInBytes="16k",
        adaptive_skewJoin_skewedPartitionFactor=2,
    ):
        joined_df = join_summary(
            skewed_df, skewed_df.groupBy("codigo").count(), ["codigo"]
        )
        assert len(joined_df.collect()) == 60_000
        assert "skew=true" in get_executed_plan(joined_df)


@pytest.mark.parametrize(
    "name",
    [
        name
        for name, query in QUERIES.items()
        if query.__module__.endswith((".analytics", ".checks"))
    ],
)
def test_analysis_queries_avoid_python_udfs_and_cross_joins(spark, awkward_dir, name):
    assert not re.search(
        "EvalPython|InPandas|InArrow|Cartesian|NestedLoop",
        get_executed_plan(QUERIES[name](spark, awkward_dir)),
    )
