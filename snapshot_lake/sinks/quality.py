"""Data quality rules evaluated during the write, without a second pass over the data."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from snapshot_lake.functions.classes import is_share_class
from snapshot_lake.sinks.files import parquet_writer, rebalance_partitions
from snapshot_lake.storage import materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityRule:
    """A rule that counts the rows matching ``condition`` and validates that count with ``passes``."""

    name: str
    condition: Column
    passes: Callable[[int], bool]


def class_rules() -> list[QualityRule]:
    """Return rules checking that the data is non-empty and that every row has a non-null, valid share class."""
    return [
        QualityRule("has_rows", F.lit(True), lambda count: count > 0),
        QualityRule("class_not_null", F.col("tipo").isNull(), lambda count: count == 0),
        QualityRule(
            "class_known", ~is_share_class(F.col("tipo")), lambda count: count == 0
        ),
    ]


def quality_location(location: str) -> str:
    """Return the quality results path for the table at ``location``, a sibling of its data directory."""
    return f"{location.rstrip('/')}_quality"


def write_with_quality_checks(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    rules: Sequence[QualityRule] | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Write all rows, then store and return one result per rule.

    A failed rule is logged as a warning; it does not stop the write or drop any rows.
    """
    rules = rules or class_rules()
    observation = Observation()
    # Observe after the shuffle so that each task is counted once, even if stages are retried after executor loss.
    observed_df = rebalance_partitions(df, partition_by).observe(
        observation, *[F.count_if(rule.condition).alias(rule.name) for rule in rules]
    )
    parquet_writer(observed_df, mode, partition_by).parquet(location)

    results = []
    for rule in rules:
        count = observation.get.get(rule.name, 0)
        results.append(
            {"rule_name": rule.name, "observed": count, "passed": rule.passes(count)}
        )
        if not rule.passes(count):
            log.warning(
                "Quality rule %s failed for %s: observed %d", rule.name, location, count
            )
    results_df = df.sparkSession.createDataFrame(pa.Table.from_pylist(results))
    return materialize(results_df.coalesce(1), quality_location(location))
