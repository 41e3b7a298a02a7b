"""Jobs whose output is partitioned by share class. Each writes to its own target, separate from the refined table."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas
from snapshot_lake.operators import class_reports, refine, steps
from snapshot_lake.sinks.catalog import register_table
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.quality import quality_location, write_with_quality_checks
from snapshot_lake.sources.files import read_parquet_file, read_parquet_tree

log = logging.getLogger(__name__)

_SAMPLE_ROWS = 5


def refine_file_by_class(
    spark: SparkSession, source_location: str, file_name: str, target_location: str
) -> DataFrame:
    """Clean one raw file and overwrite the entire target with it, partitioned by share class.

    Source column names are preserved. Returns the target's quantity totals per class.
    """
    source = read_parquet_file(spark, source_location, file_name)
    log.info("Schema of %s:\n%s", file_name, source.schema.treeString())
    cleaned = refine.with_numeric_quantity(refine.with_plain_names(source))
    log.info("First cleaned rows:\n%s", "\n".join(map(str, cleaned.take(_SAMPLE_ROWS))))

    filtered = refine.keep_share_classes(cleaned).toDF(*source.columns)
    write_parquet(
        filtered, target_location, [source.columns[cleaned.columns.index("tipo")]]
    )

    stored = refine.with_plain_names(
        spark.read.schema(filtered.schema).parquet(target_location)
    )
    rows_per_class = dict(class_reports.rows_per_class(stored).collect())
    log.info(
        "Stored %d rows of the classes %s",
        sum(rows_per_class.values()),
        sorted(rows_per_class),
    )
    return class_reports.sum_quantities_per_class(stored)


def publish_class_summary(
    spark: SparkSession,
    raw_roots: Sequence[str],
    target_location: str,
    table: str,
    *,
    exclusions: Sequence[str] = (),
    now: dt.datetime | None = None,
    mode: str = "overwrite",
) -> DataFrame:
    """Publish distinct name counts per share class across all files under ``raw_roots`` as a catalog table.

    No class is filtered out and null is treated as its own class, so the returned data quality findings reflect
    the actual contents of the raw zone. The job's own outputs are never read, even if they are under a root.
    """
    output_locations = [target_location, quality_location(target_location)]
    source = read_parquet_tree(
        spark, raw_roots, schemas.RAW_ZONE, [*exclusions, *output_locations]
    )
    summary = class_reports.count_names_per_class(
        steps.add_processing_time_and_age(refine.with_plain_names(source), now=now)
    )
    findings = write_with_quality_checks(summary, target_location, ["tipo"], mode=mode)
    register_table(spark, table, target_location, summary.schema, ["tipo"])
    return findings
