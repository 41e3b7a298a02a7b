"""End-to-end pipeline from downloaded files to exported share class reports."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.plans.ingest import ingest_snapshots
from snapshot_lake.plans.refine import refine_zone
from snapshot_lake.plans.report import export_snapshot_reports
from snapshot_lake.zones import Lake

log = logging.getLogger(__name__)


class StageFailed(RuntimeError):
    """Raised when a pipeline stage fails. Downstream stages are not run."""

    def __init__(self, stage: str) -> None:
        super().__init__(f"The {stage} stage failed; later stages were not started.")
        self.stage = stage


@contextmanager
def _stage(name: str) -> Iterator[None]:
    log.info("Starting the %s stage", name)
    try:
        yield
    except Exception as error:
        log.error("The %s stage failed: %s", name, error)
        raise StageFailed(name) from error


def run_landing_to_report(
    lake: Lake,
    landing_location: str,
    as_of: dt.date | None = None,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Run the ingest, refine and report stages in order and return the exported report."""
    spark = lake.spark
    raw = lake.raw
    refined = lake.refined
    with _stage("ingest"):
        options = {
            "file_format": file_format,
            "rows_per_file": lake.layout.rows_per_file,
        }
        ingest_snapshots(
            spark, landing_location, raw.location, lake.file_quarantine, **options
        )
    with _stage("refine"):
        refine_zone(raw, refined, as_of)
    with _stage("report"):
        return export_snapshot_reports(
            spark, refined.table, lake.path("reports/snapshots")
        )
