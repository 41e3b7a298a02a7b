"""End-to-end pipeline from the landing area to the refined table, as two chained streams."""

from __future__ import annotations

import datetime as dt

from pyspark.sql.streaming import StreamingQuery

from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.streaming.ingest import ingest_on_arrival
from snapshot_lake.streaming.refine import refine_on_arrival
from snapshot_lake.streaming.runtime import Schedule
from snapshot_lake.zones import Lake


def start_landing_to_refined_streams(
    landing_location: str,
    lake: Lake,
    as_of: dt.date | None = None,
    file_format: FileFormat = EXCHANGE_FORMAT,
    *,
    every: str | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the ingest and refine streams and return their queries in that order.

    They share only the raw zone, and each resumes from its own checkpoint. A corrected download produces a new raw
    file for its snapshot, whose rows replace the refined ones. With a trigger interval (``every``), both run
    concurrently. Otherwise refine starts once ingest has caught up, and does not start if ingest fails.
    """
    lake.refined.register(changed=[])
    ingest_schedule, refine_schedule = (
        Schedule(lake.checkpoint(name), every) for name in ("ingest", "refine")
    )
    ingest_query = ingest_on_arrival(
        landing_location, lake.raw, lake.batch_quarantine, ingest_schedule, file_format
    )
    if every is None:
        ingest_query.awaitTermination()
    return ingest_query, refine_on_arrival(
        lake.raw, lake.refined, refine_schedule, as_of
    )
