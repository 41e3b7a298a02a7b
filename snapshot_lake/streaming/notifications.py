"""Streaming jobs that process file-arrival notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from snapshot_lake.operators import arrivals
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.streaming.occurrences import track_occurrences
from snapshot_lake.streaming.runtime import Schedule


def emit_refine_requests(
    events_df: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Append one request per notification and key to ``location``, deduplicating redeliveries with no time limit.

    Each batch writes to ``batch=N``, so a replayed batch overwrites its own output. Batch IDs
    are scoped to the checkpoint, so a new checkpoint needs a new location.
    """
    deliveries_df = arrivals.triggering_deliveries(arrivals.with_object_key(events_df))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(
            batch_df.where("is_new").select(*deliveries_df.columns),
            f"{location}/batch={batch_id}",
        )

    return schedule.start(track_occurrences(deliveries_df), process_batch, "update")


def monitor_arrivals(
    events_df: DataFrame, location: str, schedule: Schedule
) -> StreamingQuery:
    """Maintain hourly counts of triggering, ignored and unreadable deliveries at ``location``."""
    counts_df = arrivals.hourly_counts(arrivals.with_object_key(events_df))
    return schedule.start(
        counts_df, lambda batch_df, _: write_parquet(batch_df, location), "complete"
    )


def track_upload_bursts(
    events_df: DataFrame, location: str, schedule: Schedule, gap_minutes: int = 10
) -> StreamingQuery:
    """Maintain each directory's upload bursts at ``location``; a late delivery can merge two bursts.

    State is kept in fixed time slots rather than sessions: slots are partially aggregated before the shuffle,
    whereas a session window would send all deliveries for today's directory to one task.
    """
    slots_df = arrivals.delivery_slots(arrivals.with_object_key(events_df), gap_minutes)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_parquet(arrivals.merge_slots(batch_df, gap_minutes), location)

    return schedule.start(slots_df, process_batch, "complete")
