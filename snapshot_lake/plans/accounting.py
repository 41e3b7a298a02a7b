"""Ingestion with an audit ledger that tracks every download ever listed, even across failed runs.

A run persists its file listing first, then ingests, and appends to the ledger last. Any file that is listed but
not in the ledger is still pending, so the next run either ingests it or reports it as vanished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake import schemas, storage
from snapshot_lake.functions.dates import utc_now
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.operators import account
from snapshot_lake.plans.ingest import ingest_downloads
from snapshot_lake.sinks.files import write_once
from snapshot_lake.sources.landing import MAX_WHOLE_FILE_BYTES, is_packed, read_landing
from snapshot_lake.zones import Lake

_LISTINGS = "logs/downloads/listings"
_ACCOUNT = "logs/downloads/account"


def ingest_with_ledger(
    lake: Lake,
    landing_location: str,
    file_format: FileFormat = EXCHANGE_FORMAT,
    *,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
) -> DataFrame:
    """Ingest downloads not yet recorded in the ledger and return the updated ledger (see ``read_ledger``).

    Files with a temporary suffix are ignored. Each run has a directory under ``quarantine/runs`` for its rejected and
    vanished files; neither fails the run. A run with nothing to process writes nothing.
    """
    spark, ledger = lake.spark, read_ledger(lake)
    previous_listings = _read_runs(lake, _LISTINGS, schemas.SEEN_DOWNLOADS)
    downloads = read_landing(
        spark, landing_location, skip_missing=True, whole_file_bytes=whole_file_bytes
    )
    listing = account.unsettled(downloads.select(*account.FILE_STATE_COLUMNS), ledger)
    backlog = (
        previous_listings.select("path").distinct().join(ledger, "path", "left_anti")
    )
    if listing.isEmpty() and backlog.isEmpty():
        return ledger

    run_dir = storage.next_folder(spark, lake.path(_LISTINGS), "run=").rpartition("/")[
        2
    ]
    listing = listing.withColumn("listed_at", F.lit(utc_now())).hint("rebalance")
    pending_paths = (
        write_once(listing, lake.path(f"{_LISTINGS}/{run_dir}"))
        .select("path")
        .union(backlog)
        .distinct()
    )
    with storage.own_folder(spark, lake.path("temp/ingest")) as temp_dir:
        available_files = downloads.join(pending_paths, "path", "left_semi")
        if not is_packed(landing_location):
            # Ingestion reads its input twice, and a standalone file could be deleted between reads.
            available_files = storage.materialize(
                available_files, f"{temp_dir}/downloads"
            )
        missing_paths = pending_paths.join(
            available_files.select("path"), "path", "left_anti"
        )
        files = available_files.unionByName(missing_paths, allowMissingColumns=True)
        quarantine_location = lake.path(f"quarantine/runs/{run_dir}")
        ingest_downloads(
            files,
            lake.raw,
            quarantine_location,
            file_format,
            keep_newer=True,
            status_location=f"{temp_dir}/status",
        )

        statuses = spark.read.parquet(f"{temp_dir}/status")
        entries = account.build_new_entries(
            statuses,
            previous_listings,
            ledger,
            lake.raw.lookup(account.get_candidate_snapshots(statuses)),
        )
        write_once(entries.hint("rebalance"), lake.path(f"{_ACCOUNT}/{run_dir}"))
    return read_ledger(lake)


def read_ledger(lake: Lake) -> DataFrame:
    """Return the latest ledger entry per download (``schemas.INGEST_AUDIT``), with the ``run`` that recorded it.

    ``outcome`` is vanished (listed, but missing at read time), empty, rejected, superseded or stored, and
    ``stored_rows`` is the file's row count in the raw zone. ``listed_before`` means it was listed by an earlier run
    than the one that read it. Spark does not list zero-byte standalone files, so they are recorded only once they
    have content.
    """
    return account.get_latest_entries(_read_runs(lake, _ACCOUNT, schemas.INGEST_AUDIT))


def _read_runs(lake: Lake, name: str, schema: StructType) -> DataFrame:
    """Read the existing run partitions under ``name``. Partitions written later do not appear in the result."""
    storage.make_folder(lake.spark, lake.path(name))
    return lake.spark.read.schema(f"{schema.toDDL()}, run long").parquet(
        lake.path(name)
    )
