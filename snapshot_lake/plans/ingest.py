"""Load downloaded composition files into the raw zone."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import schemas, storage
from snapshot_lake.functions.dates import utc_now
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.operators import control_totals, landing, landing_lines, profiling
from snapshot_lake.schemas import SNAPSHOT_KEY
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.layout import ROWS_PER_FILE
from snapshot_lake.sources.landing import MAX_WHOLE_FILE_BYTES, read_landing
from snapshot_lake.sources.large_files import read_lines
from snapshot_lake.zones import RawZone

log = logging.getLogger(__name__)

# Relative to the quarantine location, and hidden from readers of the rejected files.
UNEXPECTED_CLASSES_PATH = "_classes/unexpected"

_MAX_WARNING_WORDS = 20
_LOG_SAMPLE_ROWS = 5


@dataclass(frozen=True)
class IngestReport:
    """File counts by status and the total record count of the valid files."""

    files: dict[str, int]
    sound_records: int

    @property
    def rejected(self) -> int:
        return sum(self.files.get(reason, 0) for reason in landing.REJECTED_STATUSES)


def ingest_snapshots(
    spark: SparkSession,
    landing_location: str,
    raw_location: str,
    quarantine_location: str,
    *,
    file_format: FileFormat = EXCHANGE_FORMAT,
    index: str | None = None,
    snapshot_date: dt.date | None = None,
    log_location: str | None = None,
    whole_file_bytes: int = MAX_WHOLE_FILE_BYTES,
    rows_per_file: int = ROWS_PER_FILE,
) -> IngestReport:
    """Ingest the latest valid download of every snapshot in the landing area, regardless of its date.

    A rerun replaces only these snapshots and rewrites only the raw files that contain a changed one. The quarantine is
    overwritten with the rejected files. A standalone file larger than ``whole_file_bytes`` is split across tasks.
    """
    snapshot_options = {"index": index, "snapshot_date": snapshot_date}
    downloads = read_landing(
        spark, landing_location, **snapshot_options, whole_file_bytes=whole_file_bytes
    )
    raw = RawZone(spark, raw_location, rows_per_file)
    return ingest_downloads(
        downloads, raw, quarantine_location, file_format, log_location=log_location
    )


def ingest_new_downloads(
    downloads: DataFrame,
    raw: RawZone,
    quarantine_location: str,
    manifest_location: str,
    *,
    seen: DataFrame | None = None,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> IngestReport:
    """Ingest downloads that are in neither the manifest nor the ``seen`` listings, and append them to the manifest.

    The manifest is written last, so a failed run can simply be retried. Incomplete and empty files are not
    recorded, so the next run retries them. Each run that finds new files gets its own quarantine directory.
    """
    spark, listed_at = raw.spark, utc_now()
    storage.make_folder(spark, manifest_location)
    processed_paths = (
        spark.read.schema(schemas.SEEN_DOWNLOADS)
        .parquet(manifest_location)
        .select("path")
    )
    if seen is not None:
        processed_paths = processed_paths.union(seen.select("path"))
    with storage.cached(
        landing.find_unseen_paths(downloads, processed_paths)
    ) as new_paths:
        if new_paths.count() == 0:
            return IngestReport({}, 0)
        new_files = downloads.join(new_paths, "path", "left_semi")
        report = ingest_downloads(
            new_files,
            raw,
            f"{quarantine_location}/run={listed_at:%Y%m%dT%H%M%S%f}",
            file_format,
        )
        listing = new_files.select(
            "path", "size_bytes", "modified_at", F.lit(listed_at).alias("listed_at")
        )
        write_parquet(listing.hint("rebalance"), manifest_location, mode="append")
    return report


def ingest_downloads(
    downloads: DataFrame,
    raw: RawZone,
    quarantine_location: str,
    file_format: FileFormat = EXCHANGE_FORMAT,
    *,
    keep_newer: bool = False,
    log_location: str | None = None,
    status_location: str | None = None,
) -> IngestReport:
    """Validate all downloads, quarantine the rejected ones and upsert the latest valid file per snapshot.

    Files are read twice, to validate and to load them, so that only validation results are cached in between. A file
    with a size but no content is read from its path in byte ranges, and is quarantined by name only.
    A file already stored from the same bytes in the same format is not rewritten. With ``keep_newer``, a snapshot from
    a later download is never replaced. Debug logging shows the first lines, shape and first rows. ``log_location`` is
    overwritten with the same details per file, and ``status_location`` with the file statuses.
    """
    small_files, large = landing.split_by_size(downloads)
    sample_size = _LOG_SAMPLE_ROWS if log_location else 0
    with (
        _open_large_file_lines(large, file_format, f"{raw.location}/_lines") as lines,
        storage.cached(
            _check_files(small_files, lines, file_format, sample_size)
        ) as checked_files,
    ):
        report = _report_and_quarantine(checked_files, quarantine_location)
        if log_location:
            write_parquet(
                landing.build_file_log(checked_files, file_format), log_location
            )
        if status_location:
            write_parquet(landing.get_file_statuses(checked_files), status_location)
        large_file_records = (
            None if lines is None else landing_lines.scan_records(lines, file_format)
        )
        records_to_check = landing.get_nonstandard_class_records(
            checked_files, file_format
        )
        if large_file_records is not None:
            records_to_check = records_to_check.unionByName(
                large_file_records, allowMissingColumns=True
            )
        warn_about_classes(
            landing.find_unexpected_classes(records_to_check),
            f"{quarantine_location}/{UNEXPECTED_CLASSES_PATH}",
        )

        latest_files = landing.get_latest_valid_files(checked_files)
        raw.recover()
        if raw.dates():
            latest_files = landing.exclude_already_stored(
                latest_files, raw.lookup(latest_files.select(*SNAPSHOT_KEY)), keep_newer
            )
        with storage.cached(latest_files):
            # count() materializes the cache, so Spark can tell whether latest_files is small enough to broadcast.
            log.info("Storing %d snapshots in %s", latest_files.count(), raw.location)
            rows = landing.raw_rows(small_files, latest_files, file_format)
            if large_file_records is not None:
                rows = rows.union(
                    landing.build_raw_rows_from_records(
                        large_file_records, latest_files, file_format
                    )
                )
            if log.isEnabledFor(logging.DEBUG):
                _log_samples(small_files, rows, file_format)
            raw.upsert(rows, latest_files.select(*SNAPSHOT_KEY), grouped_by_date=True)
    return report


@contextmanager
def _open_large_file_lines(
    large: DataFrame, file_format: FileFormat, work_location: str
) -> Iterator[DataFrame | None]:
    """Yield the lines of the large files, valid only inside the ``with`` block, or None if there are no large files."""
    if large.isEmpty():
        yield None
        return
    with storage.own_folder(large.sparkSession, work_location) as temp_dir:
        yield read_lines(large, file_format.charsets, temp_dir)


def _check_files(
    small_files: DataFrame,
    lines: DataFrame | None,
    file_format: FileFormat,
    sample_size: int,
) -> DataFrame:
    checked_files = landing.check_files(small_files, file_format, sample_size)
    if lines is None:
        return checked_files
    return checked_files.unionByName(
        landing_lines.check_files(lines, file_format, sample_size),
        allowMissingColumns=True,
    )


def verify_control_totals(
    downloads: DataFrame,
    report_location: str,
    quarantine_location: str,
    label: str = control_totals.TOTAL_LABEL,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Reconcile each download against its footer's control total; write and return a report with one row per file.

    The quarantine is overwritten with the mismatched files, including their content and status. A file with
    a size but no content is read from its path in byte ranges, and is quarantined by name only.
    """
    small_files, large = landing.split_by_size(downloads)
    with (
        _open_large_file_lines(
            large, file_format, storage.scratch_root(downloads.sparkSession)
        ) as lines,
        storage.cached(
            _check_totals(small_files, lines, label, file_format)
        ) as checked_files,
    ):
        failed_files = checked_files.where(
            F.col("status") != control_totals.MATCHES
        ).hint("rebalance")
        if failed_count := storage.materialize(
            failed_files, quarantine_location
        ).count():
            log.warning(
                "%d files do not match a total of their own; see %s",
                failed_count,
                quarantine_location,
            )
        result_cols = [
            name for name in checked_files.columns if name not in downloads.columns
        ]
        return storage.materialize(
            checked_files.select("path", *result_cols), report_location
        )


def _check_totals(
    small_files: DataFrame, lines: DataFrame | None, label: str, file_format: FileFormat
) -> DataFrame:
    checked_files = control_totals.check_totals(small_files, label, file_format)
    if lines is None:
        return checked_files
    checked_large_files = control_totals.check_totals_from_lines(
        lines, label, file_format
    )
    return checked_files.unionByName(checked_large_files, allowMissingColumns=True)


def quarantine_files(checked_files: DataFrame, location: str) -> None:
    """Overwrite ``location`` with the rejected files, including their content and rejection reason."""
    write_parquet(landing.get_rejected_files(checked_files).hint("rebalance"), location)


def warn_about_classes(unexpected_classes: DataFrame, location: str) -> DataFrame:
    """Write and return the full ``find_unexpected_classes`` result; if non-empty, log its count and top classes."""
    stored = storage.materialize(unexpected_classes, location)
    if (
        top_classes := stored.orderBy(F.desc("record_count"), "class_word")
        .limit(_MAX_WARNING_WORDS)
        .collect()
    ):
        counts = {row["class_word"]: row["record_count"] for row in top_classes}
        log.warning(
            "%d unexpected share classes, listed in %s; the commonest: %s",
            stored.count(),
            location,
            counts,
        )
    return stored


def _log_samples(
    downloads: DataFrame, rows: DataFrame, file_format: FileFormat
) -> None:
    lines = landing.preview_lines(downloads, file_format=file_format)
    log.debug("First lines: %s", profiling.preview_rows(lines).collect())
    log.debug("Shape: %s", profiling.get_table_shape(rows).first())
    log.debug("First cleaned rows: %s", profiling.preview_rows(rows).collect())


def _report_and_quarantine(
    checked_files: DataFrame, quarantine_location: str
) -> IngestReport:
    """Count the files by status and quarantine the rejected ones."""
    status_counts = (
        checked_files.groupBy("status")
        .agg(F.count("*"), F.sum("record_count"))
        .collect()
    )
    report = IngestReport(
        files={status: file_count for status, file_count, _ in status_counts},
        sound_records=sum(
            record_count
            for status, _, record_count in status_counts
            if status == landing.SOUND
        ),
    )
    log.info("Checked downloads: %s", report)
    quarantine_files(checked_files, quarantine_location)
    if report.rejected:
        log.warning("Rejected %d files; see %s", report.rejected, quarantine_location)
    return report
