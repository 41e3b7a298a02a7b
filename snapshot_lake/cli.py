"""Command-line interface: ``python -m snapshot_lake COMMAND``."""

from __future__ import annotations

import argparse
import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas
from snapshot_lake.functions.classes import CLASS_MODES
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.operators.control_totals import TOTAL_LABEL
from snapshot_lake.plans import (
    accounting,
    by_class,
    corrections,
    end_to_end,
    ingest,
    maintenance,
    refine,
    report,
)
from snapshot_lake.queries.directory import QUERIES
from snapshot_lake.session import build_session
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.layout import ROWS_PER_FILE, SORT_COLUMNS, FileLayout
from snapshot_lake.sources.landing import MAX_WHOLE_FILE_BYTES, read_landing
from snapshot_lake.streaming.end_to_end import start_landing_to_refined_streams
from snapshot_lake.streaming.ingest import ingest_on_arrival
from snapshot_lake.streaming.refine import refine_on_arrival
from snapshot_lake.streaming.runtime import Schedule
from snapshot_lake.zones import Lake

Arguments = argparse.Namespace


def _build_lake(spark: SparkSession, args: Arguments) -> Lake:
    return Lake(
        spark,
        args.lake,
        args.database,
        args.by_ticker,
        FileLayout(args.sort_by, args.rows_per_file),
    )


def _build_file_format(args: Arguments) -> FileFormat:
    return FileFormat(charsets=tuple(args.charsets), class_mode=args.class_mode)


def _register_refined_table(lake: Lake) -> str:
    """Register the refined table and return its name. A session without a metastore starts with an empty catalog."""
    lake.refined.check_exists()
    lake.refined.register()
    return lake.refined.table


def _write_or_show(df: DataFrame, args: Arguments) -> None:
    if args.output:
        write_parquet(df, args.output, mode="errorifexists")
    else:
        df.show()


def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Load downloaded files into the raw zone."""
    lake = _build_lake(spark, args)
    file_format = _build_file_format(args)
    snapshot_options = {"index": args.index, "snapshot_date": args.date}
    downloads = read_landing(
        spark, args.landing, **snapshot_options, whole_file_bytes=MAX_WHOLE_FILE_BYTES
    )
    if args.only_new:
        result = ingest.ingest_new_downloads(
            downloads,
            lake.raw,
            lake.path("quarantine/runs"),
            lake.path("manifest"),
            file_format=file_format,
        )
    else:
        result = ingest.ingest_downloads(
            downloads,
            lake.raw,
            lake.file_quarantine,
            file_format,
            log_location=lake.ingest_log,
        )
    print(result)


def _reconcile_downloads(spark: SparkSession, args: Arguments) -> None:
    """Ingest pending downloads and show counts by outcome for all downloads listed so far."""
    reconciliation = accounting.ingest_with_ledger(
        _build_lake(spark, args), args.landing, _build_file_format(args)
    )
    reconciliation.groupBy("outcome").count().show()


def _verify_totals(spark: SparkSession, args: Arguments) -> None:
    """Validate each download against the control total in its footer and quarantine mismatches."""
    lake = _build_lake(spark, args)
    downloads = read_landing(spark, args.landing, whole_file_bytes=MAX_WHOLE_FILE_BYTES)
    locations = lake.path("reports/totals"), lake.path("quarantine/totals")
    ingest.verify_control_totals(
        downloads, *locations, args.label, _build_file_format(args)
    ).groupBy("status").count().show()


def _refine(spark: SparkSession, args: Arguments) -> None:
    """Clean raw data into the refined table, then summarise and register the table."""
    lake = _build_lake(spark, args)
    if args.resumable_as:
        lake.raw.check_exists()
        checkpoint_dir = lake.path(f"checkpoints/runs/{args.resumable_as}")
        refine.refine_in_steps(
            lake.refined,
            lake.raw.read(args.dates),
            checkpoint_dir,
            args.as_of,
            grouped_by_date=True,
        )
    else:
        refine.refine_zone(
            lake.raw, lake.refined, args.as_of, dates=args.dates, mode=args.mode
        )
    lake.refined.read_summary().show()


def _refine_file(spark: SparkSession, args: Arguments) -> None:
    """Clean one raw file and write it to a target partitioned by share class."""
    by_class.refine_file_by_class(spark, args.source, args.file, args.target).show()


def _publish_summary(spark: SparkSession, args: Arguments) -> None:
    """Publish the distinct names per share class value in the raw zone and show the data quality results."""
    lake = _build_lake(spark, args)
    target = lake.path("class_summary")
    table = lake.table("class_summary")
    by_class.publish_class_summary(
        spark, [lake.raw.location], target, table, exclusions=args.exclude
    ).show()


def _report(spark: SparkSession, args: Arguments) -> None:
    """Export the distinct tickers per share class for one date as CSV."""
    lake = _build_lake(spark, args)
    location = lake.path(f"reports/classes/{args.date:%Y%m%d}")
    report.export_class_report(
        spark, _register_refined_table(lake), f"{args.date:%Y%m%d}", location
    )
    report.read_class_report(spark, location).show()


def _run_pipeline(spark: SparkSession, args: Arguments) -> None:
    """Run the full pipeline: ingest, refine and report."""
    end_to_end.run_landing_to_report(
        _build_lake(spark, args), args.landing, args.as_of, _build_file_format(args)
    ).show()


def _read_uploads(spark: SparkSession, args: Arguments) -> DataFrame:
    return spark.read.schema(schemas.RAW_HOLDINGS).parquet(args.uploads)


def _apply_reuploads(spark: SparkSession, args: Arguments) -> None:
    """Replace raw files with the corrected versions in a Parquet table of uploads."""
    maintenance.apply_reuploads(
        _build_lake(spark, args).raw, _read_uploads(spark, args)
    )


def _apply_corrections(spark: SparkSession, args: Arguments) -> None:
    """Apply a table of uploads to both zones, the summary and the catalog, and show the run's ledger entries."""
    ledger = corrections.Ledger(_build_lake(spark, args), args.as_of)
    if args.run:
        ledger.correct(args.run, _read_uploads(spark, args))
    else:
        ledger.load(_read_uploads(spark, args))
    ledger.read().where(f"run_no = {args.run}").show()


def _restore(spark: SparkSession, args: Arguments) -> None:
    """Restore all raw files to a point in time and update the refined table, its summary and the catalog."""
    corrections.restore_as_of(
        _build_lake(spark, args), args.moment, args.as_of
    ).groupBy("outcome").count().show()


def _lookup(spark: SparkSession, args: Arguments) -> None:
    """Look up the refined rows for the given tickers."""
    _write_or_show(
        report.lookup_tickers(
            spark, _register_refined_table(_build_lake(spark, args)), args.tickers
        ),
        args,
    )


def _compact(spark: SparkSession, args: Arguments) -> None:
    """Keep only each snapshot's latest run in the refined table."""
    before, after = maintenance.compact_refined(
        _build_lake(spark, args).refined, args.dates
    )
    print(f"before: {before}\nafter: {after}")


def _merge_files(spark: SparkSession, args: Arguments) -> None:
    """Merge the refined table's small files, keeping all rows."""
    print(
        f"merged: {maintenance.merge_small_files(_build_lake(spark, args).refined, args.dates)}"
    )


def _index_files(spark: SparkSession, args: Arguments) -> None:
    """Add bulk-loaded files to a zone's key index so that corrections can avoid scanning them."""
    zone = getattr(_build_lake(spark, args), args.zone)
    zone.check_exists()
    print(f"indexed: {zone.index_files(args.dates)}")


def _watch_landing(spark: SparkSession, args: Arguments) -> None:
    """Ingest downloads as they arrive."""
    lake = _build_lake(spark, args)
    schedule = Schedule(lake.checkpoint("ingest"), args.every)
    ingest_on_arrival(
        args.landing,
        lake.raw,
        lake.batch_quarantine,
        schedule,
        _build_file_format(args),
    ).awaitTermination()


def _watch_raw(spark: SparkSession, args: Arguments) -> None:
    """Refine raw files as they arrive."""
    lake = _build_lake(spark, args)
    schedule = Schedule(lake.checkpoint("refine"), args.every)
    refine_on_arrival(lake.raw, lake.refined, schedule, args.as_of).awaitTermination()


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Ingest downloads as they arrive and refine the resulting raw files."""
    _, refine_query = start_landing_to_refined_streams(
        args.landing,
        _build_lake(spark, args),
        args.as_of,
        _build_file_format(args),
        every=args.every,
    )
    if args.every:
        spark.streams.awaitAnyTermination()
    else:
        refine_query.awaitTermination()


def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a predefined query on a directory of table exports."""
    _write_or_show(QUERIES[args.name](spark, args.data_dir), args)


def _parse_timestamp(text: str) -> dt.datetime:
    timestamp = dt.datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=dt.timezone.utc)


def _parse_partition_date(text: str) -> str:
    return f"{dt.date.fromisoformat(text):%Y%m%d}"


def _build_parser() -> argparse.ArgumentParser:
    lake = argparse.ArgumentParser(add_help=False)
    lake.add_argument("--lake", required=True, help="root folder of the lake")
    lake.add_argument(
        "--database", default=Lake.database, help="catalog database for its tables"
    )
    lake.add_argument(
        "--by-ticker",
        action="store_true",
        help="the refined table has a folder per date and ticker",
    )
    lake.add_argument(
        "--sort-by",
        choices=SORT_COLUMNS,
        default="indice",
        help="the order of new refined files",
    )
    lake.add_argument(
        "--rows-per-file",
        type=int,
        default=ROWS_PER_FILE,
        help="bounds what a correction rewrites",
    )
    output = argparse.ArgumentParser(add_help=False)
    output.add_argument(
        "--output",
        help="a new folder for the result as Parquet (default: show the first rows)",
    )
    landing = argparse.ArgumentParser(add_help=False)
    landing.add_argument(
        "--landing",
        required=True,
        help="folder of downloads, or a .parquet table of them",
    )
    landing.add_argument(
        "--charsets",
        nargs="+",
        default=EXCHANGE_FORMAT.charsets,
        help="tried in this order",
    )
    landing.add_argument(
        "--class-mode", choices=CLASS_MODES, default=EXCHANGE_FORMAT.class_mode
    )
    as_of = argparse.ArgumentParser(add_help=False)
    as_of.add_argument(
        "--as-of",
        type=dt.date.fromisoformat,
        help="the day from which ages count (default: today)",
    )
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--dates",
        nargs="+",
        type=_parse_partition_date,
        help="only these snapshot dates",
    )
    every = argparse.ArgumentParser(add_help=False)
    every.add_argument(
        "--every",
        help="keep running at this interval, such as '1 minute' (default: catch up and stop)",
    )

    parser = argparse.ArgumentParser(
        prog="snapshot_lake", description="A lake of daily stock-index compositions."
    )
    parser.add_argument("--master", help="Spark master, such as local[8]")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        command = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(action=handler)
        return command

    command = add_command("ingest", _ingest, lake, landing)
    command.add_argument(
        "--index", help="the index that the files hold, if their names do not say"
    )
    command.add_argument(
        "--date",
        type=dt.date.fromisoformat,
        help="their date, if their folders do not say",
    )
    command.add_argument(
        "--only-new",
        action="store_true",
        help="skip files that an earlier run has handled",
    )
    add_command("account", _reconcile_downloads, lake, landing)
    command = add_command("verify-totals", _verify_totals, lake, landing)
    command.add_argument(
        "--label",
        default=TOTAL_LABEL,
        help="the first field of the footer line with the total",
    )
    mode_group = add_command(
        "refine", _refine, lake, as_of, dates
    ).add_mutually_exclusive_group()
    mode_group.add_argument("--mode", choices=refine.MODES, default="replace")
    mode_group.add_argument(
        "--resumable-as",
        metavar="NAME",
        help="work in steps that a restart under this name skips",
    )
    command = add_command("refine-file", _refine_file)
    for name in ("source", "file", "target"):
        command.add_argument(f"--{name}", required=True)
    add_command("publish-summary", _publish_summary, lake).add_argument(
        "--exclude", nargs="+", default=()
    )
    add_command("report", _report, lake).add_argument(
        "--date", type=dt.date.fromisoformat, required=True
    )
    add_command("run", _run_pipeline, lake, landing, as_of)
    add_command("apply-reuploads", _apply_reuploads, lake).add_argument(
        "--uploads", required=True
    )
    command = add_command("correct", _apply_corrections, lake, as_of)
    command.add_argument("--uploads", required=True)
    command.add_argument(
        "--run",
        type=int,
        required=True,
        help="its number in the ledger; 0 is the first load",
    )
    add_command("restore", _restore, lake, as_of).add_argument(
        "--moment", type=_parse_timestamp, required=True, help="UTC by default"
    )
    add_command("lookup", _lookup, lake, output).add_argument(
        "tickers", nargs="+", metavar="TICKER"
    )
    add_command("compact", _compact, lake, dates)
    add_command("merge-files", _merge_files, lake, dates)
    add_command("index-files", _index_files, lake, dates).add_argument(
        "--zone", choices=["raw", "refined"], required=True
    )
    add_command("watch-landing", _watch_landing, lake, landing, every)
    add_command("watch-raw", _watch_raw, lake, as_of, every)
    add_command("watch", _watch, lake, landing, as_of, every)
    command = add_command("query", _run_query, output)
    command.formatter_class = argparse.RawDescriptionHelpFormatter
    command.epilog = "queries:\n" + "\n".join(
        f"  {name}\n      {query.__doc__}" for name, query in QUERIES.items()
    )
    command.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="one of the queries below"
    )
    command.add_argument(
        "--data-dir", required=True, help="folder that holds the table exports"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("snapshot_lake").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
