"""The raw and refined zones, and the standard layout of a lake under a single root."""

from __future__ import annotations

import functools
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_lake import schemas, storage
from snapshot_lake.functions import keys as key_names
from snapshot_lake.functions.dates import parse_partition_date
from snapshot_lake.functions.keys import index_from_file_name, snapshot_key
from snapshot_lake.operators.class_names import (
    PER_DATE,
    count_names,
    compute_count_deltas,
    sum_signed_counts,
    negate_counts,
)
from snapshot_lake.operators.lookup import KeyFilter
from snapshot_lake.operators.uploads import get_uploaded_keys
from snapshot_lake.schemas import DATE
from snapshot_lake.session import in_small_splits, with_default_tuning
from snapshot_lake.sinks.catalog import create_database, register_table
from snapshot_lake.sinks.class_summary import ClassSummary, SummaryState
from snapshot_lake.sinks.dated_table import (
    FEW_FILES,
    DatePartitionedTable,
    distinct_dates,
    folder_name,
)
from snapshot_lake.sinks.files import write_parquet
from snapshot_lake.sinks.history import TableChange
from snapshot_lake.sinks.layout import ROWS_PER_FILE, FileLayout
from snapshot_lake.sinks.named_files import write_named_files

# Matches non-hidden Parquet file names that are valid on any storage backend.
_SAFE_FILE_NAME_PATTERN = r"\A(?![_.])[\w .()-]{1,192}\.parquet\z"


def _object_key(index: Column) -> Column:
    """Return the row's ``object_key``, falling back to its snapshot key when null."""
    return F.coalesce(
        "object_key", snapshot_key(index, parse_partition_date(F.col(DATE)))
    )


def normalize_raw_scan(scan_df: DataFrame) -> DataFrame:
    """Normalize the column names of a raw file scan and add each row's file name as ``raw_file``.

    For files with only the exchange's five columns, the index and object key are derived from the file name.
    """
    file_name = F.col("_metadata.file_name")
    index = F.coalesce("indice", index_from_file_name(file_name))
    enriched_df = scan_df.withColumns(
        {"indice": index, "object_key": _object_key(index), "raw_file": file_name}
    )
    return enriched_df.withColumnsRenamed(schemas.SOURCE_TO_NORMALIZED_NAMES)


class RawZone(DatePartitionedTable):
    """Snapshots as downloaded, stored with the exchange's column names and exposed with normalized ones.

    Replaced rows are retained in the zone's history.
    """

    def __init__(
        self, spark: SparkSession, location: str, rows_per_file: int = ROWS_PER_FILE
    ) -> None:
        super().__init__(
            spark,
            location,
            schemas.RAW_ZONE,
            layout=FileLayout(rows_per_file=rows_per_file),
        )

    def versions(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return current and historical rows, limited to ``keys_df`` if given. ``replaced_by`` is a change number."""
        stored_df = self.read() if keys_df is None else self.lookup(keys_df)
        current_df = stored_df.withColumn("replaced_by", F.lit(None).cast("long"))
        history_paths = [
            self._replaced(change)
            for change in self.history.since()
            if change.retired_any
        ]
        history_df = self.spark.read.schema(current_df.schema).parquet(*history_paths)
        return current_df.union(
            history_df if keys_df is None else KeyFilter(keys_df).matching(history_df)
        )

    def put_files(self, df: DataFrame) -> None:
        """Write one file per ``object_key``, named after the key, replacing the key's existing rows.

        This is the write path for uploaders. A key that is not a safe file name within its date partition is stored
        in that partition under its SHA-256 digest, which prevents path traversal.
        """
        key, date = F.col("object_key"), F.col(DATE)
        file_name = F.substring_index(key, "/", -1)
        is_safe = key_names.extract_partition_value(key).eqNullSafe(
            date
        ) & file_name.rlike(_SAFE_FILE_NAME_PATTERN)
        file_name = F.when(is_safe, file_name).otherwise(
            F.concat(F.sha2(key, 256), F.lit(key_names.DATA_SUFFIX))
        )
        if not (
            date_to_dir := [
                F.lit(item)
                for day in distinct_dates(df)
                for item in (day, folder_name(day))
            ]
        ):
            return
        output_df = df.to(schemas.RAW_HOLDINGS).withColumn(
            "path", F.concat_ws("/", F.create_map(date_to_dir)[date], file_name)
        )
        self.recover()
        key_filter = KeyFilter(get_uploaded_keys(df))
        files = self._files_holding(key_filter, self.dates_of(get_uploaded_keys(df)))
        with with_default_tuning(self.spark), self._exchanging(
            files, key_filter
        ) as staging_dir:
            if files:
                retained_df = key_filter.others(self._for_readers(self._scan(files)))
                self._stage(
                    self._arrange(retained_df, grouped_by_date=False),
                    staging_dir,
                    len(files),
                )
            write_named_files(
                output_df.drop(DATE).withColumnsRenamed(
                    schemas.NORMALIZED_TO_SOURCE_NAMES
                ),
                staging_dir,
            )
            unsafe_keys_df = output_df.where(~is_safe).select(
                *self._index.columns, F.col("path").alias("file")
            )
            self._index.add(unsafe_keys_df.distinct())

    def _for_readers(self, scan_df: DataFrame) -> DataFrame:
        return normalize_raw_scan(super()._for_readers(scan_df))

    def _conform(self, df: DataFrame) -> DataFrame:
        conformed_df = super()._conform(
            df.withColumnsRenamed(schemas.NORMALIZED_TO_SOURCE_NAMES)
        )
        return conformed_df.withColumn("object_key", _object_key(F.col("indice")))

    def _keys_from_names(
        self, file_name: Column, files_df: DataFrame, columns: list[str]
    ) -> tuple[Column, list[DataFrame]]:
        """Infer the possible keys of a file named like a snapshot: from its path, and from its index and partition."""
        if columns != ["object_key"]:
            return super()._keys_from_names(file_name, files_df, columns)
        file_path = F.col("file")
        index = index_from_file_name(F.substring_index(file_path, "/", -1))
        inferred_key = snapshot_key(
            index, parse_partition_date(key_names.partition_from_path(file_path))
        )
        possible_keys = F.array_compact(
            F.array(F.concat(F.lit(key_names.RAW_PREFIX), file_path), inferred_key)
        )
        entries_df = files_df.where(index.isNotNull()).select(
            F.explode(possible_keys).alias("object_key"), file_path
        )
        return index_from_file_name(file_name).isNotNull(), [entries_df]

    def _remember(
        self,
        change: TableChange,
        key_filter: KeyFilter | None,
        old_paths: list[str],
        staging_dir: str,
    ) -> None:
        if old_paths:
            old_df = self._for_readers(self._scan(old_paths)).withColumn(
                "replaced_by", F.lit(change.number).cast("long")
            )
            write_parquet(
                old_df if key_filter is None else key_filter.matching(old_df),
                self._replaced(change),
            )

    def _replaced(self, change: TableChange) -> str:
        return f"{self.history.folder(change.number)}/replaced"


class RefinedZone(DatePartitionedTable):
    """Cleaned rows, along with their class summary and catalog table."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        summary_location: str,
        table: str,
        *,
        by_ticker: bool = False,
        layout: FileLayout = FileLayout(),
    ) -> None:
        super().__init__(
            spark, location, schemas.REFINED_ZONE, by_ticker=by_ticker, layout=layout
        )
        self.summary_location = summary_location
        self.table = table
        self._summary = ClassSummary(spark, summary_location)

    def append(self, df: DataFrame, *, grouped_by_date: bool = False) -> None:
        """Append ``df``. Appends are not recorded in the history, so the next ``publish`` recounts the whole table."""
        self._summary.forget()
        super().append(df, grouped_by_date=grouped_by_date)

    def publish(self, changed: Sequence[str] | None = None) -> None:
        """Sync the summary, then the catalog, with the stored rows.

        Changes since the last publish come from the history: upserts record their own count deltas, so only fully
        overwritten date partitions are scanned. ``changed`` lists additional dates to recount, such as those written
        by another tool. The whole table is recounted if it is None, or if there are no stored counts.
        """
        state = None if changed is None else self._standing()
        if state is None:
            self._summary.forget()
            self._publish_names(
                SummaryState(change=self.history.last()),
                [count_names(self.read())],
                None,
            )
        elif changed or state.stamp is None or state.change < self.history.last():
            self._publish_names(state, [], changed, recount=changed)
        else:
            self.register(changed)

    def append_and_publish(
        self,
        df: DataFrame,
        changed: Sequence[str] | None = None,
        *,
        grouped_by_date: bool = False,
    ) -> None:
        """Append ``df`` and publish incrementally from its counts.

        The table is scanned only if it has no stored counts, or if an earlier append stopped before publishing.
        """
        self.recover()
        if (state := self._standing()) and state.change < self.history.last():
            self.publish(changed=[])
        state = (
            self._standing()
            if self.dates()
            else SummaryState(change=self.history.last())
        )
        self.append(df, grouped_by_date=grouped_by_date)
        if state is None:
            self.publish()
        else:
            self._publish_names(state, [count_names(df)], changed)

    def merge_small_files(self, dates: Sequence[str], min_files: int) -> int:
        """Compact files that are under half full, in each partition that has at least ``min_files`` of them.

        Rows are unchanged, and the new files are added to the key index. Only the footers of other files are read.
        Returns the number of files compacted.
        """
        self.recover()
        row_counts_df = (
            self._scan(map(folder_name, self._stored(dates)))
            .groupBy("_metadata.file_path")
            .count()
        )
        small_files_df = row_counts_df.where(
            2 * F.col("count") < self.layout.rows_per_file
        )
        small_files_df = small_files_df.select(
            self._relative(key_names.percent_decode(F.col("file_path"))), "count"
        )
        small_file_count = F.count("*").over(
            Window.partitionBy(key_names.folder_of(F.col("file")))
        )
        row_counts = dict(
            small_files_df.withColumn("peers", small_file_count)
            .where(F.col("peers") >= min_files)
            .drop("peers")
            .collect()
        )
        if files := sorted(row_counts):
            df = self._conform(self._scan(files))
            with self._exchanging(
                files, KeyFilter(df.select(DATE).limit(0))
            ) as staging_dir:
                self._stage(
                    self.layout.pack(df, sum(row_counts.values()), self.partition_by),
                    staging_dir,
                    len(files),
                )
        return len(files)

    def register(self, changed: Sequence[str] | None = None) -> None:
        """Create or update the catalog table. If ``changed`` is given, sync only the partitions for those dates."""
        self.check_layout()
        partition_dirs = None if changed is None else list(map(folder_name, changed))
        register_table(
            self.spark,
            self.table,
            self.location,
            self.schema,
            self.partition_by,
            partition_dirs,
        )

    def read_summary(self) -> DataFrame:
        return self._summary.read()

    def rows_per_date(self) -> DataFrame:
        """Return the last published ``row_count`` per date and class, scanning the table only if there is none."""
        state = self._standing()
        counts_df = (
            self._summary.counts(state.parts, PER_DATE)
            if state
            else count_names(self.read())
        )
        return (
            counts_df.groupBy(DATE, "tipo")
            .agg(F.sum("row_count").alias("row_count"))
            .where(F.col("row_count") > 0)
        )

    def _standing(self) -> SummaryState | None:
        """Return the summary state, or None if it is missing or belongs to a table that has since been recreated."""
        state = self._summary.standing()
        return state if state and state.change <= self.history.last() else None

    def _remember(
        self,
        change: TableChange,
        key_filter: KeyFilter | None,
        old_paths: list[str],
        staging_dir: str,
    ) -> None:
        if change.whole_dates:
            return
        new_df = self._scan(self._date_folders(staging_dir), staging_dir)
        old_df = self._scan(old_paths)
        with in_small_splits(self.spark):
            if len(old_paths) > FEW_FILES:
                # Retained rows cancel out, so diff only the upserted keys, unless the totals show new rows for other keys.
                deltas_df = compute_count_deltas(
                    key_filter.matching(new_df), key_filter.matching(old_df)
                )
                row_delta = (
                    storage.materialize(deltas_df, self._counts(change))
                    .agg(F.sum("row_count"))
                    .first()[0]
                )
                if (row_delta or 0) == new_df.count() - old_df.count():
                    return
            write_parquet(compute_count_deltas(new_df, old_df), self._counts(change))

    def _counts(self, change: TableChange) -> str:
        return f"{self.history.folder(change.number)}/counts"

    def _publish_names(
        self,
        state: SummaryState,
        count_dfs: list[DataFrame],
        changed: Sequence[str] | None,
        recount: Sequence[str] = (),
    ) -> None:
        """Publish ``count_dfs`` together with the changes since ``state``, recounting the dates in ``recount``."""
        changes = [
            change for change in self.history.since(state.change) if change.dates
        ]
        recount = sorted(
            set(recount).union(
                *(change.dates for change in changes if change.whole_dates)
            )
        )
        is_recounted = F.col(DATE).isin(recount)
        delta_paths = [
            self._counts(change) for change in changes if not change.whole_dates
        ]
        count_dfs = [
            self.spark.read.schema(schemas.NAME_COUNTS)
            .parquet(*delta_paths)
            .where(~is_recounted),
            *count_dfs,
        ]
        if recount:
            stale_df = self._summary.counts(state.parts).where(is_recounted)
            recounted_df = count_names(self.read(recount))
            count_dfs.append(
                sum_signed_counts(recounted_df.union(negate_counts(stale_df)))
                if state.parts
                else recounted_df
            )
        with in_small_splits(self.spark):
            new_state = self._summary.add(
                state, functools.reduce(DataFrame.union, count_dfs), self.history.last()
            )
        was_registered = changed is not None and state.stamp is not None
        self.register(
            sorted(set(changed).union(*(change.dates for change in changes)))
            if was_registered
            else None
        )
        self._summary.confirm(new_state)


@dataclass(frozen=True)
class Lake:
    """A data lake with ``raw/``, ``refined/`` and ``temp/agg/`` under one root, and its tables in one database.

    ``layout`` sets the file size for both zones; raw zone files are always sorted by index.
    """

    spark: SparkSession
    root: str
    database: str = "index_lake"
    by_ticker: bool = False
    layout: FileLayout = FileLayout()

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        *,
        by_ticker: bool = False,
        layout: FileLayout = FileLayout(),
    ) -> Lake:
        """Create an empty lake with its own database in the cluster's shared scratch directory."""
        root = storage.scratch_folder(spark, "lake")
        database = root.rpartition("/")[2].replace("-", "_")
        create_database(spark, database, f"{root}/catalog")
        return cls(spark, root, database, by_ticker, layout)

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def checkpoint(self, stream_name: str) -> str:
        return self.path(f"checkpoints/{stream_name}")

    @property
    def batch_quarantine(self) -> str:
        return self.path("quarantine/batches")

    @property
    def file_quarantine(self) -> str:
        return self.path("quarantine/files")

    @property
    def ingest_log(self) -> str:
        return self.path("logs/ingest")

    @property
    def raw(self) -> RawZone:
        return RawZone(self.spark, self.path("raw"), self.layout.rows_per_file)

    @property
    def refined(self) -> RefinedZone:
        zone_args = self.path("refined"), self.path("temp/agg"), self.table("refined")
        return RefinedZone(
            self.spark, *zone_args, by_ticker=self.by_ticker, layout=self.layout
        )
