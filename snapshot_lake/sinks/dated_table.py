"""A Parquet table partitioned by snapshot date, with crash-safe updates."""

from __future__ import annotations

import functools
import re
import time
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake import storage
from snapshot_lake.functions.keys import (
    DATA_SUFFIX,
    extract_partition_value,
    percent_decode,
)
from snapshot_lake.operators.lookup import KeyFilter
from snapshot_lake.schemas import DATE
from snapshot_lake.session import in_small_splits, overridden, with_default_tuning
from snapshot_lake.sinks.file_index import STAMP, FileIndex
from snapshot_lake.sinks.files import parquet_writer
from snapshot_lake.sinks.history import TableChange, TableHistory
from snapshot_lake.sinks.journal import CommitJournal
from snapshot_lake.sinks.layout import FileLayout
from snapshot_lake.sinks.small_files import write_small_files

# Characters that Spark percent-encodes in partition directory names.
_ESCAPED_IN_FOLDERS = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\[\\\]^{]""")
_NULL_IN_FOLDERS = "__HIVE_DEFAULT_PARTITION__"

KEY_COLUMNS = ("indice", "object_key", "raw_file")
# How long a lookup waits for another job to finish moving files.
PATIENCE_SECONDS = 300
DATES_INDEXED_AT_ONCE = 32
MAX_MERGED_FILES = 32
# Rewrites of at most this many files do not justify the extra passes used to optimize large rewrites.
FEW_FILES = 4


def distinct_dates(rows: DataFrame) -> list[str]:
    """Return the sorted partition dates in ``rows``. Safe to collect, as there is at most one per calendar day."""
    return sorted(row[0] for row in rows.select(DATE).distinct().collect())


def folder_name(date: str) -> str:
    return f"{DATE}=" + _ESCAPED_IN_FOLDERS.sub(
        lambda match: f"%{ord(match[0]):02X}", date
    )


def _make_file_path_generator(
    partition_by: Sequence[str], prefix: str
) -> Callable[..., str]:
    """Return a function that maps partition values to a unique file path in Spark's partition layout."""

    def generate_path(*values: str | None) -> str:
        escaped = (
            _ESCAPED_IN_FOLDERS.sub(lambda match: f"%{ord(match[0]):02X}", value or "")
            for value in values
        )
        folders = (
            f"{column}={value or _NULL_IN_FOLDERS}"
            for column, value in zip(partition_by, escaped)
        )
        return "/".join([*folders, f"{prefix}-{uuid.uuid4().hex}.snappy{DATA_SUFFIX}"])

    return generate_path


def _extract_partition_dates(paths: Iterable[str]) -> list[str]:
    """Return the distinct dates in table-relative paths, ignoring paths that do not start with a date partition."""
    folders = {path.partition("/")[0] for path in paths if path.startswith(f"{DATE}=")}
    return sorted(unquote(folder.partition("=")[2]) for folder in folders)


def _partition_date_from_path(file: str) -> Column:
    """Extract the partition date from the table-relative path in column ``file``."""
    return percent_decode(
        F.substr(F.substring_index(file, "/", 1), F.lit(len(DATE) + 2))
    ).alias(DATE)


class DatePartitionedTable:
    """A table stored under ``location/dt_particao=D/``, with ``codigo=C/`` subpartitions if ``by_ticker`` is set.

    Any Parquet reader can read the table from its visible files. Hidden directories alongside them hold the commit
    journal, an index on ``key_columns``, the change history, and the files replaced by past changes.

    Every write except a plain ``append`` is idempotent and can be retried after a failure.
    Only one job may write to a table at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        *,
        by_ticker: bool = False,
        layout: FileLayout = FileLayout(),
        key_columns: Sequence[str] = KEY_COLUMNS,
    ) -> None:
        self.spark = spark
        self.location = location.rstrip("/")
        self.schema = schema
        self.by_ticker = by_ticker
        self.layout = layout
        self.partition_by = [DATE, "codigo"] if by_ticker else [DATE]
        self.history = TableHistory(spark, f"{self.location}/_history")
        key_fields = [schema[name] for name in key_columns if name in schema.names]
        self._index = FileIndex(spark, self.location, key_fields)
        self._journal = CommitJournal(spark, self.location, self.history)

    def dates(self) -> list[str]:
        """Return the dates that have a partition directory."""
        return _extract_partition_dates(storage.list_names(self.spark, self.location))

    def dates_shared_with(self, rows: DataFrame) -> list[str]:
        """Return the stored dates that also occur in ``rows``. Does not evaluate ``rows`` if the table is empty."""
        return self._stored(distinct_dates(rows)) if self.dates() else []

    def dates_of(self, keys_df: DataFrame, *, search: bool = True) -> list[str]:
        """Return the stored dates that may contain the keys, pruning by date column or ``object_key`` if present.

        Object keys without a date partition are resolved separately so they do not disable pruning for the rest.
        They are looked up in the index and, if ``search`` is set, in the footers of unindexed files.
        """
        if DATE in keys_df.columns:
            return self.dates_shared_with(keys_df)
        if not (stored_dates := self.dates()) or "object_key" not in keys_df.columns:
            return stored_dates
        key_date = extract_partition_value(F.col("object_key"))
        dates = {date for (date,) in keys_df.select(key_date).distinct().collect()}
        if None in dates:
            undated_keys = KeyFilter(
                keys_df.where(key_date.isNull()).select("object_key")
            )
            if search:
                dates.update(
                    _extract_partition_dates(
                        self._files_holding(undated_keys, stored_dates)
                    )
                )
            else:
                dates.update(
                    distinct_dates(
                        undated_keys.matching(
                            self._index.entries(map(folder_name, stored_dates))
                        )
                    )
                )
        return sorted(dates.intersection(stored_dates))

    def folder(self, date: str) -> str:
        return f"{self.location}/{folder_name(date)}"

    def read(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Read the table. If ``dates`` is given, only those partitions are listed and scanned."""
        return self._for_readers(self._scan(map(folder_name, self._stored(dates))))

    def lookup(
        self, keys_df: DataFrame, *, search: bool = True, copy_to: str | None = None
    ) -> DataFrame:
        """Return the rows that match ``keys_df`` on all of its columns, reading only the files that contain them.

        Files are located within ``dates_of(keys_df, search)``, using the index for files written by an upsert or added
        by ``index_files``, and Parquet footers otherwise. The search is retried if another job moves files
        concurrently, so existing keys are never missed. If ``copy_to`` is set, the rows are materialized there so that
        reusing the result does not reread the source files.
        """
        key_filter = KeyFilter(keys_df)
        deadline = time.monotonic() + PATIENCE_SECONDS
        while time.monotonic() < deadline:
            if (state := self._journal.settled_state()) is None:
                time.sleep(0.2)
                continue
            files = self._files_holding(
                key_filter, self.dates_of(keys_df, search=search)
            )
            if self._journal.settled_state() == state:
                df = self._for_readers(self._scan(files))
                if files and copy_to:
                    with in_small_splits(self.spark):
                        df = storage.materialize(
                            df.where(key_filter.may_match), copy_to
                        )
                return key_filter.matching(df) if files else df
        raise TimeoutError(
            f"A change to {self.location} is not coming to an end. If its job has stopped, restart it."
        )

    def files(self, dates: Iterable[str] | None = None) -> DataFrame:
        """List the date and ``file_name`` of every data file without opening any. Safe during concurrent writes."""
        files_df = self._listed(map(folder_name, self._stored(dates)))
        return files_df.select(
            _partition_date_from_path("file"),
            F.substring_index("file", "/", -1).alias("file_name"),
        )

    def indexed_keys(self, dates: Iterable[str] | None = None) -> DataFrame:
        """Return the indexed keys for each existing ``file`` without opening any data files.

        For a file that was overwritten in place, the result also includes its previous keys.
        """
        folders = list(map(folder_name, self._stored(dates)))
        return (
            self._index.entries(folders)
            .distinct()
            .join(self._listed(folders), "file", "left_semi")
        )

    def index_files(self, dates: Iterable[str] | None = None) -> int:
        """Index any unindexed files so lookups can skip their footers, and return the number of files added.

        Reads only the key columns and does not modify data files. A restarted job resumes with the remaining files.
        """
        self.recover()
        indexed_count = 0
        for folders in storage.batches(
            map(folder_name, self._stored(dates)), DATES_INDEXED_AT_ONCE
        ):
            self._index.create()
            files = self._unindexed(folders).toArrow()
            if len(files):
                df = self._for_readers(self._scan(files["file"].to_pylist()))
                keys_df = df.select(*self._index.columns, "_metadata.file_path")
                self._index.adopt(
                    self._entries(keys_df), self.spark.createDataFrame(files)
                )
            indexed_count += len(files)
        return indexed_count

    def append(self, rows: DataFrame, *, grouped_by_date: bool = False) -> None:
        """Append rows as new files. ``grouped_by_date`` skips the shuffle for rows from a date-partitioned table."""
        self.recover()
        with in_small_splits(self.spark):
            self._write(self._arrange(rows, grouped_by_date), self.location)

    def replace_dates(
        self, rows: DataFrame, dates: Iterable[str], *, grouped_by_date: bool = False
    ) -> None:
        """Overwrite the partitions for ``dates`` and for every date in ``rows``, dropping any left without rows."""
        self.recover()
        with self._exchanging(
            list(map(folder_name, self._stored(dates)))
        ) as staging, in_small_splits(self.spark):
            self._write(self._arrange(rows, grouped_by_date), staging)

    def rewrite(
        self,
        change: Callable[[DataFrame], DataFrame],
        dates: Iterable[str] | None = None,
    ) -> None:
        """Rewrite the partitions for ``dates`` (default: all) by applying the ``change`` transformation."""
        self.recover()
        dates = self._stored(dates)
        self.replace_dates(change(self.read(dates)), dates)

    def upsert(
        self,
        rows: DataFrame,
        keys_df: DataFrame,
        dates: Iterable[str] | None = None,
        *,
        grouped_by_date: bool = False,
    ) -> None:
        """Replace the rows that ``lookup`` returns for ``keys_df`` with ``rows``, searching only ``dates`` if given.

        Files containing a matching key are read and rewritten once. All other files are left unchanged.
        """
        self.recover()
        key_filter = KeyFilter(keys_df)
        files = self._files_holding(
            key_filter, self.dates_of(keys_df) if dates is None else self._stored(dates)
        )
        with self._exchanging(files, key_filter) as staging:
            output_df = (
                self._with_kept(rows, files, key_filter)
                if files
                else self._arrange(rows, grouped_by_date)
            )
            folders = self._stage(output_df, staging, len(files))
        if folders_to_compact := self._index.crowded(folders):
            self._index.compact(
                folders_to_compact, self._listed(folders_to_compact), self._journal
            )

    def recover(self) -> None:
        """Finish any commit that was interrupted after its journal entry was complete. Runs before every write."""
        self.check_layout()
        self._journal.recover()

    def check_exists(self) -> None:
        """Raise if the location does not exist, since it would otherwise read as an empty table."""
        if not storage.exists(self.spark, self.location):
            raise FileNotFoundError(f"There is no table at {self.location}.")

    def check_layout(self) -> None:
        """Raise if the table was written with a different ``by_ticker`` setting, since layouts cannot be mixed."""
        for date in self.dates():
            entry = self._any_entry(date)
            if entry is None:
                continue
            if entry.startswith("codigo=") != self.by_ticker:
                raise ValueError(
                    f"{self.location} was written with by_ticker={not self.by_ticker}."
                )
            return

    def _any_entry(self, date: str) -> str | None:
        """Return the name of any data file or ticker directory in a date partition, or None if it has none."""
        names = storage.list_names(self.spark, self.folder(date))
        visible = (name for name in names if not name.startswith(("_", ".")))
        return next(
            (
                name
                for name in visible
                if name.endswith(DATA_SUFFIX) or name.startswith("codigo=")
            ),
            None,
        )

    def _stored(self, dates: Iterable[str] | None) -> list[str]:
        return (
            self.dates()
            if dates is None
            else sorted(set(dates).intersection(self.dates()))
        )

    def _scan(self, paths: Iterable[str], root: str | None = None) -> DataFrame:
        """Read directories or files as stored. ``paths`` are relative to ``root`` (default: the table location)."""
        root = root or self.location
        locations = [storage.literal_path(f"{root}/{path}") for path in paths]
        reader = self.spark.read.schema(self.schema).option(
            "pathGlobFilter", f"*{DATA_SUFFIX}"
        )
        with with_default_tuning(self.spark):
            return (reader.option("basePath", root) if locations else reader).parquet(
                *locations
            )

    def _for_readers(self, df: DataFrame) -> DataFrame:
        return df.to(self.schema)

    def _conform(self, rows: DataFrame) -> DataFrame:
        """Cast ``rows`` to the table schema, filling missing columns with null."""
        return rows.to(self.schema)

    def _relative(self, path: Column) -> Column:
        return F.substring_index(path, "/", -len(self.partition_by) - 1).alias("file")

    def _listed(self, folders: Iterable[str], *metadata_cols: str) -> DataFrame:
        files_df = storage.list_files(
            self.spark,
            [f"{self.location}/{folder}" for folder in folders],
            *metadata_cols,
        )
        return files_df.select(self._relative(F.col("path")), *metadata_cols)

    def _unindexed(self, folders: Sequence[str]) -> DataFrame:
        return self._index.lacking(self._listed(folders, *STAMP), folders).select(
            "*", _partition_date_from_path("file")
        )

    def _entries(self, keys_df: DataFrame) -> DataFrame:
        """Build deduplicated index entries from each row's key columns and ``file_path``."""
        return keys_df.distinct().select(
            "*", self._relative(percent_decode(F.col("file_path")))
        )

    def _date_folders(self, root: str) -> list[str]:
        return list(
            map(
                folder_name,
                _extract_partition_dates(storage.list_names(self.spark, root)),
            )
        )

    def _files_holding(self, key_filter: KeyFilter, dates: Sequence[str]) -> list[str]:
        """Return the table-relative paths of the files in ``dates`` that contain a matching key."""
        if not dates or key_filter.is_empty():
            return []
        folders = list(map(folder_name, dates))
        file_name = F.col("_metadata.file_name")
        files_df = self._listed(folders)
        scan_paths = folders
        has_known_keys, entry_dfs = self._keys_from_names(
            file_name, files_df, key_filter.columns
        )
        if set(key_filter.columns) <= set(self._index.columns) and (
            prefix := self._index.file_prefix()
        ):
            has_known_keys |= file_name.startswith(prefix)
            entry_dfs.append(
                self._index.entries(folders).select(*key_filter.columns, "file")
            )
            if adopted_folders := self._index.with_adopted(folders):
                unindexed_files = (
                    self._unindexed(adopted_folders)
                    .select("file")
                    .toArrow()["file"]
                    .to_pylist()
                )
                scan_paths = (
                    sorted(set(folders).difference(adopted_folders)) + unindexed_files
                )
        scanned_df = self._for_readers(
            self._scan(scan_paths).where(~has_known_keys).where(key_filter.may_match)
        )
        entry_dfs.append(
            self._entries(
                scanned_df.select(*key_filter.columns, "_metadata.file_path")
            ).drop("file_path")
        )
        matched_df = (
            key_filter.matching(functools.reduce(DataFrame.unionByName, entry_dfs))
            .select("file")
            .distinct()
        )
        with in_small_splits(self.spark):
            return sorted(
                file
                for (file,) in matched_df.join(files_df, "file", "left_semi").collect()
            )

    def _keys_from_names(
        self, name: Column, files: DataFrame, columns: list[str]
    ) -> tuple[Column, list[DataFrame]]:
        """Return a predicate for whether ``name`` encodes the key ``columns``, and the keys of such ``files``."""
        return F.lit(False), []

    def _stage(
        self, output_df: DataFrame, staging: str, num_replaced_files: int
    ) -> list[str]:
        """Write and index the staged files, and return the names of their date partition directories."""
        spark = output_df.sparkSession
        # Spreading the rows of a few files across all cores would produce many small files.
        is_small_rewrite = (
            0 < num_replaced_files < spark.sparkContext.defaultParallelism
        )
        settings = (
            {"spark.sql.adaptive.coalescePartitions.parallelismFirst": "false"}
            if is_small_rewrite
            else {}
        )
        with in_small_splits(spark), overridden(spark, settings):
            self._write(output_df, staging, self._index.create())
        if folders := self._date_folders(staging):
            keys_df = self._scan(folders, staging).select(
                *self._index.columns, "_metadata.file_path"
            )
            self._index.add(self._entries(keys_df))
        return folders

    @contextmanager
    def _exchanging(
        self, old: list[str], key_filter: KeyFilter | None = None
    ) -> Iterator[str]:
        """Yield a staging directory to fill using the table's layout, then commit its files in place of ``old``.

        With ``key_filter``, ``old`` lists the files containing those keys. Otherwise it lists date directories, and
        whole partitions are overwritten. If the block raises, the table is left unchanged.
        """
        with self._journal.entry() as staging:
            yield staging
            new = self._date_folders(staging)
            if key_filter is None:
                old = sorted(
                    {*old, *new}.intersection(self._date_folders(self.location))
                )
            if old or new:
                change = TableChange(
                    self.history.begin(),
                    _extract_partition_dates(old + new),
                    bool(old),
                    whole_dates=key_filter is None,
                )
                self._remember(change, key_filter, old, staging)
                self._journal.commit(staging, old, change)

    def _remember(
        self,
        change: TableChange,
        key_filter: KeyFilter | None,
        old: list[str],
        staging: str,
    ) -> None:
        """Hook for subclasses to record details of the ``old`` and staged files in the table history."""

    def _with_kept(
        self, rows: DataFrame, files: list[str], key_filter: KeyFilter
    ) -> DataFrame:
        """Combine ``rows`` with the rows in ``files`` that match no key, and lay out the result for writing.

        With few files, retained rows are merged with the new rows. With many, they keep their existing grouping.
        """
        rows = self._conform(rows)
        retained_df = self._conform(
            key_filter.others(self._for_readers(self._scan(files)))
        )
        is_sorted_by_index = not self.by_ticker and self.layout.sort_by == "indice"
        if (
            is_sorted_by_index
            and len(files) > MAX_MERGED_FILES
            and key_filter.leave_rows_in_place()
        ):
            return self.layout.arrange(rows, False, stored=retained_df)
        return self._arrange(
            retained_df.union(rows), False, may_be_many=len(files) > FEW_FILES
        )

    def _arrange(
        self, rows: DataFrame, grouped_by_date: bool, *, may_be_many: bool = True
    ) -> DataFrame:
        rows = self._conform(rows)
        if self.by_ticker:
            # Range partitioning keeps each ticker in one file but splits skewed tickers that appear in many indices.
            num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            return rows.repartitionByRange(num_partitions, *self.partition_by, "indice")
        return self.layout.arrange(rows, grouped_by_date, may_be_many=may_be_many)

    def _write(self, output_df: DataFrame, location: str, prefix: str = "part") -> None:
        """Append data files whose names start with ``prefix``."""
        if self.by_ticker and storage.mounted_path(self.spark, location):
            generate_path = _make_file_path_generator(self.partition_by, prefix)
            write_small_files(
                output_df,
                location,
                self.partition_by,
                generate_path,
                self.layout.rows_per_file,
            )
        else:
            writer = parquet_writer(output_df, "append", self.partition_by).options(
                **self.layout.writer_options()
            )
            writer.option("mapreduce.output.basename", prefix).parquet(location)
