"""A key-to-file index for a date-partitioned table, used to skip unrelated files during lookups.

The index is only an optimization, and table readers can ignore it. It cannot produce stale results: a file's name
prefix ties it to a specific index, files are immutable, and entries for removed files are ignored.

Files without the prefix, from bulk loads or other tools, can be indexed later with ``adopt``. Because they may be
overwritten in place, the index records their size and modification time and trusts their entries only while both match.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from snapshot_lake import storage
from snapshot_lake.schemas import DATE
from snapshot_lake.session import with_default_tuning
from snapshot_lake.sinks.files import write_for_lookups, write_parquet
from snapshot_lake.sinks.history import TableChange
from snapshot_lake.sinks.journal import CommitJournal

INDEXED = "keyed"
FOLDER = "_index"
# Every upsert adds an index file to each date partition it touches. Above this many writes, the files are compacted.
MAX_WRITES = 32
STAMP = ("length", "modificationTime")

_ADOPTED = f"file string, length long, modificationTime timestamp, {DATE} string"


class FileIndex:
    """An index with one row per ``file`` and key, partitioned by date and sorted by key."""

    def __init__(
        self, spark: SparkSession, table: str, keys: Sequence[StructField]
    ) -> None:
        self.spark = spark
        self.location = f"{table}/{FOLDER}"
        self._adopted = f"{self.location}/_adopted"
        self.columns = [DATE, *(key.name for key in keys)]
        self._schema = StructType(list(keys)).add("file", "string").add(DATE, "string")

    def file_prefix(self) -> str | None:
        """Return the name prefix of indexed files, or None if there is no index. A recreated index gets a new one."""
        metadata = storage.read_json(self.spark, f"{self.location}/_index.json")
        return metadata and metadata["file_prefix"]

    def create(self) -> str:
        """Create the index if it does not exist, and return its ``file_prefix``."""
        if not (prefix := self.file_prefix()):
            prefix = f"{INDEXED}-{uuid.uuid4().hex[:12]}"
            storage.write_json(
                self.spark, f"{self.location}/_index.json", {"file_prefix": prefix}
            )
        return prefix

    def add(self, entries_df: DataFrame) -> None:
        self._write(entries_df, self.location)

    def adopt(self, entries_df: DataFrame, files: DataFrame) -> None:
        """Index existing ``files``, which must have been listed before ``entries_df`` was read.

        The files are marked as indexed only after their entries are written.
        """
        self.add(entries_df)
        write_parquet(
            files.select("file", *STAMP, DATE), self._adopted, [DATE], "append"
        )

    def with_adopted(self, folders: Iterable[str]) -> list[str]:
        """Return the date partitions in ``folders`` that have files indexed by ``adopt``."""
        return sorted(
            set(storage.list_names(self.spark, self._adopted)).intersection(folders)
        )

    def lacking(self, files: DataFrame, folders: Iterable[str]) -> DataFrame:
        """Return the ``files`` in ``folders`` that are unindexed or have changed since they were indexed.

        The index must exist, and ``files`` must include the ``STAMP`` columns.
        """
        unprefixed_df = files.where(
            ~F.substring_index("file", "/", -1).startswith(self.file_prefix())
        )
        return unprefixed_df.join(
            self._read(self._adopted, _ADOPTED, folders), ["file", *STAMP], "left_anti"
        )

    def crowded(self, folders: Iterable[str]) -> list[str]:
        """Return the partitions whose index needs compaction. Files from the same write share a name suffix."""

        def list_write_ids(folder: str) -> set[str]:
            return {
                name.split("-", 2)[-1]
                for name in storage.list_names(self.spark, f"{self.location}/{folder}")
            }

        return [
            folder for folder in folders if len(list_write_ids(folder)) > MAX_WRITES
        ]

    def compact(
        self, folders: Sequence[str], files: DataFrame, journal: CommitJournal
    ) -> None:
        """Compact the index partitions in ``folders``, keeping only entries for the ``files`` that still exist."""
        with journal.entry() as staging:
            self._write(
                self.entries(folders).join(files, "file", "left_semi"),
                f"{staging}/{FOLDER}",
            )
            journal.commit(
                staging,
                [f"{FOLDER}/{folder}" for folder in folders],
                TableChange(journal.history.begin()),
            )

    def entries(self, folders: Iterable[str]) -> DataFrame:
        """Read the index entries for the given date partition directories."""
        return self._read(self.location, self._schema, folders)

    def _read(
        self, location: str, schema: StructType | str, folders: Iterable[str]
    ) -> DataFrame:
        existing_folders = set(storage.list_names(self.spark, location)).intersection(
            folders
        )
        reader = self.spark.read.schema(schema).options(
            **({"basePath": location} if existing_folders else {})
        )
        with with_default_tuning(self.spark):
            return reader.parquet(
                *(f"{location}/{name}" for name in sorted(existing_folders))
            )

    def _write(self, entries_df: DataFrame, location: str) -> None:
        write_for_lookups(
            entries_df.select(*self._schema.names),
            location,
            self.columns,
            [DATE],
            "append",
        )
