"""Table change history, stored as one numbered directory of metadata per change."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from snapshot_lake import storage


class TableChange(NamedTuple):
    """A change to the ``dates`` partitions. ``whole_dates`` marks a full overwrite rather than a file-level change."""

    number: int
    dates: Sequence[str] = ()
    retired_any: bool = False
    whole_dates: bool = False


class TableHistory:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location

    def last(self) -> int:
        """Return the version number of the most recently started change, or 0 if there is none."""
        return storage.last_number(self.spark, self.location)

    def folder(self, version: int) -> str:
        return storage.numbered_folder(self.location, version)

    def begin(self) -> int:
        version = self.last() + 1
        storage.make_folder(self.spark, self.folder(version))
        return version

    def finish(self, change: TableChange) -> None:
        storage.write_json(
            self.spark, f"{self.folder(change.number)}/change.json", change._asdict()
        )

    def since(self, after_version: int = 0) -> list[TableChange]:
        """Return the changes committed after ``after_version``, excluding aborted ones."""
        versions = range(after_version + 1, self.last() + 1)
        records = (
            storage.read_json(self.spark, f"{self.folder(version)}/change.json")
            for version in versions
        )
        return [TableChange(**record) for record in records if record]
