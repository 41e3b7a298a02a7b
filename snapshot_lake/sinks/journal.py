"""A write-ahead journal for replacing a table's files or directories without losing data on failure.

New files are fully staged in a journal entry first. Only then are the old files archived in ``_retired`` and the new
files moved into the table. The next job replays any entry that is complete but not yet applied.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from snapshot_lake import storage
from snapshot_lake.sinks.history import TableChange, TableHistory

log = logging.getLogger(__name__)

# Markers and temporary directories that writers leave alongside staged data files.
_WRITE_ARTIFACTS = {"_SUCCESS", "_temporary", "_drafts"}


class CommitJournal:
    def __init__(
        self, spark: SparkSession, table_location: str, history: TableHistory
    ) -> None:
        self.spark = spark
        self.table = table_location
        self.history = history
        self._folder = f"{table_location}/_rewrites"

    @contextmanager
    def entry(self) -> Iterator[str]:
        """Yield a staging directory to fill using the table's layout and then pass to ``commit``."""
        with storage.own_folder(self.spark, self._folder) as entry:
            yield f"{entry}/rows"

    def commit(self, staging: str, old_paths: list[str], change: TableChange) -> None:
        """Replace ``old_paths`` with the staged files and record ``change`` in the table history."""
        entry = staging.removesuffix("/rows")
        storage.write_json(
            self.spark, f"{entry}/plan.json", {"old": old_paths, "change": change}
        )
        storage.write_bytes(self.spark, f"{entry}/complete")
        self._apply(entry)

    def recover(self) -> None:
        for entry in self._pending():
            log.warning("Finishing the interrupted rewrite in %s", entry)
            self._apply(entry)

    def settled_state(self) -> tuple | None:
        """Return a version token that changes with every commit, or None while a commit is being applied."""
        if self._pending():
            return None
        return (latest_version := self.history.last()), self.history.since(
            latest_version - 1
        )

    def _pending(self) -> list[str]:
        def has_marker(entry: str, marker: str) -> bool:
            return storage.exists(self.spark, f"{entry}/{marker}")

        entries = (
            f"{self._folder}/{name}"
            for name in storage.list_names(self.spark, self._folder)
        )
        return [
            entry
            for entry in entries
            if has_marker(entry, "complete") and not has_marker(entry, "applied")
        ]

    def _apply(self, entry: str) -> None:
        plan = storage.read_json(self.spark, f"{entry}/plan.json")
        self._exchange(entry, plan["old"])
        self.history.finish(TableChange(*plan["change"]))
        storage.write_bytes(self.spark, f"{entry}/applied")

    def _exchange(self, entry: str, old_paths: list[str]) -> None:
        """Archive old files before moving new ones in, so readers never see duplicate rows. Idempotent."""
        # A new file may reuse an old file's name. The marker stops a restart from archiving it by mistake.
        if not storage.exists(self.spark, f"{entry}/retired"):
            self._retire(old_paths)
            storage.write_bytes(self.spark, f"{entry}/retired")
        storage.move_all(self.spark, self._arrivals(f"{entry}/rows"))
        folders = {path.rpartition("/")[0] for path in old_paths} - {""}
        self._retire(
            folder
            for folder in folders
            if not any(storage.list_names(self.spark, f"{self.table}/{folder}"))
        )

    def _retire(self, paths: Iterable[str]) -> None:
        archive_folder = f"{self.table}/_retired/{uuid.uuid4().hex}"
        moves = ((f"{self.table}/{path}", f"{archive_folder}/{path}") for path in paths)
        storage.move_all(
            self.spark, (move for move in moves if storage.exists(self.spark, move[0]))
        )

    def _arrivals(self, staging: str, folder: str = "") -> Iterator[tuple[str, str]]:
        """Yield the (source, target) moves that publish a staged directory. New directories are moved whole."""
        existing_names = set(storage.list_names(self.spark, f"{self.table}/{folder}"))
        for name in (
            set(storage.list_names(self.spark, f"{staging}/{folder}"))
            - _WRITE_ARTIFACTS
        ):
            path = folder + name
            target = f"{self.table}/{path}"
            if name in existing_names:
                if storage.is_folder(self.spark, target):
                    yield from self._arrivals(staging, f"{path}/")
                    continue
                self._retire([path])
            yield f"{staging}/{path}", target
