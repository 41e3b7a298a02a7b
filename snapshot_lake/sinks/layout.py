"""File layout within a date partition, which determines how many files a correction or lookup touches."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapshot_lake.schemas import DATE
from snapshot_lake.sinks import ranges
from snapshot_lake.sinks.files import SMALL_PAGE_OPTIONS

SORT_COLUMNS = ("indice", "codigo")
ROWS_PER_FILE = 1_000_000

_MIN_ROWS_PER_FILE = 2_000
_FILES_PER_TABLE = 10_000
_ROW_GROUPS_PER_FILE = 16
# Leave headroom: range bounds are sampled, and a range that overflows its file creates an extra small file.
_FILE_FILL_RATIO = 0.8


@dataclass(frozen=True)
class FileLayout:
    """Layout in which each file holds at most ``rows_per_file`` rows from one range of ``sort_by``.

    Sorting by ``indice`` keeps a snapshot in one file or two adjacent ones, so a correction rewrites only those.
    Sorting by ``codigo`` lets ticker lookups skip files, row groups and pages, but spreads a snapshot across files.
    """

    sort_by: str = "indice"
    rows_per_file: int = ROWS_PER_FILE

    def __post_init__(self) -> None:
        if self.sort_by not in SORT_COLUMNS or self.rows_per_file < 1:
            raise ValueError(
                f"Files need room for a row, and are sorted by one of {SORT_COLUMNS}."
            )

    @classmethod
    def suited_to(cls, row_count: int, sort_by: str = "indice") -> FileLayout:
        """Return the layout with the smallest files that keep the table fast to list, capped at ``ROWS_PER_FILE``."""
        return cls(
            sort_by,
            min(max(row_count // _FILES_PER_TABLE, _MIN_ROWS_PER_FILE), ROWS_PER_FILE),
        )

    def arrange(
        self,
        df: DataFrame,
        grouped_by_date: bool,
        stored: DataFrame | None = None,
        *,
        may_be_many: bool = True,
    ) -> DataFrame:
        """Partition and sort rows for writing. Multi-column ranges also split a skewed date, index or ticker.

        ``stored`` rows, read directly from files with this layout, are included without being shuffled.
        With ``may_be_many``, the input is sampled first so that a bulk load can be shuffled in compressed blocks.
        """
        columns = [
            name
            for name in dict.fromkeys([DATE, self.sort_by, *SORT_COLUMNS])
            if name in df.columns
        ]
        if not grouped_by_date or self.sort_by != "indice":
            parallelism = df.sparkSession.sparkContext.defaultParallelism
            bulk_df = may_be_many and ranges.repartition_by_key_range(
                df, columns, int(_FILE_FILL_RATIO * ROWS_PER_FILE), parallelism
            )
            df = bulk_df or df.repartitionByRange(*columns)
        return (df if stored is None else df.union(stored)).sortWithinPartitions(
            *columns[:2]
        )

    def pack(
        self, df: DataFrame, row_count: int, partition_by: Sequence[str]
    ) -> DataFrame:
        """Partition and sort a known number of rows to produce well-filled files, regardless of the core count."""
        columns = list(dict.fromkeys([*partition_by, self.sort_by, *SORT_COLUMNS]))
        num_partitions = max(
            1, math.ceil(row_count / (_FILE_FILL_RATIO * self.rows_per_file))
        )
        bulk_df = (
            row_count >= ranges.FEWEST_PACKED_ROWS
            and ranges.repartition_by_key_range(
                df, columns, -(-row_count // num_partitions)
            )
        )
        return (
            bulk_df or df.repartitionByRange(num_partitions, *columns)
        ).sortWithinPartitions(*columns)

    def writer_options(self) -> dict[str, object]:
        options = {"maxRecordsPerFile": self.rows_per_file}
        if self.sort_by == "codigo":
            rows_per_group = max(1, self.rows_per_file // _ROW_GROUPS_PER_FILE)
            options |= SMALL_PAGE_OPTIONS | {
                "parquet.block.row.count.limit": rows_per_group,
                # Parquet omits the Bloom filter for row groups where the column is fully dictionary-encoded.
                "parquet.bloom.filter.enabled#codigo": True,
                "parquet.bloom.filter.expected.ndv#codigo": rows_per_group,
            }
        return options
