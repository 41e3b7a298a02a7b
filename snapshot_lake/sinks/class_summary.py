"""The persisted share class summary and its underlying row counts, which allow corrections to decrement it."""

from __future__ import annotations

import dataclasses
import itertools
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_lake import schemas, storage
from snapshot_lake.functions.keys import DATA_SUFFIX
from snapshot_lake.operators import class_names
from snapshot_lake.operators.lookup import KeyFilter
from snapshot_lake.schemas import DATE
from snapshot_lake.sinks.files import (
    SMALL_PAGE_OPTIONS,
    parquet_writer,
    write_for_lookups,
    write_parquet,
)

# Tiered compaction: this many parts of one generation merge into one of the next, limiting write amplification.
PARTS_PER_MERGE = 8
# Generation of the initial part, which covers the whole table and is never compacted.
_FIRST = -1


@dataclass(frozen=True)
class SummaryState:
    """The state from which the summary is derived.

    ``parts`` lists (directory number, generation) pairs whose summed counts reflect the refined table's history up
    to ``change``. ``classes`` holds (share class, entry count, name count) tuples. ``stamp`` identifies the summary
    written from this state, and is None until that summary is published.
    """

    parts: Sequence[tuple[int, int]] = ()
    change: int = 0
    classes: Sequence[tuple[str, int, int]] = ()
    stamp: str | None = None


class ClassSummary:
    def __init__(self, spark: SparkSession, location: str) -> None:
        self.spark = spark
        self.location = location
        self._folder = f"{location.rstrip('/')}_counts"

    def read(self) -> DataFrame:
        return self.spark.read.schema(schemas.CLASS_SUMMARY).parquet(self.location)

    def standing(self) -> SummaryState | None:
        """Return the saved state, or None if there are no counts or the summary was rewritten without them."""
        stored = storage.read_json(self.spark, f"{self._folder}/standing.json")
        return (
            SummaryState(**stored)
            if stored and stored["stamp"] in (None, self._stamp())
            else None
        )

    def counts(
        self,
        parts: Sequence[tuple[int, int]],
        level: int = class_names.PER_DATE_AND_NAME,
    ) -> DataFrame:
        """Read partial row counts at a ``class_names`` rollup level. Callers must sum them within and across parts."""
        reader = self.spark.read.schema(f"{schemas.NAME_COUNTS.toDDL()}, level int")
        counts_df = reader.parquet(
            *(f"{self._folder}/{part_id}" for part_id, _ in parts)
        )
        return counts_df.where(F.col("level") == level).drop("level")

    def add(self, state: SummaryState, counts: DataFrame, change: int) -> SummaryState:
        """Apply row count deltas and write the summary, reading stored counts only for the affected names."""
        # Directories referenced by the old state must not be modified until the new state is saved.
        unused_ids = (
            part_id for part_id in itertools.count() if part_id not in dict(state.parts)
        )

        def write_part(df: DataFrame, generation: int) -> tuple[int, int]:
            part_id = next(unused_ids)
            # The finest grain is by far the largest. Readers aggregate it, so write it as is to avoid a shuffle.
            detail_df = df.withColumn(
                "level", F.lit(class_names.PER_DATE_AND_NAME)
            ).sortWithinPartitions(DATE)
            parquet_writer(detail_df, "overwrite").options(
                **SMALL_PAGE_OPTIONS
            ).parquet(f"{self._folder}/{part_id}")
            rollup_df = class_names.roll_up(self.counts([(part_id, generation)]))
            write_for_lookups(
                rollup_df,
                f"{self._folder}/{part_id}",
                ["level", DATE, "acao"],
                mode="append",
            )
            return part_id, generation

        parts = list(state.parts)
        while (
            len(tail := parts[-PARTS_PER_MERGE:]) == PARTS_PER_MERGE
            and tail[0][1] == tail[-1][1]
        ):
            parts[-PARTS_PER_MERGE:] = [
                write_part(
                    class_names.sum_signed_counts(self.counts(tail)), tail[0][1] + 1
                )
            ]
        new_part = write_part(counts, 0 if parts else _FIRST)
        prior_df = self.counts(parts, class_names.PER_NAME)
        delta_df = self.counts([new_part], class_names.PER_NAME)
        if parts:
            prior_df = KeyFilter(delta_df.select("acao")).matching(prior_df)

        entry_counts, name_counts = Counter(), Counter()
        for share_class, num_entries, num_names in [
            *state.classes,
            *class_names.compute_class_deltas(prior_df, delta_df).collect(),
        ]:
            entry_counts[share_class] += num_entries
            name_counts[share_class] += num_names
        classes = list(+entry_counts)
        new_state = SummaryState(
            [*parts, new_part],
            change,
            [(c, entry_counts[c], name_counts[c]) for c in classes],
        )
        self._save(new_state)
        summary = pa.table(
            {"tipo": classes, "num_acoes": [name_counts[c] for c in classes]}
        )
        write_parquet(
            self.spark.createDataFrame(summary, schemas.CLASS_SUMMARY).coalesce(1),
            self.location,
        )
        return new_state

    def confirm(self, state: SummaryState) -> None:
        """Mark the summary for ``state`` as published."""
        self._save(dataclasses.replace(state, stamp=self._stamp()))

    def forget(self) -> None:
        """Invalidate the state so the next job does a full recount, unless this job reaches ``add``."""
        self._save(None)

    def _part(self, turn: int, part_id: int) -> str:
        return f"{self._folder}/{turn}/{part_id}"

    def _save(self, state: SummaryState | None) -> None:
        storage.write_json(
            self.spark,
            f"{self._folder}/standing.json",
            state and dataclasses.asdict(state),
        )

    def _stamp(self) -> str:
        """Return a file name that identifies this summary version, since Spark uses new names on every write."""
        files = [
            name
            for name in storage.list_names(self.spark, self.location)
            if name.endswith(DATA_SUFFIX)
        ]
        return min(files, default="")
