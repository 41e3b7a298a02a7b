"""Store a corpus's distinct texts in compressed blocks and compute corpus-wide counts of keys derived from them.

The deduplication operators derive hundreds of keys per text, and nearly all of them occur only once. Counting them
first, as packed four-byte fingerprints, limits downstream joins to the few keys that can have a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.texts import Texts, binary_array, as_contiguous_array

BLOCK_BYTES = 2 << 20

_ROW_BYTES = 64
_KEYS_PER_BUCKET = 1 << 20
_BUCKET_SHIFT = np.uint64(32)
_COUNTS_SCHEMA = "block int, bucket int, fingerprints binary, counts binary"


@dataclass(frozen=True)
class Block:
    number: int
    rows: pa.Table

    @property
    def texts(self) -> Texts:
        return Texts.of(self.rows["text"])

    @property
    def text_ids(self) -> np.ndarray:
        """An id for each text, unique across the corpus."""
        return (self.number << 32) + np.arange(len(self.rows))


@dataclass(frozen=True)
class TextBlocks:
    """A materialised table with one row per block. Texts are hash-partitioned into blocks and deduplicated there."""

    table: DataFrame
    n_bytes: int
    space: tasks.Workspace

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order_by: Sequence[str],
        workspace: tasks.Workspace,
        block_bytes: int,
    ) -> TextBlocks:
        """Build blocks, keeping the first row per ``text`` by ``order_by`` (nulls last). Texts must not be null.

        Rows are deduplicated before the shuffle and again per batch after it, so no task buffers many duplicates.
        """
        n_bytes = df.agg(F.sum(F.octet_length("text") + _ROW_BYTES)).first()[0] or 0
        keyed_df = df.withColumn(
            "block", F.pmod(F.xxhash64("text"), n_bytes // block_bytes + 1).cast("int")
        )

        def build_block(
            key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            buffer: list[pa.Table] = []
            for batch in batches:
                buffer = [
                    _deduplicate_rows(
                        pa.concat_tables([*buffer, pa.Table.from_batches([batch])]),
                        order_by,
                    )
                ]
            yield pa.record_batch(
                {
                    "block": pa.array(key),
                    "rows": [tasks.pack(buffer[0].drop_columns("block"))],
                }
            )

        deduplicated = tasks.map_tables(
            keyed_df,
            lambda tables: (_deduplicate_rows(t, order_by) for t in tables),
            keyed_df.schema,
        )
        blocks = deduplicated.groupBy("block").applyInArrow(
            build_block, "block int, rows binary"
        )
        return cls(workspace.table(blocks, "blocks"), n_bytes, workspace)

    def map(
        self, func: Callable[[Block], Iterable[tasks.Columns]], schema: str | StructType
    ) -> DataFrame:
        def process_partition(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
            for table in tables:
                for block_id, serialized_rows in zip(
                    table["block"].to_pylist(), table["rows"]
                ):
                    yield from func(
                        Block(block_id, tasks.deserialize_table(serialized_rows))
                    )

        return tasks.map_tables(self.table, process_partition, schema)

    def map_with_counts(
        self,
        key_func: Callable[[Block], np.ndarray],
        keys_per_byte: float,
        func: Callable[[Block, KeyCounts], Iterable[tasks.Columns]],
        schema: str | StructType,
    ) -> DataFrame:
        """Count 64-bit keys across all blocks, then call ``func`` on each block with the global counts of its keys.

        Counts are pre-aggregated per block, so even a hot key shuffles at most one entry per block.
        ``keys_per_byte`` is an estimate used only to size the aggregation buckets.
        """
        n_buckets = int(self.n_bytes * keys_per_byte) // _KEYS_PER_BUCKET + 1
        output_schema = tasks.arrow_schema(schema)

        def process_block(blocks: pa.Table, counts: pa.Table) -> pa.Table:
            block = Block(
                blocks["block"][0].as_py(), tasks.deserialize_table(blocks["rows"][0])
            )
            results = func(block, KeyCounts.of(counts, n_buckets))
            return pa.concat_tables(
                [
                    output_schema.empty_table(),
                    *(
                        tasks.conform_to_schema(result, output_schema)
                        for result in results
                    ),
                ]
            )

        partial_counts = self.map(
            lambda block: [_count_block_keys(block.number, key_func(block), n_buckets)],
            _COUNTS_SCHEMA,
        )
        totals = self.space.table(
            partial_counts.groupBy("bucket").applyInArrow(
                _aggregate_repeated_keys, _COUNTS_SCHEMA
            ),
            "counts",
        )
        return (
            self.table.groupBy("block")
            .cogroup(totals.groupBy("block"))
            .applyInArrow(process_block, schema)
        )


@dataclass(frozen=True)
class KeyCounts:
    """Corpus-wide occurrence counts for the keys of one block.

    Keys whose fingerprints collide (about one in 4,000) are counted together. A count is therefore never an
    underestimate, and is the same in every block.
    """

    slots: np.ndarray
    totals: np.ndarray
    buckets: int

    @classmethod
    def of(cls, counts: pa.Table, n_buckets: int) -> KeyCounts:
        counts = counts.sort_by("bucket")
        fingerprints, offsets = _unpack_uint32(counts["fingerprints"])
        bucket_ids = (
            counts["bucket"]
            .to_numpy()
            .astype(np.uint64)[arrays.offsets_to_row_indices(offsets)]
        )
        return cls(
            bucket_ids << _BUCKET_SHIFT | fingerprints,
            _unpack_uint32(counts["counts"])[0],
            n_buckets,
        )

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        found, indices = arrays.lookup_sorted(
            self.slots, _bucketed_fingerprints(keys, self.buckets)
        )
        counts = np.ones(len(keys), np.int64)
        counts[found] = self.totals[indices]
        return counts


def first_occurrences(
    values: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct value's first occurrence and the dictionary code of every row."""
    codes = pc.dictionary_encode(as_contiguous_array(values)).indices.to_numpy()
    return np.flatnonzero(arrays.is_first(np.maximum.accumulate(codes))), codes


def _deduplicate_rows(table: pa.Table, order_by: Sequence[str]) -> pa.Table:
    sort_indices = pc.sort_indices(
        table, [(name, "ascending") for name in order_by]
    ).to_numpy()
    codes = first_occurrences(table["text"])[1]
    return table.take(
        sort_indices[np.sort(np.unique(codes[sort_indices], return_index=True)[1])]
    )


def _bucketed_fingerprints(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    bucket_ids = (keys >> _BUCKET_SHIFT) * np.uint64(n_buckets) >> _BUCKET_SHIFT
    return bucket_ids << _BUCKET_SHIFT | keys & arrays.LOW_32_MASK


def _unpack_uint32(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return np.frombuffer(packed.data, np.uint32), packed.offsets // 4


def _packed(
    fingerprints: np.ndarray, counts: np.ndarray, offsets: np.ndarray
) -> dict[str, pa.Array]:
    return {
        "fingerprints": binary_array(fingerprints.astype(np.uint32), 4 * offsets),
        "counts": binary_array(
            np.minimum(counts, 2**32 - 1).astype(np.uint32), 4 * offsets
        ),
    }


def _count_block_keys(block_id: int, keys: np.ndarray, n_buckets: int) -> tasks.Columns:
    fingerprints = np.sort(_bucketed_fingerprints(keys, n_buckets))
    run_offsets = arrays.run_offsets(fingerprints)
    fingerprints = fingerprints[run_offsets[:-1]]
    bucket_offsets = arrays.run_offsets(fingerprints >> _BUCKET_SHIFT)
    return {
        "block": np.full(len(bucket_offsets) - 1, block_id),
        "bucket": (fingerprints[bucket_offsets[:-1]] >> _BUCKET_SHIFT).astype(np.int32),
        **_packed(fingerprints, np.diff(run_offsets), bucket_offsets),
    }


def _aggregate_repeated_keys(sent: pa.Table) -> pa.Table:
    """Sum the partial counts in ``sent`` and return, per block, the totals of keys that occur more than once."""
    fingerprints, offsets = _unpack_uint32(sent["fingerprints"])
    sorted_keys = np.sort(
        fingerprints.astype(np.uint64) << _BUCKET_SHIFT
        | np.arange(len(fingerprints), dtype=np.uint64)
    )
    indices = (sorted_keys & arrays.LOW_32_MASK).view(np.int64)
    run_offsets = arrays.run_offsets(sorted_keys >> _BUCKET_SHIFT)
    totals = np.empty(len(indices), np.int64)
    totals[indices] = np.repeat(
        arrays.row_sums(_unpack_uint32(sent["counts"])[0][indices], run_offsets),
        np.diff(run_offsets),
    )
    repeated_indices = np.flatnonzero(totals > 1)
    offsets = np.searchsorted(repeated_indices, offsets)
    packed_totals = _packed(
        fingerprints[repeated_indices], totals[repeated_indices], offsets
    )
    return pa.table(
        {"block": sent["block"], "bucket": sent["bucket"], **packed_totals}
    ).filter(np.diff(offsets) > 0)
