"""Range partitioning for bulk loads that shuffles rows as compressed columnar blocks.

``repartitionByRange`` computes full rows twice, once just for sampling, and shuffles them at several times their
Parquet size. This module samples only the keys, and each task shuffles its rows for a range as Parquet blocks.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this row count, the savings do not justify the Python serialization overhead.
FEWEST_PACKED_ROWS = 1_000_000
# Bytes of input a task buffers before splitting it into blocks.
BUFFER_BYTES = 48 * 2**20

_SAMPLES_PER_RANGE = 400
_MAX_SAMPLES = 200_000


def repartition_by_key_range(
    rows: DataFrame, columns: Sequence[str], rows_per_range: int, min_ranges: int = 1
) -> DataFrame | None:
    """Range-partition ``rows`` by the string ``columns``, leaving partitions unsorted. Return None for small inputs."""
    sample, estimated_rows = _sample_keys(
        rows.select(*columns), min(1.0, _SAMPLES_PER_RANGE / rows_per_range)
    )
    if estimated_rows < FEWEST_PACKED_ROWS:
        return None
    num_ranges = max(min_ranges, math.ceil(estimated_rows / rows_per_range))
    # Arrow UDFs do not accept column names that contain dots.
    aliases = {name: f"c{i}" for i, name in enumerate(rows.columns)}
    aliased_df = rows.toDF(*aliases.values())
    keys = [aliases[name] for name in columns]
    sort_options = {
        "sort_keys": [(key, "ascending") for key in keys],
        "null_placement": "at_start",
    }
    sample = sample.rename_columns(keys)
    bounds = sample.take(pc.sort_indices(sample, **sort_options)).take(
        np.arange(1, num_ranges) * len(sample) // num_ranges
    )
    buffer_bytes = BUFFER_BYTES

    def split_into_blocks(table: pa.Table) -> Iterator[pa.RecordBatch]:
        # Sort the bounds with the rows to find split offsets. The sort is stable, so equal keys stay in one range.
        bounds_and_keys = pa.concat_tables(
            [bounds.cast(table.select(keys).schema), table.select(keys)]
        ).combine_chunks()
        indices = pc.sort_indices(bounds_and_keys, **sort_options).to_numpy().astype(
            np.int64
        ) - len(bounds)
        offsets = [
            0,
            *(np.flatnonzero(indices < 0) - np.arange(len(bounds))),
            len(table),
        ]
        table = table.take(indices[indices >= 0])
        for range_id in np.flatnonzero(np.diff(offsets)):
            sink = pa.BufferOutputStream()
            range_rows = table[offsets[range_id] : offsets[range_id + 1]]
            pq.write_table(
                range_rows,
                sink,
                compression="zstd",
                write_statistics=False,
                store_schema=False,
            )
            yield pa.record_batch(
                {
                    "range": pa.array([range_id], pa.int32()),
                    "block": [sink.getvalue().to_pybytes()],
                }
            )

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, size_bytes = [], 0
        for batch in batches:
            buffer.append(batch)
            if (size_bytes := size_bytes + batch.nbytes) >= buffer_bytes:
                yield from split_into_blocks(pa.Table.from_batches(buffer))
                buffer, size_bytes = [], 0
        if buffer:
            yield from split_into_blocks(pa.Table.from_batches(buffer))

    def decode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield from pq.ParquetFile(
                    pa.BufferReader(block.as_buffer())
                ).iter_batches(use_threads=False)

    shuffled_df = aliased_df.mapInArrow(
        encode_blocks, "range int, block binary"
    ).repartitionById(num_ranges, "range")
    return shuffled_df.mapInArrow(decode_blocks, aliased_df.schema).toDF(*rows.columns)


def _sample_keys(keys_df: DataFrame, fraction: float) -> tuple[pa.Table, float]:
    """Return a random ``fraction`` of the keys, capped at ``_MAX_SAMPLES``, and the estimated total row count."""
    sampled_df = keys_df.withColumn("_draw", F.rand(0)).where(F.col("_draw") < fraction)
    sample = sampled_df.orderBy("_draw").limit(_MAX_SAMPLES).toArrow()
    if len(sample) == _MAX_SAMPLES:
        fraction = pc.max(sample["_draw"]).as_py()
    return sample.drop_columns("_draw"), len(sample) / fraction
