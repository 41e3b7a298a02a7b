"""Write large numbers of small Parquet files to a mounted file system.

On such file systems, Hadoop spawns a process per file and directory to set permissions, and the Spark driver then
commits the files serially. Both cost far more than writing a small file. Instead, tasks stage the files with Arrow,
and once all are written, tasks also rename them to their final paths.
"""

from __future__ import annotations

import itertools
import os
import uuid
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from snapshot_lake import storage
from snapshot_lake.schemas import quote_name

_MOVES_SCHEMA = "draft string, path string"
_MOVES_PER_BATCH = 1_000


def write_small_files(
    df: DataFrame,
    location: str,
    partition_by: Sequence[str],
    build_path: Callable[..., str],
    rows_per_file: int = 2**62,
) -> None:
    """Write new files under ``location`` for each task and ``partition_by`` key, omitting the key columns.

    ``build_path`` maps the key values to a relative file path. It runs on executors, which may not have this package.
    If the job fails while staging, no files are committed.
    """
    spark = df.sparkSession
    num_keys = len(partition_by)
    data_columns = [name for name in df.columns if name not in partition_by]
    # Arrow UDFs do not accept column names that contain dots.
    aliased_df = df.select(*map(quote_name, [*partition_by, *data_columns])).toDF(
        *(f"_{i}" for i in range(len(df.columns)))
    )
    root = storage.mounted_path(spark, location)

    def split_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        """Yield ``((key, file index within key), chunk)`` pairs, splitting batches at key and file boundaries."""
        previous_key, row_count = None, 0
        for batch in filter(len, batches):
            key_arrays, data = batch.columns[:num_keys], pa.RecordBatch.from_arrays(
                batch.columns[num_keys:], data_columns
            )
            codes = np.stack(
                [
                    array.dictionary_encode(null_encoding="encode").indices.to_numpy()
                    for array in key_arrays
                ]
            )
            starts = np.flatnonzero(np.diff(codes, prepend=-1).any(axis=0)).tolist()
            keys = zip(*(array.take(starts).to_pylist() for array in key_arrays))
            for key, start, end in zip(keys, starts, [*starts[1:], len(batch)]):
                previous_key, row_count = key, row_count if key == previous_key else 0
                while size := min(
                    end - start, rows_per_file - row_count % rows_per_file
                ):
                    yield (key, row_count // rows_per_file), data.slice(start, size)
                    start, row_count = start + size, row_count + size

    def write_staged_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[dict[str, str]]:
        # Each task attempt has its own directory, and only files reported by a committed attempt are moved.
        os.mkdir(attempt_dir := f"{local_staging_dir}/{uuid.uuid4().hex}")
        for file_index, ((key, _), group) in enumerate(
            itertools.groupby(split_batches(batches), lambda item: item[0])
        ):
            staged_path, (_, first_chunk) = f"{attempt_dir}/{file_index}", next(group)
            with pa.OSFile(staged_path, "wb") as sink, pq.ParquetWriter(
                sink, first_chunk.schema, store_schema=False
            ) as writer:
                for _, chunk in itertools.chain([(key, first_chunk)], group):
                    writer.write_batch(chunk)
            yield {"draft": staged_path, "path": f"{root}/{build_path(*key)}"}

    def stage_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        moves = write_staged_files(batches)
        while batch := list(itertools.islice(moves, _MOVES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch)

    def commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source, target in zip(*batch.to_pydict().values()):
                os.makedirs(os.path.dirname(target), exist_ok=True)
                try:
                    os.rename(source, target)
                except FileNotFoundError:
                    # Another attempt of this task may have already moved the file.
                    if not os.path.exists(target):
                        raise
        yield from ()

    with storage.own_folder(spark, f"{location}/_drafts") as staging_dir:
        local_staging_dir = storage.mounted_path(spark, staging_dir)
        moves_df = aliased_df.sortWithinPartitions(
            *aliased_df.columns[:num_keys]
        ).mapInArrow(stage_partition, _MOVES_SCHEMA)
        storage.materialize(moves_df, f"{staging_dir}/moves").mapInArrow(
            commit_files, _MOVES_SCHEMA
        ).collect()
