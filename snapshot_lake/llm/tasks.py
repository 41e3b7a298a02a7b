"""Helpers for running numpy code in Spark tasks with bounded memory and materializing intermediate tables."""

from __future__ import annotations

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import snapshot_lake
from snapshot_lake import storage
from snapshot_lake.llm import arrays
from snapshot_lake.llm.texts import as_contiguous_array
from snapshot_lake.session import overridden

Columns = Mapping[str, object]

CHUNK_BYTES = 1 << 20
_CHUNK_ROWS = 4096
_ARCHIVE = "snapshot_lake.zip"
_STEP_SPARK_CONF = {
    # Shuffle files are never reused once a step is materialized, so delete them without waiting for garbage collection.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20),
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers so they can import it without having it installed."""
    sc = spark.sparkContext
    package_dir = Path(snapshot_lake.__file__).parent
    if package_dir.is_dir() and not any(
        name.endswith(_ARCHIVE) for name in sc.listFiles
    ):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", strict_timestamps=False) as archive:
            for path in sorted(package_dir.rglob("*.py")):
                archive.write(path, path.relative_to(package_dir.parent))
        archive_path = f"{storage.scratch_folder(spark, 'code')}/{_ARCHIVE}"
        storage.write_bytes(spark, archive_path, buffer.getvalue())
        sc.addPyFile(storage.qualify(spark, archive_path))


class Workspace:
    """Materializes intermediate tables in shared storage to truncate lineage and survive executor loss."""

    def __init__(self, folder: str) -> None:
        self._folder = folder

    def location(self, name: str) -> str:
        return f"{self._folder}/{name}-{uuid.uuid4().hex[:8]}"

    def table(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` as a temporary table that is deleted with the workspace."""
        return storage.materialize(df, self.location(name))

    def result(self, df: DataFrame, name: str) -> DataFrame:
        """Materialize ``df`` outside the workspace so it remains available after cleanup."""
        return storage.materialize(df, storage.scratch_folder(df.sparkSession, name))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Workspace]:
    """Create a workspace for one operator's intermediate tables and delete it on success."""
    with overridden(spark, _STEP_SPARK_CONF), storage.own_folder(
        spark, storage.scratch_root(spark)
    ) as folder:
        yield Workspace(folder)


def text_digest(text_col: str = "text") -> Column:
    """Return the binary SHA-256 digest of a text column, treating null as an empty string."""
    return F.unhex(F.sha2(F.coalesce(text_col, F.lit("")), 256))


def iter_chunks(
    table: pa.Table | pa.RecordBatch, column: str = "text"
) -> Iterator[pa.Table | pa.RecordBatch]:
    """Yield consecutive slices bounded by row count and by the byte size of ``column``. Rows are never split."""
    sizes = pc.binary_length(table[column]).fill_null(0).to_numpy()
    for row_slice in arrays.bounded_slices(
        sizes + CHUNK_BYTES // _CHUNK_ROWS, CHUNK_BYTES
    ):
        yield table[row_slice]


def iter_group_chunks(
    table: pa.Table, offsets: np.ndarray, column: str
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Like :func:`iter_chunks`, but never split a group. Yield each slice with its group offsets."""
    sizes = pc.binary_length(table[column]).to_numpy() + CHUNK_BYTES // _CHUNK_ROWS
    for group_slice in arrays.bounded_slices(
        arrays.row_sums(sizes, offsets), CHUNK_BYTES
    ):
        bounds = offsets[group_slice.start : group_slice.stop + 1]
        yield table[bounds[0] : bounds[-1]], bounds - bounds[0]


def arrow_schema(schema: str | StructType) -> pa.Schema:
    return to_arrow_schema(
        StructType.fromDDL(schema) if isinstance(schema, str) else schema
    )


def conform_to_schema(columns: Columns | pa.Table, schema: pa.Schema) -> pa.Table:
    """Build a table that matches ``schema`` exactly from lists, numpy arrays or Arrow arrays."""

    def to_arrow_array(values, dtype: pa.DataType) -> pa.Array:
        return (
            as_contiguous_array(values).cast(dtype)
            if isinstance(values, pa.Array | pa.ChunkedArray)
            else pa.array(values, dtype)
        )

    return pa.Table.from_arrays(
        [to_arrow_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def map_tables(
    df: DataFrame,
    func: Callable[[Iterator[pa.Table]], Iterable[Columns]],
    schema: str | StructType,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, casting the named columns it yields to ``schema``."""
    ship_package(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            pa.Table.from_batches([batch]) for batch in batches if batch.num_rows
        ):
            yield from conform_to_schema(columns, output_schema).to_batches()

    return df.mapInArrow(process_batches, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.Table, np.ndarray], Iterable[Columns]],
    schema: str | StructType,
    order: Sequence[str | Column] = (),
) -> DataFrame:
    """Apply ``func(table, offsets)`` to batches of complete, sorted groups. Keys must be non-null integers.

    The caller must bound the group size. Unlike ``applyInArrow``, this has negligible per-group overhead.
    """

    def process_groups(tables: Iterator[pa.Table]) -> Iterator[Columns]:
        pending = None
        for table in tables:
            pending = table if pending is None else pa.concat_tables([pending, table])
            offsets = arrays.run_offsets(*(pending[key].to_numpy() for key in keys))
            if len(offsets) > 2:
                yield from func(pending[: offsets[-2]].combine_chunks(), offsets[:-1])
                pending = pending[offsets[-2] :]
        if pending is not None:
            yield from func(pending.combine_chunks(), np.array([0, len(pending)]))

    return map_tables(
        df.repartition(*keys).sortWithinPartitions(*keys, *order),
        process_groups,
        schema,
    )


def with_computed_columns(
    docs: DataFrame,
    func: Callable[[pa.Table], Columns],
    schema: str | StructType,
    **inputs: Column,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``func`` to chunks of ``text`` and any additional ``inputs``."""
    ship_package(docs.sparkSession)
    output_schema = arrow_schema(schema)
    input_names = ["text", *inputs]

    def compute_batch(*columns: pa.Array) -> pa.Array:
        results = [
            conform_to_schema(func(chunk), output_schema)
            for chunk in iter_chunks(pa.table(columns, input_names))
        ]
        return as_contiguous_array(
            pa.concat_tables([output_schema.empty_table(), *results]).to_struct_array()
        )

    # Mark the UDF nondeterministic, or Spark would push filters on its result below the projection and run it twice.
    udf_result = F.arrow_udf(compute_batch, schema).asNondeterministic()(
        F.col("text").cast("string"), *inputs.values()
    )
    struct_col = temp_column_name()
    output_cols = {name: F.col(struct_col)[name] for name in output_schema.names}
    return (
        docs.withColumn(struct_col, udf_result)
        .withColumns(output_cols)
        .drop(struct_col)
    )


def join_as_struct(
    docs: DataFrame, join_keys: Mapping[str, Column], lookup_df: DataFrame
) -> tuple[DataFrame, str]:
    """Left join ``lookup_df`` on ``join_keys`` as a single struct column. Return the result and that column's name.

    The join is null-safe, so each side gets its own shuffle and Spark can split skewed partitions.
    """
    struct_col = temp_column_name()
    key_aliases = [f"{struct_col}_{name}" for name in join_keys]
    keyed_df = docs.withColumns(dict(zip(key_aliases, join_keys.values())))
    conditions = [
        F.col(alias).eqNullSafe(F.col(struct_col)[name])
        for alias, name in zip(key_aliases, join_keys)
    ]
    return (
        keyed_df.join(
            lookup_df.select(F.struct("*").alias(struct_col)), conditions, "left"
        ).drop(*key_aliases),
        struct_col,
    )


def aside(
    docs: DataFrame, *required_cols: str
) -> tuple[DataFrame, Callable[..., DataFrame]]:
    """Temporarily rename columns to avoid collisions, exposing only ``text`` and ``required_cols`` by their own names.

    Return the renamed DataFrame and a function that restores the original columns. That function takes the
    operator's result and, optionally, the name of the result column that replaces ``text``.
    """
    alias_to_name = {
        temp_column_name(): name for name in docs.columns if name != "text"
    }
    aliases = iter(alias_to_name)
    renamed_df = docs.toDF(
        *(name if name == "text" else next(aliases) for name in docs.columns)
    )
    input_df = renamed_df.withColumns(
        {
            name: F.col(alias)
            for alias, name in alias_to_name.items()
            if name in required_cols
        }
    )

    def restore_columns(result: DataFrame, text: str = "text") -> DataFrame:
        return result.select(
            *(text if name == "text" else name for name in renamed_df.columns)
        ).toDF(*docs.columns)

    return input_df, restore_columns


def temp_column_name() -> str:
    """Generate a unique temporary column name that avoids collisions with input columns."""
    return f"_{uuid.uuid4().hex[:12]}"


def pack(table: pa.Table) -> bytes:
    """Serialize a table to a zstd-compressed Arrow IPC stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, table.schema, options=options) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def deserialize_table(payload: pa.Scalar) -> pa.Table:
    return pa.ipc.open_stream(
        payload.as_buffer(), options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_all()
