"""File system operations that Spark's readers and writers do not provide, and shared scratch space."""

from __future__ import annotations

import itertools
import json
import re
import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from snapshot_lake import schemas
from snapshot_lake.functions.keys import DATA_SUFFIX
from snapshot_lake.session import is_local, with_default_tuning

_MOVES_PER_BATCH = 1_000
_MOVES_AT_ONCE = 8


def _java_class(spark: SparkSession, name: str):
    return getattr(spark._jvm, name)


def _resolve(spark: SparkSession, location: str):
    path = _java_class(spark, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.exists(path)


def is_folder(spark: SparkSession, location: str) -> bool:
    file_system, path = _resolve(spark, location)
    return file_system.getFileStatus(path).isDirectory()


def list_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the entry names directly under ``folder`` in arbitrary order, or nothing if it does not exist."""
    file_system, path = _resolve(spark, folder)
    if file_system.exists(path):
        # Join the paths in the JVM to fetch them in one Py4J call instead of three per entry.
        paths = _java_class(spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            file_system.listStatus(path)
        )
        joined_paths = (
            _java_class(spark, "scala.collection.immutable.ArraySeq")
            .unsafeWrapArray(paths)
            .mkString("\0")
        )
        yield from (
            entry.rpartition("/")[2] for entry in joined_paths.split("\0") if entry
        )


def last_number(spark: SparkSession, folder: str, prefix: str = "") -> int:
    """Return the highest ``numbered_folder`` sequence number under ``folder``, or 0 if there is none."""
    file_system, pattern = _resolve(spark, f"{literal_path(folder)}/{prefix}[0-9]*")
    entries = file_system.globStatus(pattern)
    return int(entries[-1].getPath().getName().removeprefix(prefix)) if entries else 0


def numbered_folder(folder: str, number: int, prefix: str = "") -> str:
    """Return a numbered subdirectory path, zero-padded so that names sort in numeric order."""
    return f"{folder}/{prefix}{number:09}"


def next_folder(spark: SparkSession, folder: str, prefix: str = "") -> str:
    return numbered_folder(folder, last_number(spark, folder, prefix) + 1, prefix)


def holds_data(spark: SparkSession, folder: str) -> bool:
    """Return True if ``folder`` directly contains a non-hidden Parquet file."""
    return any(
        name.endswith(DATA_SUFFIX) and not name.startswith(("_", "."))
        for name in list_names(spark, folder)
    )


def list_files(spark: SparkSession, folders: Sequence[str], *facts: str) -> DataFrame:
    """Return the ``path`` of each non-hidden Parquet file under ``folders``, without opening any file.

    Large listings run as Spark tasks. ``facts`` selects extra metadata columns: ``length`` and ``modificationTime``.
    """
    reader = spark.read.format("binaryFile").schema(schemas.BINARY_FILES)
    reader = reader.options(
        recursiveFileLookup=True,
        pathGlobFilter=f"*{DATA_SUFFIX}",
        ignoreMissingFiles=True,
    )
    with with_default_tuning(spark):
        files_df = reader.load([literal_path(folder) for folder in folders])
    return files_df.select("path", *facts).coalesce(
        spark.sparkContext.defaultParallelism
    )


def literal_path(location: str) -> str:
    """Escape glob characters in ``location`` so that Spark's readers treat it as a literal path."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def batches(items: Iterable, size: int) -> Iterator[list]:
    items = iter(items)
    while batch := list(itertools.islice(items, size)):
        yield batch


def move_all(spark: SparkSession, moves: Iterable[tuple[str, str]]) -> None:
    """Rename files or directories concurrently within one file system. The targets must not already exist."""
    path_class = _java_class(spark, "org.apache.hadoop.fs.Path")

    def move(file_system, source: str, target: str) -> None:
        if not file_system.rename(path_class(source), path_class(target)):
            raise OSError(f"Could not move {source} to {target}.")

    with ThreadPoolExecutor(_MOVES_AT_ONCE) as pool:
        for batch in batches(moves, _MOVES_PER_BATCH):
            sources, targets = zip(*batch)
            file_system, _ = _resolve(spark, sources[0])
            for parent_dir in {target.rpartition("/")[0] for target in targets}:
                file_system.mkdirs(path_class(parent_dir))
            list(pool.map(move, itertools.repeat(file_system), sources, targets))


def make_folder(spark: SparkSession, folder: str) -> None:
    file_system, path = _resolve(spark, folder)
    file_system.mkdirs(path)


def write_bytes(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Write a small file, or an empty marker file if ``content`` is omitted."""
    file_system, path = _resolve(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(content)
    finally:
        stream.close()


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small file as UTF-8 text."""
    file_system, path = _resolve(spark, location)
    stream = file_system.open(path)
    try:
        return stream.readAllBytes().decode()
    finally:
        stream.close()


def write_json(spark: SparkSession, location: str, value: object) -> None:
    write_bytes(spark, location, json.dumps(value).encode())


def read_json(spark: SparkSession, location: str) -> dict | list | None:
    """Read a file written by ``write_json``. Return None if it is missing or only partially written."""
    try:
        return (
            json.loads(read_text(spark, location)) if exists(spark, location) else None
        )
    except json.JSONDecodeError:
        return None


def qualify(spark: SparkSession, location: str) -> str:
    """Return ``location`` as a fully qualified path, including its scheme."""
    file_system, path = _resolve(spark, location)
    return file_system.makeQualified(path).toString()


def mounted_path(spark: SparkSession, location: str) -> str | None:
    """Return the local OS path for ``location``, or None if it is only accessible through Hadoop."""
    file_system, path = _resolve(spark, location)
    uri = file_system.makeQualified(path).toUri()
    return uri.getPath() if uri.getScheme() == "file" else None


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Create a temporary directory under ``parent`` and delete it when the block succeeds.

    On failure the directory is kept so that the next run can recover its contents.
    """
    temp_dir = f"{parent}/{uuid.uuid4().hex}"
    file_system, path = _resolve(spark, temp_dir)
    file_system.mkdirs(path)
    yield temp_dir
    file_system.delete(path, True)


def scratch_root(spark: SparkSession) -> str:
    """The folder that all executors share, named by ``spark.checkpoint.dir``."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_local(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach."
            )
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="snapshot-lake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{scratch_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, location: str) -> DataFrame:
    """Truncate lineage by writing ``rows`` to Parquet and reading them back.

    The result survives executor loss and gives the optimizer accurate size statistics.
    """
    rows.write.mode("overwrite").parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
