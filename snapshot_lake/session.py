"""Spark sessions tuned for a data lake with many small partitions."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

_OPTIONS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Every micro-batch runs the same few hundred stages. To compile their generated code only once, the cache must
    # hold them all and the stream's cloned session must not use a separate class loader.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every column expression would double the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_SMALL_SPLITS = {
    # A holdings row is about 20 times larger in memory than in Parquet.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.files.openCostInBytes": "64k",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` determines it."""
    builder = SparkSession.builder.appName("snapshot-lake")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_OPTIONS, **(settings or {})}).getOrCreate()
    for key, value in _missing_defaults(spark).items():
        spark.conf.set(key, value)
    return spark


def is_local(spark: SparkSession) -> bool:
    """Return True if Spark is running in single-process local mode."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous session config on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def with_default_tuning(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily apply tuning defaults that an externally created session has not set. Affects performance only."""
    return overridden(spark, _missing_defaults(spark))


@contextmanager
def in_small_splits(spark: SparkSession) -> Iterator[None]:
    """Apply ``with_default_tuning`` plus small input splits, so a task can sort in memory or open many small files."""
    split_defaults = {
        key: value
        for key, value in _SMALL_SPLITS.items()
        if spark.conf.get(key, None) is None
    }
    with with_default_tuning(spark), overridden(spark, split_defaults):
        yield


def _missing_defaults(spark: SparkSession) -> dict[str, str]:
    cores = spark.sparkContext.defaultParallelism
    defaults = {
        # AQE can coalesce shuffle partitions, but cannot add more or coalesce streaming state partitions.
        "spark.sql.shuffle.partitions": (
            cores if is_local(spark) else max(200, 2 * cores)
        ),
        # Otherwise Spark launches one listing task per directory.
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": max(16, 2 * cores),
        # Registering partitions only requires their directories, not per-partition file counts.
        "spark.sql.hive.gatherFastStats": "false",
        # Partitioned writes have per-file overhead, so even small ones benefit from using every core.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
        # These streams never evict state, so it would eventually outgrow the executor heaps.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    }
    return {
        key: str(value)
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
