"""Build storage keys and extract partition dates and directories from them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshot_lake.functions.dates import to_partition_value

# A new object triggers the refine job only if its key has this prefix and suffix.
RAW_PREFIX = "raw/"
DATA_SUFFIX = ".parquet"


def extract_or_null(text: Column, pattern: str) -> Column:
    """Extract the first capture group, or return null if the pattern does not match."""
    return F.get(F.regexp_extract_all(text, F.lit(pattern), 1), 0)


def snapshot_key(index: Column, date: Column) -> Column:
    """``raw/dt_particao=yyyyMMdd/INDEX_yyyy-MM-dd.parquet``, the name of one index's file for one day."""
    return F.concat(
        F.lit(f"{RAW_PREFIX}dt_particao="),
        to_partition_value(date),
        F.lit("/"),
        index,
        F.lit("_"),
        date.cast("string"),
        F.lit(DATA_SUFFIX),
    )


def index_from_file_name(name: Column) -> Column:
    """Extract the index code from a snapshot file name."""
    return extract_or_null(name, r"\A(.+)_[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet\z")


def partition_from_path(path: Column) -> Column:
    """Extract the last numeric ``dt_particao=`` partition value from a path, or return null."""
    return extract_or_null(path, r"(?s)\A(?:.*/)?dt_particao=([0-9]+)/")


def extract_partition_value(key: Column) -> Column:
    """Extract the unvalidated partition value from a key directly under a raw date partition, or return null."""
    return extract_or_null(key, rf"\A{RAW_PREFIX}dt_particao=([^/]+)/[^/]*\z")


def folder_of(key: Column) -> Column:
    """Return the key prefix up to and including the last slash."""
    return F.left(key, F.length(key) - F.length(F.substring_index(key, "/", -1)))


def is_data_file(key: Column) -> Column:
    """Return whether the key is a Parquet file visible to scans, which skip names starting with ``_`` or a dot."""
    is_hidden = (
        key.startswith("_")
        | key.startswith(".")
        | key.contains("/_")
        | key.contains("/.")
    )
    return key.endswith(DATA_SUFFIX) & ~is_hidden


def triggers_refine(key: Column) -> Column:
    """Return whether a new object with this key should trigger the refine job; false for a null key."""
    return key.isNotNull() & key.startswith(RAW_PREFIX) & key.endswith(DATA_SUFFIX)


def percent_decode(text: Column) -> Column:
    """Percent-decode a URI or partition directory name, preserving plus signs."""
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def path_from_uri(uri: Column) -> Column:
    """Convert a URI to the path format used in file listings."""
    return F.regexp_replace(percent_decode(uri), r"\A([^:/]+):///", "$1:/")


def source_file() -> Column:
    """Return each row's source file path. Unlike ``input_file_name()``, this allows predicate pushdown."""
    return path_from_uri(F.col("_metadata.file_path"))
