"""Readers for Parquet files outside a managed zone, and for quoted CSV."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake import storage
from snapshot_lake.functions.keys import DATA_SUFFIX, source_file

_URI_SCHEME_PATTERN = r"\A[A-Za-z][A-Za-z0-9+.-]*:/+"


def read_parquet_file(spark: SparkSession, location: str, file_name: str) -> DataFrame:
    """Read a single Parquet file under ``location`` without inferring partition columns."""
    return spark.read.parquet(f"{location.rstrip('/')}/{file_name}")


def read_parquet_tree(
    spark: SparkSession,
    roots: Sequence[str],
    schema: StructType,
    exclusions: Sequence[str] = (),
) -> DataFrame:
    """Recursively read all Parquet files under ``roots``, adding each row's file path as ``source_file``.

    Each exclusion is a file or directory path in which ``*`` matches any text. Excluded files
    are pruned from the listing and never opened.
    """
    reader = spark.read.schema(schema).options(
        recursiveFileLookup=True, pathGlobFilter=f"*{DATA_SUFFIX}"
    )
    df = reader.parquet(*roots).withColumn("source_file", source_file())
    for exclusion in exclusions:
        literals = re.sub(
            _URI_SCHEME_PATTERN, "", storage.qualify(spark, exclusion)
        ).split("*")
        pattern = (
            _URI_SCHEME_PATTERN
            + ".*".join(rf"\Q{literal}\E" for literal in literals)
            + r"(?:/|\z)"
        )
        df = df.where(~F.col("source_file").rlike(pattern))
    return df


def read_quoted_csv(
    spark: SparkSession, location: str, schema: StructType | None = None
) -> DataFrame:
    """Read CSV in the format produced by ``write_quoted_csv``. Without a schema, types are inferred."""
    reader = spark.read.options(
        header=True, escape='"', multiLine=True, mode="FAILFAST"
    )
    if schema is None:
        return reader.option("inferSchema", True).csv(location)
    # An explicit lineSep stops the parser from normalising line breaks inside fields.
    return reader.schema(schema).option("lineSep", "\n").csv(location)
