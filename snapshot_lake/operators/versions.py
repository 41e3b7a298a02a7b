"""Version history of raw files, built from the rows returned by ``RawZone.versions``.

Each upload is a version. Ingested files have no upload ID, so each download is a version, ordered by download time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.operators.skew import join_summary

KEPT = "kept"
REVERTED = "reverted"
REMOVED = "removed"


def _version() -> Column:
    downloaded_at = F.when(F.col("upload_id").isNull(), F.col("uploaded_at"))
    return F.struct(
        "upload_id", downloaded_at.alias("downloaded_at"), "download_path"
    ).alias("version")


def list_versions(rows: DataFrame) -> DataFrame:
    """Return one row per key and version, with its creation time (``made_at``) and ``row_count``.

    A restored version has multiple copies. ``replaced_by`` identifies the latest copy, and is null if that copy is
    the current one in the zone.
    """
    copies = rows.groupBy("object_key", _version(), "replaced_by").agg(
        F.min("uploaded_at").alias("made_at"), F.count("*").alias("row_count")
    )
    latest_copy = F.max(
        F.struct(
            F.col("replaced_by").isNull().alias("is_present"),
            "replaced_by",
            "row_count",
        )
    )
    versions = copies.groupBy("object_key", "version").agg(
        F.min("made_at").alias("made_at"), latest_copy.alias("copy")
    )
    return versions.select("object_key", "version", "made_at", "copy.*")


def plan_restore(versions: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Plan a point-in-time restore of each key to its highest version created before ``cutoff``.

    Returns the current version (``held``), the target ``version`` and the ``outcome`` per key. A version with no
    timestamp, such as a file with only the exchange's columns, is treated as having always existed.
    """
    is_before_cutoff = F.col("made_at").isNull() | (F.col("made_at") < cutoff)
    restore_targets = versions.groupBy("object_key").agg(
        F.max(F.when(F.col("is_present"), F.col("version"))).alias("held"),
        F.max(F.when(is_before_cutoff, F.struct("version", "replaced_by"))).alias(
            "target"
        ),
    )
    target_version = F.col("target.version")
    outcome = (
        F.when(target_version.isNull(), REMOVED)
        .when(target_version == F.col("held"), KEPT)
        .otherwise(REVERTED)
    )
    return restore_targets.select(
        "object_key", outcome.alias("outcome"), "held", "target.*"
    )


def get_version_rows(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the rows of exactly one copy of each version in ``versions``."""
    join_keys = ["object_key", "version", "replaced_by"]
    return join_summary(
        rows.select("*", _version()),
        versions.select(*join_keys),
        join_keys,
        "left_semi",
    ).drop(*join_keys[1:])
