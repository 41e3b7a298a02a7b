"""Read downloads that are too large for a single task as parallel byte-range splits.

A task cannot know how many lines precede its split, so it numbers its lines locally. A running total of the splits'
line counts, ordered by offset, then gives file-level line numbers, which identify the header and footer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.functions.keys import path_from_uri
from snapshot_lake.functions.text import try_decode
from snapshot_lake.operators.skew import join_summary


def read_lines(
    files_df: DataFrame, charsets: Sequence[str], staging_dir: str
) -> DataFrame:
    """Return one row per line of each file at ``path``: the input columns, ``line_no``, ``line_count`` and ``line``.

    Lines end in CRLF, LF or CR. They are decoded with the first charset valid for the whole file, or are null if there
    is none. A byte-order mark is dropped. ``spark.sql.files.maxPartitionBytes`` limits the split size, and a task holds
    one line at a time. Each file is read once and materialized in ``staging_dir``, which must outlive the result.
    """
    paths = [
        storage.literal_path(path) for (path,) in files_df.select("path").collect()
    ]
    scan_df = files_df.sparkSession.read.text(paths, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("uri"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("row"),
        F.col("value").cast("binary").alias("bytes"),
    )
    lines_df = storage.materialize(scan_df, f"{staging_dir}/lines")

    decoded_columns = [try_decode(F.col("bytes"), charset) for charset in charsets]
    decode_error_counts = [
        F.count_if(text.isNull()).alias(f"misfits_{i}")
        for i, text in enumerate(decoded_columns)
    ]
    split_stats_df = lines_df.groupBy("uri", "offset").agg(
        F.count("*").alias("size"), F.max("row").alias("last"), *decode_error_counts
    )
    file_window = Window.partitionBy("uri")
    valid_charset_indices = [
        F.when(F.sum(f"misfits_{i}").over(file_window) == 0, i)
        for i in range(len(charsets))
    ]
    splits_df = split_stats_df.select(
        "uri",
        "offset",
        path_from_uri(F.col("uri")).alias("path"),
        (F.sum("size").over(file_window.orderBy("offset")) - F.col("last")).alias(
            "shift"
        ),
        F.sum("size").over(file_window).alias("line_count"),
        F.coalesce(*valid_charset_indices).alias("charset"),
    )
    splits_df = storage.materialize(
        splits_df.join(files_df, "path"), f"{staging_dir}/ranges"
    )
    line = F.coalesce(
        *(F.when(F.col("charset") == i, text) for i, text in enumerate(decoded_columns))
    )
    line_no = F.col("row") + F.col("shift")
    joined_df = join_summary(lines_df, splits_df, ["uri", "offset"])
    return joined_df.select(
        *files_df.columns, line_no.alias("line_no"), "line_count", line.alias("line")
    )
