"""Line-based versions of the ``landing`` operators, for files read as numbered lines (``sources.large_files``).

Lines are parsed within their input partitions, and only a few aggregates per file are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.functions.numbers import decimal_comma
from snapshot_lake.operators import landing


def is_record_line(file_format: FileFormat) -> Column:
    """Return a predicate matching the non-empty lines between a file's header and footer."""
    last_body_line_no = F.col("line_count") - file_format.footer_lines
    return F.col("line_no").between(file_format.header_lines + 1, last_body_line_no) & (
        F.col("line") != ""
    )


def scan_records(
    lines: DataFrame, file_format: FileFormat = EXCHANGE_FORMAT
) -> DataFrame:
    """Parse lines into one row per record: the file's columns, ``line_no`` and the five fields as strings."""
    return landing.with_fields(
        lines.where(is_record_line(file_format)), file_format
    ).drop("line", "line_count")


def check_files(
    lines: DataFrame, file_format: FileFormat = EXCHANGE_FORMAT, sample_size: int = 0
) -> DataFrame:
    """Validate files like ``landing.check_files``, omitting ``odd_classes`` and ``content`` as too large for one row."""
    weight = F.col("part_percent")
    is_record = is_record_line(file_format)
    has_invalid_weight = is_record & weight.isNotNull() & decimal_comma(weight).isNull()
    lines_by_file = landing.with_fields(lines, file_format).groupBy(
        *lines.drop("line_no", "line_count", "line").columns
    )
    file_stats = lines_by_file.agg(
        F.when(F.count("line") > 0, F.count_if(is_record)).alias("record_count"),
        file_format.digest(F.bit_xor(F.xxhash64("line_no", "line"))),
        F.min(F.when(has_invalid_weight, F.col("line_no"))).alias("line_no"),
    )
    invalid_lines = (
        landing.with_fields(lines, file_format)
        .where(has_invalid_weight)
        .select("path", "line_no", weight.alias("bad_value"))
    )
    checked_files = file_stats.join(
        invalid_lines, ["path", "line_no"], "left"
    ).withColumns(
        {
            "status": landing.file_status(
                F.col("record_count"), F.col("line_no").isNotNull()
            ),
            "bad_line": F.col("line_no").try_cast("int"),
        }
    )
    if sample_size:
        first_records = _collect_first_lines(
            lines.where(is_record), sample_size, "first_records"
        )
        files_with_samples = checked_files.join(
            _collect_first_lines(lines, sample_size, "first_lines"), "path", "left"
        ).join(first_records, "path", "left")
        checked_files = files_with_samples.withColumn(
            "first_records", F.concat_ws("\n", "first_records")
        )
    return checked_files.drop("line_no")


def _collect_first_lines(
    lines: DataFrame, num_lines: int, output_column: str
) -> DataFrame:
    """Collect the first ``num_lines`` lines per file into an array. The rank filter prunes rows before the shuffle."""
    rank = F.row_number().over(Window.partitionBy("path").orderBy("line_no"))
    first_lines = (
        lines.dropna(subset="line")
        .withColumn("rank", rank)
        .where(F.col("rank") <= num_lines)
    )
    return first_lines.groupBy("path").agg(
        F.sort_array(F.collect_list(F.struct("rank", "line")))["line"].alias(
            output_column
        )
    )
