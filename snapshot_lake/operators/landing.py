"""Validate and parse downloaded files, and select the latest valid file for each snapshot.

Each download is one row (``schemas.DOWNLOADS``), so parallelism scales with the number of files. Large files are also
split into line blocks that are parsed in parallel. For files too large for a single task, see ``landing_lines``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.functions import text
from snapshot_lake.functions.classes import (
    class_by_prefix,
    class_by_word,
    class_word,
    is_share_class,
    parse_share_class,
)
from snapshot_lake.functions.dates import to_partition_value
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.functions.keys import snapshot_key
from snapshot_lake.functions.numbers import decimal_comma
from snapshot_lake.operators.skew import join_summary
from snapshot_lake.schemas import DATE, HOLDING_FIELDS, SNAPSHOT_KEY

# Suffixes that browsers give to a download that is still in progress.
UNFINISHED_SUFFIXES = (".crdownload", ".tmp", ".part")

SOUND, VANISHED = "sound", "vanished"
REJECTED_STATUSES = (VANISHED, "undecodable", "no_records", "bad_weight")

LARGE_FILE_BYTES = 4 * 2**20
LINES_PER_BLOCK = 20_000


def is_unfinished() -> Column:
    path = F.col("path")
    return F.greatest(*[path.endswith(suffix) for suffix in UNFINISHED_SUFFIXES])


def _is_finished() -> Column:
    return ~is_unfinished() & (F.col("size_bytes") > 0)


def _date_partition() -> Column:
    return to_partition_value(F.col("snapshot_date")).alias(DATE)


def filter_finished_files(downloads: DataFrame) -> DataFrame:
    """Return non-empty downloads without a temporary suffix."""
    return downloads.where(_is_finished())


def split_by_size(downloads: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split downloads into (regular, oversized), where oversized files are finished but too large to load content for."""
    is_large = (
        F.col("content").isNull() & F.col("size_bytes").isNotNull() & _is_finished()
    )
    return downloads.where(~is_large), downloads.where(is_large).drop("content")


def decode_files(downloads: DataFrame, charsets: Sequence[str]) -> DataFrame:
    """Decode each finished file with the first valid charset and flag files that Latin-1 would garble."""
    content = F.col("content")
    decoded = filter_finished_files(downloads).withColumn(
        "decoding", text.decode_with_fallback(content, charsets)
    )
    return decoded.select(
        "path",
        "decoding.charset",
        F.col("decoding.text").alias("decoded"),
        (F.col("decoding.text") != text.decode_latin1(content)).alias(
            "garbled_by_default"
        ),
    )


def preview_lines(
    downloads: DataFrame, num_lines: int = 5, file_format: FileFormat = EXCHANGE_FORMAT
) -> DataFrame:
    """Return the first ``num_lines`` lines of each finished file, unparsed."""
    first_lines = text.first_lines(file_format.lines(F.col("content")), num_lines)
    lines = filter_finished_files(downloads).select(
        "path", F.posexplode(first_lines).alias("position", "line_text")
    )
    return lines.select("path", (F.col("position") + 1).alias("line_no"), "line_text")


def _split_into_line_blocks(files: DataFrame, file_format: FileFormat) -> DataFrame:
    """Replace each file's content with one ``block`` of body lines per ``offset``. Most files fit in one block."""
    body, offset = F.col("body"), F.col("offset")
    return (
        files.withColumn("lines", file_format.lines(F.col("content")))
        .withColumn("body", F.split(file_format.body(F.col("lines")), "\n"))
        .withColumn(
            "offset",
            F.explode(
                F.sequence(F.lit(0), F.array_size(body) - 1, F.lit(LINES_PER_BLOCK))
            ),
        )
        .withColumn("block", F.slice(body, offset + 1, LINES_PER_BLOCK))
        .drop("content", "lines", "body")
    )


def with_fields(lines: DataFrame, file_format: FileFormat) -> DataFrame:
    """Add the first five fields of each ``line`` as columns, parsed by position."""
    values = {
        name: file_format.value(F.get("fields", position))
        for position, name in enumerate(HOLDING_FIELDS)
    }
    split_lines = lines.withColumn(
        "fields", text.split_fields(F.col("line"), file_format.separator)
    )
    return split_lines.withColumns(values).drop("fields")


def _parse_blocks(blocks: DataFrame, file_format: FileFormat) -> DataFrame:
    """Explode blocks into one row per non-empty line, with its line number and parsed fields."""
    line_no = file_format.header_lines + F.col("offset") + F.col("position") + 1
    lines = blocks.select(
        "*", F.posexplode_outer("block").alias("position", "line")
    ).where(F.col("line") != "")
    file_columns = blocks.drop("offset", "block").columns
    return with_fields(lines, file_format).select(
        *file_columns, line_no.alias("line_no"), *HOLDING_FIELDS
    )


def scan_records(
    downloads: DataFrame, file_format: FileFormat = EXCHANGE_FORMAT
) -> DataFrame:
    """Parse finished files into one row per record: the file's columns, ``line_no`` and the five fields as strings.

    Only large files are shuffled.
    """
    blocks = _split_into_line_blocks(filter_finished_files(downloads), file_format)
    is_large = F.col("size_bytes") > LARGE_FILE_BYTES
    return _parse_blocks(
        blocks.where(~is_large).union(blocks.where(is_large).hint("rebalance")),
        file_format,
    )


def file_status(record_count: Column, has_invalid_weight: Column) -> Column:
    """Return the first matching status: unfinished, vanished, empty, undecodable, no_records, bad_weight or sound.

    A download with a null size is ``vanished``. A single invalid weight rejects the whole file.
    """
    return (
        F.when(is_unfinished(), "unfinished")
        .when(F.col("size_bytes").isNull(), VANISHED)
        .when(~_is_finished(), "empty")
        .when(record_count.isNull(), "undecodable")
        .when(record_count == 0, "no_records")
        .when(has_invalid_weight, "bad_weight")
        .otherwise(SOUND)
    )


def check_files(
    downloads: DataFrame,
    file_format: FileFormat = EXCHANGE_FORMAT,
    sample_size: int = 0,
) -> DataFrame:
    """Validate each download independently using regexes and return one summary row per file with its ``file_status``.

    ``odd_classes`` holds the class field of each record with an unrecognized share class. Only rejected files retain
    ``content``. If ``sample_size`` is set, that many leading lines and records are included for ``build_file_log``.
    """
    body = F.col("body")
    bad_weight_pattern = file_format.bad_weight_pattern()
    record_count = F.col("record_count")
    bad_position = F.col("bad_at")
    status = file_status(record_count, bad_position > 0)
    bad_line_no = file_format.header_lines + text.count_lines(
        F.left(body, bad_position - 1)
    )
    bad_field = F.call_function("regexp_extract", body, bad_weight_pattern, F.lit(1))
    sample_columns = [
        text.first_lines(F.col("lines"), sample_size).alias("first_lines"),
        F.regexp_extract(body, rf"\A(?:\n*+[^\n]++){{0,{sample_size}}}", 0).alias(
            "first_records"
        ),
    ]
    return (
        downloads.withColumn(
            "lines", F.when(_is_finished(), file_format.lines(F.col("content")))
        )
        .withColumn("body", file_format.body(F.col("lines")))
        .withColumn(
            "record_count",
            F.array_size(F.regexp_extract_all(body, F.lit(r"(?dm)^."), 0)),
        )
        .withColumn("bad_at", F.regexp_instr(body, bad_weight_pattern))
        .withColumn("status", status)
        .select(
            *downloads.drop("content").columns,
            "status",
            record_count.cast("bigint"),
            file_format.digest(F.col("content")),
            F.when(bad_position > 0, bad_line_no).alias("bad_line"),
            F.when(bad_position > 0, file_format.value(bad_field)).alias("bad_value"),
            F.regexp_extract_all(body, file_format.odd_class_pattern(), 1).alias(
                "odd_classes"
            ),
            F.when(F.col("status").isin(*REJECTED_STATUSES), F.col("content")).alias(
                "content"
            ),
            *(sample_columns if sample_size else []),
        )
    )


def build_file_log(
    checked_files: DataFrame, file_format: FileFormat = EXCHANGE_FORMAT
) -> DataFrame:
    """Build a log entry for each finished file with its first lines, row and column counts, and first cleaned rows.

    ``checked_files`` must include samples. Files that cannot be cleaned log only lines; files without records log no rows.
    """

    def clean_record(fields: Column) -> Column:
        values = {
            name: file_format.value(F.get(fields, position))
            for position, name in enumerate(HOLDING_FIELDS)
        }
        return F.struct(*_clean_fields(values, file_format))

    is_parsable = F.col("status").isin(SOUND, "no_records")
    return filter_finished_files(checked_files).select(
        "path",
        "first_lines",
        F.when(is_parsable, F.col("record_count")).alias("row_count"),
        F.when(is_parsable, len(HOLDING_FIELDS)).alias("column_count"),
        F.when(
            is_parsable,
            F.transform(file_format.records(F.col("first_records")), clean_record),
        ).alias("first_rows"),
    )


def _clean_fields(
    values: Mapping[str, Column], file_format: FileFormat
) -> list[Column]:
    """Return the five fields in raw zone format: class and weight are parsed, while quantity remains a string."""
    cleaned = {
        "tipo": parse_share_class(values["tipo"], file_format.class_mode),
        "part_percent": decimal_comma(values["part_percent"]),
    }
    return [cleaned.get(name, values[name]).alias(name) for name in HOLDING_FIELDS]


def get_nonstandard_class_records(
    checked_files: DataFrame, file_format: FileFormat = EXCHANGE_FORMAT
) -> DataFrame:
    """Return candidate records for ``find_unexpected_classes`` without rereading the files."""
    fields = checked_files.select(
        "path", "snapshot_date", F.explode("odd_classes").alias("field")
    )
    return fields.withColumn("tipo", file_format.value(F.col("field")))


def get_rejected_files(checked_files: DataFrame) -> DataFrame:
    """Return finished files that failed validation, with their content and rejection ``reason``."""
    rejected = checked_files.where(F.col("status").isin(*REJECTED_STATUSES))
    validation_columns = (
        "record_count",
        "download_digest",
        "odd_classes",
        "first_lines",
        "first_records",
    )
    return rejected.drop(*validation_columns).withColumnRenamed("status", "reason")


def get_latest_valid_files(checked_files: DataFrame) -> DataFrame:
    """Return the most recently modified valid file for each snapshot, breaking ties by descending path."""
    latest_first_window = Window.partitionBy("indice", "snapshot_date").orderBy(
        F.desc("modified_at"), F.desc("path")
    )
    ranked = checked_files.where(F.col("status") == SOUND).withColumn(
        "rank", F.row_number().over(latest_first_window)
    )
    latest_files = ranked.where(F.col("rank") == 1)
    return latest_files.select(
        "path",
        "modified_at",
        "record_count",
        "download_digest",
        "indice",
        _date_partition(),
    )


def get_file_statuses(checked_files: DataFrame) -> DataFrame:
    """Return each checked file's metadata, snapshot key and ``status``."""
    return checked_files.select(
        "path", "size_bytes", "modified_at", "indice", _date_partition(), "status"
    )


def resolve_final_statuses(checked_files: DataFrame) -> DataFrame:
    """Return each file's final status, marking valid files as either accepted or superseded."""
    latest_files = get_latest_valid_files(checked_files).select(
        "path", F.lit(True).alias("wins")
    )
    status = (
        F.when(F.col("wins"), "accepted")
        .when(F.col("status") == SOUND, "superseded")
        .otherwise(F.col("status"))
    )
    return checked_files.join(latest_files, "path", "left").select(
        "path", status.alias("status"), "record_count", "bad_line", "bad_value"
    )


def raw_rows(
    downloads: DataFrame,
    latest_files: DataFrame,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Parse the downloads in ``latest_files`` into raw rows. Class and weight are cleaned; quantity remains a string.

    The output is clustered by date. The shuffle runs before parsing, while the lines are still compact.
    """
    files = _with_partition_and_object_key(
        downloads.join(latest_files.select("path", "download_digest"), "path")
    )
    blocks = _split_into_line_blocks(files, file_format).hint(
        "rebalance", DATE, "offset"
    )
    return _as_raw_rows(_parse_blocks(blocks, file_format), file_format)


def build_raw_rows_from_records(
    records: DataFrame,
    latest_files: DataFrame,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Build the same rows as ``raw_rows`` from already parsed records."""
    latest_records = join_summary(
        records, latest_files.select("path", "download_digest"), ["path"], "inner"
    )
    return _as_raw_rows(_with_partition_and_object_key(latest_records), file_format)


def _with_partition_and_object_key(files: DataFrame) -> DataFrame:
    return files.select(
        "*",
        _date_partition(),
        snapshot_key(F.col("indice"), F.col("snapshot_date")).alias("object_key"),
    )


def _as_raw_rows(records: DataFrame, file_format: FileFormat) -> DataFrame:
    return records.select(
        *SNAPSHOT_KEY,
        *_clean_fields({name: F.col(name) for name in HOLDING_FIELDS}, file_format),
        "object_key",
        F.col("modified_at").alias("uploaded_at"),
        F.col("path").alias("download_path"),
        "download_digest",
    )


def summarize_stored_snapshots(raw: DataFrame) -> DataFrame:
    """Return the source path, row count and total weight of each ingested snapshot."""
    return raw.groupBy(*SNAPSHOT_KEY, F.col("download_path").alias("path")).agg(
        F.count("*").alias("row_count"), F.sum("part_percent").alias("weight_sum")
    )


def find_unexpected_classes(records: DataFrame) -> DataFrame:
    """Summarize unrecognized first words of the class field. Call this before cleaning, which sets them to null."""
    class_words = records.where(F.col("tipo").isNotNull()).withColumn(
        "class_word", class_word(F.col("tipo"))
    )
    return (
        class_words.where(~is_share_class(F.col("class_word")))
        .groupBy("class_word")
        .agg(
            F.count("*").alias("record_count"),
            F.count_distinct("path").alias("file_count"),
            F.min("snapshot_date").alias("first_date"),
        )
    )


def build_class_mappings(records: DataFrame) -> DataFrame:
    """Return each distinct class string with its parsed value under each class mode and its record count."""
    class_text = F.col("class_text")
    counts = records.groupBy(F.col("tipo").alias("class_text")).agg(
        F.count("*").alias("record_count")
    )
    return counts.select(
        class_text,
        class_by_prefix(class_text).alias("prefix_class"),
        class_by_word(class_text).alias("token_class"),
        "record_count",
    )


def find_unseen_paths(downloads: DataFrame, previous_listings: DataFrame) -> DataFrame:
    """Return the paths of finished downloads absent from all previous listings, without reading file content."""
    return (
        filter_finished_files(downloads)
        .select("path")
        .join(previous_listings.select("path").distinct(), "path", "left_anti")
    )


def diff_listings(downloads: DataFrame, previous_listings: DataFrame) -> DataFrame:
    """Return paths added, changed or removed since the previous listings, ignoring unfinished downloads."""
    version_key = ["path", "size_bytes", "modified_at"]
    current_files = downloads.select(*version_key, F.lit(True).alias("present"))
    previous_files = previous_listings.select(*version_key, "listed_at")
    versions = (
        current_files.unionByName(previous_files, allowMissingColumns=True)
        .where(~is_unfinished())
        .groupBy(*version_key)
        .agg(
            F.bool_or("present").alias("present"), F.max("listed_at").alias("listed_at")
        )
    )
    paths = versions.groupBy("path").agg(
        F.max(F.when(F.col("present"), F.col("size_bytes"))).alias("size_bytes"),
        F.max("listed_at").alias("last_listed_at"),
        F.bool_or(F.col("present") & F.col("listed_at").isNull()).alias(
            "unlisted_version"
        ),
    )
    has_new_version = F.col("unlisted_version") & (F.col("size_bytes") > 0)
    status = (
        F.when(F.col("size_bytes").isNull(), "gone")
        .when(has_new_version & F.col("last_listed_at").isNull(), "new")
        .when(has_new_version, "changed")
    )
    return paths.select(
        "path", status.alias("status"), "size_bytes", "last_listed_at"
    ).dropna(subset="status")


def exclude_already_stored(
    latest_files: DataFrame, raw: DataFrame, keep_newer: bool
) -> DataFrame:
    """Drop files already stored unchanged in ``raw`` and, with ``keep_newer``, files older than the stored snapshot."""
    source_counts = raw.groupBy(
        *SNAPSHOT_KEY, "uploaded_at", "download_path", "download_digest"
    ).count()
    stored = source_counts.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.struct("uploaded_at", "download_path")).alias("origin"),
        F.when(F.count("*") == 1, F.max(F.struct("download_digest", "count"))).alias(
            "reading"
        ),
    )
    file_version = F.struct(
        F.col("modified_at").alias("uploaded_at"), F.col("path").alias("download_path")
    )
    fingerprint = F.struct("download_digest", F.col("record_count").alias("count"))
    is_up_to_date = (F.col("origin") == file_version) & (
        F.col("reading") == fingerprint
    )
    if keep_newer:
        is_up_to_date |= F.col("origin") > file_version
    return (
        join_summary(latest_files, stored, SNAPSHOT_KEY)
        .where(~is_up_to_date.eqNullSafe(True))
        .select(*latest_files.columns)
    )
