"""Validate each download's records against the control total in its footer.

The footer is dropped by position, so truncated or incomplete files still parse. Only the control total detects them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapshot_lake.functions import text
from snapshot_lake.functions.file_format import EXCHANGE_FORMAT, FileFormat
from snapshot_lake.functions.numbers import grouped_integer
from snapshot_lake.operators.landing import filter_finished_files, with_fields
from snapshot_lake.operators.landing_lines import is_record_line
from snapshot_lake.schemas import HOLDING_FIELDS

# The first field of the footer line that holds the sum of the quantities.
TOTAL_LABEL = "Soma das quantidades"

MATCHES = "matches"

_QUANTITY_INDEX = HOLDING_FIELDS.index("qtde_teorica")
_EXACT_SUM_TYPE = "decimal(38,0)"


def check_totals(
    downloads_df: DataFrame,
    label: str = TOTAL_LABEL,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Compare each finished file's stated and actual totals in a single read with no shuffle.

    The stated total is the quantity field of the first footer line, provided its first field is ``label``. ``status``
    is the first that applies of no_total, matches, unreadable (a quantity is not numeric) and differs. The sum is
    exact beyond 64 bits. ``content`` is set to null for files that match.
    """
    lines = F.col("lines")
    footer = F.col("footer")
    quantities = F.col("quantities")
    stated_total = F.when(
        file_format.value(F.get(footer, 0)) == label,
        file_format.value(F.get(footer, _QUANTITY_INDEX)),
    )
    quantity_fields = F.transform(
        file_format.records(file_format.body(lines)),
        lambda record: F.get(record, _QUANTITY_INDEX),
    )
    valid_quantities = F.array_compact(quantities)
    actual_total = F.aggregate(
        valid_quantities,
        F.lit(0).cast(_EXACT_SUM_TYPE),
        lambda acc, x: (acc + x).cast(_EXACT_SUM_TYPE),
    )
    return (
        filter_finished_files(downloads_df)
        .withColumn("lines", file_format.lines(F.col("content")))
        .withColumn("footer", text.line_from_end(lines, file_format.footer_lines))
        .withColumn("footer", text.split_fields(footer, file_format.separator))
        .withColumn(
            "quantities",
            F.transform(
                F.transform(quantity_fields, file_format.value), grouped_integer
            ),
        )
        .select(
            *downloads_df.columns,
            grouped_integer(stated_total).alias("stated_total"),
            actual_total.alias("actual_total"),
            F.array_size(quantities).cast("bigint").alias("record_count"),
            (F.array_size(quantities) - F.array_size(valid_quantities))
            .cast("bigint")
            .alias("unreadable_count"),
        )
        .withColumn("status", _status())
        .withColumn("content", F.when(F.col("status") != MATCHES, F.col("content")))
    )


def check_totals_from_lines(
    lines_df: DataFrame,
    label: str = TOTAL_LABEL,
    file_format: FileFormat = EXCHANGE_FORMAT,
) -> DataFrame:
    """Check files read as numbered lines (``sources.large_files``), like ``check_totals`` but without ``content``.

    Lines are aggregated map-side, so only one partial sum per task and file is shuffled.
    """
    quantity = F.col("quantity")
    is_record = is_record_line(file_format)
    is_footer = F.col("line_no") == F.col("line_count") - file_format.footer_lines + 1
    is_decoded = F.count("line") > 0
    return (
        with_fields(lines_df, file_format)
        .withColumn("quantity", grouped_integer(F.col(HOLDING_FIELDS[_QUANTITY_INDEX])))
        .groupBy(*lines_df.drop("line_no", "line_count", "line").columns)
        .agg(
            F.max(
                F.when(is_footer & (F.col(HOLDING_FIELDS[0]) == label), quantity)
            ).alias("stated_total"),
            F.when(
                is_decoded,
                F.zeroifnull(F.sum(F.when(is_record, quantity.cast(_EXACT_SUM_TYPE)))),
            ).alias("actual_total"),
            F.when(is_decoded, F.count_if(is_record)).alias("record_count"),
            F.when(is_decoded, F.count_if(is_record & quantity.isNull())).alias(
                "unreadable_count"
            ),
        )
        .withColumn("status", _status())
    )


def _status() -> Column:
    return (
        F.when(F.col("stated_total").isNull(), "no_total")
        .when(F.col("stated_total") == F.col("actual_total"), MATCHES)
        .when(F.col("unreadable_count") > 0, "unreadable")
        .otherwise("differs")
    )
