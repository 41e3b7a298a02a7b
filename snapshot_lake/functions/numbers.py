"""Parse Brazilian-formatted numbers, with a comma as the decimal separator and dots as thousands separators.

Spark's casts also accept exponents, type suffixes and control characters, so the format is validated first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional sign, digits, and at most one comma or dot followed by more digits.
PLAIN_DECIMAL = r"[+-]?[0-9]+(?:[.,][0-9]+)?"


def decimal_comma(text: Column) -> Column:
    """Parse a plain decimal as a double, e.g. ``2,758`` as 2.758; return null for any other format."""
    return F.when(
        text.rlike(rf"\A{PLAIN_DECIMAL}\z"),
        F.replace(text, F.lit(","), F.lit(".")).try_cast("double"),
    )


def grouped_integer(text: Column) -> Column:
    """``4.394.835.131`` as a 64-bit integer; null if dots and outer spaces hide anything else."""
    digits = F.trim(F.replace(text, F.lit("."), F.lit("")))
    return F.when(digits.rlike(r"\A[+-]?[0-9]+\z"), digits.try_cast("bigint"))
