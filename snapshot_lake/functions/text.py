"""Decode downloaded bytes and split the text into lines and fields."""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values treated as null, matching the pandas defaults.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_FIELD = r'"[^"\n]*+(?:""[^"\n]*+)*+"'


def decode_latin1(content: Column) -> Column:
    return F.decode(content, "ISO-8859-1")


def try_decode(content: Column, charset: str) -> Column:
    """Decode ``content`` as UTF-8 or a single-byte charset; return null if any byte is invalid."""
    codec = codecs.lookup(charset).name
    if codec == "utf-8":
        return F.try_validate_utf8(content.cast("string"))
    if not re.fullmatch(r"ascii|cp125\d|iso8859-\d+", codec):
        raise ValueError(f"Unsupported character set {charset!r}.")

    # Spark supports few charsets, so decode single-byte ones as Latin-1 and translate the characters that differ.
    charmap = {
        chr(byte): bytes([byte]).decode(codec, errors="ignore")
        for byte in range(0x80, 0x100)
    }
    undefined = "".join(byte for byte, char in charmap.items() if not char)
    replacements = {
        byte: char for byte, char in charmap.items() if char and char != byte
    }
    text = decode_latin1(content)
    decoded = (
        F.translate(text, "".join(replacements), "".join(replacements.values()))
        if replacements
        else text
    )
    return F.when(~text.rlike(f"[{undefined}]"), decoded) if undefined else decoded


def decode_with_fallback(content: Column, charsets: Sequence[str]) -> Column:
    """Return a struct of the first ``charset`` that decodes all of ``content`` and the decoded ``text``."""
    attempts = [(charset, try_decode(content, charset)) for charset in charsets]
    return F.coalesce(
        *[
            F.when(
                text.isNotNull(),
                F.struct(F.lit(charset).alias("charset"), text.alias("text")),
            )
            for charset, text in attempts
        ]
    )


def normalize_line_endings(text: Column) -> Column:
    """Convert CRLF and CR line endings to LF and strip one trailing newline."""
    normalized = F.replace(
        F.replace(text, F.lit("\r\n"), F.lit("\n")), F.lit("\r"), F.lit("\n")
    )
    return F.regexp_replace(normalized, r"\n\z", "")


def count_lines(lines: Column) -> Column:
    """Count the lines in LF-delimited text."""
    return F.octet_length(lines) - F.octet_length(F.replace(lines, F.lit("\n"))) + 1


def first_lines(lines: Column, count: int) -> Column:
    """Return up to the first ``count`` lines of LF-delimited text as an array."""
    return F.split(F.substring_index(lines, "\n", count), "\n")


def line_from_end(lines: Column, position: int) -> Column:
    """Return the line at 1-based ``position`` from the end of LF-delimited text, or null if out of range."""
    return F.try_element_at(
        F.split(F.substring_index(lines, "\n", -position), "\n"), F.lit(-position)
    )


def drop_lines(lines: Column, n_header: int, n_footer: int) -> Column:
    """Drop header and footer lines from LF-delimited text; return an empty string if no lines remain."""
    n_body = count_lines(lines) - n_header - n_footer
    without_footer = F.call_function(
        "substring_index", lines, F.lit("\n"), n_body + n_header
    )
    return F.when(n_body <= 0, "").otherwise(
        F.call_function("substring_index", without_footer, F.lit("\n"), -n_body)
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line into fields, preserving quotes. Separators inside quoted fields are treated as text."""
    escaped_sep = re.escape(separator)
    field_pattern = rf"\G({_QUOTED_FIELD}|[^{escaped_sep}]*+){escaped_sep}"
    quote_aware_fields = F.regexp_extract_all(
        F.concat(line, F.lit(separator)), F.lit(field_pattern), 1
    )
    return F.when(line.contains('"'), quote_aware_fields).otherwise(
        F.split(line, escaped_sep)
    )


def field_mismatch_pattern(position: int, valid_pattern: str, separator: str) -> str:
    """Build a regex matching lines whose field at 0-based ``position`` does not start with ``valid_pattern``.

    In ``valid_pattern``, ``{end}`` is a placeholder for the end of the field. Group 1 captures the field as returned
    by ``split_fields``. This finds the few invalid fields in a file without splitting it.
    """
    escaped_sep = re.escape(separator)
    field_end = rf"(?={escaped_sep}|$)"
    field = rf"(?>{_QUOTED_FIELD}{field_end}|[^{escaped_sep}\n]*+)"
    return rf"(?dm)^(?:{field}{escaped_sep}){{{position}}}(?!{valid_pattern.replace('{end}', field_end)})({field})"


def parse_field(field: Column, null_markers: Sequence[str] = NULL_MARKERS) -> Column:
    """Unquote a field; return null if it is missing or a null marker, whether quoted or not."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unquoted = F.replace(
        field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    value = F.when(is_quoted, unquoted).otherwise(field)
    return F.when(~value.isin(*null_markers), value)
