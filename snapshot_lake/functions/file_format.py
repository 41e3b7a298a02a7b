"""The composition file format and the column expressions that parse it."""

from __future__ import annotations

import json
import re
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapshot_lake.functions import text
from snapshot_lake.functions.classes import SHARE_CLASSES
from snapshot_lake.functions.numbers import PLAIN_DECIMAL
from snapshot_lake.schemas import HOLDING_FIELDS


@dataclass(frozen=True)
class FileFormat:
    """Parsing options for composition files. The defaults match the exchange's format.

    Latin-1 accepts every byte, so any other charset must be listed before it.
    """

    charsets: Sequence[str] = ("latin-1",)
    separator: str = ";"
    header_lines: int = 2
    footer_lines: int = 2
    null_markers: Sequence[str] = text.NULL_MARKERS
    class_mode: str = "prefix"

    def lines(self, content: Column) -> Column:
        """Decode the content and normalise line endings to LF; return null if no charset can decode it."""
        return text.normalize_line_endings(
            F.coalesce(
                *[text.try_decode(content, charset) for charset in self.charsets]
            )
        )

    def body(self, lines: Column) -> Column:
        """Drop the header and footer lines by position, regardless of their content."""
        return text.drop_lines(lines, self.header_lines, self.footer_lines)

    def records(self, body: Column) -> Column:
        """Split each non-empty body line into an array of fields, preserving quotes."""
        lines = F.array_remove(F.split(body, "\n"), "")
        return F.transform(lines, lambda line: text.split_fields(line, self.separator))

    def value(self, field: Column) -> Column:
        return text.parse_field(field, self.null_markers)

    def digest(self, content: Column) -> Column:
        """Hash the content and the format options, which together determine the parsed rows."""
        return F.xxhash64(content, F.lit(json.dumps(astuple(self)))).alias(
            "download_digest"
        )

    def bad_weight_pattern(self) -> Column:
        """Return a regex matching records whose weight is neither missing nor a plain decimal."""
        valid_weight = "|".join([PLAIN_DECIMAL, *map(re.escape, self.null_markers)])
        return self._odd(
            "part_percent", f'(?:{valid_weight}|"(?:{valid_weight})"){{end}}'
        )

    def odd_class_pattern(self) -> Column:
        """Return a regex matching records whose class field does not start with a share class as a whole word."""
        valid_class = "|".join(SHARE_CLASSES)
        return self._odd(
            "tipo",
            rf'(?:{valid_class}|"(?:{valid_class})"){{end}}|"?(?:{valid_class})[ \t]',
        )

    def _odd(self, field_name: str, valid_pattern: str) -> Column:
        return F.lit(
            text.field_mismatch_pattern(
                HOLDING_FIELDS.index(field_name), valid_pattern, self.separator
            )
        )


EXCHANGE_FORMAT = FileFormat()
