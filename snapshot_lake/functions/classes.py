"""Validate share classes and parse them from the exchange's free-text field."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Share classes allowed in the refined table: common, three kinds of preferred, and units.
SHARE_CLASSES = ("ON", "PN", "PNA", "PNB", "UNT")


def is_share_class(text: Column) -> Column:
    """Return whether the text exactly matches an allowed share class, or null for null input."""
    return text.isin(*SHARE_CLASSES)


def class_word(text: Column) -> Column:
    """Return the text before the first space or tab, e.g. ``PNA`` for ``PNA     N1``."""
    return F.substring_index(F.substring_index(text, " ", 1), "\t", 1)


def class_by_prefix(text: Column) -> Column:
    """Return the first share class that is a prefix of the text, so PNA and PNB map to PN."""
    return F.coalesce(*[F.when(text.startswith(name), name) for name in SHARE_CLASSES])


def class_by_word(text: Column) -> Column:
    """Return the first token if it is a share class, so PNA and PNB remain distinct."""
    token = class_word(text)
    return F.when(is_share_class(token), token)


CLASS_MODES = {"prefix": class_by_prefix, "token": class_by_word}


def parse_share_class(text: Column, mode: str = "prefix") -> Column:
    """Parse the share class from ``text`` using one of ``CLASS_MODES``; return null if none matches."""
    if mode not in CLASS_MODES:
        raise ValueError(
            f"Unknown class mode {mode!r}; choose from {sorted(CLASS_MODES)}."
        )
    return CLASS_MODES[mode](text)
