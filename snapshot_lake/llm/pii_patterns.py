"""Detect PII in standard formats using regular expressions and validators."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple


class Span(NamedTuple):
    """A labelled text span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    return re.sub(r"[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def has_octets(address: str) -> bool:
    """Return True if every dot-separated number is at most 255. Handles numbers with any number of digits."""
    return all(
        len(stripped := octet.lstrip("0")) <= 3 and int(stripped or 0) <= 255
        for octet in address.split(".")
    )


def _is_card(text: str) -> bool:
    return 13 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


class _Rule:
    """Finds leftmost, non-overlapping regex matches. A match that fails ``is_valid`` is dropped and not retried.

    If a pattern that begins with a run of ``leading_class`` characters fails at the start of that run, it fails at
    every position in it. Skipping those positions keeps the search linear on very long runs.
    """

    def __init__(
        self, pattern: str, is_valid: Callable[[str], bool], leading_class: str = ""
    ) -> None:
        self._here = re.compile(pattern)
        self._is_valid = is_valid
        self._later = re.compile(
            f"(?<!{leading_class}){pattern}" if leading_class else pattern
        )

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        position = 0
        while match := self._here.match(text, position) or self._later.search(
            text, position
        ):
            if self._is_valid(match[0]):
                yield match.span()
            position = match.end()


_MAILBOX = "[A-Za-z0-9._%+-]"
_RULES = {
    "email": _Rule(rf"{_MAILBOX}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", bool, _MAILBOX),
    "ip": _Rule(r"[0-9]+(?:\.[0-9]+){3}", has_octets, "[0-9]"),
    "card": _Rule(r"[0-9](?:[ -]?[0-9])+", _is_card),
    "phone": _Rule(
        r"\+[0-9][ ().0-9-]+[0-9]", lambda text: 9 <= len(extract_digits(text)) <= 15
    ),
}
PATTERN_KINDS = tuple(_RULES)


def pattern_spans(text: str) -> list[Span]:
    """Return the matched PII spans, ordered by kind and then start offset. Spans of different kinds may overlap."""
    return [
        Span(kind, *span) for kind, rule in _RULES.items() for span in rule.spans(text)
    ]
