"""Detect and redact credentials.

Detection has three stages, each more expensive and run less often than the previous one: an Aho-Corasick automaton
finds the keywords of all rules at once, a rule's regex is matched only where one of its keywords starts, and the match
is validated against the format's embedded checksum. No regex ever searches the full text, and there is no shuffle.
"""

from __future__ import annotations

import functools
import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from snapshot_lake.llm.secret_rules import MIN_HEX_RUN_LENGTH, RULES, Rule
from snapshot_lake.llm.tasks import Columns, with_computed_columns

_SECRETS_SCHEMA = "secrets array<struct<kind: string, start: long, end: long, value_start: long, is_checked: boolean>>"

# A bare hex string has no keyword, so map each byte to a hex or non-hex marker and search for a run of hex markers.
# Both markers are outside ASCII, so no other keyword can match the translated text.
_HEX_CLASS_TABLE = bytes(
    0x81 if byte in b"0123456789abcdef" else 0x80 for byte in range(256)
)
_HEX_KEYWORD = "\x80" + "\x81" * MIN_HEX_RUN_LENGTH


class Secret(NamedTuple):
    kind: str
    start: int
    end: int
    value_start: int
    is_checked: bool


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Add a ``secrets`` column with all spans detected in each text, ordered by start offset and then by rule order.

    Each span has a ``kind``, the code point offsets ``start``, ``end`` (exclusive) and ``value_start``, and an
    ``is_checked`` flag, set if the value passed an embedded check. Matches of the same rule are leftmost and never
    overlap; a match that fails validation is dropped and its text is not rescanned. Spans of different rules may overlap.

    Null and empty texts have no spans, and empty input produces no rows. Rows are scanned independently, so null ids
    and duplicate rows are allowed. Scanning a text of any length takes linear time and about 10 times its size in
    memory. An existing ``secrets`` column is replaced; all other columns pass through.
    """
    rules = tuple(rules)

    def scan_chunk(chunk: pa.Table) -> Columns:
        return {
            "secrets": list(map(_get_scanner(rules).scan, chunk["text"].to_pylist()))
        }

    return with_computed_columns(docs, scan_chunk, _SECRETS_SCHEMA)


def redact_secrets(
    docs: DataFrame, rules: Sequence[Rule] = RULES, mask: str = "[SECRET]"
) -> DataFrame:
    """Like :func:`find_secrets`, but also add or replace ``redacted_text``, with each secret value replaced by ``mask``.

    The key in a key-value assignment is preserved. Overlapping values share one mask, and a null text stays null.
    """
    rules = tuple(rules)

    def redact_chunk(chunk: pa.Table) -> Columns:
        texts = chunk["text"].to_pylist()
        secrets = list(map(_get_scanner(rules).scan, texts))
        redacted_texts = [
            _mask_spans(text, spans, mask) if spans else text
            for text, spans in zip(texts, secrets)
        ]
        return {"secrets": secrets, "redacted_text": redacted_texts}

    return with_computed_columns(
        docs, redact_chunk, f"{_SECRETS_SCHEMA}, redacted_text string"
    )


class Scanner:
    """A secret scanner holding the keyword automaton and compiled patterns for a set of rules."""

    def __init__(self, rules: Sequence[Rule]) -> None:
        self.rules = rules
        self.patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        rule_ids_by_keyword = defaultdict(list, {_HEX_KEYWORD: []})
        for rule_id, rule in enumerate(rules):
            for keyword in rule.keywords or [_HEX_KEYWORD]:
                rule_ids_by_keyword[keyword.lower()].append(rule_id)
        self.automaton = ahocorasick.Automaton()
        for keyword, rule_ids in rule_ids_by_keyword.items():
            self.automaton.add_word(keyword, (len(keyword), rule_ids))
        self.automaton.make_automaton()

    def hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield the start offset and rule index of each candidate match."""
        # Encoding one byte per code point preserves offsets. The leading space lets a hex run match at offset 0.
        ascii_bytes = text.encode("ascii", "replace")
        for haystack in (
            ascii_bytes.lower(),
            (b" " + ascii_bytes).translate(_HEX_CLASS_TABLE),
        ):
            for end_index, (length, rule_ids) in self.automaton.iter(
                haystack.decode("latin-1")
            ):
                for rule_id in rule_ids:
                    yield end_index - length + 1, rule_id

    def scan(self, text: str | None) -> list[Secret]:
        secrets = []
        last_match_ends = [0] * len(self.rules)
        for start, rule_id in sorted(self.hits(text or "")):
            if start < last_match_ends[rule_id] or not (
                match := self.patterns[rule_id].match(text, start)
            ):
                continue
            last_match_ends[rule_id] = match.end()
            rule = self.rules[rule_id]
            value_group = match.re.groupindex.get("value", 0)
            if len(match[value_group]) >= rule.min_length and (
                rule.check is None or rule.check(match[value_group])
            ):
                secrets.append(
                    Secret(
                        rule.kind,
                        start,
                        match.end(),
                        match.start(value_group),
                        rule.check is not None,
                    )
                )
        return secrets


@functools.lru_cache(maxsize=4)
def _get_scanner(rules: tuple[Rule, ...]) -> Scanner:
    return Scanner(rules)


def _mask_spans(text: str, spans: Sequence[Secret], mask: str) -> str:
    unmasked_parts, cursor = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= cursor:
            unmasked_parts.append(text[cursor:start])
        cursor = max(cursor, end)
    return mask.join([*unmasked_parts, text[cursor:]])
