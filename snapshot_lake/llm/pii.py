"""Detect and redact PII with validated regex patterns and a semi-Markov conditional random field (CRF).

The patterns match the standard formats. The CRF adds what they miss: obfuscated email addresses, local phone numbers,
card numbers with a wrong digit, IPv6 addresses, social security numbers and secrets. When trained on annotated texts
without a trigger pattern, it also learns entity types made of plain words, such as names.
"""

from __future__ import annotations

import functools
import logging
import re
from array import array
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from snapshot_lake.llm import tasks
from snapshot_lake.llm.pii_examples import generate_examples
from snapshot_lake.llm.pii_patterns import (
    PATTERN_KINDS,
    Span,
    extract_digits,
    has_octets,
    passes_luhn,
    pattern_spans,
)
from snapshot_lake.llm.semi_crf import Lattice, SemiCrf, fit_semi_crf

log = logging.getLogger(__name__)

KINDS = (*PATTERN_KINDS, "ssn", "secret")
MAX_TOKENS = 16
# Every built-in entity type contains a digit, some spelling of an at sign or dot, or the start of an assigned secret.
TRIGGER_PATTERN = r"""(?i)[0-9@]|[\[(]at[\])]| dot\b|(?:password|passwd|secret|token|key)["']? ?[:=] ?["']?[a-z]"""

Features = tuple[str, ...]

_SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"
_TOKEN = re.compile(r"[\[(](?:at|dot)[\])]|[^\W_]+|\S", re.IGNORECASE)
_CONTEXT_WORD = re.compile(r"[^\W\d_]+")
_CONTEXT = 24
# Exact-layout features are dropped from every other training window so that the rest generalise to unseen formats.
_EXACT_LAYOUT_PREFIXES = ("layout=", "shape=", "words=", "marks=")


class _TokenWindow(NamedTuple):
    """Start and end offsets of consecutive tokens, and whether each contains a trigger match."""

    starts: Sequence[int]
    ends: Sequence[int]
    has_clue: Sequence[bool]


@dataclass(frozen=True)
class PiiTagger:
    """Semi-CRF PII tagger. ``unreachable`` counts training spans that were not candidates, so could not be learnt."""

    field: SemiCrf
    kinds: tuple[str, ...] = KINDS
    clues: str | None = TRIGGER_PATTERN
    unreachable: int = 0

    def tag(self, text: str) -> list[Span]:
        score_fn = functools.lru_cache(4096)(self.field.segment_scores)
        spans = []
        for window in _token_windows(text, self.clues):
            step_scores = (
                _score_segments(segments, score_fn)
                for segments in _candidate_segments(text, window)
            )
            for (start, end), label in sorted(
                self.field.decode_steps(step_scores, MAX_TOKENS).items()
            ):
                spans.append(
                    Span(
                        self.kinds[label - 1],
                        window.starts[start],
                        window.ends[end - 1],
                    )
                )
        return spans


def train_tagger(
    examples: Iterable[tuple[str, Iterable[Span]]] | None = None,
    trigger_pattern: str | None = TRIGGER_PATTERN,
) -> PiiTagger:
    """Train the CRF on texts annotated with spans of any entity type. Defaults to 4,000 generated sentences.

    A candidate segment has up to ``MAX_TOKENS`` tokens, and a match of ``trigger_pattern`` must end in one of them.
    With None, every segment is a candidate, which is required for names but 100 times slower on prose. Annotated spans
    that are not candidates are labelled as non-entities, and their count is logged as a warning.
    """
    examples = [
        (text, list(spans))
        for text, spans in (generate_examples() if examples is None else examples)
    ]
    kinds = tuple(
        dict.fromkeys([*KINDS, *(span.kind for _, spans in examples for span in spans)])
    )
    training_data = []
    for text, spans in examples:
        gold_labels = {
            (span.start, span.end): kinds.index(span.kind) + 1 for span in spans
        }
        for window in _token_windows(text, trigger_pattern):
            lattice = _build_lattice(
                text, window, _EXACT_LAYOUT_PREFIXES if len(training_data) % 2 else ()
            )
            labels = {
                (start, end): gold_labels.get(
                    (window.starts[start], window.ends[end - 1])
                )
                for start, end in lattice.segments
            }
            if labels:
                training_data.append(
                    (
                        lattice,
                        {segment: label for segment, label in labels.items() if label},
                    )
                )
    if num_unreachable := sum(len(spans) for _, spans in examples) - sum(
        len(gold) for _, gold in training_data
    ):
        log.warning(
            "%d annotated spans are no candidate segments, and cannot be learnt",
            num_unreachable,
        )
    return PiiTagger(
        fit_semi_crf(training_data, len(kinds)), kinds, trigger_pattern, num_unreachable
    )


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add ``pattern_spans``, ``spans`` and ``redacted_text`` columns without a shuffle.

    ``spans`` contains the pattern spans plus any CRF spans that do not overlap them. Both lists are sorted by kind
    (in the tagger's order), then by start; offsets are in code points. Redaction replaces each span with ``[KIND]``,
    using a single placeholder for overlapping spans.

    Null and empty texts have no spans and are unchanged. Each row is processed independently on its full text, so
    duplicate rows get identical results. Empty input returns no rows. A text of any length takes linear time and at
    most about 100 times its size in memory. Added columns overwrite input columns of the same name.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_and_redact(chunk: pa.Table) -> tasks.Columns:
        def detect_with_prefilter(
            pattern: str, detector: Callable[[str], list[Span]]
        ) -> list[list[Span]]:
            matches = pc.match_substring_regex(chunk["text"], pattern).to_pylist()
            return [
                detector(text) if is_match else []
                for text, is_match in zip(texts, matches)
            ]

        texts = chunk["text"].to_pylist()
        local_tagger = broadcast_tagger.value
        regex_spans = detect_with_prefilter("[0-9@]", pattern_spans)
        spans = [
            _merge_spans(*row_spans, local_tagger.kinds)
            for row_spans in zip(
                regex_spans,
                detect_with_prefilter(local_tagger.clues or "", local_tagger.tag),
            )
        ]
        return {
            "pattern_spans": regex_spans,
            "spans": spans,
            "redacted_text": list(map(redact, texts, spans)),
        }

    return tasks.with_computed_columns(
        docs,
        detect_and_redact,
        f"pattern_spans {_SPANS_TYPE}, spans {_SPANS_TYPE}, redacted_text string",
    )


def redact(text: str | None, spans: list[Span]) -> str | None:
    parts, position = [], 0
    for span in sorted(spans, key=lambda span: span.start):
        if span.start >= position:
            parts += [text[position : span.start], f"[{span.kind.upper()}]"]
        position = max(position, span.end)
    return "".join([*parts, text[position:]]) if spans else text


def _merge_spans(
    regex_spans: list[Span], crf_spans: list[Span], kinds: Sequence[str]
) -> list[Span]:
    covered = bytearray(max((span.end for span in regex_spans), default=0))
    for span in regex_spans:
        covered[span.start : span.end] = b"\1" * (span.end - span.start)
    non_overlapping = [
        span for span in crf_spans if 1 not in covered[span.start : span.end]
    ]
    return sorted(
        regex_spans + non_overlapping,
        key=lambda span: (kinds.index(span.kind), span.start),
    )


def _token_windows(text: str, trigger_pattern: str | None) -> Iterator[_TokenWindow]:
    """Yield token windows around trigger matches, split where no entity can continue so each decodes independently.

    Without a trigger pattern, the whole text is one window.
    """
    if trigger_pattern is None:
        bounds = array(
            "q", (bound for token in _TOKEN.finditer(text) for bound in token.span())
        )
        yield _TokenWindow(bounds[::2], bounds[1::2], np.ones(len(bounds) // 2, bool))
        return
    trigger_positions = np.fromiter(
        (match.end() - 1 for match in re.finditer(trigger_pattern, text)), np.int64
    )
    position = 0
    while (next_trigger := np.searchsorted(trigger_positions, position)) < len(
        trigger_positions
    ):
        starts = array("q")
        ends = array("q")
        prev_token = None
        for token in _TOKEN.finditer(
            text, _rewind_words(text, position, trigger_positions[next_trigger])
        ):
            if prev_token and not _may_join(text, prev_token, token):
                if prev_token.end() > trigger_positions[next_trigger]:
                    break
                starts, ends = array("q"), array("q")
            starts.append(token.start())
            ends.append(token.end())
            prev_token = token
        position = max(
            prev_token.end() if prev_token else 0, trigger_positions[next_trigger] + 1
        )
        yield _TokenWindow(
            starts,
            ends,
            np.searchsorted(trigger_positions, ends)
            > np.searchsorted(trigger_positions, starts),
        )


def _rewind_words(text: str, min_position: int, position: int) -> int:
    for _ in range(MAX_TOKENS):
        position = max(min_position, text.rfind(" ", min_position, position))
    return position


def _may_join(text: str, left: re.Match, right: re.Match) -> bool:
    """Check if an entity can span both tokens: no gap, or one space beside "@", "at" or "dot" or within a number."""
    gap = text[left.end() : right.start()]
    if gap != " ":
        return not gap
    shapes = _token_shape(left[0]), _token_shape(right[0])
    return (
        any(shape in ("@", "[at]", "[dot]") for shape in shapes)
        or shapes[0][0] in "0)"
        and shapes[1][0] in "0("
    )


def _candidate_segments(
    text: str, window: _TokenWindow
) -> Iterator[dict[int, tuple[Features, ...]]]:
    """For each token, yield the (left context, span, right context) features of candidates ending there, by length.

    A candidate contains a trigger, starts with an alphanumeric token, ``+`` or ``(``, and ends with an alphanumeric one.
    """
    recent_tokens = deque(maxlen=MAX_TOKENS)
    prev_end = 0
    for start, end, has_trigger in zip(*window):
        token = text[start:end]
        left_features = (
            _left_features(text, start) if token.isalnum() or token in "+(" else None
        )
        recent_tokens.appendleft(
            (
                start,
                " " * (start > prev_end) + _token_shape(token),
                has_trigger,
                left_features,
            )
        )
        prev_end = end
        segments = {}
        shape = ""
        segment_has_trigger = False
        if token.isalnum():
            right_shape = _character_shapes(text[end : end + 2])
            right_features = f"next={right_shape[:1]}", f"after={right_shape}"
            for length, (
                segment_start,
                token_shape,
                token_has_trigger,
                left_features,
            ) in enumerate(recent_tokens, 1):
                shape = token_shape + shape
                segment_has_trigger = segment_has_trigger or token_has_trigger
                if left_features and segment_has_trigger:
                    segments[length] = (
                        left_features,
                        _span_features(text[segment_start:end], shape.lstrip()),
                        right_features,
                    )
        yield segments


def _score_segments(
    segments: dict[int, tuple[Features, ...]], score_fn: Callable
) -> dict[int, np.ndarray]:
    return {
        length: score_fn(left) + score_fn(inner) + score_fn(right)
        for length, (left, inner, right) in segments.items()
    }


def _build_lattice(
    text: str, window: _TokenWindow, excluded_prefixes: tuple[str, ...]
) -> Lattice:
    segments = {
        (end - length, end): [
            name
            for group in feature_groups
            for name in group
            if not name.startswith(excluded_prefixes)
        ]
        for end, candidates in enumerate(_candidate_segments(text, window), 1)
        for length, feature_groups in candidates.items()
    }
    return Lattice(len(window.starts), segments)


def _token_shape(token: str) -> str:
    if token.isdecimal():
        return f"0{min(len(token), 20)}d"
    if token.lower() in ("at", "dot"):
        return f"[{token.lower()}]"
    if token.isalnum():
        return "a" if token.isalpha() else "x"
    return f"[{token[1:-1].lower()}]" if len(token) > 1 else token


@functools.lru_cache(4096)
def _character_shapes(characters: str) -> str:
    """Normalise digits, letters, whitespace and non-entity punctuation to one symbol per character class."""
    for pattern, symbol in (
        (r"\d", "0"),
        (r"[^\W\d_]", "a"),
        (r"\s", " "),
        (r"""[^\w .:@+"'=-]""", "#"),
    ):
        characters = re.sub(pattern, symbol, characters)
    return characters


def _left_features(text: str, position: int) -> Features:
    left_context = text[max(0, position - _CONTEXT) : position]
    left_shape = _character_shapes(left_context[-2:])
    cue_words = _CONTEXT_WORD.findall(left_context.lower())[-1:]
    return (
        "bias",
        f"previous={left_shape[-1:]}",
        f"before={left_shape}",
        *(f"cue={word}" for word in cue_words),
    )


@functools.lru_cache(4096)
def _shape_features(shape: str) -> Features:
    separators = re.sub(r"0\d+d|[ax](?![t\]])", "", shape)
    layout = re.sub(r"0\d+d", "0", shape)
    separator_features = [
        f"holds={separator}"
        for separator in sorted(set(re.findall(r"\[\w+\]|::|.", separators)))
    ]
    return (
        f"layout={layout}",
        f"shape={shape}",
        f"words={re.sub('[0x]', 'a', layout)}",
        f"marks={separators}",
        *separator_features,
    )


def _span_features(span: str, shape: str) -> Features:
    """Extract segment-level features: layout, length, separators, and Luhn and IPv4 octet checks."""
    digits = extract_digits(span)
    features = [
        *_shape_features(shape),
        f"digits={min(len(digits), 20)},letters={'a' in shape or 'x' in shape}",
        f"length={min(len(span) // 4, 10)},single={span.isalnum()},mixed={'x' in shape}",
        f"title={span.istitle()}",
    ]
    if 13 <= len(digits) <= 19 and passes_luhn(digits):
        features.append("luhn")
    if features[0] == "layout=0.0.0.0" and span.isascii():
        features.append(f"octets={has_octets(span)}")
    return tuple(features)
