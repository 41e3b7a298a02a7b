"""Benchmark decontamination: find and remove test items that have leaked into training documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.texts import (
    ALPHANUMERIC,
    Texts,
    Words,
    list_array,
    list_values_and_offsets,
)
from snapshot_lake.operators.skew import join_summary

_SCHEMA = (
    "n_words long, hit_words array<int>, item_ids array<string>, clean_text string"
)
_FILTER_BITS = 22
# Cap the Bloom filter for a large benchmark at 2 ** 23 64-bit cells (64 MiB).
_MAX_CELL_BITS = 23
_BITS_PER_WINDOW = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Flag every sequence of ``window`` consecutive words in ``docs`` that also occurs in a ``benchmark`` item.

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. An item (``item_id``, ``text``)
    shorter than ``window`` forms a single window, and an item with no words matches nothing. Adds these columns:

    - ``n_words`` and ``hit_words``: the word count and the positions of words covered by a matching window;
    - ``item_ids``: the distinct ids of the matching items, as sorted strings;
    - ``clean_text``: the text with each run of matched words removed, including the separators within the run.

    A benchmark of up to ``broadcast_bytes`` is broadcast with its words, so the documents are not shuffled. For a
    larger one, only a size-capped Bloom filter is broadcast. The documents are still searched once: the few candidate
    windows that pass the filter are verified by a join with the benchmark, and the matches are joined back.

    Null and empty texts have no words, and a null text stays null. Rows are evaluated independently, so duplicates get
    identical results. Items that share an id count as one; an item with a null id matches words but is not listed. An
    empty benchmark matches nothing, and empty input returns no rows. Texts are never truncated: each is searched by a
    single task that needs about 30 times its size in memory. Added columns overwrite input columns of the same name.
    """
    if window < 1:
        raise ValueError("A window has at least one word.")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.col("text").cast("string")
    )
    items = items.dropna(subset="text").distinct()
    size_bytes = (
        items.agg(
            F.sum(
                F.octet_length("text") + F.coalesce(F.octet_length("item_id"), F.lit(0))
            )
        ).first()[0]
        or 0
    )
    if size_bytes <= broadcast_bytes:
        windows = docs.sparkSession.sparkContext.broadcast(
            _WindowSet.of(items.toArrow(), window)
        )
        return tasks.with_computed_columns(
            docs, lambda chunk: _scan(windows.value, chunk), _SCHEMA
        )
    joined, struct_col = tasks.join_as_struct(
        docs,
        {"digest": tasks.text_digest()},
        _find_contamination_by_join(docs, items, window),
    )
    match_cols = {name: F.col(struct_col)[name] for name in ("windows", "item_ids")}
    return tasks.with_computed_columns(
        joined, _mark_contaminated_words, _SCHEMA, **match_cols
    ).drop(struct_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 10,
    broadcast_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove contaminated ``"documents"`` from ``docs``, or only the ``"spans"`` that match a benchmark window.

    The input columns are preserved and texts with no words are kept. See :func:`find_contamination` for edge cases.
    """
    if remove not in ("documents", "spans"):
        raise ValueError(f"Can remove 'documents' or 'spans', not {remove!r}.")
    texts, restore = tasks.aside(docs)
    annotated = find_contamination(texts, benchmark, window, broadcast_bytes)
    return (
        restore(annotated.where(F.size("hit_words") == 0))
        if remove == "documents"
        else restore(annotated, "clean_text")
    )


def _find_contamination_by_join(
    docs: DataFrame, items: DataFrame, window: int
) -> DataFrame:
    """Return the matching ``windows`` and ``item_ids`` for each contaminated text, keyed by ``digest``."""

    def extract_item_windows(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
        for chunk in (chunk for table in tables for chunk in tasks.iter_chunks(table)):
            window_set = _WindowSet.of(chunk, window)
            yield {
                "item_id": chunk["item_id"].take(
                    arrays.offsets_to_row_indices(window_set.words.offsets)[
                        window_set.firsts
                    ]
                ),
                "hash": window_set.hashes.view(np.int64),
                "width": window_set.lengths,
                "phrase": _window_texts(
                    window_set.words, window_set.firsts, window_set.lengths
                ),
            }

    def find_candidate_windows(tables: Iterator[pa.Table]) -> Iterator[tasks.Columns]:
        for chunk in (chunk for table in tables for chunk in tasks.iter_chunks(table)):
            words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
            rows = arrays.offsets_to_row_indices(words.offsets)
            for width, hashes in _rolling_hashes(words, widths):
                starts = np.flatnonzero(_might_contain(bloom_filter.value, hashes))
                starts = starts[rows[starts] == rows[starts + width - 1]]
                yield {
                    "digest": chunk["digest"].take(rows[starts]),
                    "first": starts - words.offsets[rows[starts]],
                    "phrase": _window_texts(words, starts, np.full(len(starts), width)),
                }

    with tasks.workspace(docs.sparkSession) as workspace:
        windows = tasks.map_tables(
            items,
            extract_item_windows,
            "item_id string, hash long, width int, phrase binary",
        )
        windows = workspace.table(windows.distinct(), "windows")
        counts_by_width = dict(windows.groupBy("width").count().collect())
        widths = sorted(counts_by_width)
        bloom_filter = docs.sparkSession.sparkContext.broadcast(
            _build_bloom_filter(windows, sum(counts_by_width.values()))
        )
        texts = docs.select(
            tasks.text_digest().alias("digest"), F.col("text").cast("string")
        )
        candidates = tasks.map_tables(
            texts, find_candidate_windows, "digest binary, first int, phrase binary"
        ).distinct()
        matches = join_summary(candidates, windows, ["phrase"], "inner").groupBy(
            "digest"
        )
        aggs = F.collect_set(F.struct("first", "width")).alias(
            "windows"
        ), F.collect_set("item_id").alias("item_ids")
        matches = workspace.result(matches.agg(*aggs), "leaks")
        bloom_filter.unpersist()
    return matches


def _build_bloom_filter(windows: DataFrame, num_windows: int) -> np.ndarray:
    """Build a blocked Bloom filter of window hashes. High bits select the cell; low bits select the bits to set."""
    cell_bits = min(num_windows.bit_length() + 1, _MAX_CELL_BITS)
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(hash >> {6 * i} & 63))" for i in range(_BITS_PER_WINDOW)
        )
    )
    nonzero_cells = (
        windows.groupBy(F.shiftrightunsigned("hash", 64 - cell_bits))
        .agg(F.bit_or(bitmask))
        .toArrow()
    )
    cells = np.zeros(1 << cell_bits, np.int64)
    cells[nonzero_cells[0].to_numpy()] = nonzero_cells[1].to_numpy()
    return cells.view(np.uint64)


def _might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    cells = bloom_filter[hashes >> np.uint64(65 - len(bloom_filter).bit_length())]
    bit_positions = (
        hashes >> np.uint64(6 * i) & np.uint64(63) for i in range(_BITS_PER_WINDOW)
    )
    return np.logical_and.reduce(
        [cells >> position & np.uint64(1) for position in bit_positions]
    )


def _window_texts(words: Words, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Join the words of each window with spaces."""
    word_indices = arrays.concat_ranges(starts, lengths)
    word_bytes = words.texts.take(words.starts[word_indices], words.ends[word_indices])
    return pc.binary_join(
        list_array(arrays.lengths_to_offsets(lengths), word_bytes), b" "
    )


@dataclass(frozen=True)
class _WindowSet:
    """Index of benchmark windows sorted by hash, with the words needed to rule out hash collisions."""

    hashes: np.ndarray
    firsts: np.ndarray
    lengths: np.ndarray
    widths: list[int]
    maybe: np.ndarray
    words: Words
    item_ids: list[str | None]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _WindowSet:
        words = Texts.of(items["text"]).lower().words(ALPHANUMERIC)
        counts = np.diff(words.shingle_offsets(window))
        starts = arrays.concat_ranges(words.offsets[:-1], counts)
        lengths = np.repeat(np.minimum(words.counts, window), counts)
        widths = np.unique(lengths).tolist()
        hashes = np.zeros(len(starts), np.uint64)
        for width, rolling in _rolling_hashes(words, widths):
            hashes[lengths == width] = rolling[starts[lengths == width]]
        prefilter = np.zeros(1 << _FILTER_BITS, bool)
        prefilter[_filter_slots(hashes)] = True
        order = np.argsort(hashes)
        return cls(
            hashes[order],
            starts[order],
            lengths[order],
            widths,
            prefilter,
            words,
            items["item_id"].to_pylist(),
        )

    def items_with(
        self, window_words: list[bytes], window_hash: np.uint64
    ) -> set[str | None]:
        """Return the ids of items with a window that exactly matches ``window_words``."""
        hash_range = slice(
            np.searchsorted(self.hashes, window_hash),
            np.searchsorted(self.hashes, window_hash, "right"),
        )
        return {
            self.item_ids[np.searchsorted(self.words.offsets, start, "right") - 1]
            for start, length in zip(self.firsts[hash_range], self.lengths[hash_range])
            if _get_word_bytes(self.words, start, length) == window_words
        }


def _rolling_hashes(
    words: Words, widths: list[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each window width with the rolling hash of the window starting at each word."""
    word_hashes = words.hashes()
    rolling = word_hashes
    for width in range(1, max(widths, default=0) + 1):
        if width > 1:
            rolling = rolling[:-1] * arrays.GOLDEN_GAMMA + word_hashes[width - 1 :]
        if width in widths:
            yield width, rolling


def _filter_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - _FILTER_BITS)).view(np.int64)


def _get_word_bytes(words: Words, first: int, count: int) -> list[bytes]:
    spans = zip(
        words.starts[first : first + count].tolist(),
        words.ends[first : first + count].tolist(),
    )
    return [words.texts.data[start:end] for start, end in spans]


def _scan(windows: _WindowSet, chunk: pa.Table) -> tasks.Columns:
    words = Texts.of(chunk["text"]).lower().words(ALPHANUMERIC)
    rows = arrays.offsets_to_row_indices(words.offsets)
    is_hit = np.zeros(len(rows), bool)
    item_ids = [set() for _ in range(len(chunk))]
    match_cache: dict[tuple[bytes, ...], set] = {}
    for width, hashes in _rolling_hashes(words, windows.widths):
        starts = np.flatnonzero(windows.maybe[_filter_slots(hashes)])
        starts = starts[arrays.lookup_sorted(windows.hashes, hashes[starts])[0]]
        for start in starts[rows[starts] == rows[starts + width - 1]].tolist():
            window_words = _get_word_bytes(words, start, width)
            if (key := tuple(window_words)) not in match_cache:
                match_cache[key] = windows.items_with(window_words, hashes[start])
            if match_cache[key]:
                is_hit[start : start + width] = True
                item_ids[rows[start]] |= match_cache[key]
    return _build_contamination_columns(chunk, words, is_hit, item_ids)


def _mark_contaminated_words(chunk: pa.Table) -> tasks.Columns:
    words = Texts.of(chunk["text"]).words(ALPHANUMERIC)
    windows, offsets = list_values_and_offsets(chunk["windows"])
    starts = (
        windows.field("first").to_numpy()
        + words.offsets[arrays.offsets_to_row_indices(offsets)]
    )
    is_hit = (
        arrays.coverage_counts(
            starts, starts + windows.field("width").to_numpy(), len(words.starts)
        )
        > 0
    )
    return _build_contamination_columns(
        chunk, words, is_hit, [set(ids or ()) for ids in chunk["item_ids"].to_pylist()]
    )


def _build_contamination_columns(
    chunk: pa.Table, words: Words, is_hit: np.ndarray, item_ids: list[set]
) -> tasks.Columns:
    hits = np.flatnonzero(is_hit)
    rows = np.searchsorted(words.offsets, hits, "right") - 1
    starts, ends, _ = arrays.merge_intervals(hits, hits + 1, rows)
    clean_text = Texts.of(chunk["text"]).without(
        words.starts[starts], words.ends[ends - 1]
    )
    return {
        "n_words": words.counts,
        "hit_words": list_array(
            np.searchsorted(hits, words.offsets), hits - words.offsets[rows]
        ),
        "item_ids": [sorted(ids - {None}) for ids in item_ids],
        "clean_text": pc.if_else(chunk["text"].is_valid(), clean_text, None),
    }
