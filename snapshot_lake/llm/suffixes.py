"""Suffix-array deduplication: remove all occurrences of long repeated substrings (Lee et al., 2022).

Only the first ``length`` bytes of a suffix, its *window*, matter. Suffixes are therefore sorted only to that depth
with an MSD radix sort, and those still tied at the end are exactly the repeated windows.

The sort is partitioned by each window's *anchor* (its minimizer): the minimum hash over its half-length substrings.
Equal windows have equal anchors, and adjacent windows usually share one, so they are shuffled together as one *piece*
of text. A window whose anchor occurs only once in the corpus is unique and is filtered out before the shuffle.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    KeyCounts,
    TextBlocks,
    first_occurrences,
)
from snapshot_lake.llm.texts import Texts, list_array, list_values_and_offsets

_RADIX_BYTES = 8
_PIECES_SCHEMA = "anchor long, salt int, salts int, piece binary, copied boolean, text_id long, start int"
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_repeated_bytes(
    docs: DataFrame,
    length: int = 200,
    group_size: int = 10_000,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` bytes that occurs more than once in the corpus.

    Texts are compared as UTF-8 bytes. A match never crosses a document boundary, but its occurrences may be in the same
    document and may overlap. All occurrences are removed, including the first. Adds ``n_bytes``, ``removed_spans``
    (maximal half-open byte ranges) and ``kept`` (the remaining bytes, binary because a span can split a character).

    Anchors with more than ``group_size`` pieces are salted with a hash of the whole window to limit skew.

    Null is treated as empty, and texts shorter than ``length`` are unchanged. Every row is a document, so duplicate
    rows of at least that length lose all their text. Ids are ignored, and empty input produces no rows. Texts are never
    truncated: each is processed by a single task, which needs about 50 times its size in memory. Existing columns with
    the same name as an output column are replaced; all other columns pass through.
    """
    if length < 2 * _RADIX_BYTES:
        raise ValueError(f"The length must be at least {2 * _RADIX_BYTES} bytes.")
    eligible_docs = docs.where(F.octet_length("text") >= length).select(
        tasks.text_digest().alias("digest"), "text"
    )
    with tasks.workspace(docs.sparkSession) as workspace:
        blocks = TextBlocks.of(eligible_docs, ["digest"], workspace, block_bytes)
        pieces = blocks.map_with_counts(
            lambda block: _anchored_runs(block.texts, length)[2],
            4 / length,
            functools.partial(_candidate_pieces, length=length, group_size=group_size),
            _PIECES_SCHEMA,
        )
        find_spans = functools.partial(_find_repeated_spans, length=length)
        spans = tasks.map_groups(
            pieces, ["anchor", "salt"], find_spans, "text_id long, start int, end int"
        )
        spans = spans.groupBy("text_id").agg(
            F.collect_list(F.struct("start", "end")).alias("spans")
        )
        digest_lookup = blocks.map(
            lambda block: [{"text_id": block.text_ids, "digest": block.rows["digest"]}],
            "text_id long, digest binary",
        )
        duplicate_digests = (
            eligible_docs.groupBy("digest")
            .agg((F.count("*") > 1).alias("copied"))
            .where("copied")
        )
        repeats_df = workspace.result(
            digest_lookup.join(spans, "text_id")
            .drop("text_id")
            .join(duplicate_digests, "digest", "full"),
            "repeats",
        )

    joined_df, repeats_col = tasks.join_as_struct(
        docs, {"digest": tasks.text_digest()}, repeats_df
    )
    full_span = F.array(
        F.struct(F.lit(0).alias("start"), F.octet_length("text").alias("end"))
    )
    spans = F.when(F.col(repeats_col).copied, full_span).otherwise(
        F.col(repeats_col).spans
    )
    schema = f"n_bytes long, removed_spans {_SPANS_TYPE}, kept binary"
    return tasks.with_computed_columns(
        joined_df, _remove_spans, schema, spans=spans
    ).drop(repeats_col)


def find_tied_suffixes(texts: Texts, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return the ``starts`` of suffixes that share their first ``depth`` bytes with another, in suffix-array order.

    Each radix pass sorts the tied groups by their next eight bytes and drops singleton groups. The last digit may
    overlap the previous one.
    """
    digits = texts.eight_bytes().byteswap()
    is_group_start = np.arange(len(starts)) == 0
    for offset in [*range(0, depth - _RADIX_BYTES, _RADIX_BYTES), depth - _RADIX_BYTES]:
        sort_keys = digits[starts + offset]
        key_changed = arrays.is_first(sort_keys)
        if (is_split_point := key_changed & ~is_group_start).any():
            group_ids = np.cumsum(is_group_start)
            needs_sort = np.zeros(group_ids[-1] + 1, bool)
            needs_sort[group_ids[is_split_point]] = True
            unsorted_indices = np.flatnonzero(needs_sort[group_ids])
            order = unsorted_indices[
                np.lexsort((sort_keys[unsorted_indices], group_ids[unsorted_indices]))
            ]
            starts[unsorted_indices], sort_keys[unsorted_indices] = (
                starts[order],
                sort_keys[order],
            )
            is_group_start |= arrays.is_first(sort_keys)
        is_tied = ~(is_group_start & np.append(is_group_start[1:], True))
        if not is_tied.all():
            starts = starts[is_tied]
            is_group_start = is_group_start[is_tied]
    return starts


def _substring_hashes(texts: Texts, width: int) -> np.ndarray:
    """Hash the ``width``-byte substring at each position using prefix doubling."""
    hashes = (
        texts.eight_bytes()[: len(texts.data) - _RADIX_BYTES + 1] * arrays.GOLDEN_GAMMA
    )
    hashed_width = _RADIX_BYTES
    hashes ^= hashes >> np.uint64(29)
    while hashed_width < width:
        step = min(hashed_width, width - hashed_width)
        combined_hashes = hashes[:-step] * np.uint64(
            int(arrays.GOLDEN_GAMMA) + 2 * hashed_width
        )
        combined_hashes += hashes[step:]
        hashes = combined_hashes
        hashed_width = hashed_width + step
    return hashes


def _anchored_runs(
    texts: Texts, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start, exclusive end and anchor of each run of windows sharing the same anchor occurrence."""
    hashes = _substring_hashes(texts, length // 2)
    minimizers = hashes & ~arrays.LOW_32_MASK
    minimizers |= np.arange(len(minimizers), dtype=np.uint64)
    n_covered = 1
    n_substrings = length - length // 2 + 1
    while n_covered < n_substrings:
        step = min(n_covered, n_substrings - n_covered)
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        n_covered = n_covered + step
    start_limits = texts.offsets[1:] - length + 1
    is_boundary = np.append(arrays.is_first(minimizers), True)
    is_boundary[texts.offsets[:-1]] = is_boundary[start_limits] = True
    boundaries = np.flatnonzero(is_boundary)
    in_bounds = (
        boundaries[:-1]
        < start_limits[np.searchsorted(texts.offsets, boundaries[:-1], "right") - 1]
    )
    starts = boundaries[:-1][in_bounds]
    return (
        starts,
        boundaries[1:][in_bounds],
        arrays.mix64(hashes[minimizers[starts] & arrays.LOW_32_MASK]),
    )


def _window_salts(
    texts: Texts, window_starts: np.ndarray, n_salts: np.ndarray, length: int
) -> np.ndarray:
    return (
        arrays.mix64(_substring_hashes(texts, length)[window_starts]) >> np.uint64(1)
    ).view(np.int64) % n_salts


def _candidate_pieces(
    block: Block, counts: KeyCounts, length: int, group_size: int
) -> Iterator[tasks.Columns]:
    """Yield the pieces whose anchors repeat. Later duplicates within the block are emitted but skip the sort."""
    texts = block.texts
    starts, ends, anchors = _anchored_runs(texts, length)
    anchor_counts = counts(anchors)
    starts, ends, anchors, anchor_counts = (
        column[anchor_counts > 1] for column in (starts, ends, anchors, anchor_counts)
    )

    # In periodic text the same anchor recurs every few bytes; merge these runs to limit the number of pieces.
    is_start = arrays.is_first(anchors, starts // length)
    is_start[1:] |= starts[1:] != ends[:-1]
    starts, ends, anchors, anchor_counts = (
        starts[is_start],
        ends[np.roll(is_start, -1)],
        anchors[is_start],
        anchor_counts[is_start],
    )
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    pieces = texts.take(starts, ends + length - 1)
    n_salts = -(-anchor_counts // group_size)
    unique_indices, codes = first_occurrences(pieces)
    is_duplicated = np.bincount(codes)[codes] > 1

    def build_columns(
        indices: np.ndarray,
        anchor: np.ndarray,
        salt: np.ndarray,
        salt_counts: np.ndarray,
    ) -> tasks.Columns:
        return {
            "anchor": anchor.view(np.int64),
            "salt": salt,
            "salts": salt_counts,
            "piece": pieces.take(indices),
            "copied": is_duplicated[indices],
            "text_id": block.text_ids[rows[indices]],
            "start": starts[indices] - texts.offsets[rows[indices]],
        }

    unsalted = unique_indices[n_salts[unique_indices] == 1]
    skewed = unique_indices[n_salts[unique_indices] > 1]
    yield build_columns(
        unsalted, anchors[unsalted], np.zeros(len(unsalted), int), n_salts[unsalted]
    )
    if len(skewed):
        piece_indices = np.repeat(skewed, (ends - starts)[skewed])
        salt = _window_salts(
            texts,
            arrays.concat_ranges(starts[skewed], (ends - starts)[skewed]),
            n_salts[piece_indices],
            length,
        )
        piece_indices, salt = np.divmod(
            np.unique(piece_indices * n_salts.max() + salt), n_salts.max()
        )
        yield build_columns(
            piece_indices, anchors[piece_indices], salt, n_salts[piece_indices]
        )
    duplicates = np.setdiff1d(np.arange(len(codes)), unique_indices)
    zeros = np.zeros(len(duplicates), int)
    yield build_columns(
        duplicates,
        arrays.hash_columns(block.text_ids[rows[duplicates]], starts[duplicates]),
        zeros,
        zeros,
    )


def _find_repeated_spans(
    pieces: pa.Table, groups: np.ndarray, length: int
) -> Iterator[tasks.Columns]:
    """Sort the windows of complete anchor groups and yield the byte ranges of the repeated windows."""
    for chunk, _ in tasks.iter_group_chunks(pieces, groups, "piece"):
        texts = Texts.of(chunk["piece"])
        n_salts = chunk["salts"].to_numpy()
        window_counts = np.where(n_salts > 0, np.diff(texts.offsets) - length + 1, 0)
        window_starts = arrays.concat_ranges(texts.offsets[:-1], window_counts)
        if (n_salts > 1).any():
            window_salts = _window_salts(
                texts, window_starts, np.repeat(n_salts, window_counts), length
            )
            window_starts = window_starts[
                window_salts == np.repeat(chunk["salt"].to_numpy(), window_counts)
            ]
        repeat_starts = np.sort(find_tied_suffixes(texts, window_starts, length))
        duplicate_rows = np.flatnonzero(chunk["copied"].to_numpy())
        rows = np.append(
            np.searchsorted(texts.offsets, repeat_starts, "right") - 1, duplicate_rows
        )
        starts = np.append(repeat_starts, texts.offsets[duplicate_rows])
        ends = np.append(repeat_starts + length, texts.offsets[duplicate_rows + 1])
        starts, ends, rows = arrays.merge_intervals(starts, ends, rows)
        shift = chunk["start"].to_numpy()[rows] - texts.offsets[rows]
        yield {
            "text_id": chunk["text_id"].take(rows),
            "start": starts + shift,
            "end": ends + shift,
        }


def _remove_spans(chunk: pa.Table) -> tasks.Columns:
    texts = Texts.of(chunk["text"])
    spans, offsets = list_values_and_offsets(chunk["spans"])
    rows = arrays.offsets_to_row_indices(offsets)
    starts, ends = (
        spans.field(name).to_numpy() + texts.offsets[rows] for name in ("start", "end")
    )
    starts, ends, rows = arrays.merge_intervals(starts, ends, rows)
    removed_spans = {
        "start": starts - texts.offsets[rows],
        "end": ends - texts.offsets[rows],
    }
    return {
        "n_bytes": np.diff(texts.offsets),
        "removed_spans": list_array(
            np.searchsorted(rows, np.arange(len(texts) + 1)), removed_spans
        ),
        "kept": texts.without(starts, ends),
    }
