"""Line deduplication using a partition-based edit distance similarity join (Li et al., 2011).

If a line is split into ``max_edits + 1`` segments, any line within ``max_edits`` edits contains at least one of those
segments unchanged, near its original position. Lines are indexed by length, segment number and segment content. Each
line probes the index with the few substrings that could match a segment of a line of each candidate length.

Lines generated from the same template share a segment, which creates skewed keys. Any split points are valid, so the
posting lists of those keys are re-segmented, balancing entropy across segments, until the lists are short.
"""

from __future__ import annotations

import functools
import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.blocks import BLOCK_BYTES, Block, KeyCounts, TextBlocks
from snapshot_lake.llm.edit_distance import MAX_EDITS, within_edit_distance
from snapshot_lake.llm.texts import Texts, list_array, list_values_and_offsets
from snapshot_lake.operators.skew import join_summary

_PLACE = ["doc_id", "version", "line_no"]
_ENTRY = "key long, length long, indexed boolean, line_id long"
_SKETCH_BITS = 8
_SHORT_LINE = 256
# Indexed and probe lines sampled per posting list to choose new split points. The choice never affects the results.
_CUT_SAMPLE = 32
_MAX_RECUTS = 4


def remove_repeated_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_length: int = 20,
    tile: int = 1 << 20,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every line within edit distance ``max_edits`` of an earlier line in the corpus.

    Texts are split on line feeds, and lines are ordered by ``doc_id`` and position. Lines shorter than ``min_length``
    characters require an exact match, and blank lines are always kept. Matching runs against the input, so a removed
    line can still cause later ones to be removed. Adds ``n_lines``, ``removed_lines`` (zero-based positions) and
    ``clean_text``. Lines that share a segment are compared in tiles of about ``tile`` characters per side; a posting
    list that spans several tiles is re-segmented first.

    A null text has no lines and stays null. Null ids sort last, and texts with the same id are ordered by their hash.
    Rows with the same id and text count as one document and get the same result. Empty input returns no rows.
    Texts and lines are never truncated: each is processed by one task, which needs about 50 times its size in memory.
    Added columns overwrite input columns of the same name; all others pass through.
    """
    if not 0 <= max_edits <= MAX_EDITS or min_length <= max_edits:
        raise ValueError(f"Allow 0 to {MAX_EDITS} edits, and fewer than min_length.")
    version = F.xxhash64("text")
    lines = docs.select("doc_id", version.alias("version"), "text")
    lines = lines.select(
        "doc_id",
        "version",
        F.posexplode(F.split("text", "\n")).alias("line_no", "text"),
    )
    lines = lines.where(F.col("text").rlike(r"\S"))
    compute_keys = functools.partial(
        segment_keys, max_edits=max_edits, min_length=min_length
    )
    with tasks.workspace(docs.sparkSession) as scratch:
        blocks = TextBlocks.of(lines, _PLACE, scratch, block_bytes)
        entries = blocks.map_with_counts(
            lambda block: compute_keys(block.texts)[0],
            (max_edits + 1) ** 3 / 256,
            lambda block, counts: _entries(block, counts, compute_keys(block.texts)),
            StructType([*StructType.fromDDL(f"{_ENTRY}, total long"), *lines.schema]),
        )
        candidates = _tiled(
            _split_skewed_lists(entries, max_edits, tile, scratch), tile
        )
        verify = functools.partial(_find_duplicate_lines, max_edits=max_edits)
        order = [F.asc_nulls_last(name) for name in _PLACE]
        near_duplicates = tasks.map_groups(
            candidates, ["key", "low", "high"], verify, "line_id long", order
        )
        near_duplicates = scratch.table(near_duplicates.distinct(), "near-copies")
        first_occurrences = blocks.map(
            lambda block: [
                block.rows.append_column("line_id", pa.array(block.text_ids))
            ],
            StructType([*lines.select(*_PLACE).schema]).add("line_id", "long"),
        )
        unique_lines = first_occurrences.join(
            near_duplicates, "line_id", "anti"
        ).groupBy("doc_id", "version")
        unique_lines = scratch.result(
            unique_lines.agg(F.collect_list("line_no").alias("lines")), "kept-lines"
        )

    joined, struct_col = tasks.join_as_struct(
        docs, {"doc_id": F.col("doc_id"), "version": version}, unique_lines
    )
    schema = "n_lines long, removed_lines array<int>, clean_text string"
    return tasks.with_computed_columns(
        joined, _rebuild_texts, schema, kept=F.col(struct_col).lines
    ).drop(struct_col)


def deduplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_length: int = 20
) -> DataFrame:
    """Replace each text with the output of :func:`remove_repeated_lines`, dropping rows that become blank.

    Rows whose text was already null or blank are kept. Other columns are unchanged.
    """
    texts, restore = tasks.aside(docs, "doc_id")
    cleaned = remove_repeated_lines(texts, max_edits, min_length)
    return restore(
        cleaned.where(
            (F.size("removed_lines") == 0) | F.col("clean_text").rlike(r"\S")
        ),
        "clean_text",
    )


def segment_keys(
    texts: Texts, max_edits: int, min_length: int
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of key, line index, target length and whether the key is indexed or only a probe.

    A line probes for lines of equal or shorter length. Segment ``i`` can shift by at most ``i`` positions relative to
    the start and ``max_edits - i`` relative to the end; otherwise another segment is also unchanged.
    """
    code_points, offsets = texts.code_points()
    hash_spans = arrays.make_span_hasher(code_points)
    parts = []
    for length_diff in range(max_edits + 1):
        rows = np.flatnonzero(np.diff(offsets) - length_diff >= min_length)
        lengths = np.diff(offsets)[rows] - length_diff
        cuts = offsets[rows] + np.arange(max_edits + 2)[:, None] * lengths // (
            max_edits + 1
        )
        for segment, hashes, is_indexed in _shifted_segment_hashes(
            hash_spans, cuts, length_diff
        ):
            parts.append(
                (
                    arrays.hash_columns(hashes, lengths, segment),
                    rows,
                    lengths,
                    np.full(len(rows), is_indexed),
                )
            )
    return tuple(map(np.concatenate, zip(*parts)))


def _shifted_segment_hashes(
    hash_spans: Callable, cuts: np.ndarray, length_diff: int
) -> Iterator[tuple[int, np.ndarray, bool]]:
    """Yield ``(segment number, hashes, is_indexed)`` for each allowed shift of each segment."""
    for segment in range(len(cuts) - 1):
        remaining = len(cuts) - 2 - segment
        for shift in range(
            max(-segment, length_diff - remaining),
            min(segment, length_diff + remaining) + 1,
        ):
            yield segment, hash_spans(
                cuts[segment] + shift, cuts[segment + 1] + shift
            ), length_diff == shift == 0


def _entries(
    block: Block, counts: KeyCounts, key_arrays: tuple[np.ndarray, ...]
) -> Iterator[tasks.Columns]:
    """Yield posting list entries for keys that occur more than once, with the key's count as ``total``."""
    totals = counts(key_arrays[0])
    keys, rows, lengths, indexed, totals = (
        column[totals > 1] for column in (*key_arrays, totals)
    )
    for batch in arrays.bounded_slices(lengths, 4 * tasks.CHUNK_BYTES):
        lines = block.rows.take(rows[batch])
        yield {
            "key": keys[batch].view(np.int64),
            "length": lengths[batch],
            "indexed": indexed[batch],
            "line_id": block.text_ids[rows[batch]],
            "total": totals[batch],
            **dict(zip(lines.column_names, lines.columns)),
        }


def _salt_count(tile: int) -> Column:
    """Return the number of salt buckets a posting list needs for each bucket to fit in a tile."""
    weight = F.least(F.greatest("length", F.lit(_SHORT_LINE)), F.lit(tile))
    return F.ceil(F.col("total") * weight / tile)


def _split_skewed_lists(
    entries: DataFrame, max_edits: int, tile: int, scratch: tasks.Workspace
) -> DataFrame:
    """Split skewed posting lists until most fit in a tile. Matching lines that shared a key still share one."""
    is_skewed = (_salt_count(tile) > 1) & (F.col("total") > _CUT_SAMPLE)
    unskewed_dfs = []
    entries = scratch.table(entries, "entries")
    while len(unskewed_dfs) < _MAX_RECUTS and not entries.where(is_skewed).isEmpty():
        unskewed_dfs.append(entries.where(~is_skewed))
        entries = scratch.table(
            _resegment_lists(entries.where(is_skewed), max_edits, scratch), "entries"
        )
    return functools.reduce(DataFrame.unionByName, unskewed_dfs, entries)


def _resegment_lists(
    skewed: DataFrame, max_edits: int, scratch: tasks.Workspace
) -> DataFrame:
    """Re-key each posting list with its own split points. Texts are joined back only for new keys that repeat."""
    sample_rank = F.row_number().over(
        Window.partitionBy("key", "indexed").orderBy(F.xxhash64("line_id"))
    )
    sample = skewed.select(
        "key",
        "indexed",
        F.left("text", "length").alias("text"),
        sample_rank.alias("draw"),
    )
    sample = sample.where(F.col("draw") <= _CUT_SAMPLE)
    choose_splits = functools.partial(_balanced_split_points, segments=max_edits + 1)
    cuts = scratch.table(
        tasks.map_groups(sample, ["key"], choose_splits, "key long, cuts array<long>"),
        "cuts",
    )

    members = join_summary(
        skewed.select("key", "length", "indexed", "line_id", "text"),
        cuts,
        ["key"],
        "inner",
    )
    rekeyed = tasks.map_tables(
        members, functools.partial(_list_member_keys, max_edits=max_edits), _ENTRY
    )
    rekeyed = scratch.table(
        rekeyed.groupBy("key", "length", "line_id").agg(
            F.max("indexed").alias("indexed")
        ),
        "keys",
    )
    key_stats = rekeyed.groupBy("key").agg(
        F.count("*").alias("total"), F.max("indexed").alias("has_indexed")
    )
    repeated = join_summary(
        rekeyed,
        key_stats.where("total > 1 AND has_indexed").drop("has_indexed"),
        ["key"],
        "inner",
    )
    return repeated.join(
        skewed.select("line_id", *_PLACE, "text").distinct(), "line_id"
    )


def _balanced_split_points(
    samples: pa.Table, lists: np.ndarray, segments: int
) -> Iterator[tasks.Columns]:
    """Choose split points that balance entropy across segments. Entropy is higher where lines agree less often."""
    has_indexed = arrays.row_sums(samples["indexed"].to_numpy(), lists) > 0
    for start, end in zip(lists[:-1][has_indexed], lists[1:][has_indexed]):
        lines = (
            Texts.of(samples["text"][start:end])
            .code_points()[0]
            .reshape(end - start, -1)
        )
        collision_prob = (
            sum((lines == line).sum(axis=0) for line in lines) / len(lines) ** 2
        )
        cum_entropy = np.cumsum(1e-6 - np.log(collision_prob))
        cuts = [0]
        for segment in range(1, segments):
            nearest = (
                np.abs(cum_entropy - cum_entropy[-1] * segment / segments).argmin() + 1
            )
            cuts.append(
                int(
                    np.clip(
                        nearest, cuts[-1] + 1, len(cum_entropy) - segments + segment
                    )
                )
            )
        yield {
            "key": samples["key"][start : start + 1],
            "cuts": [[*cuts, len(cum_entropy)]],
        }


def _list_member_keys(
    tables: Iterator[pa.Table], max_edits: int
) -> Iterator[tasks.Columns]:
    """Yield new segment keys for each entry, using its posting list's split points (``cuts``)."""
    for chunk in (chunk for table in tables for chunk in tasks.iter_chunks(table)):
        code_points, offsets = Texts.of(chunk["text"]).code_points()
        keys, lengths, indexed, ids = (
            chunk[name].to_numpy() for name in ("key", "length", "indexed", "line_id")
        )
        cuts = (
            offsets[:-1]
            + list_values_and_offsets(chunk["cuts"])[0]
            .to_numpy()
            .reshape(len(chunk), -1)
            .T
        )
        hash_spans = arrays.make_span_hasher(code_points)
        for length_diff in range(max_edits + 1):
            rows = np.flatnonzero(np.diff(offsets) == lengths + length_diff)
            for segment, hashes, is_indexed in _shifted_segment_hashes(
                hash_spans, cuts[:, rows], length_diff
            ):
                key = arrays.hash_columns(hashes, keys[rows], segment).view(np.int64)
                yield {
                    "key": key,
                    "length": lengths[rows],
                    "indexed": indexed[rows] & is_indexed,
                    "line_id": ids[rows],
                }


def _tiled(entries: DataFrame, tile: int) -> DataFrame:
    """Salt posting lists that are still large, replicating each entry to every tile (salt pair) with its salt."""
    salt = F.pmod(F.xxhash64("line_id"), _salt_count(tile))
    other_salt = F.col("other")
    paired = entries.withColumn(
        "other", F.explode(F.sequence(F.lit(0), _salt_count(tile) - 1))
    )
    return paired.withColumns(
        {"low": F.least(salt, other_salt), "high": F.greatest(salt, other_salt)}
    ).drop("other", "total")


def _parity_sketches(code_points: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a parity sketch of each line's hashed character bigrams. One edit flips at most four bits."""
    previous = np.roll(code_points, 1)
    previous[offsets[:-1]] = 0
    buckets = (previous * np.uint32(0x85EBCA6B) ^ code_points) * np.uint32(
        0x9E3779B1
    ) >> np.uint32(32 - _SKETCH_BITS)
    counts = np.bincount(
        (arrays.offsets_to_row_indices(offsets) << _SKETCH_BITS) + buckets,
        minlength=len(offsets) - 1 << _SKETCH_BITS,
    )
    return (
        np.packbits((counts & 1).astype(bool))
        .view(np.uint64)
        .reshape(len(offsets) - 1, -1)
    )


def _find_duplicate_lines(
    lines: pa.Table, tiles: np.ndarray, max_edits: int
) -> Iterator[tasks.Columns]:
    """Yield the ids of lines that match an earlier line in the same tile, stopping at each line's first match."""
    for chunk, bounds in tasks.iter_group_chunks(lines, tiles, "text"):
        code_points, offsets = Texts.of(chunk["text"]).code_points()
        sketches, ids, indexed = (
            _parity_sketches(code_points, offsets),
            chunk["line_id"].to_numpy(),
            chunk["indexed"].to_numpy(),
        )
        words = np.ascontiguousarray(sketches.T)
        duplicate_ids: set[int] = set()
        for tile in np.flatnonzero(
            (np.diff(bounds) > 1) & (arrays.row_sums(indexed, bounds) > 0)
        ):
            start = bounds[tile]
            for row in range(start + 1, bounds[tile + 1]):
                hamming_dist = np.bitwise_count(
                    words[:, start:row] ^ words[:, row, None]
                ).sum(axis=0, dtype=np.uint16)
                line = code_points[offsets[row] : offsets[row + 1]]
                if any(
                    within_edit_distance(
                        code_points[offsets[candidate] : offsets[candidate + 1]],
                        line,
                        max_edits,
                    )
                    for candidate in (hamming_dist <= 4 * max_edits).nonzero()[0]
                    + start
                    if ids[candidate] != ids[row]
                    and (indexed[candidate] or indexed[row])
                ):
                    duplicate_ids.add(ids[row])
        yield {"line_id": list(duplicate_ids)}


def _rebuild_texts(chunk: pa.Table) -> tasks.Columns:
    split = pc.split_pattern(chunk["text"], "\n")
    lines, offsets = list_values_and_offsets(split)
    kept_line_nos, kept_offsets = list_values_and_offsets(chunk["kept"])
    keep_mask = pc.equal(pc.utf8_ltrim(lines, string.whitespace), "").to_numpy(
        zero_copy_only=False
    )
    keep_mask[
        kept_line_nos.to_numpy() + offsets[arrays.offsets_to_row_indices(kept_offsets)]
    ] = True
    clean_text = pc.binary_join(
        list_array(
            arrays.lengths_to_offsets(keep_mask)[offsets], lines.filter(keep_mask)
        ),
        "\n",
    )
    return {
        "n_lines": np.diff(offsets),
        "removed_lines": list_array(
            arrays.lengths_to_offsets(~keep_mask)[offsets],
            arrays.concat_ranges(0, np.diff(offsets))[~keep_mask],
        ),
        "clean_text": pc.if_else(chunk["text"].is_valid(), clean_text, None),
    }
