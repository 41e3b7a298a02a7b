"""Substring deduplication with compact windows (Peng et al., 2023): remove near-duplicates of earlier passages.

For a given hash function, the Cartesian tree of a text's shingle hashes groups its passages by min-hash: each node is
a *compact window*, an interval of passages that share the node's hash. Windows with equal hashes collide, and an
interval join finds the passages that collide with the same text under enough hash functions. These candidates are then
verified by comparing their shingles.

Trees are built only over *regions*, ranges that share enough shingles with other texts for a passage to match.
Each window is compared with the earliest few windows of the same hash, which resolves nearly all passages. The rest use
prefix filtering: they probe an inverted index of earlier passages with their rarest shingles, since any match must
contain one of them. *Edge shingles*, repeated shingles left unmatched at the boundary of a match, probe the same index
to find sources that extend the match: first against their earliest few postings and, if still unmatched, the rest.

Most postings of a shingle share only one phrase with the probing passage. Both sides therefore carry a bitset sketch
of the surrounding shingles (``outline``), and the join prunes pairs whose sketches prove that the overlap is too small.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.blocks import (
    BLOCK_BYTES,
    Block,
    KeyCounts,
    TextBlocks,
    first_occurrences,
)
from snapshot_lake.llm.jaccard import SimilarityConfig
from snapshot_lake.llm.texts import (
    NOT_SPACE,
    Texts,
    binary_array,
    list_array,
    list_values_and_offsets,
)
from snapshot_lake.operators.skew import join_summary

_REGIONS = (
    "region long, text_id long, digest binary, offset int, shingles binary, frequencies binary, "
    "windows array<struct<key: long, first: int, last: int, centre: int>>"
)
_SPANS = "array<struct<start: int, end: int>>"
_WINDOWS = "region long, key long, first int, last int, centre int"
_OUTLINED = f"{_WINDOWS}, outline array<long>, hidden int"
_PROBES = f"{_OUTLINED}, is_edge boolean"
_EARLY_PARTNERS = 16
_EDGE_PARTNERS = 4
_PASSAGES_AT_ONCE = 4096
_SCRAMBLE = 0x9E3779B1


@dataclass(frozen=True)
class PassageRule:
    """Matching settings: passages of ``words`` words match if their shingle multisets reach ``similarity``.

    A pair is a candidate if ``agreeing`` of its ``hashes`` min-hashes are equal. The defaults find every exact
    duplicate and 98% of pairs at the threshold.

    An edge shingle is checked against its earliest few postings, and against the rest only if still unmatched, so exact
    duplicates are removed in full in any corpus. ``all_edge_partners`` checks all postings at once. That saves a pass
    but is quadratic for any phrase adjacent to many duplicates, even one that its first posting would resolve.
    """

    words: int = 50
    similarity: SimilarityConfig = SimilarityConfig()
    hashes: int = 8
    agreeing: int = 4
    all_edge_partners: bool = False

    def __post_init__(self) -> None:
        if self.width < 1 or not 1 <= self.agreeing <= self.hashes:
            raise ValueError(
                "A passage holds at least one shingle, and 1 to all of the hashes must agree."
            )

    @property
    def width(self) -> int:
        """Number of shingles in a passage."""
        return self.words - self.similarity.words + 1

    @property
    def overlap(self) -> int:
        """Minimum number of shingles that two matching passages share."""
        numerator, denominator = self.similarity.ratio
        return -(-2 * self.width * numerator // (denominator + numerator))

    @property
    def outline_longs(self) -> int:
        """Sketch size in longs, chosen so that the passages around one shingle set about a sixth of the bits."""
        return -(-self.width // 6)


def remove_repeated_passages(
    docs: DataFrame, rule: PassageRule = PassageRule(), block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Remove every passage that matches one in a document with a lower ``doc_id``, keeping the first occurrence.

    Words are runs of non-space characters, with A-Z lowercased. A match is removed from its first shared shingle to
    its last, and adjacent matches are merged. The search for a passage stops once all its repeated shingles are
    matched, so a passage shared by thousands of documents takes linear work.

    Adds ``n_words``, ``removed_spans`` (half-open word ranges), ``source_id`` (the lowest id found to contain a removed
    span), ``is_source`` (a passage of this document was removed from a later one) and ``clean_text``.

    Null texts have no words and stay null. Texts shorter than a passage and repeats within a text are preserved. Null
    ids sort last, and texts that share an id are ordered by hash. Rows with the same id and text count as one document
    and all get its result. Empty input returns no rows. Each text is processed whole, whatever its length, by one task
    that needs about 50 times its size in memory. Added columns overwrite input columns of the same name.
    """
    texts = docs.where(F.col("text").isNotNull()).select(
        "doc_id", tasks.text_digest().alias("digest"), "text"
    )
    with tasks.workspace(docs.sparkSession) as workspace:
        # Use a separate workspace: the blocks are as large as the corpus and not needed once the regions are written.
        with tasks.workspace(docs.sparkSession) as block_workspace:
            regions = TextBlocks.of(
                texts, ["doc_id", "digest"], block_workspace, block_bytes
            ).map_with_counts(
                lambda block: rule.similarity.shingle_sets(block.texts)[0],
                1 / 6,
                functools.partial(_build_regions, rule=rule),
                StructType([*StructType.fromDDL(_REGIONS), texts.schema["doc_id"]]),
            )
            regions = workspace.table(regions, "regions")
        matches = _find_matching_spans(regions, rule, workspace)

        start = F.col("offset") + F.col("start")
        end = F.col("offset") + F.col("end") + rule.similarity.words - 1
        sources = regions.select(F.col("region").alias("source"), "doc_id", "digest")
        matches_with_offsets = matches.join(
            regions.select("region", "digest", "offset"), "region"
        )
        removals = matches_with_offsets.join(sources.drop("digest"), "source")
        removals = removals.groupBy("digest").agg(
            F.collect_set(F.struct(start.alias("start"), end.alias("end"))).alias(
                "spans"
            ),
            F.min("doc_id").alias("source_id"),
        )
        source_digests = sources.join(
            matches.select("source").distinct(), "source"
        ).select("digest", F.lit(True).alias("quoted"))
        duplicates = texts.select("doc_id", "digest").distinct().groupBy("digest")
        duplicates = duplicates.agg(
            F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
        ).where("copies > 1")
        summaries = removals.join(source_digests.distinct(), "digest", "full").join(
            duplicates, "digest", "full"
        )
        summaries = workspace.result(summaries, "passages")

    joined, summary_name = tasks.join_as_struct(
        docs, {"digest": tasks.text_digest()}, summaries
    )
    summary = F.col(summary_name)
    is_copy = summary.copies.isNotNull() & ~F.col("doc_id").eqNullSafe(summary.first_id)
    schema = f"n_words long, removed_spans {_SPANS}, clean_text string"
    cleaned = tasks.with_computed_columns(
        joined,
        functools.partial(_remove_spans, rule=rule),
        schema,
        spans=summary.spans,
        is_copy=is_copy,
    )
    has_min_words = F.col("n_words") >= rule.words
    source_columns = {
        "source_id": F.least(
            summary.source_id, F.when(has_min_words & is_copy, summary.first_id)
        ),
        "is_source": has_min_words
        & ~is_copy
        & (summary.quoted.isNotNull() | summary.copies.isNotNull()),
    }
    return cleaned.withColumns(source_columns).drop(summary_name)


def _find_matching_spans(
    regions: DataFrame, rule: PassageRule, workspace: tasks.Workspace
) -> DataFrame:
    """Return the verified shingle spans (``region``, ``start``, ``end``), each with its ``source`` region."""
    rank = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_id"
    ).alias("rank")
    ranks = regions.select("region", rank)
    shingles = regions.select("region", "shingles")
    windows = regions.select("region", rank, F.inline("windows"))

    collisions = workspace.table(
        _find_collisions(windows, _earliest_windows(windows, 1)), "collisions"
    )
    matches = workspace.table(
        _verified(collisions, shingles, rule, rule.agreeing), "marks"
    )

    unresolved_intervals = _map_marked_regions(
        shingles,
        matches,
        _unresolved_intervals,
        rule,
        "open_region long, open_start int, open_end int",
    )
    is_unresolved = F.expr(
        "region = open_region AND first < open_end AND last >= open_start"
    )
    unresolved_windows = workspace.table(
        collisions.drop("other").join(unresolved_intervals, is_unresolved, "semi"),
        "searching",
    )
    collisions = _find_collisions(
        unresolved_windows,
        _earliest_windows(
            _filter_by_keys(windows, unresolved_windows), _EARLY_PARTNERS
        ),
    )
    matches = matches.union(
        workspace.table(_verified(collisions, shingles, rule, rule.agreeing), "marks")
    )

    probes = _map_marked_regions(
        regions.select("region", "shingles", "frequencies"),
        matches,
        _build_probes,
        rule,
        _PROBES,
    )
    probes = workspace.table(probes.join(ranks, "region"), "probes")
    if probes.isEmpty():
        return matches
    postings = tasks.map_tables(
        shingles,
        lambda tables: (_all_shingles(table, rule) for table in tables),
        _WINDOWS,
    )
    postings = workspace.table(
        _with_sketches(_filter_by_keys(postings, probes), shingles, rule).join(
            ranks, "region"
        ),
        "holders",
    )
    needs_all_postings = ~F.col("is_edge") | F.lit(rule.all_edge_partners)
    edge_probes = workspace.table(probes.where(~needs_all_postings), "edges")
    earliest_postings = workspace.table(
        _earliest_windows(_filter_by_keys(postings, edge_probes), _EDGE_PARTNERS),
        "first_holders",
    )
    collisions = _find_candidate_pairs(
        probes.where(needs_all_postings), postings, rule
    ).union(_find_candidate_pairs(edge_probes, earliest_postings, rule))
    probe_matches = workspace.table(_verified(collisions, shingles, rule, 1), "marks")
    matches = matches.union(probe_matches)

    unresolved_edges = workspace.table(
        _unresolved_edge_shingles(edge_probes, earliest_postings, probe_matches),
        "unsettled",
    )
    if unresolved_edges.isEmpty():
        return matches
    remaining_postings = _filter_by_keys(postings, unresolved_edges).join(
        earliest_postings, ["key", "region", "centre"], "anti"
    )
    collisions = _find_candidate_pairs(unresolved_edges, remaining_postings, rule)
    return matches.union(
        workspace.table(_verified(collisions, shingles, rule, 1), "marks")
    )


def _unresolved_edge_shingles(
    edge_probes: DataFrame, earliest_postings: DataFrame, matches: DataFrame
) -> DataFrame:
    """Return the edge shingles that no match covers and that may still have unchecked postings in earlier texts."""
    checked = earliest_postings.groupBy("key").agg(
        F.count("*").alias("tried"), F.max("rank").alias("last_tried")
    )
    pending = edge_probes.join(
        checked.where(F.col("tried") == _EDGE_PARTNERS), "key"
    ).where("last_tried < rank")
    is_covered = F.expr("region = marked_region AND start <= centre AND centre < end")
    return pending.join(
        matches.withColumnRenamed("region", "marked_region"), is_covered, "anti"
    ).select(*edge_probes.columns)


def _earliest_windows(windows: DataFrame, count: int) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("key").orderBy("rank", "region", "centre")
    )
    return (
        windows.withColumn("place", row_number)
        .where(F.col("place") <= count)
        .drop("place")
    )


def _filter_by_keys(windows: DataFrame, probes: DataFrame) -> DataFrame:
    return join_summary(windows, probes.select("key").distinct(), ["key"], "left_semi")


def _find_collisions(
    windows: DataFrame, source_windows: DataFrame, *extra_columns: str
) -> DataFrame:
    """Join windows by key to those in earlier texts, returned as an ``other`` struct with any ``extra_columns``."""
    source_windows = source_windows.select(
        "key",
        F.struct("rank", "region", "first", "last", "centre", *extra_columns).alias(
            "other"
        ),
    )
    return join_summary(windows, source_windows, ["key"], "inner").where(
        "other.rank < rank"
    )


def _find_candidate_pairs(
    windows: DataFrame, source_windows: DataFrame, rule: PassageRule
) -> DataFrame:
    """Find window collisions, pruning pairs whose sketches rule out a match."""
    return _find_collisions(windows, source_windows, "outline", "hidden").where(
        _overlap_upper_bound(rule) >= rule.overlap
    )


def _overlap_upper_bound(rule: PassageRule) -> Column:
    """Bound the overlap: a shared shingle is either the first on a shared bit or ``hidden`` in both sketches."""
    shared_bits = (
        F.col("outline")[i].bitwiseAND(F.col("other.outline")[i])
        for i in range(rule.outline_longs)
    )
    return sum(map(F.bit_count, shared_bits), F.least("hidden", "other.hidden"))


def _with_sketches(
    windows: DataFrame, shingles: DataFrame, rule: PassageRule
) -> DataFrame:
    windows_by_region = windows.groupBy("region").agg(
        F.collect_list(F.struct("key", "first", "last", "centre")).alias("windows")
    )
    joined = windows_by_region.join(shingles, "region")
    return tasks.map_tables(
        joined,
        lambda tables: (_sketch_listed_windows(table, rule) for table in tables),
        _OUTLINED,
    )


def _verified(
    collisions: DataFrame, shingles: DataFrame, rule: PassageRule, agreeing: int
) -> DataFrame:
    source_columns = [
        F.col("other")[name].alias(f"other_{name}")
        for name in ("first", "last", "centre")
    ]
    pairs = collisions.groupBy("region", F.col("other.region").alias("source"))
    pairs = pairs.agg(
        F.collect_list(
            F.struct("key", "first", "last", "centre", *source_columns)
        ).alias("collisions")
    )
    pairs = pairs.where(F.size("collisions") >= agreeing).join(shingles, "region")
    pairs = pairs.join(shingles.toDF("source", "source_shingles"), "source")
    schema = "region long, source long, start int, end int"
    return tasks.map_tables(
        pairs,
        lambda tables: (_verify_matches(table, rule, agreeing) for table in tables),
        schema,
    )


def _map_marked_regions(
    regions: DataFrame,
    matches: DataFrame,
    func: Callable,
    rule: PassageRule,
    schema: str,
) -> DataFrame:
    matches_by_region = matches.groupBy("region").agg(
        F.collect_set(F.struct("start", "end")).alias("marks")
    )
    joined = regions.join(matches_by_region, "region", "left")
    return tasks.map_tables(
        joined, lambda tables: (func(table, rule) for table in tables), schema
    )


def compact_windows(
    hashes: np.ndarray, lefts: np.ndarray, rights: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Build a Cartesian tree per interval and return the nodes (left, centre, right) spanning at least ``width``.

    Any subrange of a node that contains its centre has the centre's hash as its minimum. Ties are broken in
    pseudorandom order, which keeps the trees shallow on periodic text.
    """
    tie_breakers = (
        np.arange(len(hashes), dtype=np.uint64) * np.uint64(_SCRAMBLE)
        & arrays.LOW_32_MASK
    )
    priorities = hashes & ~arrays.LOW_32_MASK | tie_breakers
    nodes = [np.zeros((3, 0), np.int64)]
    while (has_min_width := rights - lefts >= width).any():
        lefts, rights, sizes = (
            lefts[has_min_width],
            rights[has_min_width],
            (rights - lefts)[has_min_width],
        )
        minima = np.minimum.reduceat(
            priorities[arrays.concat_ranges(lefts, sizes)],
            arrays.lengths_to_offsets(sizes)[:-1],
        )
        centres = (
            minima * np.uint64(pow(_SCRAMBLE, -1, 1 << 32)) & arrays.LOW_32_MASK
        ).view(np.int64)
        nodes.append(np.stack([lefts, centres, rights]))
        lefts = np.append(lefts, centres + 1)
        rights = np.append(centres, rights)
    return tuple(np.hstack(nodes))


def _qualifying_starts(
    flags: np.ndarray, offsets: np.ndarray, width: int, min_count: int
) -> np.ndarray:
    """Return the starts of passages that fit within one row and have at least ``min_count`` flagged shingles."""
    starts = np.flatnonzero(arrays.window_sums(flags, width) >= min_count)
    return starts[starts + width <= offsets[np.searchsorted(offsets, starts, "right")]]


def _first_occurrence_starts(
    shingles: np.ndarray, offsets: np.ndarray, width: int
) -> np.ndarray:
    """Map each start to its passage's first occurrence in the row, the only one that needs probing or indexing."""
    starts = np.arange(len(shingles))
    rows = arrays.offsets_to_row_indices(offsets)
    hashes = arrays.make_span_hasher(shingles)(
        starts, np.minimum(starts + width, len(shingles))
    )
    fits_in_row = starts + width <= offsets[rows + 1]
    first_indices, codes = first_occurrences(
        pa.array(arrays.hash_columns(hashes, np.where(fits_in_row, rows, -1)))
    )
    return np.where(fits_in_row, first_indices[codes], -1)


def _first_occurrence_predicate(
    shingles: np.ndarray, offsets: np.ndarray, width: int
) -> Callable:
    """Return a predicate testing whether any start from ``first`` to ``last`` is a passage's first occurrence."""
    prefix_counts = arrays.lengths_to_offsets(
        _first_occurrence_starts(shingles, offsets, width) == np.arange(len(shingles))
    )
    return lambda first, last: prefix_counts[last + 1] > prefix_counts[first]


def _build_regions(
    block: Block, counts: KeyCounts, rule: PassageRule
) -> Iterator[tasks.Columns]:
    """Yield a block's regions with their compact windows. Shingles unique to one text become 0 and never match."""
    words = block.texts.lower().words(NOT_SPACE)
    shingles = words.shingle_hashes(rule.similarity.words)
    offsets = words.shingle_offsets(rule.similarity.words)
    frequencies = counts(shingles)
    shingles[
        (frequencies == 1) | np.repeat(words.counts < rule.words, np.diff(offsets))
    ] = 0
    starts = _qualifying_starts(shingles != 0, offsets, rule.width, rule.overlap)
    rows = np.searchsorted(offsets, starts, "right") - 1
    starts, ends, rows = arrays.merge_intervals(starts, starts + rule.width, rows)
    positions = arrays.concat_ranges(starts, ends - starts)
    region_offsets = arrays.lengths_to_offsets(ends - starts)
    shingles = shingles[positions]
    frequencies = frequencies[positions]

    windows_per_seed = []
    has_first_occurrence = _first_occurrence_predicate(
        shingles, region_offsets, rule.width
    )
    for seed in range(rule.hashes):
        hashes = np.where(
            shingles != 0, arrays.hash_columns(shingles, seed), ~np.uint64(0)
        )
        left, centre, right = compact_windows(
            hashes, region_offsets[:-1], region_offsets[1:], rule.width
        )
        first = np.maximum(left, centre - rule.width + 1)
        last = np.minimum(centre, right - rule.width)
        keep_mask = (shingles[centre] != 0) & has_first_occurrence(first, last)
        windows_per_seed.append(
            np.stack([hashes[centre].view(np.int64), first, last, centre])[:, keep_mask]
        )
    windows = np.hstack(windows_per_seed)
    windows = windows[:, np.argsort(windows[3], kind="stable")]
    window_offsets = np.searchsorted(windows[3], region_offsets)
    windows[1:] -= region_offsets[arrays.offsets_to_row_indices(window_offsets)]
    yield {
        "region": (block.number << 32) + np.arange(len(rows)),
        "text_id": block.text_ids[rows],
        "digest": block.rows["digest"].take(rows),
        "offset": starts - offsets[rows],
        "shingles": binary_array(shingles, 8 * region_offsets),
        "frequencies": binary_array(frequencies, 8 * region_offsets),
        "windows": list_array(
            window_offsets, dict(zip(("key", "first", "last", "centre"), windows))
        ),
        "doc_id": block.rows["doc_id"].take(rows),
    }


def _unpack_shingles(column: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    packed = Texts.of(column)
    return np.frombuffer(packed.data, np.uint64), packed.offsets // 8


def _verify_matches(pairs: pa.Table, rule: PassageRule, agreeing: int) -> tasks.Columns:
    """Join the colliding intervals of each region pair and verify passages covered by at least ``agreeing`` of them."""
    target, target_offsets = _unpack_shingles(pairs["shingles"])
    source, source_offsets = _unpack_shingles(pairs["source_shingles"])
    collisions, offsets = list_values_and_offsets(pairs["collisions"])
    pair_indices, field_names = arrays.offsets_to_row_indices(offsets), (
        "first",
        "last",
        "centre",
    )
    first, last, centre = (
        collisions.field(name).to_numpy() + target_offsets[pair_indices]
        for name in field_names
    )
    source_first, source_last, source_centre = (
        collisions.field(f"other_{name}").to_numpy() + source_offsets[pair_indices]
        for name in field_names
    )

    unique_indices = np.unique(
        arrays.hash_columns(collisions.field("key").to_numpy(), centre, first, last),
        return_index=True,
    )[1]
    is_candidate = (
        arrays.coverage_counts(
            first[unique_indices], last[unique_indices] + 1, len(target)
        )
        >= agreeing
    )
    canonical_starts = _first_occurrence_starts(target, target_offsets, rule.width)
    is_candidate &= canonical_starts == np.arange(len(target))
    # Periodic text repeats a source passage at many positions, so verify only its first occurrence.
    candidates = [np.zeros(0, np.int64)]
    canonical_source_starts = _first_occurrence_starts(
        source, source_offsets, rule.width
    )
    for batch in arrays.bounded_slices(last - first + 1, 1 << 19):
        starts = arrays.concat_ranges(first[batch], (last - first + 1)[batch])
        collision_indices = np.repeat(
            np.arange(batch.start, batch.stop), (last - first + 1)[batch]
        )[is_candidate[starts]]
        starts = starts[is_candidate[starts]]
        source_starts = np.clip(
            starts + (source_centre - centre)[collision_indices],
            source_first[collision_indices],
            source_last[collision_indices],
        )
        candidates.append(
            arrays.distinct(starts << 32 | canonical_source_starts[source_starts])
        )
    starts, source_starts = np.divmod(
        arrays.distinct(np.concatenate(candidates)), 1 << 32
    )

    # The extra trailing slot is a sentinel for starts without a complete passage (index -1).
    relative_starts = np.full(len(target) + 1, rule.width)
    relative_ends = np.zeros(len(target) + 1, np.int64)
    for batch_start in range(0, len(starts), _PASSAGES_AT_ONCE):
        batch = slice(batch_start, batch_start + _PASSAGES_AT_ONCE)
        passages = sliding_window_view(target, rule.width)[starts[batch]]
        is_shared = count_common_shingles(
            passages,
            sliding_window_view(source, rule.width)[source_starts[batch]],
            rule.overlap,
        )
        is_match = is_shared.sum(axis=1) >= rule.overlap
        np.minimum.at(
            relative_starts, starts[batch][is_match], is_shared[is_match].argmax(axis=1)
        )
        np.maximum.at(
            relative_ends,
            starts[batch][is_match],
            rule.width - is_shared[is_match, ::-1].argmax(axis=1),
        )
    matched_starts = np.flatnonzero(relative_ends[canonical_starts])
    starts = matched_starts + relative_starts[canonical_starts[matched_starts]]
    ends = matched_starts + relative_ends[canonical_starts[matched_starts]]
    starts, ends, pair_indices = arrays.merge_intervals(
        starts, ends, np.searchsorted(target_offsets, starts, "right") - 1
    )
    return {
        "region": pairs["region"].take(pair_indices),
        "source": pairs["source"].take(pair_indices),
        "start": starts - target_offsets[pair_indices],
        "end": ends - target_offsets[pair_indices],
    }


def count_common_shingles(
    passages: np.ndarray, source_passages: np.ndarray, min_overlap: int
) -> np.ndarray:
    """Flag shingles paired one-to-one with the source passage's: at least ``min_overlap``, if that many are shared."""
    is_shared = (passages == source_passages) & (passages != 0)
    unaligned = np.flatnonzero(is_shared.sum(axis=1) < min_overlap)
    merged = np.sort(
        np.hstack([passages[unaligned], source_passages[unaligned]]), axis=1
    )
    unaligned = unaligned[
        ((merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != 0)).sum(axis=1)
        >= min_overlap
    ]
    # The count above includes repeats within one passage. Encoding occurrence numbers leaves only shared ones equal.
    merged = np.sort(
        np.hstack(
            [
                _encode_occurrences(passages[unaligned]),
                _encode_occurrences(source_passages[unaligned]),
            ]
        ),
        axis=1,
    )
    unaligned = unaligned[
        ((merged[:, 1:] == merged[:, :-1]) & (merged[:, 1:] != 0)).sum(axis=1)
        >= min_overlap
    ]
    target = passages[unaligned]
    source = source_passages[unaligned]
    prior_counts = np.tril(target[:, :, None] == target[:, None, :], -1).sum(axis=2)
    is_shared[unaligned] = (
        prior_counts < (target[:, :, None] == source[:, None, :]).sum(axis=2)
    ) & (target != 0)
    return is_shared


def _encode_occurrences(passages: np.ndarray) -> np.ndarray:
    """Sort each passage's shingles and encode every repeat occurrence as a distinct value. Zeros are unchanged."""
    sorted_shingles = np.sort(passages, axis=1)
    positions = np.arange(passages.shape[1], dtype=np.uint64)
    run_starts = np.maximum.accumulate(
        positions * (sorted_shingles != np.roll(sorted_shingles, 1, axis=1)), axis=1
    )
    return sorted_shingles * (2 * (positions - run_starts) * arrays.GOLDEN_GAMMA + 1)


def _unmarked_shingles(regions: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a mask of repeated shingles not covered by a match, along with all shingles and their offsets."""
    shingles, offsets = _unpack_shingles(regions["shingles"])
    matches, match_offsets = list_values_and_offsets(regions["marks"])
    starts, ends = (
        matches.field(name).to_numpy()
        + offsets[arrays.offsets_to_row_indices(match_offsets)]
        for name in ("start", "end")
    )
    return (
        (shingles != 0) & (arrays.coverage_counts(starts, ends, len(shingles)) == 0),
        shingles,
        offsets,
    )


def _build_probes(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    prefix_probes = pa.table(_rarest_shingles(regions, rule))
    edge_probes = pa.table(_edge_shingles(regions, rule))
    is_edge = np.repeat([False, True], [len(prefix_probes), len(edge_probes)])
    probes = pa.concat_tables([prefix_probes, edge_probes])
    rows = pc.index_in(probes["region"], regions["region"]).to_numpy()
    sketch_columns = _build_sketches(
        regions, rows, probes["first"].to_numpy(), probes["last"].to_numpy(), rule
    )
    return {
        **dict(zip(probes.column_names, probes.columns)),
        **sketch_columns,
        "is_edge": is_edge,
    }


def _sketch_listed_windows(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    windows, offsets = list_values_and_offsets(regions["windows"])
    columns = {name: windows.field(name) for name in ("key", "first", "last", "centre")}
    rows = arrays.offsets_to_row_indices(offsets)
    sketch_columns = _build_sketches(
        regions, rows, columns["first"].to_numpy(), columns["last"].to_numpy(), rule
    )
    return {"region": regions["region"].take(rows), **columns, **sketch_columns}


def _build_sketches(
    regions: pa.Table,
    rows: np.ndarray,
    first: np.ndarray,
    last: np.ndarray,
    rule: PassageRule,
) -> tasks.Columns:
    """Hash each window's shingles into a bitset (``outline``) and count those lost to bit collisions (``hidden``).

    Each repeat of a shingle is hashed separately. Otherwise any two repetitive texts would pass the overlap bound.
    """
    shingles, offsets = _unpack_shingles(regions["shingles"])
    num_bits = 64 * rule.outline_longs
    count_prior_occurrences = _make_occurrence_counter(shingles)
    # Shingles that cannot match map to an extra sentinel bit.
    bit_indices = np.where(
        shingles != 0, (shingles >> np.uint64(32)).view(np.int64) % num_bits, num_bits
    )
    starts = offsets[rows] + first
    lengths = last - first + rule.width
    sketches = np.zeros((len(rows), num_bits // 8), np.uint8)
    for batch in arrays.bounded_slices(lengths, 1 << 16):
        flags = np.zeros((batch.stop - batch.start, num_bits + 1), bool)
        row_offsets = np.repeat(np.arange(0, flags.size, num_bits + 1), lengths[batch])
        positions = arrays.concat_ranges(starts[batch], lengths[batch])
        batch_bits, (repeat_indices, prior_counts) = bit_indices[
            positions
        ], count_prior_occurrences(positions, np.repeat(starts[batch], lengths[batch]))
        batch_bits[repeat_indices] = (
            arrays.hash_columns(shingles[positions[repeat_indices]], prior_counts)
            >> np.uint64(32)
        ).view(np.int64) % num_bits
        flags.ravel()[row_offsets + batch_bits] = True
        sketches[batch] = np.packbits(flags[:, :num_bits], axis=1)
    sketch_longs = sketches.view(np.int64)
    prefix_counts = arrays.lengths_to_offsets(shingles != 0)
    popcounts = np.bitwise_count(sketches.view(np.uint64)).sum(axis=1, dtype=np.int64)
    return {
        "outline": pa.FixedSizeListArray.from_arrays(
            pa.array(sketch_longs.ravel()), rule.outline_longs
        ),
        "hidden": prefix_counts[starts + lengths] - prefix_counts[starts] - popcounts,
    }


def _make_occurrence_counter(shingles: np.ndarray) -> Callable:
    """Return a function that finds the positions whose shingle already occurred since ``starts``, and how often."""
    order = np.argsort(shingles, kind="stable")
    is_repeat = (shingles[order[1:]] == shingles[order[:-1]]) & (
        shingles[order[1:]] != 0
    )
    previous = np.full(len(order), -1)
    ranks = np.empty_like(order)
    previous[order[1:][is_repeat]], ranks[order] = order[:-1][is_repeat], np.arange(
        len(order)
    )
    keys = (arrays.lengths_to_offsets(~is_repeat) << 32) + order

    def count_prior_occurrences(
        places: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        repeat_indices = np.flatnonzero(previous[places] >= starts)
        repeat_ranks = ranks[places[repeat_indices]]
        return repeat_indices, repeat_ranks - np.searchsorted(
            keys, keys[repeat_ranks] - places[repeat_indices] + starts[repeat_indices]
        )

    return count_prior_occurrences


def _edge_shingles(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    """Return the unmatched repeated shingles of matchable passages that have too few to count as unresolved."""
    is_unmatched, shingles, offsets = _unmarked_shingles(regions)
    starts = _qualifying_starts(shingles != 0, offsets, rule.width, rule.overlap)
    starts = starts[
        arrays.window_sums(is_unmatched, rule.width)[starts]
        <= rule.width - rule.overlap
    ]
    centres = np.flatnonzero(
        is_unmatched
        & (arrays.coverage_counts(starts, starts + rule.width, len(shingles)) > 0)
    )
    return _shingle_windows(regions, shingles, offsets, centres, rule)


def _unresolved_starts(
    regions: pa.Table, rule: PassageRule
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the starts of matchable passages with more unmatched repeated shingles than a match may differ by."""
    is_unmatched, shingles, offsets = _unmarked_shingles(regions)
    starts = _qualifying_starts(
        is_unmatched, offsets, rule.width, rule.width - rule.overlap + 1
    )
    starts = starts[
        arrays.window_sums(shingles != 0, rule.width)[starts] >= rule.overlap
    ]
    return (
        arrays.distinct(
            _first_occurrence_starts(shingles, offsets, rule.width)[starts]
        ),
        shingles,
        offsets,
    )


def _unresolved_intervals(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    starts, _, offsets = _unresolved_starts(regions, rule)
    starts, ends, rows = arrays.merge_intervals(
        starts, starts + 1, np.searchsorted(offsets, starts, "right") - 1
    )
    region = regions["region"].take(rows)
    return {
        "open_region": region,
        "open_start": starts - offsets[rows],
        "open_end": ends - offsets[rows],
    }


def _rarest_shingles(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    """Select each unresolved passage's rarest shingles: one more than a match can miss, as a multiset or a set."""
    starts, shingles, offsets = _unresolved_starts(regions, rule)
    numerator, denominator = rule.similarity.ratio
    sort_keys = _unpack_shingles(regions["frequencies"])[0] << np.uint64(
        32
    ) | shingles >> np.uint64(32)
    first = np.full(len(shingles), len(shingles))
    last = np.full(len(shingles), -1)
    for batch_start in range(0, len(starts), _PASSAGES_AT_ONCE):
        passage_starts = starts[batch_start : batch_start + _PASSAGES_AT_ONCE, None]
        positions = passage_starts + np.argsort(
            sort_keys[passage_starts + np.arange(rule.width)], axis=1, kind="stable"
        )
        is_first = shingles[positions] != np.roll(shingles[positions], 1, axis=1)
        is_first[:, 0] = True
        max_missing = (
            is_first.sum(axis=1, keepdims=True)
            * (denominator - numerator)
            // denominator
        )
        in_prefix = (
            is_first
            & (is_first.cumsum(axis=1) <= max_missing + 1)
            & (np.arange(rule.width) <= rule.width - rule.overlap)
        )
        selected_starts = np.broadcast_to(passage_starts, positions.shape)[in_prefix]
        np.minimum.at(first, positions[in_prefix], selected_starts)
        np.maximum.at(last, positions[in_prefix], selected_starts)
    centres = np.flatnonzero((last >= 0) & (shingles != 0))
    return _build_window_columns(
        regions, shingles, offsets, first[centres], last[centres], centres
    )


def _all_shingles(regions: pa.Table, rule: PassageRule) -> tasks.Columns:
    shingles, offsets = _unpack_shingles(regions["shingles"])
    return _shingle_windows(regions, shingles, offsets, np.flatnonzero(shingles), rule)


def _shingle_windows(
    regions: pa.Table,
    shingles: np.ndarray,
    offsets: np.ndarray,
    centres: np.ndarray,
    rule: PassageRule,
) -> tasks.Columns:
    """Build a window for each shingle at ``centres``, covering the passages that contain it."""
    rows = arrays.offsets_to_row_indices(offsets)[centres]
    first = np.maximum(offsets[rows], centres - rule.width + 1)
    last = np.minimum(centres, offsets[rows + 1] - rule.width)
    keep_mask = _first_occurrence_predicate(shingles, offsets, rule.width)(first, last)
    return _build_window_columns(
        regions,
        shingles,
        offsets,
        first[keep_mask],
        last[keep_mask],
        centres[keep_mask],
    )


def _build_window_columns(
    regions: pa.Table, shingles: np.ndarray, offsets: np.ndarray, *places: np.ndarray
) -> tasks.Columns:
    rows = np.searchsorted(offsets, places[-1], "right") - 1
    relative_positions = {
        name: positions - offsets[rows]
        for name, positions in zip(("first", "last", "centre"), places)
    }
    return {
        "region": regions["region"].take(rows),
        "key": shingles[places[-1]].view(np.int64),
        **relative_positions,
    }


def _remove_spans(chunk: pa.Table, rule: PassageRule) -> tasks.Columns:
    words = Texts.of(chunk["text"]).words(NOT_SPACE)
    spans, offsets = list_values_and_offsets(chunk["spans"])
    duplicate_rows = np.flatnonzero(
        chunk["is_copy"].to_numpy() & (words.counts >= rule.words)
    )
    rows = np.append(arrays.offsets_to_row_indices(offsets), duplicate_rows)
    starts = (
        np.append(spans.field("start").to_numpy(), np.zeros(len(duplicate_rows), int))
        + words.offsets[rows]
    )
    ends = (
        np.append(spans.field("end").to_numpy(), words.counts[duplicate_rows])
        + words.offsets[rows]
    )
    starts, ends, rows = arrays.merge_intervals(starts, ends, rows)
    removed_spans = {
        "start": starts - words.offsets[rows],
        "end": ends - words.offsets[rows],
    }
    clean_text = words.texts.without(words.starts[starts], words.ends[ends - 1])
    return {
        "n_words": words.counts,
        "removed_spans": list_array(
            np.searchsorted(rows, np.arange(len(chunk) + 1)), removed_spans
        ),
        "clean_text": pc.if_else(chunk["text"].is_valid(), clean_text, None),
    }
