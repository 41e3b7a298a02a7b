"""Exact Jaccard similarity self-join on word shingles, using partition-based signatures (Deng et al., 2015).

Shingles are hashed into segments, whose number depends on the set's size band. By the pigeonhole principle, if two
sets differ in at most ``d`` shingles and a budget of ``d + 1`` units is allocated across the segments, some segment
has fewer differences than units. Each set is therefore indexed by its subset in every segment and by that subset's
one-deletion neighbourhood. It probes with up to two units per segment, allocated to the shortest posting lists.

A shingle unique to one text is a guaranteed mismatch. It is excluded from the signatures and reduces the set's *slack*
(remaining mismatch budget). Two sets can match only if their total slack is non-negative; the one with more probes.
"""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.llm import arrays, tasks
from snapshot_lake.llm.blocks import BLOCK_BYTES, Block, KeyCounts, TextBlocks
from snapshot_lake.llm.texts import NOT_SPACE, Texts, distinct_per_row, list_array
from snapshot_lake.operators.components import connected_components
from snapshot_lake.operators.skew import join_summary

_SETS_SCHEMA = (
    "set_id long, digest binary, n_shingles long, slack long, centrality double, text string, "
    "held array<long>, probes array<long>"
)
_DELETION_SALT = np.uint64(0x5851F42D4C957F2D)
_SETS_PER_TILE = 1024
_COLUMNS_PER_BATCH = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their sets of ``words``-word shingles is at least ``threshold``."""

    threshold: float = 0.75
    words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.words < 1:
            raise ValueError(
                "The threshold must lie in (0, 1], and a shingle has at least one word."
            )

    @functools.cached_property
    def ratio(self) -> tuple[int, int]:
        return Fraction(str(self.threshold)).as_integer_ratio()

    def shingle_sets(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingle hashes of each text, and their offsets."""
        words = texts.lower().words(NOT_SPACE)
        return distinct_per_row(
            words.shingle_hashes(self.words), words.shingle_offsets(self.words)
        )


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = 1 << 18,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near-duplicate documents into connected components.

    Adds ``n_shingles``, ``component_id`` (the component's minimum ``doc_id``) and ``component_size``.

    Words are runs of non-space characters, with A-Z lowercased. A text shorter than a shingle forms a single shingle.
    There are no false negatives, and matches are verified on the actual words, in tiles of about ``tile`` shingles per
    side. Pairs already in the same component are skipped, so a large group of duplicates takes linear work.

    Null, empty and blank texts have no shingles and match nothing. Each row is a document: duplicate rows match, but
    sharing an id is not enough. ``component_id`` is null only if every id in the component is null. Empty input
    returns no rows. Texts are never truncated: each is compared by a single task that needs about 50 times its size in
    memory. Added columns overwrite input columns of the same name; all others pass through.
    """
    groups = _cluster_texts(docs, similarity, tile, block_bytes)
    joined, struct_col = tasks.join_as_struct(
        docs, {"digest": tasks.text_digest()}, groups
    )
    group = F.col(struct_col)
    new_cols = {
        "n_shingles": group.n_shingles,
        "component_id": F.when(group.n_shingles > 0, group.keeper.doc_id).otherwise(
            F.col("doc_id")
        ),
        "component_size": F.when(group.n_shingles > 0, group.component_size).otherwise(
            1
        ),
    }
    return joined.withColumns(new_cols).drop(struct_col)


def keep_one_per_group(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile: int = 1 << 18,
) -> DataFrame:
    """Deduplicate ``docs`` to one row per :func:`group_near_duplicates` component, preserving the input columns.

    The row with the lowest id is kept. Ties are broken by lowest text digest, then by lowest row hash.
    """
    groups = _cluster_texts(docs, similarity, tile, BLOCK_BYTES)
    joined, struct_col = tasks.join_as_struct(
        docs, {"digest": tasks.text_digest()}, groups
    )
    group = F.col(struct_col)
    is_canonical = (group.digest == group.keeper.digest) & F.col("doc_id").eqNullSafe(
        group.keeper.doc_id
    )
    canonical = joined.where(is_canonical | (group.n_shingles == 0))
    has_duplicates = (group.n_shingles > 0) & (group.keeper.copies > 1)
    if groups.where("n_shingles > 0 AND keeper.copies > 1").isEmpty():
        return canonical.drop(struct_col)
    rank_col = tasks.temp_column_name()
    row_hash = F.xxhash64(F.to_json(F.struct("*")))
    ranked = canonical.where(has_duplicates).withColumn(
        rank_col, F.row_number().over(Window.partitionBy(struct_col).orderBy(row_hash))
    )
    return (
        canonical.where(~has_duplicates)
        .union(ranked.where(F.col(rank_col) == 1).drop(rank_col))
        .drop(struct_col)
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilarityConfig, tile: int, block_bytes: int
) -> DataFrame:
    """Return each distinct text's shingle count, and the size and canonical row (``keeper``) of its component."""
    digest = tasks.text_digest().alias("digest")
    with tasks.workspace(docs.sparkSession) as workspace:
        texts = docs.select(digest, F.coalesce("text", F.lit("")).alias("text"))
        signatures = TextBlocks.of(
            texts, ["digest"], workspace, block_bytes
        ).map_with_counts(
            lambda block: similarity.shingle_sets(block.texts)[0],
            1 / 6,
            functools.partial(_build_set_signatures, similarity=similarity),
            _SETS_SCHEMA,
        )
        sets = workspace.table(signatures, "sets")
        labels = _label_components(
            sets,
            functools.partial(_verify_candidates, sets, similarity, tile),
            workspace,
        )

        doc_counts = docs.groupBy("doc_id", digest).agg(F.count("*").alias("copies"))
        sort_key = F.struct(
            F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest", "copies"
        )
        texts = doc_counts.groupBy("digest").agg(
            F.min(sort_key).alias("keeper"), F.sum("copies").alias("copies")
        )
        texts = texts.join(
            _with_component_labels(
                sets.select("set_id", "digest", "n_shingles"), labels
            ),
            "digest",
        )
        texts = workspace.table(texts, "texts")
        component_aggs = [
            F.min("keeper").alias("keeper"),
            F.sum("copies").alias("component_size"),
        ]
        components = texts.groupBy("component").agg(*component_aggs)
        groups = join_summary(
            texts.select("digest", "n_shingles", "component"), components, ["component"]
        )
        return workspace.result(groups.drop("component"), "groups")


def _label_components(
    sets: DataFrame, verify: Callable[..., DataFrame], workspace: tasks.Workspace
) -> DataFrame:
    """Label connected components: verify each set against its most central candidate, then cross-component pairs."""
    probes = sets.select(
        "set_id", "slack", "centrality", F.explode("probes").alias("key")
    )
    hub_aggs = [
        F.max_by("set_id", "centrality").alias("hub"),
        F.max("centrality").alias("hub_centrality"),
    ]
    hubs = probes.groupBy("key").agg(
        *hub_aggs, F.max("slack").alias("reach"), F.count("*").alias("probers")
    )
    inverted_index = sets.select("set_id", "slack", F.explode("held").alias("key"))
    postings = join_summary(inverted_index, hubs, ["key"], "inner").where(
        "slack + reach >= 0 AND (probers > 1 OR set_id != hub)"
    )
    postings = workspace.table(postings.drop("reach", "probers"), "lists")

    hub_pairs = (
        postings.where("set_id != hub")
        .groupBy("set_id")
        .agg(F.max_by("hub", "hub_centrality").alias("team"))
    )
    hub_pairs = workspace.table(hub_pairs, "spokes")
    edges = verify(
        hub_pairs.select("team", F.col("team").alias("set_id")).distinct(), hub_pairs
    )
    labels = workspace.table(
        connected_components(edges, workspace.location("stars")), "labels"
    )

    probers, members = _unresolved_candidates(
        _with_component_labels(probes, labels),
        _with_component_labels(postings, labels),
        workspace,
    )
    edges = workspace.table(verify(probers, members).where("a != b"), "links")
    return (
        labels
        if edges.isEmpty()
        else connected_components(edges.union(labels), workspace.location("components"))
    )


def _unresolved_candidates(
    probes: DataFrame, postings: DataFrame, workspace: tasks.Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the probing sets in groups (``team``), and each group's candidates from other components.

    Probing sets are grouped by hub and by whether they belong to the hub's component. A large component is therefore
    compared only with its few neighbouring sets, never with itself.
    """
    component_bounds = [
        F.min("component").alias("low"),
        F.max("component").alias("high"),
    ]
    key_components = probes.select("key", "component").union(
        postings.select("key", "component")
    )
    unresolved_keys = workspace.table(
        key_components.groupBy("key")
        .agg(*component_bounds)
        .where("low != high")
        .select("key"),
        "mixed",
    )
    probes = workspace.table(probes.join(unresolved_keys, "key", "semi"), "probes")

    hubs = probes.groupBy("key").agg(
        F.max(F.struct("centrality", "set_id", "component")).alias("hub")
    )
    probe_groups = (
        join_summary(probes, hubs, ["key"])
        .groupBy("set_id", "component")
        .agg(F.max("hub").alias("hub"))
    )
    group_id = F.xxhash64(
        "hub.set_id", F.col("hub.component") == F.col("component")
    ).alias("team")
    probe_groups = workspace.table(probe_groups.select(group_id, "set_id"), "teams")
    group_keys = (
        probes.join(probe_groups, "set_id")
        .groupBy("team", "key")
        .agg(*component_bounds, F.max("slack").alias("reach"))
    )
    candidates = postings.join(group_keys, "key").where(
        "slack + reach >= 0 AND (low != high OR component != low)"
    )
    return probe_groups, workspace.table(
        candidates.select("team", "set_id").distinct(), "members"
    )


def _with_component_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    joined = rows.join(labels.toDF("set_id", "component"), "set_id", "left")
    return joined.withColumn("component", F.coalesce("component", "set_id"))


def _verify_candidates(
    sets: DataFrame,
    similarity: SimilarityConfig,
    tile: int,
    probers: DataFrame,
    members: DataFrame,
) -> DataFrame:
    """Return edges spanning the matches between each group's ``probers`` and ``members``. Large groups are tiled."""
    sides = probers.withColumn("probing", F.lit(True)).unionByName(
        members.withColumn("probing", F.lit(False))
    )
    candidates = sets.where(F.col("text").isNotNull())
    weight = F.least(
        F.greatest("n_shingles", F.lit(tile // _SETS_PER_TILE)), F.lit(tile)
    )
    tiles = sides.join(candidates.select("set_id", "n_shingles"), "set_id").groupBy(
        "team"
    )
    tiles = tiles.agg(
        F.ceil(F.sum(F.when(F.col("probing"), weight)) / tile).alias("rows"),
        F.ceil(F.sum(F.when(~F.col("probing"), weight)) / tile).alias("columns"),
    )
    joined = join_summary(sides, tiles.dropna(), ["team"], "inner").join(
        candidates.select("set_id", "text"), "set_id"
    )

    def explode_tile_indices(count_col: str, is_probe_axis: bool) -> Column:
        hash_bucket = F.array(F.pmod(F.xxhash64("set_id"), F.col(count_col)))
        return F.explode(
            F.when(F.col("probing") == is_probe_axis, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    tiled = joined.withColumn("row", explode_tile_indices("rows", True)).withColumn(
        "column", explode_tile_indices("columns", False)
    )
    find_edges = functools.partial(_find_tile_edges, similarity=similarity)
    return tasks.map_groups(
        tiled,
        ["team", "row", "column"],
        find_edges,
        "a long, b long",
        order=["probing"],
    )


def _build_set_signatures(
    block: Block, counts: KeyCounts, similarity: SimilarityConfig
) -> Iterator[tasks.Columns]:
    numerator, denominator = similarity.ratio
    shingles, offsets = similarity.shingle_sets(block.texts)
    frequencies = counts(shingles)
    sizes = np.diff(offsets)
    shared_counts = arrays.row_sums(frequencies > 1, offsets)
    slacks = (denominator - numerator) * sizes - (denominator + numerator) * (
        sizes - shared_counts
    )
    can_match = (sizes > 0) & (denominator * shared_counts >= numerator * sizes)
    empty_keys = np.zeros(0, np.uint64)
    signatures = [empty_keys] * len(sizes)
    probes = [empty_keys] * len(sizes)
    centrality = arrays.hash_columns(block.text_ids) / 2.0**84
    for row in np.flatnonzero(can_match):
        shared_idx = (
            np.flatnonzero(frequencies[offsets[row] : offsets[row + 1]] > 1)
            + offsets[row]
        )
        centrality[row] += np.log(frequencies[shared_idx]).sum() / sizes[row]
        signatures[row] = index_keys(shingles[shared_idx], similarity)
        if slacks[row] >= 0:
            max_distance = int(2 * slacks[row] // (denominator + numerator))
            probes[row] = probe_keys(
                shingles[shared_idx],
                frequencies[shared_idx],
                int(sizes[row]),
                max_distance,
                similarity,
            )

    def to_list_array(keys: list[np.ndarray]) -> pa.Array:
        return list_array(
            arrays.lengths_to_offsets([len(row_keys) for row_keys in keys]),
            np.concatenate(keys).view(np.int64),
        )

    yield {
        "set_id": block.text_ids,
        "digest": block.rows["digest"],
        "n_shingles": sizes,
        "slack": slacks,
        "centrality": centrality,
        "text": pc.if_else(can_match, block.rows["text"], None),
        "held": to_list_array(signatures),
        "probes": to_list_array(probes),
    }


def _partition_shingles(
    shingles: np.ndarray, band: int, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return each shingle's segment and each segment's subset signature, for sets of about ``2 ** band`` shingles.

    The segment count is about two thirds of the maximum difference between a set in this band and a matching set.
    """
    numerator, denominator = similarity.ratio
    max_distance = (
        2
        * (denominator - numerator)
        * denominator
        * (2 << band)
        // ((denominator + numerator) * numerator)
    )
    num_segments = 2 * max_distance // 3 + 1
    segments = (
        (shingles >> np.uint64(32)) * np.uint64(num_segments) >> np.uint64(32)
    ).view(np.int64)
    signatures = arrays.hash_columns(np.arange(num_segments) + (band << 40))
    np.add.at(signatures, segments, shingles)
    return segments, signatures


def index_keys(shingles: np.ndarray, similarity: SimilarityConfig) -> np.ndarray:
    """Return index keys for each segment's subset and its one-deletion neighbourhood, in the set's size band."""
    segments, signatures = _partition_shingles(
        shingles, len(shingles).bit_length() - 1, similarity
    )
    return np.concatenate(
        [signatures, signatures[segments] - shingles + _DELETION_SALT]
    )


def probe_keys(
    shingles: np.ndarray,
    frequencies: np.ndarray,
    size: int,
    max_distance: int,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Return probe keys that find every match within ``max_distance`` differences of ``shingles``, in any size band.

    A segment's first budget unit looks up its exact subset, whose posting list length is bounded by the frequency of
    its rarest shingle. The second unit adds the subsets that differ by one shingle, bounded by the frequency of the
    second rarest. The lowest-cost units are selected.
    """
    numerator, denominator = similarity.ratio
    min_size = max(len(shingles) - max_distance, -(-numerator * size // denominator))
    keys = []
    for band in range(
        min_size.bit_length() - 1, (len(shingles) + max_distance).bit_length()
    ):
        segments, signatures = _partition_shingles(shingles, band, similarity)
        order = np.lexsort((frequencies, segments))
        rank = arrays.concat_ranges(0, np.diff(arrays.run_offsets(segments[order])))
        costs = np.full((2, len(signatures)), np.inf)
        costs[rank[rank < 2], segments[order][rank < 2]] = frequencies[order][rank < 2]
        cheapest = np.argsort(costs.cumsum(axis=0), axis=None, kind="stable")[
            : max_distance + 1
        ]
        units = np.bincount(cheapest % len(signatures), minlength=len(signatures))
        deletions = signatures[segments] - shingles
        keys += [
            signatures[units > 0],
            signatures[units > 1] + _DELETION_SALT,
            deletions[units[segments] > 1],
        ]
    return np.concatenate(keys)


def _exact_shingle_sets(texts: Texts, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Like ``shingle_sets``, but return collision-free dictionary-encoded ids instead of hashes."""

    def dictionary_encode(values: pa.Array | np.ndarray) -> np.ndarray:
        return (
            pc.dictionary_encode(pa.array(values)).indices.to_numpy().astype(np.int64)
            + 1
        )

    words = texts.lower().words(NOT_SPACE)
    columns = words.shingle_columns(
        dictionary_encode(words.texts.take(words.starts, words.ends)), width
    )
    shingles = functools.reduce(
        lambda acc, column: dictionary_encode(acc << 32 | column), columns
    )
    return distinct_per_row(shingles, words.shingle_offsets(width))


def _find_tile_edges(
    rows: pa.Table, tiles: np.ndarray, similarity: SimilarityConfig
) -> Iterator[tasks.Columns]:
    numerator, denominator = similarity.ratio
    for chunk, bounds in tasks.iter_group_chunks(rows, tiles, "text"):
        shingles, offsets = _exact_shingle_sets(
            Texts.of(chunk["text"]), similarity.words
        )
        ids = chunk["set_id"].to_numpy()
        sizes = np.diff(offsets)
        is_probe = chunk["probing"].to_numpy()
        edges = [np.zeros((2, 0), np.int64)]
        for start, end, num_probes in zip(
            bounds, bounds[1:], arrays.row_sums(is_probe, bounds)
        ):
            if start < (split := end - num_probes) < end:
                overlaps = _intersection_sizes(
                    shingles, offsets[split : end + 1], offsets[start : split + 1]
                )
                adjacency = denominator * overlaps >= numerator * (
                    sizes[split:end, None] + sizes[start:split] - overlaps
                )
                edges.append(
                    _spanning_forest_edges(adjacency, ids[split:end], ids[start:split])
                )
        yield dict(zip("ab", np.hstack(edges)))


def _intersection_sizes(
    shingles: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes between two contiguous ranges of sets, given by their offsets."""
    sides = [
        (
            shingles[offsets[0] : offsets[-1]],
            arrays.offsets_to_row_indices(offsets),
            len(offsets) - 1,
        )
        for offsets in (left, right)
    ]
    common = np.intersect1d(sides[0][0], sides[1][0])
    overlaps = np.zeros((len(left) - 1, len(right) - 1), np.int64)
    for start in range(0, len(common), _COLUMNS_PER_BATCH):
        batch = common[start : start + _COLUMNS_PER_BATCH]
        matrices = []
        for values, rows, num_sets in sides:
            found, columns = arrays.lookup_sorted(batch, values)
            matrices.append(np.zeros((num_sets, len(batch)), np.float32))
            matrices[-1][rows[found], columns] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int64)
    return overlaps


def _spanning_forest_edges(
    adjacency: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return at most one edge per set, preserving the connected components of the bipartite ``adjacency`` matrix."""
    labels, sentinel = np.arange(len(left)), len(left)
    while True:
        right_labels = np.where(adjacency, labels[:, None], sentinel).min(axis=0)
        new_labels = np.minimum(
            labels, np.where(adjacency, right_labels, sentinel).min(axis=1)
        )
        if (new_labels == labels).all():
            return np.hstack(
                [
                    [left, left[labels]],
                    [
                        right[right_labels < sentinel],
                        left[right_labels[right_labels < sentinel]],
                    ],
                ]
            )
        labels = new_labels[new_labels]
