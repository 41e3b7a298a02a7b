"""Build a prefix trie of conversation turns to find shared prefixes and the tokens saved by deduplicating them.

Conversations are encoded as paths of turn digests and range-partitioned by sampled splitters. The splitter trie, built
from the splitters' own paths, is broadcast. In a single pass, each shard fully aggregates its nodes outside the
splitter trie and emits partial aggregates for those inside it, which a reduce step merges. Equal paths can span ranges,
so a common prefix or a heavily duplicated conversation does not cause skew.

Conversations are split into segments of a few dozen turns, so neither row size nor the splitter trie grows with the
longest one. Turns and nodes are identified by 128 bits of SHA-256.
"""

from __future__ import annotations

import hashlib
import itertools
import operator
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapshot_lake.llm.tasks import (
    Columns,
    Workspace,
    arrow_schema,
    map_tables,
    workspace,
)
from snapshot_lake.llm.trie_shards import (
    KEY_BYTES,
    SORT_KEY,
    Segment,
    SplitterTrie,
    ends_in_leaf,
    aggregate_shard_nodes,
)
from snapshot_lake.operators.skew import join_summary

SEGMENT_TURNS = 64
# The splitter trie has one path of at most SEGMENT_TURNS + 1 keys per shard: 21 MB at this limit, including node ids.
MAX_SHARDS = 10_000
SEGMENTS_PER_SHARD = 250_000

_SAMPLES_PER_SHARD = 16
_TURNS_PER_BAND = 4096
_ROWS_PER_BATCH = 4096
_SUM_COLUMNS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_ATTRIBUTE_COLUMNS = ["conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS]


@dataclass(frozen=True)
class PrefixTrie:
    """A conversation prefix trie, stored as two DataFrames.

    ``nodes`` has one row per distinct turn prefix, including the empty one: the ids ``node`` and ``parent``;
    ``conv_id``, the lowest id of a conversation whose first ``depth`` turns are that prefix; ``parent_conv_id``;
    ``n_convs``, the number of conversations with the prefix; ``n_children``; ``n_leaves``, the number of leaves in the
    node's subtree; and ``saved_tokens``, the total size of the duplicate turns at or below the node.

    ``endings`` lists the conversations that end at each ``node``, as ``conv_ids`` in ascending runs of bounded length.
    """

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns: DataFrame,
    conv_ids: DataFrame | None = None,
    *,
    size_of: Callable[[Column], Column] = F.length,
    shards: int | None = None,
    segment_turns: int = SEGMENT_TURNS,
) -> PrefixTrie:
    """Build the prefix trie of the conversations in ``turns`` (conv_id, turn, role, text), matching on role and text.

    ``conv_ids`` may list additional conversations, which have no turns and end at the root. ``size_of`` returns a
    text's token count, by default its length in code points. Results do not depend on ``shards`` or ``segment_turns``.

    Turns are ordered by ``turn`` (nulls first), then by role and text; a duplicate row counts as another turn. A null
    role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Texts and conversations may have any
    length; a text is shuffled only when needed as a tie-breaker. Other columns are ignored, regardless of name. If
    there are no conversations, the trie has no nodes, not even a root.
    """
    spark = turns.sparkSession
    with workspace(spark) as ws:
        segments = _build_segments(
            _turn_keys(turns, size_of, ws), conv_ids, segment_turns, ws
        )
        trie_bc = spark.sparkContext.broadcast(_choose_skeleton(segments, shards))
        downstream = ws.table(
            _downstream_segment_totals(segments.where(F.col("start") > 0), trie_bc),
            "carried",
        )
        enriched = segments.join(downstream, ["conv_id", "start"], "left").fillna(
            0, ["leaves_below", "saved_below"]
        )
        shard_nodes = ws.result(_sweep_shards(enriched, trie_bc), "trie-shards")
        trie_bc.unpersist()
        min_aggs = [
            F.min(name).alias(name)
            for name in ["parent", *_ATTRIBUTE_COLUMNS]
            if name not in _SUM_COLUMNS
        ]
        reduced = (
            shard_nodes.where("is_partial")
            .groupBy("node")
            .agg(*min_aggs, *(F.sum(name).alias(name) for name in _SUM_COLUMNS))
        )
        reduced = ws.result(reduced, "trie-skeleton")
    nodes = (
        shard_nodes.where(~F.col("is_partial")).select(reduced.columns).union(reduced)
    )
    parents = reduced.select(
        F.col("node").alias("parent"), F.col("conv_id").alias("reduced_id")
    )
    nodes = join_summary(nodes, parents, ["parent"])
    nodes = nodes.withColumn(
        "parent_conv_id", F.coalesce("reduced_id", "parent_conv_id")
    ).drop("reduced_id")
    return PrefixTrie(
        nodes, shard_nodes.where(F.size("conv_ids") > 0).select("node", "conv_ids")
    )


def with_ending_digests(trie: PrefixTrie) -> DataFrame:
    """Return the nodes with ``ends_sha256``, a digest of the sorted, comma-joined ids of conversations ending there.

    Partial SHA-256 digests cannot be merged, so each node's runs are streamed through a single hasher, one at a time.
    """

    def compute_digests(tables: Iterator[pa.Table]) -> Iterator[tuple]:
        for node, runs in itertools.groupby(_iter_rows(tables), operator.itemgetter(0)):
            hasher = hashlib.sha256(next(runs)[1])
            for _, run in runs:
                hasher.update(b"," + run)
            yield node, hasher.hexdigest()

    ordered = trie.endings.repartition("node").sortWithinPartitions(
        "node", F.col("conv_ids")[0]
    )
    run = F.array_join(F.col("conv_ids").cast("array<string>"), ",").cast("binary")
    digests = _map_rows(
        ordered.select("node", run.alias("run")),
        compute_digests,
        "node binary, ends_sha256 string",
    )
    return trie.nodes.join(digests.hint("merge"), "node", "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def normalize_turns(turns: DataFrame) -> DataFrame:
    """Drop rows with a null ``conv_id`` and replace null roles and texts with empty strings."""
    string_cols = [
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("role", "text")
    ]
    return turns.select(F.col("conv_id").cast("long"), "turn", *string_cols).dropna(
        subset="conv_id"
    )


def with_positions(turns: DataFrame, *tie_breakers: str) -> DataFrame:
    """Add each turn's zero-based ``position`` in its conversation. A task sorts one band of turn numbers at a time."""
    band_keys = ["conv_id", "band"]
    banded = turns.withColumn(
        "band", F.coalesce(F.floor(F.col("turn") / _TURNS_PER_BAND), F.lit(-(2**63)))
    )
    offset = F.sum("count").over(Window.partitionBy("conv_id").orderBy("band")) - F.col(
        "count"
    )
    offsets = (
        banded.groupBy(*band_keys)
        .count()
        .select(*band_keys, offset.alias("offset"))
        .where(F.col("offset") > 0)
    )
    ranked = banded.withColumn(
        "rank",
        F.row_number().over(
            Window.partitionBy(*band_keys).orderBy("turn", *tie_breakers)
        ),
    )
    position = F.coalesce("offset", F.lit(0)) + F.col("rank") - 1
    return ranked.join(offsets, band_keys, "left").select(
        *turns.columns, position.alias("position")
    )


def _turn_keys(
    turns: DataFrame, size_of: Callable[[Column], Column], ws: Workspace
) -> DataFrame:
    """Compute each turn's ``position``, ``size`` and ``key`` (the hex digest of its position, role and text)."""
    turns = normalize_turns(turns)
    join_keys = ["conv_id", "turn"]
    ties = ws.table(turns.groupBy(*join_keys).count().where(F.col("count") > 1), "ties")
    hashed_turns = join_summary(turns, ties, join_keys).select(
        *join_keys,
        F.when(F.col("count") > 1, F.struct("role", "text")).alias("tie_break"),
        F.unhex(
            F.sha2(F.concat_ws(":", F.octet_length("role"), "role", "text"), 256)
        ).alias("digest"),
        F.coalesce(size_of(F.col("text")), F.lit(0)).cast("long").alias("size"),
    )
    key = F.sha2(
        F.concat("digest", F.col("position").cast("string").cast("binary")), 256
    ).substr(1, 2 * KEY_BYTES)
    return with_positions(hashed_turns, "tie_break").select(
        "conv_id", "position", "size", key.alias("key")
    )


def _build_segments(
    keyed_turns: DataFrame, conv_ids: DataFrame | None, length: int, ws: Workspace
) -> DataFrame:
    """Split conversations into segments, returning the first five ``Segment`` fields. The root node's id is 0."""
    start = (F.col("position") - F.col("position") % length).alias("start")
    grouped = keyed_turns.groupBy("conv_id", start).agg(
        F.sort_array(F.collect_list(F.struct("position", "key", "size"))).alias("turns")
    )
    segments = ws.table(
        grouped.select("conv_id", "start", "turns.key", "turns.size"), "pieces"
    )
    if conv_ids is not None:
        distinct_ids = (
            conv_ids.select(F.col("conv_id").cast("long")).dropna().distinct()
        )
        empty_convs = distinct_ids.join(
            segments.where(F.col("start") == 0).hint("merge"), "conv_id", "left_anti"
        )
        segments = segments.union(
            ws.table(empty_convs, "turnless").select(
                "conv_id", F.lit(0), F.array(), F.array()
            )
        )

    def xor_key_half(first_digit: int) -> Column:
        def xor_step(acc: Column, key: Column) -> Column:
            return acc.bitwiseXOR(
                F.conv(key.substr(first_digit, KEY_BYTES), 16, -10).cast("long")
            )

        return F.aggregate("key", F.lit(0).cast("long"), xor_step)

    # Only long conversations need a window function, and it processes just two 64-bit values per segment.
    long_convs = segments.where((F.col("start") > 0) | (F.size("key") == length))
    halves = long_convs.select(
        "conv_id",
        "start",
        xor_key_half(1).alias("high"),
        xor_key_half(1 + KEY_BYTES).alias("low"),
    )
    window = Window.partitionBy("conv_id").orderBy("start")
    preceding = window.rowsBetween(Window.unboundedPreceding, -1)
    origin = F.concat(
        *(
            F.lpad(F.hex(F.bit_xor(half).over(preceding)), KEY_BYTES, "0")
            for half in ("high", "low")
        )
    )
    links = halves.select(
        "conv_id",
        "start",
        origin.alias("origin"),
        F.lead("start").over(window).alias("next"),
    )
    return segments.join(ws.table(links, "links"), ["conv_id", "start"], "left").select(
        "start",
        F.unhex(
            F.concat_ws("", F.coalesce("origin", F.lit("00" * KEY_BYTES)), "key")
        ).alias("path"),
        F.col("next").isNotNull().alias("goes_on"),
        "conv_id",
        F.array_prepend("size", F.lit(0).cast("long")).alias("sizes"),
    )


def _choose_skeleton(segments: DataFrame, shards: int | None) -> SplitterTrie:
    """Select evenly spaced splitters from a sorted sample whose size depends only on the number of shards."""
    n_segments = segments.count()
    n_partitions = int(segments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = min(
        MAX_SHARDS, shards or max(n_partitions, n_segments // SEGMENTS_PER_SHARD)
    )
    sample_size = shards * _SAMPLES_PER_SHARD
    is_sampled = (
        F.pmod(F.xxhash64("conv_id", "start"), F.lit(max(n_segments, 1))) < sample_size
    )
    sample = (
        segments.where(is_sampled)
        .select(F.struct(*SORT_KEY).alias("key"))
        .limit(2 * sample_size)
    )
    tiles = sample.withColumn(
        "tile", F.ntile(shards).over(Window.partitionBy(F.lit(0)).orderBy("key"))
    )
    splitters = (
        tiles.where(F.col("tile") > 1)
        .groupBy("tile")
        .agg(F.min("key").alias("key"))
        .select("key.*")
    )
    return SplitterTrie(Segment(*row) for row in _iter_rows([splitters.toArrow()]))


def _downstream_segment_totals(
    continuations: DataFrame, trie_bc: Broadcast
) -> DataFrame:
    """For each non-final segment, sum the leaves and saved tokens contributed by its conversation's later segments.

    All but the last segment through a node count its turn as saved, so a contribution depends only on the neighbour.
    """

    def compute_contributions(
        shard: int, segments: Iterable[Segment]
    ) -> Iterator[tuple]:
        for segment, overlap in trie_bc.value.with_overlaps(shard, segments):
            yield segment.conv_id, segment.start, int(
                ends_in_leaf(segment, overlap)
            ), sum(segment.sizes[:overlap])

    contributions = _map_shards(
        continuations,
        trie_bc,
        compute_contributions,
        "conv_id long, start long, leaves long, saved long",
    )
    desc_window = Window.partitionBy("conv_id").orderBy(F.desc("start"))
    totals = contributions.select(
        "conv_id",
        F.lead("start", 1, 0).over(desc_window).alias("above"),
        F.sum("leaves").over(desc_window).alias("leaves_below"),
        F.sum("saved").over(desc_window).alias("saved_below"),
    )
    return totals.withColumnRenamed("above", "start")


def _sweep_shards(segments: DataFrame, trie_bc: Broadcast) -> DataFrame:
    get_attributes = operator.attrgetter(*_ATTRIBUTE_COLUMNS, "is_partial", "conv_ids")

    def iter_node_rows(
        shard: int, shard_segments: Iterable[Segment]
    ) -> Iterator[tuple]:
        for node in aggregate_shard_nodes(trie_bc.value, shard, shard_segments):
            parent = None if node.parent is None else node.parent.to_bytes(KEY_BYTES)
            yield node.node.to_bytes(KEY_BYTES), parent, *get_attributes(node)

    attribute_ddl = ", ".join(f"{name} long" for name in _ATTRIBUTE_COLUMNS)
    schema = f"node binary, parent binary, {attribute_ddl}, is_partial boolean, conv_ids array<long>"
    return _map_shards(segments, trie_bc, iter_node_rows, schema)


def _map_shards(
    segments: DataFrame,
    trie_bc: Broadcast,
    func: Callable[[int, Iterable[Segment]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Range-partition the segments into shards and stream each shard through ``func`` in sorted order."""
    segments = segments.select(
        [name for name in Segment._fields if name in segments.columns]
    )

    def assign_shards(tables: Iterator[pa.Table]) -> Iterator[pa.Table]:
        for table in tables:
            shards = [
                trie_bc.value.shard_of(Segment(*row))
                for row in _iter_rows([table.select(SORT_KEY)])
            ]
            yield table.append_column("shard", pa.array(shards))

    def process_partition(tables: Iterator[pa.Table]) -> Iterator[tuple]:
        for shard, rows in itertools.groupby(
            _iter_rows(tables), operator.itemgetter(-1)
        ):
            yield from func(shard, (Segment(*row[:-1]) for row in rows))

    with_shard_ids = map_tables(
        segments, assign_shards, segments.withColumn("shard", F.lit(0)).schema
    )
    sharded = with_shard_ids.repartitionById(len(trie_bc.value.splitters) + 1, "shard")
    return _map_rows(sharded.sortWithinPartitions(*SORT_KEY), process_partition, schema)


def _iter_rows(tables: Iterable[pa.Table]) -> Iterator[tuple]:
    for table in tables:
        yield from zip(*(column.to_pylist() for column in table.columns))


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[pa.Table]], Iterator[tuple]], schema: str
) -> DataFrame:
    """Like ``map_tables``, but for a function that yields row tuples."""
    column_names = arrow_schema(schema).names

    def process_partition(tables: Iterator[pa.Table]) -> Iterator[Columns]:
        results = func(tables)
        while batch := list(itertools.islice(results, _ROWS_PER_BATCH)):
            yield dict(zip(column_names, zip(*batch)))

    return map_tables(df, process_partition, schema)
