"""Merkle manifest for a dataset: a root hash that commits to every row, with a short inclusion proof per row.

Each source has a Merkle tree over its rows, and a top-level tree combines the per-source subroots. Trees are processed
in tiers of a few levels, and tiers are partitioned into superblocks: the consecutive nodes under one node of the next
tier. In the bottom-up pass, a task reduces a superblock to that node. In the top-down pass, each superblock is
cogrouped with its outer proof, the siblings on the path from its top node to the root. A task then recomputes the local
levels, prepends the local siblings to the outer proof and computes the root from each proof. No task holds more than
one superblock, regardless of the size or number of sources, and row-level proofs are never shuffled.

Digests are lowercase hex SHA-256. A parent is the digest of its children's concatenated hex strings.
"""

from __future__ import annotations

import dataclasses
import hashlib
import json
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapshot_lake import storage
from snapshot_lake.llm.tasks import Workspace, ship_package, temp_column_name, workspace
from snapshot_lake.operators.skew import join_summary

_NODE_KEY = ["tree", "position"]
_PROOF_SCHEMA = "siblings array<string>, places array<int>"
_DIGEST_LENGTH = 64
# monotonically_increasing_id() stores the partition id above this many low bits.
_ROW_BITS = 33


@dataclass(frozen=True)
class Shape:
    """Merkle tree layout: the columns hashed into each leaf, children per node and levels per superblock."""

    fields: Sequence[str] = ("doc_id", "source", "lang", "n_chars", "text")
    fanout: int = 16
    block_levels: int = 3

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.block_levels < 1:
            raise ValueError(
                "A node needs room for two children, and a superblock one level."
            )

    @property
    def block_size(self) -> int:
        return self.fanout**self.block_levels

    def block(self) -> Column:
        return F.expr(f"position div {self.block_size}")

    def leaf(self) -> Column:
        """Hash a row's fields, encoding each as ``<UTF-8 byte length>:<text>``, or ``-`` if null."""
        texts = [F.col(name).cast("string") for name in self.fields]
        length_prefixed = [
            F.concat(F.octet_length(text).cast("string"), F.lit(":"), text)
            for text in texts
        ]
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """A stored manifest. Tier 0 holds the leaves, and tier ``source_tiers`` holds the subroots."""

    spark: SparkSession
    location: str
    shape: Shape
    root: str | None
    source_tiers: int
    tiers: int

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> Manifest:
        metadata = json.loads(storage.read_text(spark, f"{location}/manifest.json"))
        return cls(spark, location, Shape(**metadata.pop("shape")), **metadata)

    def tier(self, index: int) -> DataFrame:
        """Read a tier's nodes: ``digest``, ``tree``, ``position`` and ``width`` (the tree's node count at that level)."""
        return self.spark.read.parquet(f"{self.location}/tier-{index}")

    def subroots(self) -> DataFrame:
        return self.tier(self.source_tiers).select(
            "source", F.col("digest").alias("subroot")
        )


def build_manifest(
    docs: DataFrame, location: str | None = None, shape: Shape = Shape()
) -> Manifest:
    """Build a manifest of all rows in ``docs`` and write it to a new ``location`` (default: under the shared folder).

    Leaves are sorted by ``doc_id`` within each source, and subroots by the bytes of ``source``, both ascending with
    nulls first. Ties on id are broken by leaf digest, and duplicate rows each get a leaf. While a level has multiple
    nodes, each group of ``fanout`` is hashed into one parent, including a final partial group. Null and empty fields
    hash differently. Texts of any length are hashed before the shuffle; other columns are ignored regardless of name.
    An empty table has no root.
    """
    spark, tier_paths = docs.sparkSession, []
    location = location or storage.scratch_folder(spark, "manifest")
    ship_package(spark)

    def write_tiers(nodes: DataFrame, max_width: int) -> DataFrame:
        """Write the tiers bottom-up and return the root node of each tree."""
        while True:
            tier_paths.append(f"{location}/tier-{len(tier_paths)}")
            nodes.write.parquet(tier_paths[-1])
            nodes = _build_next_tier(spark.read.parquet(tier_paths[-1]), shape)
            max_width = -(-max_width // shape.block_size)
            if max_width <= 1:
                return nodes

    with workspace(spark) as scratch:
        leaves = docs.select(
            F.col("source").cast("string").alias("tree"),
            "doc_id",
            shape.leaf().alias("digest"),
        )
        source_roots = write_tiers(
            *_assign_positions(leaves, ["doc_id", "digest"], scratch)
        )
        source_tiers = len(tier_paths)
        subroots = source_roots.select(
            F.col("tree").alias("source"), "digest"
        ).withColumn("tree", F.lit(""))
        root_row = write_tiers(
            *_assign_positions(subroots, ["source"], scratch)
        ).first()
    metadata = {
        "root": root_row and root_row["digest"],
        "source_tiers": source_tiers,
        "tiers": len(tier_paths),
    }
    content = json.dumps({"shape": dataclasses.asdict(shape), **metadata})
    storage.write_bytes(spark, f"{location}/manifest.json", content.encode())
    return Manifest(spark, location, shape, **metadata)


def audit_manifest(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Build an inclusion proof for every manifest row and verify the matching row of ``docs`` against it.

    Returns one row per leaf: the committed ``doc_id``, ``source``, ``leaf``, ``subroot`` and ``root``; the proof as
    ``siblings`` (concatenated sibling digests per level, bottom-up) and ``places`` (the node's index among them);
    ``folded_root``, the root recomputed from the current row; and ``verified``, true if that equals ``root``.

    An unchanged row matches its own leaf and those of its duplicates. Other leaves fall back to the row with the same
    id (null-safe) and the smallest leaf digest; if there is none, ``folded_root`` is null.
    """
    shape, root = manifest.shape, manifest.root
    ship_package(manifest.spark)

    def audit_block(leaves: pd.DataFrame, outer_proofs: pd.DataFrame) -> pd.DataFrame:
        with_proofs = _build_proofs(leaves, outer_proofs, shape)
        proofs = zip(
            with_proofs["present"], with_proofs["siblings"], with_proofs["places"]
        )
        roots = [
            None if pd.isna(leaf) else _compute_root(leaf, siblings, indices)
            for leaf, siblings, indices in proofs
        ]
        result = with_proofs.rename(
            columns={"tree": "source", "digest": "leaf"}
        ).assign(root=root, folded_root=roots)
        return result[
            [
                "doc_id",
                "source",
                "leaf",
                "subroot",
                "root",
                "siblings",
                "places",
                "folded_root",
            ]
        ]

    leaves = _with_current_leaves(manifest.tier(0), docs, shape)
    # Cast ids to string: pandas converts integer columns with nulls to float, which loses precision.
    udf_input = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = f"doc_id string, source string, leaf string, subroot string, root string, {_PROOF_SCHEMA}, folded_root string"
    audited = _cogroup_by_block(
        udf_input, _superblock_proofs(manifest), shape
    ).applyInPandas(audit_block, schema)
    restored = audited.withColumn(
        "doc_id", F.col("doc_id").cast(leaves.schema["doc_id"].dataType)
    )
    return restored.withColumn(
        "verified", F.col("folded_root").eqNullSafe(F.col("root"))
    )


def find_unlisted_rows(manifest: Manifest, docs: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that are not in the manifest because they were added or modified."""
    digest_col = temp_column_name()
    leaves = manifest.tier(0).select(F.col("digest").alias(digest_col)).distinct()
    return join_summary(
        docs.withColumn(digest_col, manifest.shape.leaf()),
        leaves,
        [digest_col],
        "left_anti",
    ).drop(digest_col)


def root_from_proof(leaf: Column, siblings: Column, indices: Column) -> Column:
    """Compute the Merkle root from ``leaf`` and its proof, for callers that have rows and proofs but no manifest."""

    def hash_parent(node: Column, level: Column) -> Column:
        return F.sha2(
            F.overlay(
                level["siblings"], node, level["place"] * _DIGEST_LENGTH + 1, F.lit(0)
            ),
            256,
        )

    return F.aggregate(
        F.arrays_zip(siblings.alias("siblings"), indices.alias("place")),
        leaf,
        hash_parent,
    )


def _assign_positions(
    nodes: DataFrame, sort_cols: Sequence[str], scratch: Workspace
) -> tuple[DataFrame, int]:
    """Return the nodes with ``position`` and ``width`` added, and the maximum width.

    Range partitioning spreads a large tree across tasks.
    """
    # The initial row id allows a partition boundary to fall between duplicate rows.
    unsorted = scratch.table(
        nodes.withColumn("row", F.monotonically_increasing_id()), "nodes"
    )
    partitioned = unsorted.repartitionByRange(
        "tree", *sort_cols, "row"
    ).sortWithinPartitions("tree", *sort_cols)
    numbered = scratch.table(
        partitioned.withColumn("row", F.monotonically_increasing_id()), "sorted"
    )
    numbered = numbered.withColumn("range", F.shiftright("row", _ROW_BITS))
    range_stats = numbered.groupBy("tree", "range").agg(
        F.count("*").alias("size"), F.max("row").alias("last")
    )
    window = Window.partitionBy("tree")
    offset = F.sum("size").over(window.orderBy("range")) - 1 - F.col("last")
    range_stats = range_stats.select(
        "tree",
        "range",
        offset.alias("shift"),
        F.sum("size").over(window).alias("width"),
    )
    range_stats = scratch.table(range_stats, "runs")
    positioned = join_summary(numbered, range_stats, ["tree", "range"]).withColumn(
        "position", F.col("row") + F.col("shift")
    )
    return (
        positioned.select(*nodes.columns, "position", "width"),
        range_stats.agg(F.max("width")).first()[0] or 0,
    )


def _build_next_tier(nodes: DataFrame, shape: Shape) -> DataFrame:
    """Build the next tier by reducing each superblock to its top node."""

    def reduce_block(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("position")
        root = block.head(1).assign(digest=_build_levels(block, shape)[-1])
        return root.assign(
            position=root["block"], width=-(-root["width"] // shape.block_size)
        ).drop(columns="block")

    blocks = nodes.select(
        *_NODE_KEY, "width", "digest", shape.block().alias("block")
    ).groupBy("tree", "block")
    return blocks.applyInPandas(
        reduce_block, "tree string, position long, width long, digest string"
    )


def _superblock_proofs(manifest: Manifest) -> DataFrame:
    """Propagate proofs top-down and return the source subroot and outer proof of each leaf superblock."""
    shape = manifest.shape
    schema = f"tree string, block long, subroot string, {_PROOF_SCHEMA}"

    def propagate_proofs(
        nodes: pd.DataFrame, outer_proofs: pd.DataFrame
    ) -> pd.DataFrame:
        with_proofs = _build_proofs(nodes, outer_proofs, shape)
        if "source" in with_proofs:
            with_proofs = with_proofs.assign(
                tree=with_proofs["source"], position=0, subroot=with_proofs["digest"]
            )
        return with_proofs[[*_NODE_KEY, "subroot", "siblings", "places"]].rename(
            columns={"position": "block"}
        )

    proofs = manifest.spark.range(1 if manifest.root else 0, numPartitions=1).select(
        F.lit("").alias("tree"),
        F.col("id").alias("block"),
        F.lit("").alias("subroot"),
        F.array().cast("array<string>").alias("siblings"),
        F.array().cast("array<int>").alias("places"),
    )
    for tier_index in range(manifest.tiers - 1, 0, -1):
        proofs = _cogroup_by_block(
            manifest.tier(tier_index), proofs, shape
        ).applyInPandas(propagate_proofs, schema)
    return proofs


def _cogroup_by_block(nodes: DataFrame, proofs: DataFrame, shape: Shape):
    return (
        nodes.withColumn("block", shape.block())
        .groupBy("tree", "block")
        .cogroup(proofs.groupBy("tree", "block"))
    )


def _with_current_leaves(leaves: DataFrame, docs: DataFrame, shape: Shape) -> DataFrame:
    """Add ``present``, the digest of the row in ``docs`` that matches each committed leaf."""
    with workspace(docs.sparkSession) as scratch:
        current = scratch.table(
            docs.select("doc_id", shape.leaf().alias("digest")), "present"
        )
        by_digest = (
            current.select("digest").distinct().withColumn("is_intact", F.lit(True))
        )
        by_id = current.groupBy("doc_id").agg(F.min("digest").alias("least"))
        joined = join_summary(
            join_summary(leaves, by_digest.hint("merge"), ["digest"]),
            by_id.hint("merge"),
            ["doc_id"],
        )
        current_digest = F.when(F.col("is_intact"), F.col("digest")).otherwise(
            F.col("least")
        )
        return scratch.result(
            joined.select(*leaves.columns, current_digest.alias("present")),
            "audited-leaves",
        )


def _digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _concat_siblings(level: list[str], fanout: int) -> Iterator[str]:
    return (
        "".join(level[start : start + fanout]) for start in range(0, len(level), fanout)
    )


def _build_levels(block: pd.DataFrame, shape: Shape) -> list[list[str]]:
    """Return the digests at each level of a sorted superblock. A single node is rehashed unless it is the tree root."""
    levels = [block["digest"].tolist()]
    width = int(block["width"].iloc[0])
    while width > 1 and len(levels) <= shape.block_levels:
        levels.append(
            [_digest(group) for group in _concat_siblings(levels[-1], shape.fanout)]
        )
        width = -(-width // shape.fanout)
    return levels


def _build_proofs(
    block: pd.DataFrame, outer_proofs: pd.DataFrame, shape: Shape
) -> pd.DataFrame:
    """Add each node's subroot and proof: its siblings within the superblock, followed by the outer proof."""
    block, outer_proof = block.sort_values("position"), outer_proofs.iloc[0]
    proofs = [(outer_proof["siblings"].tolist(), outer_proof["places"].tolist())]
    for level in reversed(_build_levels(block, shape)[:-1]):
        proofs = [
            (
                [group[:offset] + group[offset + _DIGEST_LENGTH :], *siblings],
                [offset // _DIGEST_LENGTH, *indices],
            )
            for group, (siblings, indices) in zip(
                _concat_siblings(level, shape.fanout), proofs
            )
            for offset in range(0, len(group), _DIGEST_LENGTH)
        ]
    siblings, indices = (
        pd.Series(column, block.index, dtype=object) for column in zip(*proofs)
    )
    return block.assign(
        subroot=outer_proof["subroot"], siblings=siblings, places=indices
    )


def _compute_root(node: str, siblings: Sequence[str], indices: Sequence[int]) -> str:
    for level_siblings, index in zip(siblings, indices):
        node = _digest(
            level_siblings[: index * _DIGEST_LENGTH]
            + node
            + level_siblings[index * _DIGEST_LENGTH :]
        )
    return node
