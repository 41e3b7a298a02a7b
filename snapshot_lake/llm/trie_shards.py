"""Build one shard of a conversation prefix trie in a single pass over sorted paths, using a stack of open nodes."""

from __future__ import annotations

import bisect
import itertools
import operator
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

KEY_BYTES = 16
# Flush a node's buffered children or conversation ids at this limit to keep memory usage bounded.
MAX_BUFFERED_NODES = 10_000


class Segment(NamedTuple):
    """A run of conversation turns beginning at depth ``start``. The first four fields form the sort key.

    ``path`` is the id of the starting node followed by one key per turn, and ``sizes`` is aligned with it. A node's
    id is the XOR of the path up to that node. The last two fields aggregate the conversation's later segments.
    """

    start: int
    path: bytes
    goes_on: bool
    conv_id: int
    sizes: list[int] | None = None
    leaves_below: int = 0
    saved_below: int = 0

    def key(self, step: int) -> int:
        return int.from_bytes(self.path[step * KEY_BYTES : (step + 1) * KEY_BYTES])

    @property
    def steps(self) -> int:
        return len(self.path) // KEY_BYTES


SORT_KEY = Segment._fields[:4]


class SplitterTrie:
    """Range partition boundaries (splitters) and the trie of their paths. Each is the first segment of its shard.

    Segments that pass through a node are contiguous in sort order. If they span multiple shards they include a
    splitter, so every node outside this trie belongs to exactly one shard.
    """

    def __init__(self, splitters: Iterable[Segment]) -> None:
        self.splitters = sorted(splitters)
        paths = (
            map(splitter.key, range(splitter.steps)) for splitter in self.splitters
        )
        self.nodes = frozenset(
            node_id
            for path in paths
            for node_id in itertools.accumulate(path, operator.xor)
        )

    def shard_of(self, segment: Segment) -> int:
        return bisect.bisect_right(
            self.splitters, segment[:4], key=lambda splitter: splitter[:4]
        )

    def with_overlaps(
        self, shard_id: int, segments: Iterable[Segment]
    ) -> Iterator[tuple[Segment, int]]:
        """Yield each sorted segment and its common prefix length with the next one, even across a shard boundary."""
        lookahead = self.splitters[shard_id : shard_id + 1] or [
            Segment(-1, b"", False, 0)
        ]
        for segment, successor in itertools.pairwise(
            itertools.chain(segments, lookahead)
        ):
            max_len = (
                min(segment.steps, successor.steps)
                if segment.start == successor.start
                else 0
            )
            yield segment, next(
                (
                    step
                    for step in range(max_len)
                    if segment.key(step) != successor.key(step)
                ),
                max_len,
            )


def ends_in_leaf(segment: Segment, common_prefix_len: int) -> bool:
    """Return whether this is the last segment ending at a leaf. Any segment extending its path would sort next."""
    return common_prefix_len < segment.steps and not segment.goes_on


@dataclass(slots=True)
class Node:
    """Aggregates for a trie node. If ``is_partial``, this must be merged with the node's other partial aggregates."""

    node: int
    parent: int | None
    depth: int
    conv_id: int
    is_partial: bool
    size: int = 0
    parent_conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    conv_ids: list[int] = field(default_factory=list)
    waiting: list[Node] = field(default_factory=list)


def aggregate_shard_nodes(
    splitter_trie: SplitterTrie,
    shard_id: int,
    segments: Iterable[Segment],
    max_held: int = MAX_BUFFERED_NODES,
) -> Iterator[Node]:
    """Yield the aggregated nodes of a shard. ``parent_conv_id`` is None for nodes whose parent is partial."""
    stack: list[Node] = []
    for segment, common_prefix_len in splitter_trie.with_overlaps(shard_id, segments):
        for step in range(len(stack), segment.steps):
            parent_id = stack[-1].node if stack else None
            node_id = (parent_id or 0) ^ segment.key(step)
            depth = segment.start + step
            stack.append(
                Node(
                    node_id,
                    parent_id,
                    depth,
                    segment.conv_id,
                    node_id in splitter_trie.nodes,
                    segment.sizes[step],
                )
            )
        end_node = stack[-1]
        end_node.conv_id = min(end_node.conv_id, segment.conv_id)
        end_node.n_convs += 1
        end_node.n_leaves += segment.leaves_below + ends_in_leaf(
            segment, common_prefix_len
        )
        end_node.saved_tokens += segment.saved_below
        if segment.goes_on:
            end_node.is_partial = True
        else:
            end_node.conv_ids.append(segment.conv_id)
        if len(end_node.conv_ids) >= max_held:
            yield Node(
                end_node.node,
                end_node.parent,
                end_node.depth,
                end_node.conv_id,
                True,
                conv_ids=end_node.conv_ids,
            )
            end_node.is_partial, end_node.conv_ids = True, []
        while len(stack) > common_prefix_len:
            yield from _pop_and_merge_node(stack, True, max_held)
    while stack:
        yield from _pop_and_merge_node(stack, False, max_held)


def _pop_and_merge_node(
    stack: list[Node], is_last_shard: bool, max_held: int
) -> Iterator[Node]:
    """Pop the top node and merge it into its parent. Once-per-node counts apply only in the last shard containing it."""
    node = stack.pop()
    node.saved_tokens += (node.n_convs - is_last_shard) * node.size
    for child in node.waiting:
        child.parent_conv_id = None if node.is_partial else node.conv_id
        yield child
    node.waiting = []
    if not stack:
        # For a non-root node, the preceding segments have already counted everything except its children.
        yield (
            Node(
                node.node,
                None,
                node.depth,
                node.conv_id,
                True,
                n_children=node.n_children,
            )
            if node.depth
            else node
        )
        return
    parent = stack[-1]
    parent.conv_id = min(parent.conv_id, node.conv_id)
    parent.n_convs += node.n_convs
    parent.n_children += is_last_shard
    parent.n_leaves += node.n_leaves
    parent.saved_tokens += node.saved_tokens
    parent.waiting.append(node)
    if parent.is_partial or len(parent.waiting) >= max_held:
        yield from parent.waiting
        parent.is_partial, parent.waiting = True, []
