"""All chat turns in these tests are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from snapshot_lake.llm.prefix_trie import build_trie, with_ending_digests
from snapshot_lake.llm.trie_shards import (
    KEY_BYTES,
    Segment,
    SplitterTrie,
    aggregate_shard_nodes,
)
from tests.llm.plain_trees import group_conversations, sha256_hex, build_trie_nodes
from tests.support import collect_sorted_rows


def create_turns_df(spark, rows):
    df = spark.createDataFrame(
        rows, "conv_id long, turn long, role string, text string"
    )
    return df.withColumns(
        dict.fromkeys(
            ["position", "band", "key", "count", "depth", "a.b"], F.lit("mine")
        )
    )


def collect_trie_nodes(trie):
    return collect_sorted_rows(with_ending_digests(trie).drop("node", "parent"))


def generate_edge_case_turns():
    """Generate turns of branching conversations (a third duplicates, some with long shared prefixes) and edge-case rows."""
    rng = random.Random(5)
    messages = [("user", "hi"), ("bot", "hi"), ("user", "é😀"), (None, None), ("", "")]
    long_conv = rng.choices(messages, k=140)
    conversations = [rng.choices(messages, k=rng.randint(1, 7)) for _ in range(200)] + [
        messages[:3]
    ] * 100
    conversations += [
        long_conv[:n_shared] + rng.choices(messages, k=n_extra)
        for n_shared in (63, 64, 65, 128, 140)
        for n_extra in (0, 0, 1, 4)
    ]
    conv_ids = rng.sample(range(-50, 2000), len(conversations))
    rows = [
        (conv_id, 100 * i - 300, *turn)
        for conv_id, turns in zip(conv_ids, conversations)
        for i, turn in enumerate(turns)
    ]
    rows += [
        (3000, None, "user", "z"),
        (3000, None, "user", "hi"),
        *[(3000, 0, "bot", "hi")] * 2,
        (None, 0, "a", "b"),
    ]
    rows += [(conv_id, 0, "user", "y" * 200_000) for conv_id in (3001, 2**63 - 1)]
    return rng.sample(
        rows + [(3003, 0, "a:b", "c"), (3004, 0, "a", "b:c")], len(rows) + 2
    )


@pytest.mark.parametrize(
    "options",
    [{}, {"shards": 1, "segment_turns": 1}, {"shards": 23, "segment_turns": 3}],
)
def test_nodes_match_reference_trie(spark, options):
    rows = generate_edge_case_turns()
    conv_ids_df = spark.createDataFrame(
        [(4000,), (4000,), (-99,), (3000,), (None,)], "conv_id long"
    )
    expected = build_trie_nodes({4000: [], -99: [], **group_conversations(rows)})
    assert (
        collect_trie_nodes(
            build_trie(create_turns_df(spark, rows), conv_ids_df, **options)
        )
        == expected
    )


def test_builds_trie_with_word_count_as_size(spark):
    rows = [(conv_id, 0, "user", "how are you") for conv_id in (2, 9, 10)] + [
        (9, 1, "bot", "fine")
    ]
    trie = build_trie(
        create_turns_df(spark, rows), size_of=lambda text: F.size(F.split(text, " "))
    )
    assert collect_trie_nodes(trie) == [
        (2, 0, None, 3, 1, 1, 6, sha256_hex("")),
        (2, 1, 2, 3, 1, 1, 6, sha256_hex("2,10")),
        (9, 2, 2, 1, 0, 1, 0, sha256_hex("9")),
    ]


def test_duplicate_conversations_are_distributed_across_shards(spark):
    trie = build_trie(
        create_turns_df(spark, [(conv_id, 0, "user", "hi") for conv_id in range(4000)]),
        shards=8,
    )
    chunk_sizes = [
        len(conv_ids) for (conv_ids,) in collect_sorted_rows(trie.endings, "conv_ids")
    ]
    assert (len(chunk_sizes), sum(chunk_sizes)) == (8, 4000) and max(chunk_sizes) < 1000


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(build_trie(create_turns_df(spark, []))) == []


def test_shard_aggregation_emits_partial_nodes_when_buffer_is_full():
    def make_segment(conv_id, *keys):
        return Segment(
            0,
            b"".join(key.to_bytes(KEY_BYTES) for key in (0, *keys)),
            False,
            conv_id,
            [0, 1, 1],
        )

    segments = [make_segment(conv_id, 64) for conv_id in range(5)] + [
        make_segment(10 + key, 128, key) for key in range(1, 6)
    ]
    nodes = list(aggregate_shard_nodes(SplitterTrie([]), 0, segments, max_held=3))
    assert [node.conv_ids for node in nodes if node.node == 64 and node.is_partial] == [
        [0, 1, 2],
        [3, 4],
    ]
    assert [
        (node.n_children, node.is_partial) for node in nodes if node.node == 128
    ] == [(5, True)]
    assert [node.parent_conv_id for node in nodes if node.parent == 128] == [None] * 5
