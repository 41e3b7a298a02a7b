from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapshot_lake.llm import passages as search
from snapshot_lake.llm.arrays import GOLDEN_GAMMA
from snapshot_lake.llm.passages import (
    PassageRule,
    compact_windows,
    remove_repeated_passages,
)
from tests.llm.corpora import (
    by_row,
    create_docs_df,
    apply_word_edits,
    generate_edge_case_docs,
    spans_to_tuples,
    generate_text,
    words,
)


def find_matched_word_positions(texts: list[str]) -> list[set[int]]:
    """Find, by brute force, the word positions from the first to the last shared shingle of each matching passage pair."""
    passages_by_shingle = defaultdict(list)
    results = []
    for text in texts:
        tokens, matched = text.split(), set()
        shingles = [
            tuple(tokens[start : start + 5]) for start in range(len(tokens) - 4)
        ]
        passages = [
            Counter(shingles[start : start + 46]) for start in range(len(shingles) - 45)
        ]
        for start, passage in enumerate(passages):
            candidates = {
                id(other): other
                for shingle in shingles[start : start + 7]
                for other in passages_by_shingle[shingle]
            }
            for other in candidates.values():
                if (passage & other).total() >= 40:
                    shared_positions = [
                        pos
                        for pos in range(start, start + 46)
                        if shingles[pos] in other
                    ]
                    matched.update(range(shared_positions[0], shared_positions[-1] + 5))
        for passage in passages:
            for shingle in passage:
                passages_by_shingle[shingle].append(passage)
        results.append(matched)
    return results


@given(st.lists(st.integers(0, 9), min_size=1, max_size=40), st.integers(1, 8))
def test_each_passage_maps_to_one_window_centred_on_its_min_hash(values, width):
    hashes = np.array(values, np.uint64) << np.uint64(32)
    windows = list(
        zip(*compact_windows(hashes, np.array([0]), np.array([len(values)]), width))
    )
    for start in range(len(values) - width + 1):
        centres = [
            centre
            for left, centre, right in windows
            if left <= start <= centre < start + width <= right
        ]
        assert [values[centre] for centre in centres] == [
            min(values[start : start + width])
        ]


@given(*[st.lists(st.integers(0, 4), min_size=8, max_size=8)] * 2, st.integers(1, 8))
def test_common_shingle_count_uses_multiset_intersection(left, right, min_overlap):
    actual_overlap = search.count_common_shingles(
        np.array([left], np.uint64), np.array([right], np.uint64), min_overlap
    ).sum()
    exact_overlap = (Counter(filter(None, left)) & Counter(right)).total()
    assert actual_overlap <= exact_overlap and (actual_overlap >= min_overlap) == (
        exact_overlap >= min_overlap
    )


def test_finds_near_duplicates_with_high_recall_and_no_false_positives(spark):
    rng = random.Random(7)
    base_texts = [generate_text(rng, size) for size in (55, 80, 120, 160)]
    texts = [
        f"{generate_text(rng, 20)} {apply_word_edits(rng, base, rng.randint(0, 3))} {generate_text(rng, 9)}"
        for base in base_texts * 6
    ]
    result_df = remove_repeated_passages(
        create_docs_df(spark, enumerate(texts)), block_bytes=8000
    )
    actual = [
        {pos for start, end in spans_to_tuples(spans) for pos in range(start, end)}
        for (spans,) in by_row(result_df, "removed_spans")
    ]
    expected = find_matched_word_positions(texts)
    assert all(removed <= allowed for removed, allowed in zip(actual, expected))
    assert sum(map(len, actual)) >= 0.97 * sum(map(len, expected)) > 1000


def test_removes_shared_passages_from_all_but_first_document(spark):
    rng = random.Random(8)
    passage = generate_text(rng, 50)
    short_passage = generate_text(rng, 40)
    shadowed_words = words(rng, 60)
    contexts = [(generate_text(rng, 7), generate_text(rng, 7)) for _ in range(60)]
    texts = [f"{prefix} {passage} {suffix}" for prefix, suffix in contexts]
    texts += [
        f"{generate_text(rng, 30)} {short_passage} {generate_text(rng, 30)}"
        for _ in range(3)
    ]
    texts += ["la " * 300, "La " * 200]
    # Twenty earlier documents contain the same shingles in separate fragments, so they sort first for every hash key.
    fragments = [
        " ".join(shadowed_words[start:end]) for start, end in ((26, 60), (0, 30))
    ]
    texts += [f"{fragments[0]} {i} {fragments[1]}" for i in range(20)] + [
        f"{prefix} " + " ".join(shadowed_words) for prefix in "ab"
    ]
    docs = [*enumerate(texts), *generate_edge_case_docs(rng)]
    result_df = remove_repeated_passages(
        create_docs_df(spark, docs), block_bytes=100_000
    )
    rows = by_row(result_df, "removed_spans", "source_id", "is_source", "clean_text")
    rows = [(spans_to_tuples(spans), *rest) for spans, *rest in rows]

    assert rows[0] == ([], None, True, texts[0])
    assert rows[1:60] == [
        ([(7, 57)], 0, False, f"{prefix}  {suffix}") for prefix, suffix in contexts[1:]
    ]
    assert rows[60:63] == [([], None, False, text) for text in texts[60:63]]
    assert [row[:2] for row in rows[63:65]] == [([], None), ([(0, 200)], 63)]
    assert rows[86][:2] == ([(1, 61)], 85)
    null_id_duplicate_row = len(docs) - 3
    assert rows[null_id_duplicate_row] == ([(0, 70)], 9021, False, "")
    assert all(
        rows[row][3] == docs[row][1]
        for row in range(len(texts), len(docs))
        if row != null_id_duplicate_row
    )


@pytest.mark.parametrize(
    "decoys, rule", [(0, PassageRule()), (6, PassageRule(all_edge_partners=True))]
)
def test_removes_entire_duplicate_despite_earlier_partial_match(spark, decoys, rule):
    rng, texts, expected = random.Random(9), [], {}
    for prefix_len, suffix_len in [(0, 5), (1, 0), (6, 6), (3, 9)] * 3:
        core = words(rng, 60)
        extended = words(rng, prefix_len) + core + words(rng, suffix_len)
        # Add earlier documents whose own duplicate passages contain both ends of the extended passage.
        decoy_texts = [
            " ".join(
                [
                    generate_text(rng, 50),
                    *extended[:12],
                    generate_text(rng, 50),
                    *extended[-14:],
                ]
            )
            for _ in range(decoys)
        ]
        texts += [
            f"{prefix} {decoy_text}" for decoy_text in decoy_texts for prefix in "12"
        ]
        texts += [
            f"{generate_text(rng, 8)} {' '.join(passage)} {generate_text(rng, 8)}"
            for passage in (core, extended, extended)
        ]
        expected[len(texts) - 1] = [(8, 8 + len(extended))]
    actual = by_row(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts)), rule),
        "removed_spans",
    )
    assert {row: spans_to_tuples(actual[row][0]) for row in expected} == expected


def test_finds_span_boundary_match_regardless_of_decoy_count(spark):
    rng, texts, expected = random.Random(10), [], {}
    for decoys in (3, 12, 30):
        core = words(rng, 60)
        extended = words(rng, 4) + core + words(rng, 5)
        decoy_texts = [
            " ".join(
                [
                    generate_text(rng, 50),
                    *extended[:12],
                    generate_text(rng, 50),
                    *extended[-14:],
                ]
            )
            for _ in range(decoys)
        ]
        texts += [
            f"{prefix} {decoy_text}" for decoy_text in decoy_texts for prefix in "12"
        ]
        texts += [
            f"{generate_text(rng, 8)} {' '.join(passage)} {generate_text(rng, 8)}"
            for passage in (core, extended, extended)
        ]
        expected[len(texts) - 1] = [(8, 8 + len(extended))]
    actual = by_row(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts))),
        "removed_spans",
    )
    assert {row: spans_to_tuples(actual[row][0]) for row in expected} == expected


def test_skips_comparing_texts_that_share_only_a_boundary_phrase(spark, monkeypatch):
    rng = random.Random(11)
    texts = []
    pair_counts = []
    phrase = generate_text(rng, 7)
    original_verified = search._verified
    for _ in range(60):
        core = generate_text(rng, 60)
        texts += [
            f"{generate_text(rng, 8)} {core} {generate_text(rng, 8)}",
            f"{generate_text(rng, 8)} {core} x{len(texts)} {phrase}",
        ]

    def count_pairs(collisions, shingles, rule, agreeing):
        if agreeing == 1:
            pair_counts.append(
                collisions.select("region", "other.region").distinct().count()
            )
        return original_verified(collisions, shingles, rule, agreeing)

    monkeypatch.setattr(search, "_verified", count_pairs)
    actual = by_row(
        remove_repeated_passages(create_docs_df(spark, enumerate(texts))),
        "removed_spans",
    )
    assert [spans_to_tuples(spans) for (spans,) in actual] == [[], [(8, 68)]] * 60
    assert len(pair_counts) == 2 and sum(pair_counts) < 60


def shingle_overlap_upper_bound(
    left: list[int], right: list[int], offset: int = 0
) -> int:
    """Return the sketch-based upper bound on two regions' shingle overlap, skipping the first ``offset`` shingles."""
    rule = PassageRule()
    regions = pa.table(
        {
            "shingles": [
                (np.array(side, np.uint64) * GOLDEN_GAMMA).tobytes()
                for side in (left, right)
            ]
        }
    )
    last_starts = np.array([len(left), len(right)]) - rule.width
    sketches = search._build_sketches(
        regions, np.arange(2), np.full(2, offset), last_starts, rule
    )
    bits = np.array(sketches["outline"].to_pylist()).view(np.uint64)
    return int(np.bitwise_count(bits[0] & bits[1]).sum()) + sketches["hidden"].min()


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 6), min_size=56, max_size=91)] * 2, st.integers(0, 10))
def test_sketches_never_underestimate_shingle_overlap(left, right, offset):
    shared = Counter(filter(None, left[offset:])) & Counter(right[offset:])
    assert shingle_overlap_upper_bound(left, right, offset) >= shared.total()


def test_sketches_distinguish_repetitive_texts_that_share_one_phrase():
    assert (
        shingle_overlap_upper_bound([1, 2, 3] * 30 + [9], [4, 5, 6] * 30 + [9])
        < PassageRule().overlap
    )


def test_empty_table(spark):
    assert remove_repeated_passages(create_docs_df(spark, [])).count() == 0
