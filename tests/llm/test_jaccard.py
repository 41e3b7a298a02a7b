from __future__ import annotations

import itertools
import random
from fractions import Fraction

import numpy as np
import pytest

from snapshot_lake.llm.jaccard import (
    SimilarityConfig,
    group_near_duplicates,
    index_keys,
    keep_one_per_group,
    probe_keys,
)
from tests.llm.corpora import (
    Doc,
    by_row,
    create_docs_df,
    apply_word_edits,
    generate_edge_case_docs,
    generate_text,
    words,
)


def brute_force(docs: list[Doc], similarity: SimilarityConfig) -> list[tuple]:
    shingle_sets = []
    width = similarity.words
    threshold = Fraction(str(similarity.threshold))
    for _, text in docs:
        tokens = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(tokens[start : start + width])
                for start in range(max(len(tokens) - width + 1, bool(tokens)))
            }
        )
    groups = [{row} for row in range(len(docs))]
    for left, right in itertools.combinations(range(len(docs)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if (
            overlap
            and Fraction(
                overlap, len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
            )
            >= threshold
        ):
            merged = groups[left] | groups[right]
            for row in merged:
                groups[row] = merged
    component_ids = [
        min((docs[row][0] for row in group if docs[row][0] is not None), default=None)
        for group in groups
    ]
    return [
        (len(shingles), component_id, len(group))
        for shingles, component_id, group in zip(shingle_sets, component_ids, groups)
    ]


def corpus() -> list[Doc]:
    rng = random.Random(2)
    texts = []
    for size in (12, 40, 68, 130, 300):
        base = generate_text(rng, size)
        texts += [
            apply_word_edits(rng, base, rng.randint(0, 1 + size // 30))
            for _ in range(25)
        ]
    chain_words = words(rng, 400)
    passage = generate_text(rng, 80)
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 12)]
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(30)]
    texts += [
        " ".join(rng.choices(["a", "b"], k=rng.randint(1, 60))) for _ in range(60)
    ]
    boundary_words = words(rng, 104)
    texts += [" ".join(boundary_words[:count]) for count in (104, 79, 60)]
    texts += ["One\ttwo  THREE", "one two three", "one two", "É b", "é b", "one two"]
    rng.shuffle(texts)
    return [*enumerate(texts), *generate_edge_case_docs(rng)]


@pytest.mark.parametrize(
    "similarity, tile", [(SimilarityConfig(), 1 << 18), (SimilarityConfig(0.6, 2), 500)]
)
def test_connected_components_match_brute_force(spark, similarity, tile):
    docs = corpus()
    result_df = group_near_duplicates(
        create_docs_df(spark, docs), similarity, tile, block_bytes=60_000
    )
    assert by_row(
        result_df, "n_shingles", "component_id", "component_size"
    ) == brute_force(docs, similarity)


@pytest.mark.parametrize("threshold", [0.4, 0.75, 0.9])
def test_probe_keys_intersect_index_keys_of_similar_sets(threshold):
    rng = np.random.default_rng(3)
    similarity = SimilarityConfig(threshold)
    numerator, denominator = similarity.ratio
    for _ in range(600):
        n_shared = int(rng.integers(1, 140))
        n_differing = n_shared * (denominator - numerator) // numerator
        n_probe_only = int(
            rng.integers(n_differing // 2 + n_differing % 2, n_differing + 1)
        )
        tokens = rng.integers(2**64, size=n_shared + n_differing, dtype=np.uint64)
        probe_set = np.sort(tokens[: n_shared + n_probe_only])
        indexed_set = np.sort(
            np.append(tokens[:n_shared], tokens[n_shared + n_probe_only :])
        )
        distance = (
            2 * len(probe_set) * (denominator - numerator) // (denominator + numerator)
        )
        probes = probe_keys(
            probe_set,
            rng.integers(2, 9, len(probe_set)),
            len(probe_set),
            distance,
            similarity,
        )
        assert np.isin(probes, index_keys(indexed_set, similarity)).any()


def test_keeps_one_row_per_group(spark):
    rng = random.Random(4)
    first = generate_text(rng, 100)
    second = generate_text(rng, 100)
    docs = [
        (5, first),
        (3, first + " more"),
        (None, first),
        (7, second),
        (7, second),
        (8, None),
        (9, None),
    ]
    docs_df = create_docs_df(spark, docs)
    deduplicated_df = keep_one_per_group(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert by_row(deduplicated_df, "doc_id", "n_words") == [
        (3, "mine"),
        (7, "mine"),
        (8, "mine"),
        (9, "mine"),
    ]


def test_empty_table(spark):
    assert group_near_duplicates(create_docs_df(spark, [])).count() == 0
