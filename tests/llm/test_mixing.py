from __future__ import annotations

import random
from collections import Counter

import pytest

from snapshot_lake.llm.mixing import Domain, Mixture, allocate_budget, mix_sources
from tests.llm.corpora import (
    by_row,
    create_docs_df,
    generate_edge_case_docs,
    generate_text,
)

MIXTURE = Mixture(
    {"web": Domain(3, {"a": 1, "b": 1}), "books": Domain(1, {"c": 1})},
    {"en": 2, "de": 1},
    0,
    0,
)
EN_A = ("web", "en", "a")
EN_B = ("web", "en", "b")
DE_A = ("web", "de", "a")
BOOKS = ("books", "en", "c")


@pytest.mark.parametrize(
    "capacities, expected",
    [
        ((999, 999, 999, 999), (300, 300, 300, 300)),
        ((100, 999, 999, 999), (100, 500, 300, 300)),
        ((100, 200, 999, 999), (100, 200, 600, 300)),
        ((100, 200, 150, 999), (100, 200, 150, 750)),
        ((100, 200, 150, 50), (100, 200, 150, 50)),
    ],
    ids=[
        "plenty",
        "sibling source",
        "sibling language",
        "sibling domain",
        "all exhausted",
    ],
)
def test_unused_budget_is_reallocated_to_siblings_before_ancestors(
    capacities, expected
):
    leaves = (EN_A, EN_B, DE_A, BOOKS)
    excluded = {("other", "en", "other"): 999, ("web", "other", "a"): 999}
    assert allocate_budget(
        MIXTURE, dict(zip(leaves, capacities)) | excluded, 1200
    ) == dict(zip(leaves, expected))


def test_budgets_match_token_by_token_allocation():
    rng = random.Random(10)
    weights = {"web": 3, "books": 1, "en": 2, "de": 1, "a": 1, "b": 1, "c": 1}
    for _ in range(40):
        capacities = {
            leaf: rng.choice([1, 40, 150, 900]) for leaf in (EN_A, EN_B, DE_A, BOOKS)
        }
        allocated = Counter()
        for _ in range(min(600, sum(capacities.values()))):
            eligible_leaves = [
                leaf for leaf in capacities if allocated[leaf] < capacities[leaf]
            ]
            for depth in (1, 2, 3):
                node = min(
                    (leaf[:depth] for leaf in eligible_leaves),
                    key=lambda node: allocated[node] / weights[node[-1]],
                )
                eligible_leaves = [
                    leaf for leaf in eligible_leaves if leaf[:depth] == node
                ]
                allocated[node] += 1
        assert allocate_budget(MIXTURE, capacities, 600) == pytest.approx(
            {leaf: allocated[leaf] for leaf in capacities}, abs=2
        )


def test_each_leaf_selects_longest_epoch_prefix_within_budget(spark):
    rng = random.Random(11)
    leaves = [EN_A] * 200 + [EN_B] * 25 + [DE_A] * 5 + [BOOKS] * 70
    docs = [
        (doc_id, generate_text(rng, rng.randint(1, 30)))
        for doc_id in range(len(leaves))
    ]
    docs_df = create_docs_df(
        spark,
        docs,
        lang=[leaf[1] for leaf in leaves],
        source=[leaf[2] for leaf in leaves],
    )
    columns = ("epoch", "epoch_order", "doc_id", "n_tokens")
    samples = sorted(
        by_row(
            mix_sources(docs_df, MIXTURE, budget=10**9, max_epochs=3, seed=1), *columns
        )
    )
    assert Counter(sample[2] for sample in samples) == dict.fromkeys(
        range(len(docs)), 3
    )
    assert all(sample[3] == len(docs[sample[2]][1].split()) for sample in samples)

    capacities = Counter()
    for sample in samples:
        capacities[leaves[sample[2]]] += sample[3]
    remaining_budget = allocate_budget(MIXTURE, capacities, 3000)
    expected = []
    for sample in samples:
        remaining_budget[leaves[sample[2]]] -= sample[3]
        expected += [sample] * (remaining_budget[leaves[sample[2]]] >= 0)
    assert (
        sorted(
            by_row(
                mix_sources(docs_df.repartition(7), MIXTURE, 3000, 3, seed=1), *columns
            )
        )
        == expected
    )
    assert (
        sorted(by_row(mix_sources(docs_df, MIXTURE, 3000, 3, seed=2), *columns))
        != expected
    )


def test_null_sources_map_to_other_and_blank_texts_are_never_sampled(spark):
    docs = generate_edge_case_docs(random.Random(12))
    docs_df = create_docs_df(
        spark,
        docs,
        lang=[None] * len(docs),
        source=[None] * len(docs),
        domain=["mine"] * len(docs),
    )
    samples = by_row(
        mix_sources(docs_df, Mixture({}, other_domain=1)),
        "row",
        "domain",
        "mix_domain",
        "epoch",
    )
    assert samples == [
        (row, "mine", "other", 0)
        for row, (_, text) in enumerate(docs)
        if text and text.strip()
    ]


def test_empty_table(spark):
    assert (
        mix_sources(create_docs_df(spark, [], lang=[], source=[]), MIXTURE).count() == 0
    )
