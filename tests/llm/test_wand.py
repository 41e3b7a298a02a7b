from __future__ import annotations

import numpy as np
import pytest

from snapshot_lake.llm import arrays, wand
from snapshot_lake.llm.wand import SearchStats, PostingLists, PruningConfig, Wand


def zipf_weights(rng: np.random.Generator, n_terms: int, n_rows: int) -> np.ndarray:
    """Generate a mostly zero term-by-row weight matrix. Rarer terms weigh more; few distinct values force score ties."""
    term_probs = 0.9 / np.arange(1, n_terms + 1)[:, None] ** 0.7
    has_term = rng.random((n_terms, n_rows)) < term_probs
    has_term[np.arange(n_terms), rng.integers(n_rows, size=n_terms)] = True
    return (
        has_term
        * np.ceil(-np.log(term_probs))
        * rng.choice([100.25, 120.5, 200], has_term.shape, p=[0.8, 0.19, 0.01])
    )


def pruned_top_k(
    weights, queries, min_scores, k, tie_ranks, pruning=PruningConfig()
) -> tuple[list[tuple], SearchStats]:
    terms, rows = np.nonzero(weights)
    offsets = arrays.lengths_to_offsets(np.bincount(terms))
    postings = PostingLists(
        offsets, rows, weights[terms, rows], weights.shape[1], pruning.block_size
    )
    searcher = Wand(
        postings,
        arrays.lengths_to_offsets(queries.sum(axis=1)),
        np.nonzero(queries)[1],
        min_scores,
    )
    return (
        list(zip(*searcher.top(k, tie_ranks, pruning.trailing_share))),
        searcher.effort,
    )


def exhaustive_top_k(weights, queries, min_scores, k, tie_ranks) -> list[tuple]:
    return [
        (query, row, scores[row])
        for query, scores in enumerate(np.rint(queries @ weights).tolist())
        for row in sorted(
            range(len(scores)), key=lambda row: (-scores[row], tie_ranks[row])
        )[:k]
        if scores[row] >= min_scores[query]
    ]


@pytest.mark.parametrize(
    "pruning",
    [
        PruningConfig(),
        PruningConfig(1, 1.0),
        PruningConfig(3, 0.8),
        PruningConfig(1000, 0.0),
    ],
)
@pytest.mark.parametrize("skip_cost, moves_at_once", [(0, 50), (8, 1 << 18)])
def test_top_k_matches_exhaustive_search_across_configs(
    monkeypatch, pruning, skip_cost, moves_at_once
):
    monkeypatch.setattr(wand, "_SKIP_COST", skip_cost)
    monkeypatch.setattr(wand, "_MOVES_AT_ONCE", moves_at_once)
    for seed in range(10):
        rng = np.random.default_rng(seed)
        weights = zipf_weights(rng, 60, 150)
        weights = np.hstack([weights, np.repeat(weights[:, :1], 50, axis=1)])
        queries = np.vstack([weights.T[:30] > 0, np.zeros(60, bool), np.ones(60, bool)])
        scores = np.sort(np.rint(queries @ weights).astype(np.int64))
        min_scores = np.maximum(
            1, scores[np.arange(32), -rng.integers(1, 20, 32)] * rng.integers(0, 3, 32)
        )
        search_args = weights, queries, min_scores, seed + 1, rng.permutation(200)
        assert pruned_top_k(*search_args, pruning)[0] == exhaustive_top_k(*search_args)


def test_pivoting_and_block_max_pruning_skip_most_documents():
    rng = np.random.default_rng(1)
    weights = zipf_weights(rng, 500, 5000)
    previous_shard = zipf_weights(rng, 500, 5000)
    queries = zipf_weights(rng, 500, 200).T[:40] > 0
    min_scores = np.sort(np.rint(queries @ previous_shard).astype(np.int64))[:, -10]
    search_args = weights, queries, min_scores, 10, np.arange(5000)
    hits, stats = pruned_top_k(*search_args)
    assert hits == exhaustive_top_k(*search_args)
    assert stats.pivots < 0.1 * np.count_nonzero(queries @ weights)
    assert stats.walked < 0.5 * (queries @ np.count_nonzero(weights, axis=1)).sum()
    assert stats.refuted_by_blocks > 0.3 * stats.pivots
    assert stats.scored < 2 * len(hits)


def test_query_with_unreachable_min_score_reads_no_postings():
    weights = zipf_weights(np.random.default_rng(2), 20, 50)
    min_scores = np.array([int(np.ceil(weights.max(axis=1)).sum()) + 1])
    assert pruned_top_k(
        weights, np.ones((1, 20), bool), min_scores, 3, np.arange(50)
    ) == ([], SearchStats())


@pytest.mark.parametrize(
    "long_list, table_cells, crowd",
    [(0, 1 << 23, 4), (1000, 1 << 23, 1), (1000, 900, 100)],
)
def test_quantized_upper_bounds_do_not_change_scores(
    monkeypatch, long_list, table_cells, crowd
):
    for name, value in {
        "_LONG_LIST": long_list,
        "_TABLE_CELLS": table_cells,
        "_CROWD": crowd,
        "_SKIP_COST": 0,
    }.items():
        monkeypatch.setattr(wand, name, value)
    rng = np.random.default_rng(3)
    # Weights differ by far less than a quantization step, across enough lists to overflow a 16-bit sum of upper bounds.
    weights = (rng.random((700, 120)) < 0.9) * (
        1_000_000 + rng.integers(0, 40, (700, 120)) / 4
    )
    queries = rng.random((25, 700)) < np.linspace(0.002, 1, 25)[:, None]
    search_args = weights, queries, np.ones(25, np.int64), 5, rng.permutation(120)
    assert pruned_top_k(*search_args)[0] == exhaustive_top_k(*search_args)
