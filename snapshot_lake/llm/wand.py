"""Block-max WAND over the posting lists of one shard (Broder et al., 2003; Ding and Suel, 2011).

A query has one cursor per term. The cursors of its most frequent terms are *trailing* (non-essential): their maximum
weights sum to less than the query's threshold, so they cannot put a document in the top k on their own. The others are
*leading* (essential). A document is a *pivot* if its leading score plus the trailing upper bound reaches the threshold;
all other documents are skipped. Trailing cursors then advance to each pivot, rarest term first. A shallow move reads
only the maximum of the block covering the pivot; a deep move reads the posting, and only if the pivot was not pruned.

To keep the search vectorized, leading cursors scan the whole shard at once, and pivots from many queries are batched.
For the longest lists they read weights quantized to one-byte upper bounds (*ceilings*), which are replaced with exact
weights only for the few pivots that remain after pruning.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from snapshot_lake.llm import arrays

# Scores are rounded to integers, so a score slightly below the threshold may still tie with it.
_MARGIN = 0.75
# Skipping to a posting costs about as much as scanning this many sequentially.
_SKIP_COST = 8
_MOVES_AT_ONCE = 1 << 18
# A list is long if it covers at least one in this many rows. Long lists are also stored in a size-limited dense table.
_LONG_LIST = 16
_TABLE_CELLS = 1 << 23
# Highest quantization level, small enough that many ceilings can be summed in 16 bits without overflow.
_TOP_CEILING = 255
_CEILINGS_PER_SUM = 0xFFFF // _TOP_CEILING
# Above this many pivots per requested hit, apply extra pruning before advancing the trailing cursors.
_CROWD = 8
_POSTING = np.dtype([("weight", np.float64), ("row", np.uint16)])

_Move = Callable[[np.ndarray, np.ndarray], np.ndarray]


@dataclass(frozen=True)
class PruningConfig:
    """``block_size`` is the number of postings per block; ``trailing_share`` is the threshold fraction allowed for
    trailing cursors. A higher share scans fewer postings but evaluates more pivots. Neither affects the results.
    """

    block_size: int = 16
    trailing_share: float = 0.4

    def __post_init__(self) -> None:
        if self.block_size < 1 or not 0 <= self.trailing_share <= 1:
            raise ValueError(
                "A block holds at least one posting, and the trailing share lies between 0 and 1."
            )


@dataclass
class SearchStats:
    """Counts of postings scanned, pivots evaluated, pivots pruned by block maxima and pivots fully scored."""

    walked: int = 0
    pivots: int = 0
    refuted_by_blocks: int = 0
    scored: int = 0


class _Pivots(NamedTuple):
    """A batch of pivots with partial scores. For each pivot, its query's cursors before ``behind`` are still unread."""

    query: np.ndarray
    row: np.ndarray
    score: np.ndarray
    behind: np.ndarray

    def where(self, kept: np.ndarray) -> _Pivots:
        return _Pivots(*(column[kept] for column in self))


def _as_bytes(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Serialize each list to a bytes object so that any subset can be gathered with one copy per list."""
    data = values.tobytes()
    byte_offsets = (offsets * values.itemsize).tolist()
    return np.array(
        [data[start:end] for start, end in zip(byte_offsets, byte_offsets[1:])], object
    )


class PostingLists:
    """Concatenated non-empty posting lists, longest first, with ascending 16-bit ``rows`` and positive ``weights``."""

    def __init__(
        self,
        offsets: np.ndarray,
        rows: np.ndarray,
        weights: np.ndarray,
        n_rows: int,
        block_size: int,
    ) -> None:
        self.sizes = np.diff(offsets)
        self._offsets = offsets
        self._weights = weights
        self._n_rows = n_rows
        self.maxima = np.ceil(np.maximum.reduceat(weights, offsets[:-1])).astype(
            np.int64
        )
        self._keys = arrays.offsets_to_row_indices(offsets) * n_rows + rows
        self._packed = _as_bytes(np.rec.fromarrays([weights, rows], _POSTING), offsets)
        n_blocks = -(-self.sizes // block_size)
        block_starts = np.repeat(
            offsets[:-1], n_blocks
        ) + block_size * arrays.concat_ranges(0, n_blocks)
        self._block_firsts, self._block_lasts = (
            self._keys[block_starts],
            self._keys[np.roll(block_starts, -1) - 1],
        )
        self._block_maxima = np.maximum.reduceat(weights, block_starts)

        self.n_long = min(
            np.count_nonzero(self.sizes * _LONG_LIST >= n_rows), _TABLE_CELLS // n_rows
        )
        self._step = float(
            self.maxima[: self.n_long].max(initial=0) // _TOP_CEILING + 1
        )
        flat_indices = self._keys[: offsets[self.n_long]]
        self._ceilings, self._places = np.zeros((2, self.n_long, n_rows), np.uint16)
        self._ceilings.put(flat_indices, weights[: len(flat_indices)] / self._step + 1)
        self._places.put(
            flat_indices, arrays.concat_ranges(0, self.sizes[: self.n_long])
        )
        self._ceiling_rows = list(self._ceilings)

    def walk(self, terms: np.ndarray) -> np.ndarray:
        """Scan the posting lists of ``terms`` and return the total weight per row."""
        postings = np.frombuffer(b"".join(self._packed.take(terms).tolist()), _POSTING)
        return np.bincount(postings["row"], postings["weight"], self._n_rows).astype(
            float, copy=False
        )

    def walk_ceilings(self, terms: np.ndarray, sums: np.ndarray) -> np.ndarray:
        """Return ``sums`` plus each row's quantized upper bounds from the long lists of ``terms``."""
        for start in range(0, len(terms), _CEILINGS_PER_SUM):
            quantized_sums = np.zeros(self._n_rows, np.uint16)
            for term in terms[start : start + _CEILINGS_PER_SUM].tolist():
                quantized_sums += self._ceiling_rows[term]
            ceilings = quantized_sums * self._step
            sums = np.add(ceilings, sums, ceilings)
        return sums

    def block_maxima(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the maximum weight of the block covering each (term, row) pair, or 0 if none does (shallow move)."""
        keys = terms.astype(np.int64) * self._n_rows + rows
        blocks = np.searchsorted(self._block_firsts, keys, "right") - 1
        return self._block_maxima[blocks] * (
            (blocks >= 0) & (keys <= self._block_lasts[blocks])
        )

    def weights(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact weight of each (term, row) pair, or 0 if the row lacks the term (deep move)."""
        keys = terms.astype(np.int64) * self._n_rows + rows
        is_long = terms < self.n_long
        positions = self._offsets[terms]
        positions[is_long] += self._places.take(keys[is_long])
        positions[~is_long] = np.searchsorted(self._keys, keys[~is_long], "right") - 1
        return self._weights[positions] * (self._keys[positions] == keys)

    def corrections(self, terms: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Return the exact weight minus the quantized upper bound for each (term, row) pair in the long lists."""
        return self.weights(terms, rows) - self._ceilings[terms, rows] * self._step


class Wand:
    """A batched top-k search of one shard. Query ``q`` has the ascending list ids ``terms[offsets[q]:offsets[q + 1]]``
    and a minimum rounded score of ``min_scores[q]``, which must be at least 1."""

    def __init__(
        self,
        lists: PostingLists,
        offsets: np.ndarray,
        terms: np.ndarray,
        min_scores: np.ndarray,
    ) -> None:
        self._lists = lists
        self._offsets = offsets
        self._terms = terms
        self._thresholds = min_scores.copy()
        self._bounds = arrays.lengths_to_offsets(lists.maxima[terms])
        self._postings = arrays.lengths_to_offsets(lists.sizes[terms])
        # Per query: cursors before `_leaders` are trailing, those up to `_exact` read ceilings, the rest exact weights.
        self._leaders = offsets[:-1].copy()
        self._exact = offsets[:-1] + arrays.row_sums(terms < lists.n_long, offsets)
        self.effort = SearchStats()

    def top(
        self, k: int, tie_ranks: np.ndarray, trailing_share: float
    ) -> tuple[np.ndarray, ...]:
        """Return the query, row and rounded score of each query's top ``k`` rows, breaking ties by lowest tie rank."""
        results = [np.zeros((3, 0), np.int64)]
        for pivots in self._lead(k, trailing_share):
            query, row, score, _ = self._settled(self._catch_up(pivots))
            hits = np.stack([query, row, np.rint(score).astype(np.int64)])
            hits = hits[:, np.lexsort((tie_ranks[row], -hits[2], query))]
            ranks = arrays.concat_ranges(0, np.diff(arrays.run_offsets(hits[0])))
            results.append(
                hits[:, (ranks < k) & (hits[2] >= self._thresholds[hits[0]])]
            )
        return tuple(np.hstack(results))

    def _lead(self, k: int, trailing_share: float) -> Iterator[_Pivots]:
        """Yield pivots for batches of queries, skipping any query whose score upper bound is below its threshold."""
        starts = self._offsets[:-1]
        ends = self._offsets[1:]
        bounds = self._bounds
        trailing_budget = ((self._thresholds - 1) * trailing_share).astype(np.int64)
        self._leaders = np.minimum(
            np.searchsorted(bounds, bounds[starts] + trailing_budget, "right") - 1, ends
        )
        self._exact = np.maximum(self._exact, self._leaders)
        eligible_queries = np.flatnonzero(
            bounds[ends] - bounds[starts] >= self._thresholds
        ).tolist()
        batch, n_pivots = [], 0
        for query in eligible_queries:
            rows, scores = self._pivots_of(query, k)
            self.effort.walked += (
                self._postings[ends[query]] - self._postings[self._leaders[query]]
            )
            batch.append((query, self._leaders[query], rows, scores))
            n_pivots += len(rows)
            if n_pivots >= _MOVES_AT_ONCE or query == eligible_queries[-1]:
                queries, trailing_ends, rows, scores = zip(*batch)
                queries, trailing_ends = np.repeat(
                    [queries, trailing_ends], list(map(len, rows)), axis=1
                )
                yield _Pivots(
                    queries, np.concatenate(rows), np.concatenate(scores), trailing_ends
                )
                batch, n_pivots = [], 0

    def _pivots_of(self, query: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return one query's pivot rows and their partial scores from the leading cursors."""
        lists = self._lists
        terms = self._terms
        bounds = self._bounds
        start = self._offsets[query]
        leading_start = self._leaders[query]
        exact_start = self._exact[query]
        exact_sums = lists.walk(terms[exact_start : self._offsets[query + 1]])
        sums = lists.walk_ceilings(terms[leading_start:exact_start], exact_sums)
        rows = self._reaching(query, sums)
        # Ceilings are cheap to scan, so with too many pivots, promote the rarer trailing cursors if their lists are long.
        if (
            len(rows) > _CROWD * k
            and leading_start > start
            and terms[leading_start - 1] < lists.n_long
        ):
            cumulative_bounds = bounds[start : leading_start + 1] - bounds[start]
            self._leaders[query] = start + cumulative_bounds.searchsorted(
                cumulative_bounds[-1] // 3
            )
            sums = lists.walk_ceilings(
                terms[self._leaders[query] : leading_start], sums
            )
            rows = self._reaching(query, sums)
        # If too many pivots remain, the threshold is too low. Raise it by fully scoring the top k candidates.
        if len(rows) > _CROWD * k:
            top_rows = rows[np.argpartition(sums[rows], -k)[-k:]]
            remaining_weights = lists.weights(
                np.tile(terms[start:exact_start], k),
                top_rows.repeat(exact_start - start),
            )
            self._raise_threshold(
                query,
                exact_sums[top_rows] + remaining_weights.reshape(k, -1).sum(axis=1),
                k,
            )
            rows = self._reaching(query, sums)
        # With many duplicates of a high-scoring document, a full scan is cheaper than skipping to each pivot.
        if (
            len(rows) * (exact_start - start) * _SKIP_COST
            > self._postings[exact_start] - self._postings[start]
        ):
            sums = exact_sums + lists.walk(terms[start:exact_start])
            self._leaders[query] = self._exact[query] = start
            self._raise_threshold(query, sums[rows], k)
            rows = self._reaching(query, sums)
        return rows, sums[rows]

    def _reaching(self, query: int, sums: np.ndarray) -> np.ndarray:
        """Return the rows whose score upper bound reaches the threshold."""
        trailing_bound = (
            self._bounds[self._leaders[query]] - self._bounds[self._offsets[query]]
        )
        return (sums >= self._thresholds[query] - trailing_bound - _MARGIN).nonzero()[0]

    def _raise_threshold(self, query: int, scores: np.ndarray, k: int) -> None:
        if len(scores) >= k:
            self._thresholds[query] = max(
                self._thresholds[query], int(np.partition(scores, -k)[-k])
            )

    def _catch_up(self, pivots: _Pivots) -> _Pivots:
        """Advance all trailing cursors and return the unpruned pivots. The stride doubles each round, up to a limit."""
        self.effort.pivots += len(pivots.row)
        scored, stride = [], 1
        while True:
            is_scored = pivots.behind == self._offsets[pivots.query]
            scored.append(pivots.where(is_scored))
            self.effort.scored += is_scored.sum()
            if is_scored.all():
                return _Pivots(*map(np.concatenate, zip(*scored)))
            pivots = pivots.where(~is_scored)
            stride = min(2 * stride, _MOVES_AT_ONCE // len(pivots.row) + 1)
            is_competitive = self._stands(
                self._moved(pivots, stride, self._lists.block_maxima)
            )
            self.effort.refuted_by_blocks += (~is_competitive).sum()
            pivots = self._moved(
                pivots.where(is_competitive), stride, self._lists.weights
            )
            pivots = pivots.where(self._stands(pivots))

    def _moved(self, pivots: _Pivots, stride: int, lookup: _Move) -> _Pivots:
        """Advance each pivot's next ``stride`` trailing cursors, adding their ``lookup`` values to its score."""
        n_moves = np.minimum(stride, pivots.behind - self._offsets[pivots.query])
        score_deltas = self._read(lookup, pivots.behind - n_moves, n_moves, pivots.row)
        return pivots._replace(
            score=pivots.score + score_deltas, behind=pivots.behind - n_moves
        )

    def _settled(self, pivots: _Pivots) -> _Pivots:
        """Rescore the pivots, replacing quantized upper bounds with exact weights."""
        starts = self._leaders[pivots.query]
        ends = self._exact[pivots.query]
        corrections = self._read(
            self._lists.corrections, starts, ends - starts, pivots.row
        )
        return pivots._replace(score=pivots.score + corrections)

    def _read(
        self, lookup: _Move, starts: np.ndarray, counts: np.ndarray, rows: np.ndarray
    ) -> np.ndarray:
        """Sum the ``lookup`` values over each row's range of cursors."""
        sums = np.zeros(len(rows))
        for batch in arrays.bounded_slices(counts, _MOVES_AT_ONCE):
            row_indices = np.repeat(np.arange(len(counts[batch])), counts[batch])
            values = lookup(
                self._terms[arrays.concat_ranges(starts[batch], counts[batch])],
                rows[batch][row_indices],
            )
            sums[batch] = np.bincount(row_indices, values, len(counts[batch]))
        return sums

    def _stands(self, pivots: _Pivots) -> np.ndarray:
        trailing_bound = (
            self._bounds[pivots.behind] - self._bounds[self._offsets[pivots.query]]
        )
        return pivots.score + trailing_bound >= self._thresholds[pivots.query] - _MARGIN
