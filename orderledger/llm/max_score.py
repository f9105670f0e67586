"""Exact top-k search within one shard using Block-Max MaxScore (Turtle and Flood, 1995; Chakrabarti et al., 2011).

A query's posting lists are sorted by their maximum score contribution. The lowest lists, whose combined upper bound
can't exceed the current k-th best score, are *non-essential*: documents that occur only in them can be skipped.
Candidates come from the essential lists, one window of documents at a time. Non-essential contributions are first
estimated from block maxima, and a block is decoded only if some candidate's upper bound still exceeds the threshold.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np

from orderledger.llm.arrays import run_start_mask
from orderledger.llm.postings import PostingLists

# Windows start small to establish a threshold early, then grow because the threshold rises more and more slowly.
_FIRST_WINDOW, _WINDOW_GROWTH = 256, 4
_MAX_MATRIX_CELLS = 2**20


class ShardSearcher:
    """Top-k search over zero-indexed documents. ``impact_fn`` maps term frequencies and document indices to impacts."""

    def __init__(
        self,
        postings: PostingLists,
        n_docs: int,
        impact_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
    ):
        self.lists = postings
        self.n_docs = n_docs
        self.impact = impact_fn
        self._list_maxima = postings.list_maxima()

    def top(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` documents and their positive scores (sum of weight * impact). Ties go to the lower index."""
        bounds = weights * self._list_maxima[terms]
        order = np.argsort(bounds)
        terms = terms[order]
        weights = weights[order]
        cumulative_bounds = np.cumsum(bounds[order])
        top_docs = top_scores = np.empty(0, np.int64)
        threshold = 0
        start = 0
        window_size = _FIRST_WINDOW
        while start < self.n_docs and cumulative_bounds[-1] > threshold:
            window_size = min(window_size, _MAX_MATRIX_CELLS // len(terms) + 1)
            stop = min(start + window_size, self.n_docs)
            pivot = np.searchsorted(cumulative_bounds, threshold, "right")
            docs, scores = self._candidates(terms[pivot:], weights[pivot:], start, stop)
            if pivot:
                is_competitive = scores + cumulative_bounds[pivot - 1] > threshold
                docs, scores = self._winners(
                    terms[:pivot],
                    weights[:pivot],
                    docs[is_competitive],
                    scores[is_competitive],
                    threshold,
                )

            top_docs = np.append(top_docs, docs)
            top_scores = np.append(top_scores, scores)
            top_indices = np.argsort(-top_scores, kind="stable")[:k]
            top_docs = top_docs[top_indices]
            top_scores = top_scores[top_indices]
            threshold = top_scores[-1] if len(top_indices) == k else 0
            start = stop
            window_size = window_size * _WINDOW_GROWTH
        return top_docs, top_scores

    def _candidates(
        self, terms: np.ndarray, weights: np.ndarray, start: int, stop: int
    ) -> tuple[np.ndarray, ...]:
        """Return the documents in ``[start, stop)`` that occur in the essential lists, with their partial scores."""
        blocks, blocks_per_list = self.lists.blocks_between(terms, start, stop)
        decoded, frequencies = self.lists.decode(blocks)
        posting_weights = np.repeat(
            np.repeat(weights, blocks_per_list), decoded.lengths
        )
        in_window = np.flatnonzero((decoded.values >= start) & (decoded.values < stop))
        docs = decoded.values[in_window]
        scores = np.zeros(stop - start, np.int64)
        np.add.at(
            scores,
            docs - start,
            posting_weights[in_window] * self.impact(frequencies[in_window], docs),
        )
        matched = np.flatnonzero(scores)
        return start + matched, scores[matched]

    def _winners(
        self,
        terms: np.ndarray,
        weights: np.ndarray,
        docs: np.ndarray,
        scores: np.ndarray,
        threshold: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates that score above the threshold, with their full scores.

        Each candidate starts with an upper bound from its block maxima in the non-essential lists. The maxima are
        replaced with exact impacts, highest-bound list first, as long as the candidate stays above the threshold.
        """
        blocks = self.lists.blocks_at(terms, docs)
        block_bounds = weights[:, None] * self.lists.maxima[blocks]
        upper_bounds = scores + block_bounds.sum(axis=0)
        active = np.flatnonzero(upper_bounds > threshold)
        for weight, term_blocks, term_bounds in zip(
            weights[::-1], blocks[::-1], block_bounds[::-1]
        ):
            if not len(pending := active[term_bounds[active] > 0]):
                continue
            pending_blocks = term_blocks[pending]
            pending_docs = docs[pending]
            decoded, frequencies = self.lists.decode(
                pending_blocks[run_start_mask(pending_blocks)]
            )
            positions = np.searchsorted(decoded.values, pending_docs)
            exact_impacts = self.impact(frequencies[positions], pending_docs) * (
                decoded.values[positions] == pending_docs
            )
            upper_bounds[pending] += weight * exact_impacts - term_bounds[pending]
            active = active[upper_bounds[active] > threshold]
        return docs[active], upper_bounds[active]
