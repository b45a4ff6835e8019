"""Top-k retrieval for one query on one index segment, using pruning to avoid scoring every document.

Short posting lists are summed term-at-a-time into accumulators. These form one additional list with a known maximum
score, which is traversed document-at-a-time along with the long lists. Once k candidates are found, non-essential
lists, which cannot beat the top-k threshold on their own, stop generating candidates and are only probed for scores.
The result matches exhaustive scoring. See Fontoura et al., "Evaluation strategies for top-k queries over
memory-resident inverted indexes" (2011), and the MaxScore algorithm of Turtle and Flood (1995).
"""

import heapq
import sys
from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate

import numpy as np

_END_OF_POSTINGS = sys.maxsize


class ScoredPostings:
    """A non-empty posting list of ascending document numbers and their scores for one term or a sum of terms."""

    def __init__(self, docs: np.ndarray, scores: np.ndarray) -> None:
        self.docs, self.scores = docs, scores
        self._unpacked: tuple[list[int], list[int], int] | None = None

    def cursor(self) -> "Cursor":
        """Return a new cursor at the first posting. Python lists iterate faster and are cached across queries."""
        if self._unpacked is None:
            self._unpacked = (
                [*self.docs.tolist(), _END_OF_POSTINGS],
                [*self.scores.tolist(), _END_OF_POSTINGS],
                int(self.scores.max()),
            )
        return Cursor(*self._unpacked)


class Cursor:
    """A forward-only cursor over a posting list whose scores are at most ``bound``."""

    def __init__(self, docs: list[int], scores: list[int], bound: int) -> None:
        self.docs = docs
        self.scores = scores
        self.bound = bound
        self.place = 0

    def next_above(self, threshold: int) -> int:
        """Advance to and return the first remaining document whose score in this list exceeds ``threshold``."""
        position, scores = self.place, self.scores
        while scores[position] <= threshold:
            position += 1
        self.place = position
        return self.docs[position]

    def take(self, doc: int) -> int:
        """Advance past ``doc`` and return its score in this list, or 0 if it is absent."""
        position = self.place = bisect_left(self.docs, doc, self.place)
        if self.docs[position] != doc:
            return 0
        self.place += 1
        return self.scores[position]


def accumulate_scores(posting_lists: Sequence[ScoredPostings]) -> ScoredPostings:
    """Sum posting lists term-at-a-time, with one accumulator for each document that appears in any of them."""
    totals = np.zeros(
        max(postings.docs[-1] for postings in posting_lists) + 1, np.int64
    )
    has_posting = np.zeros(len(totals), bool)
    for postings in posting_lists:
        totals[postings.docs] += postings.scores
        has_posting[postings.docs] = True
    return ScoredPostings(np.flatnonzero(has_posting), totals[has_posting])


def _traverse_postings(cursors: list[Cursor], k: int) -> list[tuple[int, int]]:
    cursors.sort(key=lambda cursor: cursor.bound)
    # Upper bound on the combined score contribution of each list and all lists before it.
    cumulative_bounds = list(accumulate(cursor.bound for cursor in cursors))
    heap: list[tuple[int, int]] = []
    threshold, n_nonessential, essential_cursors = 0, 0, cursors
    while essential_cursors:
        # Skip postings that cannot beat the threshold even with the maximum score from every other list.
        shortfall = threshold - cumulative_bounds[-1]
        doc = min(
            [
                cursor.next_above(shortfall + cursor.bound)
                for cursor in essential_cursors
            ]
        )
        if doc == _END_OF_POSTINGS:
            break
        score = sum([cursor.take(doc) for cursor in essential_cursors])
        for i in range(n_nonessential - 1, -1, -1):
            if score + cumulative_bounds[i] <= threshold:
                break
            score += cursors[i].take(doc)
        if score > threshold:
            (heapq.heappush if len(heap) < k else heapq.heapreplace)(
                heap, (score, -doc)
            )
            if len(heap) == k:
                threshold = heap[0][0]
                n_nonessential = bisect_right(cumulative_bounds, threshold)
                essential_cursors = cursors[n_nonessential:]
    return [(-negated_doc, score) for score, negated_doc in sorted(heap, reverse=True)]


def top_k_documents(
    posting_lists: Sequence[ScoredPostings], k: int, max_short: int
) -> list[tuple[int, int]]:
    """Return the top ``k`` ``(doc, score)`` pairs with positive total scores, breaking ties by ascending ``doc``.

    Posting lists with at most ``max_short`` documents are pre-aggregated. This affects performance, not the result.
    """
    short_lists = [
        postings for postings in posting_lists if len(postings.docs) <= max_short
    ]
    to_traverse = [
        postings for postings in posting_lists if len(postings.docs) > max_short
    ] + ([accumulate_scores(short_lists)] if short_lists else [])
    return _traverse_postings([postings.cursor() for postings in to_traverse], k)
