"""Prefix filtering with token-combination signatures. Similar sets are guaranteed to share at least one signature.

This follows Wang et al., "Local Similarity Search for Unstructured Text" (2016). Tokens are sorted by ascending
frequency and divided into frequency classes. In the first class each token is a signature, and in class k each
combination of k tokens is a signature. Each class is bucketed by token value and combinations are formed only within
a bucket, which keeps the number of signatures linear in the set size.

A set that shares no signature with a bucket's n tokens is missing at least n - k + 1 of them. The prefix is extended
until more tokens would be missing than the threshold allows.
"""

import math
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import combinations
from operator import xor


@dataclass(frozen=True)
class SimilarityParams:
    """Match criteria and tuning parameters for the similarity join.

    Attributes:
        threshold: Minimum Jaccard similarity between the shingle sets of two matching texts.
        shingle_words: Number of words per shingle.
        class_limits: Maximum frequency of each token class except the last. Affects performance, not the result.
        block_bytes: Bytes of text that a task shingles at once. Larger blocks shuffle fewer rows.
        fan_out: Maximum number of rows that a block's token counts are split into. With the defaults, one
            aggregation stage handles up to 64 GB of distinct text, and two handle up to a petabyte.
    """

    threshold: float = 0.75
    shingle_words: int = 5
    class_limits: tuple[int, ...] = (64, 65_536)
    block_bytes: int = 8 << 20
    fan_out: int = 1 << 14

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1 or self.shingle_words < 1:
            raise ValueError(
                "threshold must be above 0 and at most 1, and shingle_words at least 1"
            )
        if self.fan_out < 2:
            raise ValueError("fan_out must be at least 2")

    @property
    def ratio(self) -> Fraction:
        """The threshold as a fraction, so pairs exactly at the threshold are compared in integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)


def _iter_prefix_signatures(
    tokens: Sequence[int], classes: Iterator[int], n_buckets: int, min_overlap: int
) -> Iterator[tuple[int, int]]:
    """Yield each prefix signature with the maximum possible overlap for a set that shares no earlier signature."""
    max_overlap = len(tokens)
    buckets: dict[tuple[int, int], list[int]] = defaultdict(list)
    for token, class_index in zip(tokens, classes):
        if max_overlap < min_overlap:
            return
        if not class_index or not n_buckets:
            yield token, max_overlap
            max_overlap -= 1
            continue
        bucket_tokens = buckets[class_index, token % n_buckets]
        for other_tokens in combinations(bucket_tokens, class_index):
            yield reduce(xor, other_tokens, token), max_overlap
        max_overlap -= len(bucket_tokens) >= class_index
        bucket_tokens.append(token)


def compute_signatures(
    size: int,
    tokens: Sequence[int],
    frequencies: Sequence[int],
    similarity: SimilarityParams,
) -> dict[int, int]:
    """Map each signature of a set of ``size`` tokens to an upper bound on the overlap of pairs that rely on it.

    ``tokens`` are the set's shared tokens in global order. The bucket count doubles with the set size, and a pair is
    matched using the buckets of its smaller set. Signatures are therefore generated for every size that a smaller
    matching set can have. The bucket count is low enough that a matching pair has k common tokens in at least one
    bucket; very small sets fall back to single-token signatures.
    """
    ratio = similarity.ratio
    limits = similarity.class_limits
    min_overlap = math.ceil(ratio * size)
    overlap_bounds: dict[int, int] = {}
    for bits in range(min_overlap.bit_length(), size.bit_length() + 1):
        n_buckets = math.ceil(ratio * 2**bits / 2) // max(
            len(limits) * (len(limits) + 1), 1
        )
        classes = (bisect_left(limits, frequency) for frequency in frequencies)
        for signature, max_overlap in _iter_prefix_signatures(
            tokens, classes, n_buckets, min_overlap
        ):
            overlap_bounds[signature] = max(
                max_overlap, overlap_bounds.get(signature, 0)
            )
    return overlap_bounds
