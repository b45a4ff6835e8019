"""Mix sources to target weights, matching each source's word budget exactly where its document lengths allow it.

Each source is first repeated in full as many times as its target permits. The remainder is a subset-sum problem,
solved on the source's histogram of document lengths. A source of n words has fewer than sqrt(2n) + 1 distinct lengths,
so the histogram is small even for the largest source. A seeded ordering then selects the documents of each length.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm.documents import pack_row
from rankfolio.llm.text import words
from rankfolio.operators.ordering import with_group_rank
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import frees_scratch, materialize

# Words of the budget that proportional allocation leaves to the knapsack. Affects runtime, not the total word count.
_KNAPSACK_WORDS = 1 << 16


@dataclass(frozen=True)
class MixParams:
    """Mix settings: the budget as a fraction of total words, the maximum copies per document, and the random seed."""

    budget_share: float = 1.0
    max_repeats: int = 3
    seed: int = 0

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_repeats < 1:
            raise ValueError(
                "budget_share must not be negative, and max_repeats must be at least 1"
            )


def bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return how many documents of each positive length to select so the total word count is closest to the budget.

    Each count is split into bundles of 1, 2, 4, ... documents. The DP table records the bundle that first reached each
    sum. Bundles are tried in a seeded random order to avoid bias towards any length. Ties go to the lower sum.
    """
    bundles = []
    for index, remaining in enumerate(
        np.minimum(counts, 2 * budget // lengths).tolist()
    ):
        n_docs = 1
        while remaining:
            bundles.append((index, n_docs))
            remaining -= n_docs
            n_docs = min(2 * n_docs, remaining)
    np.random.default_rng(seed).shuffle(bundles)

    reachable = np.arange(2 * budget + 1) == 0
    reached_by = np.zeros(len(reachable), np.int32)
    for bundle_id, (index, n_docs) in enumerate(bundles):
        size = n_docs * lengths[index]
        new_sums = size + np.flatnonzero(reachable[:-size] & ~reachable[size:])
        reachable[new_sums], reached_by[new_sums] = True, bundle_id
        if reachable[budget]:
            break

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        index, n_docs = bundles[reached_by[total]]
        selected[index] += n_docs
        total -= n_docs * lengths[index]
    return selected


class _KnapsackState(NamedTuple):
    """A document selection that is ``excess`` words over budget, stored as ``changes`` to the initial selection.

    Documents are removed in length order. ``given`` holds the index of the last length removed and the number of
    documents removed at that length. ``changes`` is a linked list of (length index, +1 or -1, previous changes).
    """

    excess: int
    given: tuple[int, int]
    changes: tuple | None


def _solve_balanced_knapsack(
    lengths: list[int],
    counts: list[int],
    selected: list[int],
    excess: int,
    ideal_excess: int,
) -> list[int]:
    """Swap documents to get as close to the budget as possible, using balanced dynamic programming (Pisinger, 1999).

    Any optimal selection can be reached by adding documents only while under budget and removing them only while over
    budget. The DP table therefore spans twice the maximum length, regardless of the budget and counts. For each excess
    it keeps the state with the most documents still available for removal.
    """
    best_states: dict[int, _KnapsackState] = {}

    def expand_states(pending: list[_KnapsackState]) -> list[_KnapsackState]:
        """Record the pending states and all states reachable by removals, and return the new ones within budget."""
        within_budget = {}
        while pending:
            state = pending.pop()
            existing = best_states.get(state.excess)
            if existing and existing.given <= state.given:
                continue
            best_states[state.excess] = state
            if state.excess <= 0:
                within_budget[state.excess] = state
                continue
            start_index, n_removed = state.given
            for index in reversed(
                range(start_index, existing.given[0] + 1 if existing else len(lengths))
            ):
                if (
                    n_to_remove := n_removed + 1 if index == start_index else 1
                ) <= selected[index]:
                    changes = index, -1, state.changes
                    pending.append(
                        _KnapsackState(
                            state.excess - lengths[index], (index, n_to_remove), changes
                        )
                    )
        return list(within_budget.values())

    expand_states([_KnapsackState(excess, (0, 0), None)])
    for index, length in enumerate(lengths):
        n_available = (
            0 if ideal_excess in best_states else counts[index] - selected[index]
        )
        frontier = (
            [state for state in best_states.values() if state.excess <= 0]
            if n_available
            else []
        )
        while n_available and frontier and ideal_excess not in best_states:
            frontier = expand_states(
                [
                    _KnapsackState(prev_excess + length, removed, (index, 1, changes))
                    for prev_excess, removed, changes in frontier
                ]
            )
            n_available -= 1

    balanced, changes = (
        list(selected),
        best_states[min(best_states, key=lambda diff: (abs(diff), diff))].changes,
    )
    while changes:
        index, delta, changes = changes
        balanced[index] += delta
    return balanced


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Like ``bounded_knapsack``, but for any budget up to the total word count, preserving the length distribution.

    Most of the budget is allocated proportionally across lengths, longest first, carrying rounding remainders forward.
    The knapsack fills the rest. If that misses the budget, documents are swapped until the selection is optimal.
    """
    fraction = max(budget - _KNAPSACK_WORDS, 0) / int(lengths @ counts)
    selected, carry = np.zeros_like(counts), 0.0
    for index in np.argsort(-lengths):
        carry += fraction * lengths[index] * counts[index]
        selected[index] = min(counts[index], carry // lengths[index])
        carry -= selected[index] * lengths[index]
    selected += bounded_knapsack(
        lengths, counts - selected, budget - int(lengths @ selected), seed
    )

    divisor = int(np.gcd.reduce(lengths))
    excess = int(lengths @ selected) - budget
    ideal_excess = min(-(budget % divisor), -budget % divisor, key=abs)
    return np.array(
        _solve_balanced_knapsack(
            lengths.tolist(), counts.tolist(), selected.tolist(), excess, ideal_excess
        )
    )


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, mix: MixParams = MixParams()
) -> DataFrame:
    """Compute each source's ``target`` word count from ``(source, source_size)`` rows.

    The budget is allocated by weight. Targets are capped at ``max_repeats`` times the source size, and the excess is
    redistributed to the other sources until none exceeds its cap. Each iteration runs one aggregation over the sources.
    """
    positive_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = materialize(
        skew_join(sizes, positive_weights, ["source"], "left").fillna({"weight": 0.0}),
        "sources",
    )
    budget = mix.budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    cap = (F.col("source_size") * mix.max_repeats).cast("double")

    allocation, prev_n_capped = F.lit(0.0), -1
    while True:
        is_capped = cap < allocation
        agg_exprs = (
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        )
        n_capped, capped_words, uncapped_weight = sources.agg(*agg_exprs).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return sources.select(
                "source", "source_size", F.least(cap, allocation).alias("target")
            )
        allocation = (budget - (capped_words or 0)) * F.col("weight") / uncapped_weight
        prev_n_capped = n_capped


@frees_scratch
def _count_copies(measured: DataFrame, weights: DataFrame, mix: MixParams) -> DataFrame:
    """Return ``source_size``, ``target`` and ``copies`` for each ``serial`` in ``measured``."""

    def plan_source(histogram: pa.Table) -> pa.Table:
        histogram = histogram.sort_by("size")
        sizes, counts, first_ranks = (
            histogram[name].to_numpy() for name in ("size", "documents", "first")
        )
        passes, remainder = divmod(
            round(histogram["target"][0].as_py()), max(int(sizes @ counts), 1)
        )
        has_words = sizes > 0
        extra = np.zeros_like(counts)
        if remainder:
            extra[has_words] = fit_budget(
                sizes[has_words], counts[has_words], remainder, mix.seed
            )
        return histogram.append_column("passes", [passes * has_words]).append_column(
            "extra_below", [first_ranks + extra]
        )

    # Rank all documents with one range-partitioned sort, so no source or length is concentrated in a single task.
    sort_keys = ["source", "size", "draw", "serial"]
    ranked = with_group_rank(measured.select(*sort_keys), [], sort_keys)
    agg_exprs = F.count("*").alias("documents"), F.min("rank_pos").alias("first")
    histogram = materialize(ranked.groupBy("source", "size").agg(*agg_exprs), "lengths")
    sizes = histogram.groupBy("source").agg(
        F.sum(F.col("size") * F.col("documents")).alias("source_size")
    )
    targets = skew_join(
        histogram, compute_source_targets(sizes, weights, mix), ["source"]
    )

    schema = (
        targets.schema.toNullable().add("passes", "long").add("extra_below", "long")
    )
    planned = skew_join(
        ranked,
        targets.groupBy("source").applyInArrow(plan_source, schema),
        ["source", "size"],
    )
    copies = F.col("passes") + (F.col("rank_pos") < F.col("extra_below")).cast("int")
    return planned.select(
        "serial", "source_size", "target", copies.cast("int").alias("copies")
    )


def _with_copy_counts(
    docs: DataFrame, payload: Column, weights: DataFrame, mix: MixParams
) -> DataFrame:
    """Join each row's payload to its mix plan. Rows are materialized with a surrogate key to distinguish duplicates."""
    derived_cols = (
        F.size(words("text")).cast("bigint").alias("size"),
        F.xxhash64(F.lit(mix.seed), "doc_id", "text").alias("draw"),
        F.monotonically_increasing_id().alias("serial"),
    )
    measured = materialize(docs.select(payload, "source", *derived_cols), "measured")
    return measured.join(_count_copies(measured, weights, mix), "serial")


def plan_mix(
    docs: DataFrame, weights: DataFrame, mix: MixParams = MixParams()
) -> DataFrame:
    """Compute the number of copies of each document in the mix, given a table of ``source`` and ``weight``.

    Returns one row per input row: ``doc_id``, ``source``, ``size`` in words, ``source_size``, the source's ``target``
    and ``copies``. A null source is treated as its own source, and sources without a positive weight are excluded from
    the mix. Documents without words, including null texts, get zero copies, and texts are never truncated. Duplicate
    rows count as separate documents. The plan is deterministic for the same rows and seed, regardless of
    partitioning. Other columns are ignored; empty input returns no rows.
    """
    planned = _with_copy_counts(docs, F.col("doc_id"), weights, mix)
    return planned.select("doc_id", "source", "size", "source_size", "target", "copies")


def mix_sources(
    docs: DataFrame, weights: DataFrame, mix: MixParams = MixParams()
) -> DataFrame:
    """Replicate each row by its ``plan_mix`` copy count, leaving its id and all other columns unchanged."""
    planned = _with_copy_counts(docs, pack_row(), weights, mix)
    return planned.select("row", F.explode(F.array_repeat(F.lit(0), "copies"))).select(
        "row.*"
    )


def build_cyclic_weights(docs: DataFrame, cycle: tuple[float, ...]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    ranked = with_group_rank(
        docs.select("source").distinct(), [], [F.col("source").asc_nulls_last()]
    )
    return ranked.select(
        "source",
        F.lit(list(map(float, cycle)))[F.col("rank_pos") % len(cycle)].alias("weight"),
    )
