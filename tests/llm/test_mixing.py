from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankfolio.llm.documents import read_corpus
from rankfolio.llm.mixing import (
    MixParams,
    bounded_knapsack,
    build_cyclic_weights,
    fit_budget,
    mix_sources,
    plan_mix,
    compute_source_targets,
)
from rankfolio.llm.queries import source_mix
from tests.llm.corpus import make_document, make_documents_df, generate_text, words_of
from tests.support import assert_rows, create_df, collect_rows

WEIGHTS_SCHEMA = "source string, weight double"


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40), st.integers(0, 6), min_size=1, max_size=4),
    st.integers(0, 150),
)
def test_bounded_knapsack_matches_brute_force(counts_by_length, budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    selected = bounded_knapsack(lengths, counts, budget, seed=1)
    min_error = min(
        abs(lengths @ choice - budget)
        for choice in product(*(range(count + 1) for count in counts))
    )
    assert (
        abs(lengths @ selected - budget) == min_error
        and (selected >= 0).all()
        and (selected <= counts).all()
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.dictionaries(st.integers(1, 40_000), st.integers(1, 9), min_size=1, max_size=4),
    st.integers(0, 10**6),
)
@example({3_000: 5, 18_000: 8, 20_000: 9}, 120_000)
def test_fit_budget_matches_brute_force_for_any_budget(counts_by_length, raw_budget):
    lengths = np.array(list(counts_by_length))
    counts = np.array(list(counts_by_length.values()))
    budget = raw_budget % (int(lengths @ counts) + 1)
    selected = fit_budget(lengths, counts, budget, seed=1)
    subset_sums = (
        np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    )
    assert abs(lengths @ selected - budget) == np.abs(subset_sums - budget).min()
    assert (selected >= 0).all() and (selected <= counts).all()


def test_fit_budget_finds_solution_requiring_thousands_of_swaps():
    lengths = np.array([18_001, 20_000])
    counts = np.array([10**7, 10**7])
    selected = fit_budget(lengths, counts, 10**11 + 7_777, seed=0)
    assert (
        lengths @ selected == 10**11 + 7_777
        and abs(selected[0] / selected[1] - 1) < 0.02
    )


def test_fit_budget_meets_large_budget_exactly_without_length_bias():
    lengths = np.arange(20, 3000)
    counts = 10**10 // lengths**2
    budget = int(lengths @ counts) * 2 // 5
    selected = fit_budget(lengths, counts, budget, seed=0)
    assert lengths @ selected == budget and np.abs(selected / counts - 0.4).max() < 0.03


def test_redistributing_excess_can_cap_another_source(spark):
    sizes = create_df(
        spark,
        [("a", 10), ("b", 100), (None, 890), ("empty", 0)],
        "source string, source_size bigint",
    )
    weights = create_df(
        spark,
        [("a", 5.0), ("b", 2.0), (None, 1.0), ("empty", 5.0), ("absent", 9.0)],
        WEIGHTS_SCHEMA,
    )
    # Source b is initially allocated 154 of the 1,000 words. Capping "a" and "empty" raises that to 647, above its cap.
    expected = [
        ("a", 10, 30.0),
        ("b", 100, 300.0),
        (None, 890, 670.0),
        ("empty", 0, 0.0),
    ]
    assert_rows(compute_source_targets(sizes, weights), expected)


def test_excludes_sources_without_weight_even_if_budget_is_not_met(spark):
    sizes = create_df(
        spark, [("a", 10), ("b", 90)], "source string, source_size bigint"
    )
    assert_rows(
        compute_source_targets(sizes, create_df(spark, [("a", 1.0)], WEIGHTS_SCHEMA)),
        [("a", 10, 30.0), ("b", 90, 0.0)],
    )


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = ["", "B", "a", "\uffee", "😀", None]
    docs = make_documents_df(
        spark, [make_document(1, "", source=source) for source in reversed(sources * 2)]
    )
    assert_rows(
        build_cyclic_weights(docs, (5, 2, 1)), zip(sources, [5.0, 2.0, 1.0] * 2)
    )


def test_mix_is_within_tolerance_of_source_targets(spark, any_corpus):
    mix = source_mix(spark, any_corpus)
    docs = read_corpus(spark, any_corpus, "documents").collect()
    assert_rows(
        mix.select("doc_id", "size"),
        [(doc.doc_id, len(words_of(doc.text))) for doc in docs],
    )
    totals = (
        mix.groupBy("source", "source_size", "target")
        .agg(F.sum("size"), F.sum("taken"), F.max("size"))
        .collect()
    )
    for _, source_size, target, total_size, selected_size, max_doc_size in totals:
        assert (
            source_size == total_size
            and target <= 3 * total_size
            and abs(selected_size - target) <= max_doc_size / 2 + 0.5
        )
    assert sum(row.target for row in totals) == pytest.approx(
        sum(row.source_size for row in totals)
    )
    assert mix.filter("copies NOT BETWEEN 0 AND 3").isEmpty()


def test_sample_corpus_selection_is_optimal_for_each_target(spark, data_dir):
    sources = (
        source_mix(spark, data_dir)
        .groupBy("source", "target")
        .agg(F.sum("taken"), F.collect_list("size"))
    )
    for _, target, selected_size, sizes in sources.collect():
        subset_sums = {round(target) // sum(sizes) * sum(sizes)}
        for size in sizes:
            subset_sums |= {total + size for total in subset_sums}
        assert abs(selected_size - round(target)) == min(
            abs(total - round(target)) for total in subset_sums
        )


def test_plan_depends_on_seed_but_not_partitioning(spark, splitting_spark):
    rows = [
        make_document(n, generate_text(n, 10 + n % 3), source="ab"[n % 5 == 0])
        for n in range(300)
    ]

    def collect_plan(session, n_partitions: int, seed: int) -> list[tuple]:
        docs = make_documents_df(session, rows).repartition(n_partitions)
        return sorted(
            collect_rows(
                plan_mix(docs, build_cyclic_weights(docs, (1,)), MixParams(seed=seed))
            )
        )

    assert (
        collect_plan(spark, 1, seed=0)
        == collect_plan(splitting_spark, 7, seed=0)
        != collect_plan(spark, 1, seed=1)
    )


def test_downsamples_source_of_duplicate_rows_to_target(spark):
    docs = make_documents_df(
        spark,
        [make_document(1, "two words", source="a")] * 300
        + [make_document(2, "w " * 200, source="b")],
    )
    mixed = mix_sources(docs, build_cyclic_weights(docs, (1,)))
    assert_rows(mixed.groupBy("doc_id").count(), [(1, 200), (2, 2)])


def test_mix_replicates_rows_as_planned_and_preserves_columns(odd_docs):
    weights = build_cyclic_weights(odd_docs, (5, 2, 1))
    mixed = mix_sources(odd_docs, weights)
    planned_counts = Counter(
        row.doc_id
        for row in plan_mix(odd_docs, weights).collect()
        for _ in range(row.copies)
    )
    assert mixed.columns == odd_docs.columns and set(collect_rows(mixed)) <= set(
        collect_rows(odd_docs)
    )
    assert Counter(row.doc_id for row in mixed.collect()) == planned_counts
