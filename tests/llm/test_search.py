"""Test BM25 top-k search against a brute-force reference implementation."""

import math
import re
from collections import Counter
from unittest.mock import patch

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfolio.llm import queries, queries_sql
from rankfolio.llm.inverted_index import InvertedIndex, build_index
from rankfolio.llm.search import Bm25Params, search
from rankfolio.llm.traversal import Cursor, ScoredPostings, top_k_documents
from tests.llm.corpus import (
    EDGE_CASE_BENCHMARK,
    EDGE_CASE_DOCUMENTS,
    SCHEMAS,
    make_document,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows, create_df


def extract_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_search(
    docs: list[tuple], items: list[tuple], k: int, k1_tenths: int, b_percent: int
) -> list[tuple]:
    doc_term_freqs = [
        (doc_id, Counter(extract_terms(text)))
        for doc_id, text, *_ in docs
        if extract_terms(text)
    ]
    n_docs = len(doc_term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)

    def bm25_score(query_terms: set, term_freqs: Counter) -> int:
        length_norm = (
            100 - b_percent + b_percent * term_freqs.total() * n_docs // n_terms
        )
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freqs[term] + 1)))
            * (
                10**9
                * term_freqs[term]
                // (1000 * term_freqs[term] + k1_tenths * length_norm)
            )
            for term in query_terms & term_freqs.keys()
        )

    hits = []
    for item_id in {item_id for item_id, _ in items}:
        query_terms = {
            term
            for other_id, text in items
            if other_id == item_id
            for term in extract_terms(text)
        }
        doc_scores = [
            (doc_id, bm25_score(query_terms, term_freqs))
            for doc_id, term_freqs in doc_term_freqs
        ]
        ranked = sorted(
            doc_scores, key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0)
        )
        hits += [
            (item_id, rank, *hit)
            for rank, hit in enumerate(ranked[:k], 1)
            if hit[1] > 0
        ]
    return hits


def scored_list(scores: dict[int, int]) -> ScoredPostings:
    return ScoredPostings(*map(np.array, zip(*sorted(scores.items()))))


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.dictionaries(st.integers(0, 40), st.integers(0, 6), min_size=1, max_size=40),
        max_size=7,
    ),
    st.integers(1, 6),
    st.integers(0, 41),
)
def test_top_k_matches_exhaustive_scoring(posting_lists, k, max_short_length):
    total_scores = sum(map(Counter, posting_lists), Counter())
    expected = sorted(total_scores.items(), key=lambda hit: (-hit[1], hit[0]))[:k]
    assert (
        top_k_documents(list(map(scored_list, posting_lists)), k, max_short_length)
        == expected
    )


def test_top_k_prunes_long_low_scoring_posting_lists():
    common_postings = [scored_list(dict.fromkeys(range(100_000), 1)) for _ in range(3)]
    rare_postings = [
        scored_list(dict.fromkeys(range(0, 100_000, step), 50))
        for step in (2_000, 3_000)
    ]
    with patch.object(
        Cursor, "take", autospec=True, side_effect=Cursor.take
    ) as take_spy:
        assert top_k_documents(common_postings + rare_postings, 2, max_short=100) == [
            (0, 103),
            (6_000, 103),
        ]
    assert take_spy.call_count < 100


def test_benchmark_matches_agree_with_sql(spark, any_corpus):
    assert_matches_sql(
        queries.benchmark_matches(spark, any_corpus),
        queries_sql.BENCHMARK_MATCHES,
        any_corpus,
    )


@pytest.mark.parametrize(
    "k, k1_tenths, b_percent, short_share", [(3, 12, 75, 0.5), (100, 0, 100, 0.0)]
)
def test_search_with_small_segments_and_blocks_matches_brute_force(
    splitting_spark, k, k1_tenths, b_percent, short_share
):
    docs_df = with_conflicting_columns(
        make_documents_df(splitting_spark, EDGE_CASE_DOCUMENTS).repartition(2)
    )
    items_df = with_conflicting_columns(
        create_df(splitting_spark, EDGE_CASE_BENCHMARK, SCHEMAS["benchmark"])
    )
    index = build_index(docs_df, segment_bytes=6_000)
    assert index.segments.count() > 5
    hits_df = search(
        items_df,
        index,
        k,
        Bm25Params(k1_tenths, b_percent),
        short_share=short_share,
        terms_per_block=400,
    )
    assert_rows(
        hits_df,
        brute_force_search(
            EDGE_CASE_DOCUMENTS, EDGE_CASE_BENCHMARK, k, k1_tenths, b_percent
        ),
    )


def test_persisted_index_breaks_score_ties_by_doc_id(spark, tmp_path):
    rows = [
        make_document(doc_id, "same words" if doc_id % 2 else "other")
        for doc_id in range(600, 0, -1)
    ]
    build_index(
        make_documents_df(spark, rows).repartition(3),
        str(tmp_path / "index"),
        segment_bytes=1_000,
    )
    index = InvertedIndex.load(spark, str(tmp_path / "index"))
    assert index.totals() == (600, 900)
    hits_df = search(create_df(spark, [(1, "WORDS")], SCHEMAS["benchmark"]), index, k=3)
    assert_rows(hits_df.select("rank", "doc_id"), [(1, 1), (2, 3), (3, 5)])


def test_documents_without_terms_are_not_indexed(spark):
    index = build_index(
        make_documents_df(spark, [make_document(1, None), make_document(2, " ?! ")])
    )
    assert index.totals() == (0, 0)
    assert search(
        create_df(spark, [(1, "word")], SCHEMAS["benchmark"]), index
    ).isEmpty()


def test_merged_indexes_rank_like_single_index(spark):
    batches = (
        EDGE_CASE_DOCUMENTS[::2],
        [],
        EDGE_CASE_DOCUMENTS[1::2],
        EDGE_CASE_DOCUMENTS[:5],
    )
    first, empty, second, duplicates = (
        build_index(make_documents_df(spark, rows).coalesce(2)) for rows in batches
    )
    index = first.joined_with(empty, second).joined_with(duplicates)
    hits_df = search(create_df(spark, EDGE_CASE_BENCHMARK, SCHEMAS["benchmark"]), index)
    assert_rows(
        hits_df,
        brute_force_search(
            [*EDGE_CASE_DOCUMENTS, *EDGE_CASE_DOCUMENTS[:5]],
            EDGE_CASE_BENCHMARK,
            10,
            8,
            90,
        ),
    )
