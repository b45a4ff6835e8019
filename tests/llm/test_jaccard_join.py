import random
from collections import Counter
from fractions import Fraction
from itertools import combinations
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rankfolio.llm import jaccard_join
from rankfolio.llm.jaccard_join import (
    drop_near_duplicates,
    find_near_duplicates,
    similar_pairs,
)
from rankfolio.llm.queries import near_duplicate_groups
from rankfolio.llm.queries_sql import NEAR_DUPLICATE_GROUPS
from rankfolio.llm.shingles import ranked_shingle_sets
from rankfolio.llm.signatures import SimilarityParams, compute_signatures
from rankfolio.sources.scratch import materialize
from tests.llm.corpus import (
    SCHEMAS,
    make_documents_df,
    make_document_rows,
    generate_text,
    words_of,
)
from tests.support import (
    assert_matches_sql,
    assert_rows,
    write_source_tables,
    collect_rows,
)


def shingles(text: str, width: int) -> set[tuple]:
    words = words_of(text.encode().lower().decode())
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
    } - {()}


def generate_near_duplicates(n_texts: int) -> list[str]:
    """Generate texts by making a few edits to earlier ones, so that many pairs are near the similarity threshold."""
    rng = random.Random(n_texts)
    texts = [
        generate_text(length, length).split() for length in (3, 9, 30, 66, 70, 130)
    ]
    while len(texts) < n_texts:
        words = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            start = rng.randint(0, len(words))
            words[start : start + rng.randint(0, 2)] = rng.choices(
                "xyz", k=rng.randint(0, 2)
            )
        texts.append(words)
    return [" ".join(words) for words in texts]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.sampled_from([0.3, 0.5, 0.75, 0.9, 1.0]),
    st.booleans(),
)
def test_sets_at_threshold_share_signature_with_sufficient_overlap_bound(
    seed, n_shared, threshold, unshared_are_rare
):
    rng = random.Random(seed)
    similarity = SimilarityParams(threshold, class_limits=(3, 6))
    n_unshared = int(n_shared / similarity.ratio) - n_shared
    shared = [
        (rng.randint(seed % 8 + 2, 9), rng.getrandbits(63)) for _ in range(n_shared)
    ]
    unshared = [
        (rng.randint(2, 2 if unshared_are_rare else 9), rng.getrandbits(63))
        for _ in range(n_unshared)
    ]
    split_index = rng.choice([0, rng.randint(0, n_unshared)])
    signatures = []
    for members in (shared + unshared[:split_index], shared + unshared[split_index:]):
        frequencies, tokens = zip(*sorted(members))
        signatures.append(
            compute_signatures(len(members), tokens, frequencies, similarity)
        )
    assert any(
        min(overlap, signatures[1].get(signature, 0)) >= n_shared
        for signature, overlap in signatures[0].items()
    )


def test_signatures_use_single_rare_tokens_and_combine_frequent_tokens():
    tokens = [random.Random(n).getrandbits(63) for n in range(10_000)]
    assert set(
        compute_signatures(10_000, tokens, [2] * 10_000, SimilarityParams())
    ) == set(tokens[:2_501])
    for frequency in (1_000, 1_000_000):
        signatures = compute_signatures(
            10_000, tokens, [frequency] * 10_000, SimilarityParams()
        )
        assert (
            signatures.keys().isdisjoint(tokens) and 2_501 <= len(signatures) < 70_000
        )


def test_components_match_sql(spark, any_corpus):
    assert_matches_sql(
        near_duplicate_groups(spark, any_corpus), NEAR_DUPLICATE_GROUPS, any_corpus
    )


@pytest.mark.parametrize("class_limits", [(), (3, 20)])
def test_chained_near_duplicate_components_match_sql_across_blocks(
    splitting_spark, tmp_path, class_limits
):
    rows = make_document_rows(generate_near_duplicates(700))
    similarity = SimilarityParams(class_limits=class_limits, block_bytes=20_000)
    result_df = find_near_duplicates(
        make_documents_df(splitting_spark, rows), similarity
    ).drop("is_first", "doc_key")
    assert_matches_sql(
        result_df,
        NEAR_DUPLICATE_GROUPS,
        write_source_tables(tmp_path, SCHEMAS, documents=rows),
    )


@pytest.mark.parametrize(("threshold", "width"), [(0.75, 5), (0.4, 2)])
def test_similar_pairs_match_brute_force(spark, threshold, width):
    texts = generate_near_duplicates(300)
    shingle_sets = {texts.index(text): shingles(text, width) for text in texts}
    similarities = {
        (a, b): Fraction(len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(shingle_sets.items(), 2)
    }
    expected = [
        (*pair, float(value))
        for pair, value in similarities.items()
        if value >= Fraction(str(threshold))
    ]
    assert_rows(
        similar_pairs(
            make_documents_df(spark, make_document_rows(texts)),
            SimilarityParams(threshold, width, (3, 20)),
        ),
        expected,
    )


def test_threshold_is_inclusive_and_case_folding_is_ascii_only(spark):
    texts = [
        "a b c d e f g",
        "A b\tc d e f g h",
        "a b c d e f x",
        "É b",
        "é b",
        "é  B",
        "",
        "",
    ]
    result_df = find_near_duplicates(
        make_documents_df(spark, make_document_rows(texts))
    ).select("doc_id", "n_shingles", "component_id")
    assert_rows(
        result_df,
        [
            (0, 3, 0),
            (1, 4, 0),
            (2, 3, 2),
            (3, 1, 3),
            (4, 1, 4),
            (5, 1, 4),
            (6, 0, 6),
            (7, 0, 7),
        ],
    )


def test_connects_large_near_duplicate_cluster_without_enumerating_all_pairs(spark):
    words = generate_text("template", 120).split()
    texts = [
        " ".join([*words[: n % 120], f"edit{n}", *words[n % 120 + 1 :]])
        for n in range(3_000)
    ]
    edge_counts = []
    original_verify = jaccard_join._verified_links

    def verify_spy(*args):
        edges_df = original_verify(*args)
        edge_counts.append(edges_df.count())
        return edges_df

    with patch.object(jaccard_join, "_verified_links", verify_spy):
        result_df = find_near_duplicates(
            make_documents_df(spark, make_document_rows(texts))
        )
    assert_rows(result_df.groupBy("component_id").count(), [(0, 3_000)])
    assert sum(edge_counts) < 20 * 3_000


def test_drop_near_duplicates_keeps_one_full_row_per_component_with_conflicting_columns(
    odd_docs,
):
    deduped_df = drop_near_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns and set(
        collect_rows(deduped_df)
    ) <= set(collect_rows(odd_docs))
    expected = [
        -1,
        *(set(range(24)) - {4}),
        30,
        31,
        32,
        33,
        *range(35, 41),
        44,
        44,
        45,
        None,
        None,
    ]
    assert_rows(deduped_df.select("doc_id"), [(doc_id,) for doc_id in expected])


def test_candidate_pairs_below_threshold_are_verified_only_once(spark):
    def verify_spy(sets_df, candidates_df, similarity):
        verified_pairs.extend(
            map(frozenset, collect_rows(candidates_df.select("node", "pivot_node")))
        )
        return original_verify(sets_df, candidates_df, similarity)

    verified_pairs = []
    original_verify = jaccard_join._verified_links
    template = generate_text("template", 300).split()
    edit_positions = [
        set(random.Random(n).sample(range(0, 300, 5), 8)) for n in range(100)
    ]
    texts = [
        " ".join(
            "x" if index in positions else word for index, word in enumerate(template)
        )
        for positions in edit_positions
    ]
    with patch.object(jaccard_join, "_verified_links", verify_spy):
        find_near_duplicates(make_documents_df(spark, make_document_rows(texts)))
    assert len(verified_pairs) == len(set(verified_pairs)) > 1_000


@pytest.mark.parametrize(("fan_out", "n_stages"), [(4, 3), (10, 2)])
def test_multi_stage_aggregation_gives_exact_frequencies_with_bounded_rows(
    spark, fan_out, n_stages
):
    def materialize_spy(df, purpose):
        materialized_df = materialize(df, purpose)
        if purpose == "shared":
            row_counts.append(
                materialized_df.select("range", "block").distinct().count()
            )
        return materialized_df

    row_counts = []
    n_blocks = 30
    texts = {*generate_near_duplicates(300), generate_text("long", 1_000), ""}
    block_bytes = sum(len(text.encode()) for text in texts) // n_blocks + 1
    with patch("rankfolio.llm.shingles.materialize", materialize_spy):
        ranked_df = ranked_shingle_sets(
            make_documents_df(spark, make_document_rows(sorted(texts))),
            5,
            0.0,
            block_bytes,
            fan_out,
        )
    shingle_sets = [shingles(text, 5) for text in texts]
    doc_freq = Counter(
        shingle for shingle_set in shingle_sets for shingle in shingle_set
    )
    expected = [
        (
            len(shingle_set),
            sorted(
                doc_freq[shingle] for shingle in shingle_set if doc_freq[shingle] > 1
            ),
        )
        for shingle_set in shingle_sets
    ]
    assert sorted(
        map(tuple, ranked_df.select("size", "frequencies").collect())
    ) == sorted(expected)
    assert (
        len(row_counts) == n_stages
        and max(row_counts) <= (n_blocks + fan_out) * fan_out
    )
