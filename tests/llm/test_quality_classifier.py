import zlib

import numpy as np
import pyarrow as pa
import pytest

from rankfolio.llm.boosting import BoostingParams, fit_boosted_trees
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.quality_classifier import (
    FEATURE_NAMES,
    fit_quality_model,
    score_quality,
    extract_text_features,
)
from rankfolio.llm.queries import quality_scores
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    EDGE_CASE_LABELS,
    SCHEMAS,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows, create_df, write_source_tables, collect_rows

# Synthetic documents of varying length. Every third one is deliberately corrupted with symbols.
MIXED_QUALITY_DOCUMENTS = make_document_rows(
    generate_text(n, 20 + 2 * n**2).replace(" ", " ## " if n % 3 == 0 else " ")
    for n in range(90)
)
MIXED_QUALITY_LABELS = [(n, int(n % 3 > 0), 0) for n in range(90)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_text_features_match_expected_values_regardless_of_adjacent_rows():
    features = extract_text_features(
        pa.array(["Go on 1!", "Go on 1!\n \nGo on 1!\n#", ""])
    )
    assert dict(zip(FEATURE_NAMES, features[1])) == pytest.approx(
        {
            "words": 7,
            "word_length": 13 / 7,
            "words_per_line": 7 / 3,
            "repeated_word_share": 3 / 7,
            "top_word_share": 2 / 7,
            "repeated_trigram_share": 1 / 7,
            "repeated_line_share": 1 / 3,
            "lower_case_share": 6 / 13,
            "upper_case_share": 2 / 13,
            "digit_share": 2 / 13,
            "full_stop_share": 0,
            "pause_share": 0,
            "exclamation_share": 2 / 13,
            "symbol_share": 1 / 13,
        }
    )
    assert not features[2].any()


def test_boosted_trees_learn_interaction_and_vectorized_prediction_matches_per_tree_traversal():
    rows = np.random.default_rng(0).random((3000, 3))
    labels = ((rows[:, 0] > 0.3) ^ (rows[:, 1] > 0.6)).astype(float)
    model = fit_boosted_trees(
        rows[:2000], labels[:2000], BoostingParams(trees=30, depth=3)
    )
    probabilities = model.probabilities(rows[2000:])
    assert np.mean(probabilities.round() == labels[2000:]) > 0.97

    for row, probability in zip(rows[2000:2050], probabilities):
        margin = model.base_margin
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (2 if row[features[node]] > thresholds[node] else 1)
            margin += leaves[node - len(features)]
        assert probability == pytest.approx(1 / (1 + np.exp(-margin)))


def test_classifier_is_accurate_on_held_out_documents(spark, data_dir):
    scores = (
        quality_scores(spark, data_dir)
        .join(read_corpus(spark, data_dir, "labels"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == is_held_out(row.doc_id) and row.predicted == (row.score >= 0.7)
        for row in scores
    )
    for label in (0, 1):
        assert (
            np.mean(
                [
                    row.predicted == label
                    for row in scores
                    if row.held_out and row.quality == label
                ]
            )
            > 0.85
        )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, quality ^ is_held_out(doc_id), 0)
        for doc_id, quality, _ in MIXED_QUALITY_LABELS
    ]
    scores = quality_scores(
        spark,
        write_source_tables(
            tmp_path / "true",
            SCHEMAS,
            documents=MIXED_QUALITY_DOCUMENTS,
            labels=MIXED_QUALITY_LABELS,
        ),
    )
    flipped_scores = quality_scores(
        spark,
        write_source_tables(
            tmp_path / "flipped",
            SCHEMAS,
            documents=MIXED_QUALITY_DOCUMENTS,
            labels=flipped_labels,
        ),
    )
    assert_rows(flipped_scores, collect_rows(scores))


def test_end_of_long_text_affects_score(spark):
    labels = create_df(spark, MIXED_QUALITY_LABELS, SCHEMAS["labels"])
    model = fit_quality_model(
        make_documents_df(spark, MIXED_QUALITY_DOCUMENTS), labels, max_training_rows=60
    )
    prefix = generate_text("start", 5_000)
    suffix = generate_text("end", 50_000)
    scored = score_quality(
        make_documents_df(
            spark,
            make_document_rows([prefix + suffix, prefix + suffix.replace(" ", " ## ")]),
        ),
        model,
    )
    assert [row.score > 0.5 for row in scored.orderBy("doc_id").collect()] == [
        True,
        False,
    ]


def test_every_document_gets_a_valid_score(spark, any_corpus):
    scores = quality_scores(spark, any_corpus).collect()
    assert len(scores) == read_corpus(spark, any_corpus, "documents").count()
    assert all(0 <= row.score <= 1 and row.held_out is not None for row in scores)


def test_preserves_other_columns_and_scores_null_text_as_empty(spark, odd_docs):
    scored = score_quality(
        odd_docs,
        fit_quality_model(
            odd_docs, create_df(spark, EDGE_CASE_LABELS, SCHEMAS["labels"])
        ),
    )
    assert_rows(scored.drop("score"), collect_rows(odd_docs.drop("score")))
    assert scored.filter("doc_id IN (30, 31)").select("score").distinct().count() == 1


def test_scores_default_to_one_half_without_labels(spark, odd_docs):
    model = fit_quality_model(odd_docs, create_df(spark, [], SCHEMAS["labels"]))
    assert_rows(
        score_quality(odd_docs, model).select("score"),
        [(0.5,)] * len(EDGE_CASE_DOCUMENTS),
    )


@pytest.mark.parametrize("seed", range(5))
def test_boosted_trees_match_exhaustive_split_search(seed):
    rng = np.random.default_rng(seed)
    params = BoostingParams(trees=4, depth=3, min_gain=0.05)
    rows = rng.integers(0, 6, (200, 3)).astype(float)
    labels = np.clip(rows[:, 0] * rows[:, 1] / 25 + rng.normal(0.2, 0.1, 200), 0, 1)

    def compute_leaf_values(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def score_node(mask: np.ndarray) -> float:
            return gradients[mask].sum() ** 2 / (hessians[mask].sum() + params.l2) / 2

        splits = [
            (node_mask & (column <= threshold), node_mask & (column > threshold))
            for column in rows.T
            for threshold in range(5)
        ]
        valid_splits = [
            split
            for split in splits
            if min(hessians[mask].sum() for mask in split) >= params.min_child_weight
        ]
        best_split = max(
            valid_splits, key=lambda split: sum(map(score_node, split)), default=[]
        )
        if (
            depth
            and sum(map(score_node, best_split)) - score_node(node_mask)
            > params.min_gain
        ):
            return sum(compute_leaf_values(mask, depth - 1) for mask in best_split)
        return (
            node_mask
            * -params.learning_rate
            * gradients[node_mask].sum()
            / (hessians[node_mask].sum() + params.l2)
        )

    model = fit_boosted_trees(rows, labels, params)
    margins = np.full(200, model.base_margin)
    for _ in range(params.trees):
        probabilities = 1 / (1 + np.exp(-margins))
        gradients, hessians = probabilities - labels, probabilities * (
            1 - probabilities
        )
        margins += compute_leaf_values(np.ones(200, bool), params.depth)
    assert model.probabilities(rows) == pytest.approx(1 / (1 + np.exp(-margins)))
