import math
import zlib
from collections import Counter, defaultdict
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest

from rankfolio.llm import language_id
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.ftrl import Example, FtrlParams, fit_temperature, fit_weights
from rankfolio.llm.language_id import (
    N_FEATURES,
    LanguageIdModel,
    count_ngrams,
    fit_language_id_model,
    identify_language,
)
from rankfolio.llm.queries import document_languages
from tests.llm.corpus import (
    SCHEMAS,
    make_document,
    make_documents_df,
    make_document_rows,
    generate_text,
)
from tests.support import assert_rows, write_source_tables, collect_rows

# Syllables for three synthetic languages, the last of which is rare.
SYLLABLES = {
    "ka": "ka lo mi ra tu ne",
    "zh": "zhe schu ört ing th",
    "ру": "да не по ры жи",
}
LANGUAGES = [*["ka"] * 300, *["zh"] * 100, *["ру"] * 8]
TRILINGUAL_DOCUMENTS = [
    make_document(n, generate_text(n, 30, SYLLABLES[lang]), lang)
    for n, lang in enumerate(LANGUAGES)
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_id_model(
        make_documents_df(spark, TRILINGUAL_DOCUMENTS), max_training_rows=60
    )


def test_counts_ngrams_per_text():
    texts = ["Abab é😀", "", "b\na"]
    text_indices, _, counts = count_ngrams(pa.array(texts))
    for index, text in enumerate(texts):
        padded = f" {text.lower()} ".replace("\n", " ")
        ngram_counts = Counter(
            padded[start : start + n]
            for n in (1, 2, 3)
            for start in range(len(padded) - n + 1)
        )
        assert sorted(counts[text_indices == index]) == sorted(ngram_counts.values())


def test_ftrl_single_step_matches_hand_computed_weights():
    example = Example(np.array([0, 1]), np.array([1.0, 0.1]), 0)
    weights = fit_weights(
        [example], 3, 2, FtrlParams(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1)
    )
    # The first feature's gradient of 0.5 gives (0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1). The second's is below the L1 threshold.
    assert weights == pytest.approx(np.array([[0.1, -0.1], [0, 0], [0, 0]]))


def test_ftrl_matches_published_per_coordinate_update():
    rng = np.random.default_rng(3)
    ftrl = FtrlParams(alpha=0.5, beta=1, l1=0.2, l2=0.1, epochs=1)
    examples = [
        Example(rng.permutation(6)[:3], rng.random(3), n % 3) for n in range(60)
    ]
    z = defaultdict(float)
    grad_sq_sums = defaultdict(float)

    def compute_weight(coord: tuple) -> float:
        thresholded_z = math.copysign(max(abs(z[coord]) - ftrl.l1, 0), z[coord])
        return -thresholded_z / (
            (ftrl.beta + math.sqrt(grad_sq_sums[coord])) / ftrl.alpha + ftrl.l2
        )

    for index in np.random.default_rng(ftrl.seed).permutation(len(examples)):
        vector, true_label = dict(zip(*examples[index][:2])), examples[index].label
        exp_logits = [
            math.exp(
                sum(value * compute_weight((f, label)) for f, value in vector.items())
            )
            for label in range(3)
        ]
        for coord in [(feature, label) for feature in vector for label in range(3)]:
            grad = vector[coord[0]] * (
                exp_logits[coord[1]] / sum(exp_logits) - (coord[1] == true_label)
            )
            sigma = (
                math.sqrt(grad_sq_sums[coord] + grad**2)
                - math.sqrt(grad_sq_sums[coord])
            ) / ftrl.alpha
            z[coord], grad_sq_sums[coord] = (
                z[coord] + grad - sigma * compute_weight(coord),
                grad_sq_sums[coord] + grad**2,
            )
    expected = np.array(
        [
            [compute_weight((feature, label)) for label in range(3)]
            for feature in range(6)
        ]
    )
    assert fit_weights(examples, 6, 3, ftrl) == pytest.approx(expected, abs=1e-4)


def test_probabilities_match_reference_tf_idf(model):
    def get_ngram_counts(text: str) -> dict[int, int]:
        return dict(zip(*count_ngrams(pa.array([text]))[1:]))

    doc_freq = Counter(
        feature
        for _, text, *_ in TRILINGUAL_DOCUMENTS
        for feature in get_ngram_counts(text)
    )
    weights = dict(zip(model.features, model.weights.T))
    texts = ["kalo zhe", "да не ing"]
    for text, probabilities in zip(texts, model.probabilities(pa.array(texts))):
        idf = {
            feature: 1
            + math.log((1 + len(TRILINGUAL_DOCUMENTS)) / (1 + doc_freq[feature]))
            for feature in get_ngram_counts(text)
        }
        vector = {
            feature: (1 + math.log(count)) * idf[feature]
            for feature, count in get_ngram_counts(text).items()
        }
        logits = sum(
            value * weights.get(feature, 0) for feature, value in vector.items()
        )
        exp_logits = np.exp(logits / math.hypot(*vector.values()) / model.temperature)
        assert probabilities == pytest.approx(exp_logits / exp_logits.sum(), abs=1e-4)


def test_breaks_ties_by_language_sort_order(spark):
    zero_weight_model = LanguageIdModel(
        ("aa", "bb"),
        np.ones(N_FEATURES, np.float32),
        np.array([0]),
        np.zeros((2, 1)),
        1.0,
    )
    predictions_df = identify_language(
        make_documents_df(spark, make_document_rows(["word"])), zero_weight_model
    )
    assert_rows(predictions_df.select("lang_pred", "score"), [("aa", 0.5)])


def test_sampling_keeps_every_language_within_row_and_byte_limits(spark):
    langs = [
        *[f"common {n % 20}" for n in range(2_000)],
        *[f"rare {n}" for n in range(20)],
    ]
    docs_df = make_documents_df(
        spark,
        [make_document(n, generate_text(n, 12), lang) for n, lang in enumerate(langs)],
    )
    assert set(fit_language_id_model(docs_df, max_training_rows=40).languages) == set(
        langs
    )
    with patch.object(language_id, "Example", wraps=Example) as example_spy:
        assert set(
            fit_language_id_model(docs_df, max_training_bytes=120_000).languages
        ) == set(langs)
    assert (
        60_000
        < sum(
            call.args[0].nbytes + call.args[1].nbytes
            for call in example_spy.call_args_list
        )
        <= 120_000
    )


def test_temperature_scaling_calibrates_confidence():
    examples = [
        Example(np.array([0]), np.array([1.0]), int(n % 5 == 0)) for n in range(1000)
    ]
    temperature = fit_temperature(examples, np.array([[10.0, 0.0]]))
    assert 1 / (1 + np.exp(-10 / temperature)) == pytest.approx(0.8, abs=0.01)


def test_classifies_held_out_documents_accurately(spark, data_dir):
    rows = (
        document_languages(spark, data_dir)
        .join(read_corpus(spark, data_dir, "documents"), "doc_id")
        .collect()
    )
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 3 == 1) for row in rows
    )
    assert np.mean([row.lang_pred == row.lang for row in rows if row.held_out]) > 0.98


def test_held_out_labels_do_not_affect_predictions(spark, tmp_path):
    relabelled = [
        make_document(*row[:2], "xx") if zlib.crc32(b"%d" % row[0]) % 3 == 1 else row
        for row in TRILINGUAL_DOCUMENTS
    ]
    expected = collect_rows(
        document_languages(
            spark,
            write_source_tables(
                tmp_path / "true", SCHEMAS, documents=TRILINGUAL_DOCUMENTS
            ),
        )
    )
    assert_rows(
        document_languages(
            spark,
            write_source_tables(tmp_path / "relabelled", SCHEMAS, documents=relabelled),
        ),
        expected,
    )


def test_identifies_rare_language_after_sampling_and_uses_full_text(spark, model):
    texts = [
        generate_text("new", 20, SYLLABLES["ру"]),
        "0 " * 50_000 + generate_text("new", 500, SYLLABLES["zh"]),
    ]
    predictions_df = identify_language(
        make_documents_df(spark, make_document_rows(texts)), model
    )
    assert_rows(predictions_df.select("doc_id", "lang_pred"), [(0, "ру"), (1, "zh")])


def test_only_texts_without_letters_are_undetermined_and_other_columns_are_preserved(
    model, odd_docs
):
    predictions_df = identify_language(odd_docs, model)
    undetermined_df = predictions_df.filter("lang_pred = 'und'").select(
        "doc_id", "score"
    )
    assert_rows(undetermined_df, [(doc_id, 0.0) for doc_id in (30, 31, 32, 35, None)])
    assert_rows(
        predictions_df.drop("lang_pred", "score"),
        collect_rows(odd_docs.drop("lang_pred", "score")),
    )


def test_predicts_undetermined_without_training_labels(odd_docs):
    predictions_df = identify_language(
        odd_docs, fit_language_id_model(odd_docs.filter("lang IS NULL"))
    )
    assert_rows(predictions_df.select("lang_pred", "score").distinct(), [("und", 0.0)])


def test_every_row_gets_a_prediction(spark, any_corpus):
    rows = document_languages(spark, any_corpus).collect()
    assert len(rows) == read_corpus(spark, any_corpus, "documents").count()
    assert all(row.lang_pred and 0 <= row.score <= 1 for row in rows)
