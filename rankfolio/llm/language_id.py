"""Language identification using logistic regression on TF-IDF weights of hashed character 1- to 3-grams.

Document frequencies are computed over all labelled documents. Weights are fitted with FTRL on a bounded sample, with
20% held out for temperature calibration. Prediction is a single pass over the full texts and requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.llm import batches
from rankfolio.llm.ftrl import (
    Example,
    FtrlParams,
    fit_temperature,
    fit_weights,
    log_softmax,
)
from rankfolio.sources.scratch import materialize, scratch_scope

UNDETERMINED = "und"

_FEATURE_BITS = 18
N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_LENGTH = 3
_CHUNK_BYTES = 256 << 10
_CALIBRATION_STRIDE = 5
_SAMPLING_HASH_RANGE = 1 << 40
_BYTES_PER_FEATURE = 8


def count_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Count hashed n-grams in lowercased, space-padded texts, returning text indices, feature indices and counts."""
    padded = [f" {text} " for text in pc.utf8_lower(texts).to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).clip(
        min=ord(" ")
    )
    key_type = np.min_scalar_type(len(texts) << _FEATURE_BITS)
    text_keys = np.repeat(
        np.arange(len(texts), dtype=key_type) << _FEATURE_BITS, list(map(len, padded))
    )

    keys = []
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = ((hashes ^ hashes >> 15)[:-1] + code_points[offset:]) * np.uint32(
            0x9E3779B1
        )
        in_same_text = text_keys[: len(hashes)] == text_keys[offset:]
        keys.append((text_keys[offset:] | hashes >> (32 - _FEATURE_BITS))[in_same_text])
    unique_keys, counts = batches.value_counts(np.concatenate(keys))
    return (
        (unique_keys >> _FEATURE_BITS).astype(np.intp),
        (unique_keys % N_FEATURES).astype(np.int32),
        counts,
    )


def _tf_idf(
    texts: pa.Array, idf: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute L2-normalized TF-IDF vectors with sublinear term frequency, in the same format as ``count_ngrams``."""
    text_indices, features, counts = count_ngrams(texts)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[features]
    return (
        text_indices,
        features,
        values
        / np.sqrt(np.bincount(text_indices, values**2), dtype=np.float32)[text_indices],
    )


@dataclass(frozen=True)
class LanguageIdModel:
    """A fitted language classifier. ``weights`` has one row per language and one column per active feature."""

    languages: tuple[str, ...]
    idf: np.ndarray
    features: np.ndarray
    weights: np.ndarray
    temperature: float

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return the calibrated probability of each language for each text."""
        feature_to_column = np.full(N_FEATURES, -1, np.int32)
        feature_to_column[self.features] = np.arange(len(self.features))
        logits = []
        for chunk in batches.iter_text_chunks(texts, _CHUNK_BYTES):
            text_indices, features, values = _tf_idf(chunk, self.idf)
            active = np.flatnonzero(feature_to_column[features] >= 0)
            text_indices, columns, values = (
                text_indices[active],
                feature_to_column[features[active]],
                values[active],
            )
            logits.append(
                np.stack(
                    [
                        np.bincount(text_indices, values * row[columns], len(chunk))
                        for row in self.weights
                    ],
                    1,
                )
            )
        return np.exp(log_softmax(np.concatenate(logits) / self.temperature))


def _compute_idf(labelled: DataFrame, n_documents: int) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each feature.

    Each task pre-aggregates into one array, so at most ``N_FEATURES`` rows are shuffled per task and at most
    ``N_FEATURES`` rows are collected to the driver.
    """

    def count_doc_frequencies(
        text_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(N_FEATURES, np.int64)
        for batch in text_batches:
            for chunk in batches.iter_text_chunks(batch["text"], _CHUNK_BYTES):
                doc_counts += np.bincount(count_ngrams(chunk)[1], minlength=N_FEATURES)
        seen_features = np.flatnonzero(doc_counts)
        yield pa.record_batch(
            {"feature": seen_features, "documents": doc_counts[seen_features]}
        )

    counts = batches.limit_arrow_batch_bytes(labelled.select("text")).mapInArrow(
        count_doc_frequencies, "feature bigint, documents bigint"
    )
    totals = (
        counts.groupBy("feature").agg(F.sum("documents").alias("documents")).toArrow()
    )
    frequencies = np.bincount(
        totals["feature"].to_numpy(), totals["documents"].to_numpy(), N_FEATURES
    )
    return (1 + np.log((1 + n_documents) / (1 + frequencies))).astype(np.float32)


def _vectorize_batch(
    batch: pa.RecordBatch, idf: np.ndarray
) -> Iterator[pa.RecordBatch]:
    start_row = 0
    for chunk in batches.iter_text_chunks(batch["text"], _CHUNK_BYTES):
        text_indices, features, values = _tf_idf(chunk, idf)
        offsets = batches.run_offsets(text_indices)
        rows = batch.slice(start_row, len(chunk))
        vector_columns = {
            "features": batches.to_list_array(features, offsets),
            "values": batches.to_list_array(values, offsets),
        }
        yield pa.record_batch(
            {"lang": rows["lang"], "draw": rows["draw"], **vector_columns}
        )
        start_row += len(chunk)


def _sample_training_examples(
    labelled: DataFrame,
    language_stats: DataFrame,
    idf: np.ndarray,
    max_rows: int,
    max_bytes: int,
) -> tuple[tuple[str, ...], list[Example]]:
    """Return the languages and a roughly class-balanced sample of distinct texts as vectors, sampled by text hash."""
    n_languages = max(language_stats.count(), 1)
    rows_per_language = max_rows / n_languages
    is_sampled = (
        F.col("draw") / _SAMPLING_HASH_RANGE * F.col("documents") < rows_per_language
    ) | (F.col("draw") == F.col("first_draw"))
    # Safe to broadcast: the stats have only one row per language.
    sample = (
        labelled.join(F.broadcast(language_stats), "lang")
        .filter(is_sampled)
        .select(*labelled.columns)
    )
    schema = "lang string, draw bigint, features array<int>, values array<float>"
    vectors = batches.map_batches(
        sample.distinct(), schema, partial(_vectorize_batch, idf=idf)
    )
    cumulative_window = (
        Window.partitionBy("lang")
        .orderBy("draw")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    n_rows = F.count("*").over(cumulative_window)
    n_bytes = F.sum(_BYTES_PER_FEATURE * F.size("features")).over(cumulative_window)
    within_limits = (n_rows == 1) | (
        (n_rows <= rows_per_language) & (n_bytes <= max_bytes / n_languages)
    )
    selected = vectors.withColumn("fits", within_limits).filter("fits").toArrow()
    table = selected.sort_by([("lang", "ascending"), ("draw", "ascending")])

    languages = tuple(table["lang"].unique().to_pylist())
    labels = map(languages.index, table["lang"].to_pylist())
    (features, offsets), (values, _) = batches.flatten_lists(
        table["features"]
    ), batches.flatten_lists(table["values"])
    spans = (slice(start, end) for start, end in pairwise(offsets))
    return languages, [
        Example(features[span], values[span], label)
        for span, label in zip(spans, labels)
    ]


def fit_language_id_model(
    docs: DataFrame,
    *,
    max_training_rows: int = 6_000,
    max_training_bytes: int = 128 << 20,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageIdModel:
    """Train a model to predict ``lang`` from ``text``, ignoring rows with a null language or no letters.

    Full texts are vectorized and collected to the driver, up to ``max_training_rows`` and ``max_training_bytes``.
    Both limits are split evenly across languages, but each language always keeps at least one vector (at most 2 MB).
    The sample is deduplicated. If there are no valid rows, the model has no languages.
    """
    valid_docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    labelled = valid_docs.select(
        "lang",
        F.pmod(F.xxhash64("text"), F.lit(_SAMPLING_HASH_RANGE)).alias("draw"),
        batches.sanitized_text(),
    )
    with scratch_scope(docs.sparkSession):
        language_stats = labelled.groupBy("lang").agg(
            F.count("*").alias("documents"), F.min("draw").alias("first_draw")
        )
        language_stats = materialize(language_stats, "languages")
        idf = _compute_idf(
            labelled, language_stats.agg(F.sum("documents")).first()[0] or 0
        )
        languages, examples = _sample_training_examples(
            labelled, language_stats, idf, max_training_rows, max_training_bytes
        )

    training_set = []
    calibration_set = []
    label_counts = [0] * len(languages)
    for example in examples:
        label_counts[example.label] += 1
        (
            training_set
            if label_counts[example.label] % _CALIBRATION_STRIDE
            else calibration_set
        ).append(example)
    weights = fit_weights(training_set, N_FEATURES, len(languages), ftrl)
    active_features = np.flatnonzero(weights.any(axis=1))
    return LanguageIdModel(
        languages,
        idf,
        active_features,
        weights[active_features].T.copy(),
        fit_temperature(calibration_set, weights),
    )


def _predict(texts: pa.Array, model: LanguageIdModel) -> pa.Array:
    labels = np.full(len(texts), UNDETERMINED, object)
    scores = np.zeros(len(texts))
    has_letter = pc.match_substring_regex(texts, r"\p{L}").to_numpy(
        zero_copy_only=False
    )
    if model.languages and has_letter.any():
        probabilities = model.probabilities(texts.filter(has_letter))
        labels[has_letter] = np.array(model.languages, object)[
            probabilities.argmax(axis=1)
        ]
        scores[has_letter] = probabilities.max(axis=1)
    return pa.StructArray.from_arrays(
        [pa.array(labels, pa.string()), pa.array(scores)], ["language", "probability"]
    )


def identify_language(docs: DataFrame, model: LanguageIdModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and ``score``, its probability.

    Null texts and texts without letters get ``und`` and a score of 0, as do all texts if the model has no languages.
    Ties are broken by language sort order. All rows and columns are preserved, except that existing ``lang_pred`` and
    ``score`` columns are overwritten. Empty input returns no rows.
    """
    return_type = "struct<language: string, probability: double>"
    predictions = batches.with_batch_column(
        docs,
        "lang_pred",
        return_type,
        partial(_predict, model=model),
        batches.sanitized_text(),
    )
    return predictions.withColumns(
        {
            "lang_pred": F.col("lang_pred.language"),
            "score": F.col("lang_pred.probability"),
        }
    )
