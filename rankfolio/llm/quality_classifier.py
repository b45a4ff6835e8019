"""Score document quality with gradient-boosted trees over features of the full text.

The model is trained on a bounded sample of the labelled documents. Scoring is then a single pass without a shuffle.
"""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import batches
from rankfolio.llm.boosting import (
    BoostingParams,
    GradientBoostedTrees,
    fit_boosted_trees,
)

# Character classes whose relative frequencies in a text are used as features.
_CHARACTER_CLASSES = {
    "lower_case": string.ascii_lowercase,
    "upper_case": string.ascii_uppercase,
    "digit": string.digits,
    "full_stop": ".",
    "pause": ",;:",
    "exclamation": "!?",
    "symbol": "#$%&*+/<=>@\\^_|~",
}
FEATURE_NAMES = (
    "words",
    "word_length",
    "words_per_line",
    "repeated_word_share",
    "top_word_share",
    "repeated_trigram_share",
    "repeated_line_share",
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
)
_CHUNK_BYTES = 1 << 20


def _offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def _repetition_counts(
    row_indices: np.ndarray, codes: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the number of 32-bit codes that duplicate an earlier one and the highest code frequency."""
    keys, counts = batches.value_counts(row_indices << 32 | codes)
    max_counts = np.zeros(n_texts, np.int64)
    np.maximum.at(max_counts, keys >> 32, counts)
    return np.bincount(keys >> 32, counts - 1, n_texts), max_counts


def _count_character_classes(texts: pa.Array) -> np.ndarray:
    """Count each text's bytes per character class, with a final column for all other non-whitespace bytes."""
    n_classes = len(_CHARACTER_CLASSES) + 2
    byte_to_class = np.full(256, n_classes - 2, np.uint8)
    byte_to_class[list(string.whitespace.encode())] = n_classes - 1
    for class_id, characters in enumerate(_CHARACTER_CLASSES.values()):
        byte_to_class[list(characters.encode())] = class_id
    data, offsets = batches.flatten_bytes(texts)
    counts = np.bincount(
        _offsets_to_row_indices(offsets) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(len(texts), n_classes)[:, :-1]


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURE_NAMES`` values per text. Texts without words get all zeros."""
    words, offsets = batches.split_words(texts)
    row_indices = _offsets_to_row_indices(offsets)
    codes = words.indices.to_numpy().astype(np.uint32)
    repeated_words, top_word_count = _repetition_counts(row_indices, codes, len(texts))

    multiplier = np.uint32(0x9E3779B1)
    trigrams = (codes[:-2] * multiplier + codes[1:-1]) * multiplier + codes[2:]
    is_same_text = row_indices[:-2] == row_indices[2:]
    repeated_trigrams, _ = _repetition_counts(
        row_indices[2:][is_same_text], trigrams[is_same_text], len(texts)
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.values)).to_numpy() > 0
    )
    line_row_indices = _offsets_to_row_indices(lines.offsets.to_numpy())[is_nonblank]
    line_codes = lines.values.dictionary_encode().indices.to_numpy()[is_nonblank]
    repeated_lines, _ = _repetition_counts(line_row_indices, line_codes, len(texts))

    class_counts = _count_character_classes(texts)
    n_words = np.diff(offsets)
    n_lines = np.bincount(line_row_indices, minlength=len(texts))
    n_bytes = class_counts.sum(axis=1)
    ratios = [
        (n_words, 1),
        (n_bytes, n_words),
        (n_words, n_lines),
        (repeated_words, n_words),
        (top_word_count, n_words),
        (repeated_trigrams, n_words),
        (repeated_lines, n_lines),
        *((count, n_bytes) for count in class_counts.T[:-1]),
    ]
    return np.stack(
        [numerator / np.maximum(denominator, 1) for numerator, denominator in ratios],
        axis=1,
    )


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = np.concatenate(
        [
            extract_text_features(chunk)
            for chunk in batches.iter_text_chunks(texts, _CHUNK_BYTES)
        ]
    )
    return batches.to_list_array(
        features.ravel(), np.arange(len(features) + 1) * len(FEATURE_NAMES)
    )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_training_rows: int = 50_000,
    boosting: BoostingParams = BoostingParams(),
) -> GradientBoostedTrees:
    """Train a model to predict ``labels.quality`` (0 or 1) from document text, joining on ``doc_id``.

    At most ``max_training_rows`` labels, sampled by a hash of the id, are broadcast, and at most that many feature rows
    are collected to the driver. Null ids and labels are ignored, multiple labels for one id are averaged, and rows are
    deduplicated. If no document has a label, the model scores every text 0.5.
    """
    avg_labels = (
        labels.dropna(subset=["doc_id", "quality"])
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    sample = avg_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_training_rows)
    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    featurized = batches.with_batch_column(
        labelled,
        "row",
        "array<double>",
        _extract_feature_lists,
        batches.sanitized_text(),
    )
    examples = (
        featurized.drop("text")
        .distinct()
        .orderBy(F.xxhash64("doc_id", "row"))
        .limit(max_training_rows)
        .toArrow()
    )
    features, _ = batches.flatten_lists(examples["row"])
    return fit_boosted_trees(
        features.reshape(-1, len(FEATURE_NAMES)), examples["label"].to_numpy(), boosting
    )


def score_quality(docs: DataFrame, model: GradientBoostedTrees) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that a document's ``text`` is of good quality.

    Each row's score depends only on its full text, and null texts are treated as empty. Other columns pass through;
    an existing ``score`` column is replaced. Empty input returns no rows.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        chunks = batches.iter_text_chunks(texts, _CHUNK_BYTES)
        return pa.array(
            np.concatenate(
                [model.probabilities(extract_text_features(chunk)) for chunk in chunks]
            )
        )

    return batches.with_batch_column(
        docs, "score", "double", score_batch, batches.sanitized_text()
    )
