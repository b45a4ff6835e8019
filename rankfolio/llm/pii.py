"""Detect and mask personally identifiable information (PII).

Regex patterns with validation detect PII that has a strict syntax. A conditional random field (CRF) over word shapes
detects PII recognizable only by format and context, such as names, street addresses and dates of birth. The CRF is
trained on a small labelled table and then tags every line of every text map-side, without a shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm.batches import iter_text_chunks, sanitized_text, with_batch_column
from rankfolio.llm.crf import Crf, CrfTrainingParams, TaggedBatch
from rankfolio.llm.pii_patterns import Span, find_pattern_spans
from rankfolio.llm.word_shapes import N_FEATURES, tokenize

SPANS_TYPE = "array<struct<kind: string, start: int, end: int, is_learned: boolean>>"
MAX_TRAINING_BYTES = 16 << 20

_ARROW_SPANS_TYPE = pa.list_(
    pa.struct(zip(Span._fields, [pa.string(), pa.int32(), pa.int32(), pa.bool_()]))
)
_TEXTS_PER_STEP = 40
_BYTES_PER_DECODE = 1 << 20


@dataclass(frozen=True)
class PiiTagger:
    """A trained BIO tagger. Tag 0 is outside any span; tags 2k + 1 and 2k + 2 are the B and I tags of ``kinds[k]``."""

    kinds: Sequence[str]
    crf: Crf

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Decode the most likely tag sequence for each line and return each text's spans in order."""
        tokens = tokenize(texts)
        tags = self.crf.decode(tokens.sequences)
        is_inside = (tags > 0) & (tags % 2 == 0)
        first_tokens = np.flatnonzero(tags % 2)
        last_tokens = np.flatnonzero((tags > 0) & ~np.roll(is_inside, -1))
        row_indices = (
            np.searchsorted(
                tokens.text_starts, tokens.starts[first_tokens], side="right"
            )
            - 1
        )
        starts, ends = (
            offsets - tokens.text_starts[row_indices]
            for offsets in (tokens.starts[first_tokens], tokens.ends[last_tokens])
        )
        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for row_index, tag, start, end in np.column_stack(
            [row_indices, tags[first_tokens], starts, ends]
        ).tolist():
            spans_by_text[row_index].append(
                Span(self.kinds[tag // 2], start, end, is_learned=True)
            )
        return spans_by_text


def _build_tagged_batch(examples: Sequence[dict], kinds: Sequence[str]) -> TaggedBatch:
    tokens = tokenize([example["text"] for example in examples])
    tags = np.zeros(len(tokens.starts), np.int64)
    is_line_start = np.zeros(len(tokens.starts) + 1, bool)
    is_line_start[tokens.sequences.bounds] = True
    for example, offset in zip(examples, tokens.text_starts):
        for span in example["spans"]:
            start = np.searchsorted(tokens.ends, offset + span["start"], side="right")
            end = np.searchsorted(tokens.starts, offset + span["end"])
            if start < end and not tags[start:end].any():
                begin_tag = 2 * kinds.index(span["kind"]) + 1
                tags[start:end] = np.where(
                    is_line_start[start:end], begin_tag, begin_tag + 1
                )
                tags[start] = begin_tag
    return TaggedBatch(tokens.sequences, tags)


def _clean_examples(labelled: DataFrame) -> DataFrame:
    valid_spans = "filter(spans, s -> s.kind IS NOT NULL AND 0 <= s.start AND s.start < s.end AND s.end <= length(text))"
    return labelled.select(
        sanitized_text(), F.coalesce(F.expr(valid_spans), F.array()).alias("spans")
    ).distinct()


def fit_pii_tagger(
    labelled: DataFrame,
    params: CrfTrainingParams = CrfTrainingParams(),
    max_training_bytes: int = MAX_TRAINING_BYTES,
) -> PiiTagger:
    """Train a tagger on ``text`` and its ``spans``, a list of ``kind``, ``start`` and ``end`` (code point offsets).

    Training runs on the driver and raises ``ValueError`` if the table exceeds ``max_training_bytes``. Any span kind is
    allowed. Spans are expanded to token boundaries, and ignored if they have a null field, are out of bounds or overlap
    an earlier span. Null ``spans`` means the text has no PII. Texts without tokens are skipped and rows are
    deduplicated. A table without spans produces a tagger that detects nothing.
    """
    cleaned = _clean_examples(labelled)
    (size,) = cleaned.agg(
        F.zeroifnull(F.sum(F.octet_length("text") + F.octet_length(F.to_json("spans"))))
    ).first()
    if size > max_training_bytes:
        raise ValueError(
            f"the labelled table has {size:,} bytes, more than max_training_bytes={max_training_bytes:,}"
        )
    shuffled_examples = (
        cleaned.orderBy(F.xxhash64("text"), "text", "spans").toArrow().to_pylist()
    )
    examples = [example for example in shuffled_examples if example["text"].strip()]

    kinds = sorted({span["kind"] for example in examples for span in example["spans"]})
    starts = range(0, len(examples), _TEXTS_PER_STEP)
    batches = [
        _build_tagged_batch(examples[start : start + _TEXTS_PER_STEP], kinds)
        for start in starts
    ]
    tags = np.arange(2 * len(kinds) + 1)
    is_valid_start = (tags == 0) | (tags % 2 == 1)
    is_same_kind = (tags[:, None] + 1) // 2 == (tags + 1) // 2
    return PiiTagger(
        kinds,
        params.fit(batches, N_FEATURES, is_valid_start | is_same_kind, is_valid_start),
    )


def _merge_spans(pattern_spans: list[Span], tagger_spans: list[Span]) -> list[Span]:
    spans, max_end = [], 0
    for span in sorted(pattern_spans + tagger_spans, key=lambda span: span.start):
        if not span.is_learned or span.end > max_end:
            spans.append(span)
            max_end = max(max_end, span.end)
    return spans


def _scan(texts: pa.Array, tagger: PiiTagger) -> Iterator[tuple[str, list[Span]]]:
    for chunk in iter_text_chunks(texts, _BYTES_PER_DECODE):
        strings = chunk.to_pylist()
        for text, tagger_spans in zip(strings, tagger.tag(strings)):
            yield text, _merge_spans(find_pattern_spans(text), tagger_spans)


def find_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Add or replace ``pii``, a ``SPANS_TYPE`` column of the PII spans detected in the full ``text``.

    Includes every valid pattern match and every tagger span not contained in one. Spans are sorted by start offset,
    pattern matches first on ties, and may overlap. Null and empty texts have no spans, and long lines are never split.
    Rows are processed independently, so duplicates get identical results. Empty input returns no rows.
    """

    def detect_spans(texts: pa.Array) -> pa.Array:
        return pa.array([spans for _, spans in _scan(texts, tagger)], _ARROW_SPANS_TYPE)

    return with_batch_column(docs, "pii", SPANS_TYPE, detect_spans, sanitized_text())


def evaluate_tagger(labelled: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Evaluate ``find_pii`` against the ``spans`` of a labelled table of any size, cleaned as for training.

    Returns one row per ``kind`` with ``n_labelled``, ``n_found``, ``n_exact`` (spans matching on kind, start and end),
    ``precision`` and ``recall``. The ratios are null when their denominator is zero. Labels are merged across rows with
    the same text. Other columns are ignored, and the result is empty if no spans are labelled or detected.
    """

    def flag_spans(spans: str, is_label: bool) -> Column:
        return F.expr(
            f"transform({spans}, s -> struct(s.kind, int(s.start) start, int(s.end) end, {is_label} label))"
        )

    all_spans = F.inline(F.concat(flag_spans("spans", True), flag_spans("pii", False)))
    exploded = (
        find_pii(_clean_examples(labelled), tagger)
        .withColumn("text", F.sha2("text", 256))
        .select("text", all_spans)
    )
    origin_flags = F.expr("bool_or(label) AS is_labelled"), F.expr(
        "bool_or(NOT label) AS is_found"
    )
    spans = exploded.groupBy("text", "kind", "start", "end").agg(*origin_flags)
    counts = spans.groupBy("kind").agg(
        F.count_if("is_labelled").alias("n_labelled"),
        F.count_if("is_found").alias("n_found"),
        F.count_if(F.col("is_labelled") & F.col("is_found")).alias("n_exact"),
    )
    metrics = {
        "precision": F.try_divide("n_exact", "n_found"),
        "recall": F.try_divide("n_exact", "n_labelled"),
    }
    return counts.withColumns(metrics)


def _mask_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"<{span.kind.upper()}>"]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def mask_pii(docs: DataFrame, tagger: PiiTagger) -> DataFrame:
    """Replace each ``find_pii`` span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans share the first span's placeholder. Null texts become empty strings. All rows and all other
    columns are preserved.
    """

    def mask_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_mask_spans(text, spans) for text, spans in _scan(texts, tagger)],
            pa.string(),
        )

    return with_batch_column(docs, "text", "string", mask_batch, sanitized_text())
