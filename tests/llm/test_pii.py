"""Tests for PII detection and masking. All names, addresses and numbers are synthetic."""

import hashlib
import re
import time

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rankfolio.llm import queries
from rankfolio.llm.pii import evaluate_tagger, find_pii, fit_pii_tagger, mask_pii
from rankfolio.llm.pii_examples import generate_synthetic_examples
from rankfolio.llm.pii_patterns import find_pattern_spans
from tests.llm.corpus import make_documents_df, make_document_rows, generate_text
from tests.support import assert_rows, collect_rows

LABELLED_SCHEMA = "text string, spans array<struct<kind: string, start: int, end: int>>"


def extract_digits(match: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", match)]


def passes_luhn(digits: list[int]) -> bool:
    return (
        sum(
            sum(extract_digits(str(digit * (1 + pos % 2))))
            for pos, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda match: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda match: max(map(int, match.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda match: 12 <= len(extract_digits(match)) <= 19
        and passes_luhn(extract_digits(match)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda match: 9 <= len(extract_digits(match)) <= 15,
    ),
}


def reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        if kind != "email" or "@" in text
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def tagger(spark):
    return fit_pii_tagger(generate_synthetic_examples(spark))


FRAGMENTS = [
    *"@@..--+_ (é😀\n٣a10",
    "b.c",
    "255",
    "256",
    "1.2",
    "0007.",
    "4111 1111",
    "1111 1111",
    "+49 30",
]


@settings(max_examples=3_000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=24).map("".join))
@example("a@b.c_d@e.f @g.h@i.j")
@example("1.2.3.4.5.6.7.8 999.1.2.3.4 4111-1111-1111-1111 +4222222222222")
def test_pattern_spans_match_reference_regexes(text):
    assert [span[:3] for span in find_pattern_spans(text)] == reference_spans(text)


def test_adversarial_inputs_run_in_linear_time():
    start_time = time.process_time()
    for text in (
        "a" * 500_000 + "@",
        "7" * 500_000,
        "7" * 500_000 + ".1.1.1",
        " @a.b" * 100_000,
        "+1" * 250_000,
    ):
        assert find_pattern_spans(text) == []
    assert time.process_time() - start_time < 10


def test_query_returns_all_reference_regex_matches(spark, any_corpus):
    expected = []
    for doc_id, text in collect_rows(
        spark.read.parquet(f"{any_corpus}/documents.parquet").select("doc_id", "text")
    ):
        spans = reference_spans(text or "")
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        expected.append(
            (
                doc_id,
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
                serialized_spans,
            )
        )
    result = queries.personal_data_spans(spark, any_corpus)
    pattern_spans_expr = f"array_join(filter(split(spans, ','), s -> s RLIKE '^({'|'.join(REFERENCE_PATTERNS)}):'), ',')"
    assert_rows(result.selectExpr(*result.columns[:-1], pattern_spans_expr), expected)


def test_tagger_is_accurate_on_held_out_examples(spark, tagger):
    held_out = generate_synthetic_examples(spark, 1_500, seed=1).collect()
    true_spans = {
        (index, *span) for index, row in enumerate(held_out) for span in row.spans
    }
    predictions = tagger.tag([row.text for row in held_out])
    predicted_spans = {
        (index, *span[:3]) for index, spans in enumerate(predictions) for span in spans
    }
    assert len(true_spans & predicted_spans) > 0.97 * max(
        len(true_spans), len(predicted_spans)
    )


def test_masks_pii_in_handwritten_examples(spark, tagger):
    expected_by_text = {
        "😀 Please ask Dr. Éva Quill-Marsh about it.": "😀 Please ask Dr. <PERSON> about it.",
        "She lives at 48 Larch Hill Road and was born on 03/11/1984.": (
            "She lives at <STREET_ADDRESS> and was born on <BIRTH_DATE>."
        ),
        "Call (555) 010-4477 or +1 (555) 010-4478 today": "Call <NATIONAL_PHONE> or <PHONE> today",
        "write to nobody at example dot org\nor nobody@example.org": "write to <SPELLED_EMAIL>\nor <EMAIL>",
        "SSN 000-12-3456, IBAN XX00 1234 5678 9012 3456 78.": "SSN <SSN>, IBAN <IBAN>.",
        "paid with 4111 1111 1111 1111 from 192.0.2.7": "paid with <CARD> from <IP>",
    }
    result = mask_pii(
        make_documents_df(spark, make_document_rows(expected_by_text)), tagger
    )
    assert_rows(result.select("doc_id", "text"), enumerate(expected_by_text.values()))


def test_tagger_avoids_false_positives_on_clean_text(spark, data_dir, tagger):
    clean_texts = [
        "The meeting on 03/11/1984 at 10:30 moved 1,250 people to New Harbour. Prices rose by 4.5% in version 2.10.3.",
        "Call me at home. The street was empty, and the name of the road is unknown.",
        generate_text("clean", 5_000),
        "A Very Long Heading In Title Case " * 40,
    ]
    assert tagger.tag(clean_texts) == [[]] * len(clean_texts)
    corpus = find_pii(spark.read.parquet(f"{data_dir}/documents.parquet"), tagger)
    assert (
        corpus.filter("size(pii) > 0 AND forall(pii, span -> span.is_learned)").count()
        <= 0.002 * corpus.count()
    )


def test_finds_span_at_end_of_very_long_line(tagger):
    text = generate_text("long", 60_000).replace("\n", " ") + " ask Mrs. Ada Quill"
    assert [span[:3] for span in tagger.tag(["", text])[1]] == [
        ("person", len(text) - 9, len(text))
    ]


def test_preserves_columns_of_edge_case_rows(odd_docs, tagger):
    tagged = find_pii(odd_docs, tagger)
    assert tagged.columns == odd_docs.columns
    assert_rows(tagged.drop("pii"), collect_rows(odd_docs.drop("pii")))
    assert_rows(
        mask_pii(odd_docs, tagger).select("text"),
        collect_rows(odd_docs.select("text").fillna("")),
    )


def test_tagger_learns_new_entity_types_from_dirty_training_data(spark):
    badge_examples = [
        (
            f"{generate_text(n, 3)} #{n + 100}/B {generate_text(-n, 3)}",
            len(generate_text(n, 3)) + 1,
        )
        for n in range(200)
    ]
    dirty_rows = [
        (None, None),
        ("", [("badge", 0, 5)]),
        ("no spans", None),
        ("a b", [(None, 0, 1), ("badge", 2, 1), None]),
    ]
    rows = [
        (text, [("badge", start, start + 6)] * 2) for text, start in badge_examples
    ] + dirty_rows * 2
    tagger = fit_pii_tagger(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert tagger.tag(["see #907/K now", "907 K"]) == [[("badge", 4, 10, True)], []]


def test_empty_training_set_yields_no_spans_and_oversized_set_is_rejected(spark):
    assert fit_pii_tagger(generate_synthetic_examples(spark, 0)).tag(
        ["Dr. Ada Quill", ""]
    ) == [[], []]
    with pytest.raises(ValueError, match="max_training_bytes"):
        fit_pii_tagger(
            generate_synthetic_examples(spark, 100), max_training_bytes=1_000
        )


def test_evaluation_counts_exact_missed_and_unlabelled_spans(spark, tagger):
    rows = [
        ("Please ask Dr. Ada Quill about it.", [("person", 15, 24)]),
        ("write to nobody@example.org", [("email", 9, 27)] * 2),
        ("write to someone@example.org", [("email", 9, 20)]),
        ("from 192.0.2.7", None),
        ("the usual one", [("nickname", 4, 9), ("nickname", 4, 99), None]),
        (None, [("person", 0, 1)]),
    ]
    labelled = spark.createDataFrame(rows * 2, LABELLED_SCHEMA).selectExpr(
        "*", "1 AS pii", "2 AS kind"
    )
    expected = [
        ("person", 1, 1, 1, 1.0, 1.0),
        ("email", 2, 2, 1, 0.5, 0.5),
        ("ip", 0, 1, 0, 0.0, None),
        ("nickname", 1, 0, 0, None, 0.0),
    ]
    assert_rows(evaluate_tagger(labelled, tagger), expected)
    assert evaluate_tagger(labelled.limit(0), tagger).isEmpty()
