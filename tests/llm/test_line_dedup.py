"""Tests for line deduplication. All lines, names and addresses are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import accumulate, permutations, product, takewhile
from unittest.mock import patch

import pytest

from rankfolio.llm import line_dedup
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.line_dedup import (
    TemplateTreeParams,
    drop_recurring_lines,
    find_recurring_lines,
)
from rankfolio.llm.queries import texts_without_boilerplate
from tests.llm.corpus import (
    make_documents_df,
    make_document_rows,
    generate_text,
    words_of,
)
from tests.support import assert_rows, collect_rows

NAMES = ("Ada", "Bo", "Cy", "Di", "Ed", "Flo")
MANY_NAMES = ["".join(letters) for letters in product("BDFGHKLMNP", "aeiou", "klmnrs")]


def make_byline_texts(count: int, suffix: str) -> list[str]:
    """Generate distinct texts that each start with an author byline."""
    rng = random.Random(suffix)
    return [
        f"Posted by {' '.join(rng.choices(MANY_NAMES, k=2))} {suffix}\n{n}"
        for n in range(count)
    ]


def tokenize_lines(text: str) -> list[tuple[int, tuple]]:
    return [
        (n, tuple(tokens))
        for n, tokens in enumerate(map(words_of, text.split("\n")))
        if tokens
    ]


def reference_passage_lines(
    texts: set[str], params: TemplateTreeParams
) -> set[tuple[str, int]]:
    """Return (text, line number) for each line in a long passage shared by two texts, using pairwise comparison."""
    occurrences_by_line = defaultdict(list)
    passage_lines = set()
    for text in texts:
        lines = tokenize_lines(text)
        for pos, (_, tokens) in enumerate(lines):
            occurrences_by_line[tokens].append((text, lines, pos))
    for occurrences in occurrences_by_line.values():
        for (text, text_lines, start), (
            other_text,
            other_lines,
            other_start,
        ) in permutations(occurrences, 2):
            if text != other_text:
                pairs = takewhile(
                    lambda pair: pair[0][1] == pair[1][1],
                    zip(text_lines[start:], other_lines[other_start:]),
                )
                passage = dict(line for line, _ in pairs)
                if sum(map(len, passage.values())) > params.passage_words:
                    passage_lines |= {(text, n) for n in passage}
    return passage_lines


def reference_texts_by_passage(
    texts: set[str], params: TemplateTreeParams
) -> dict[tuple[str, int], list[set[str]]]:
    """Map (text, line number) to the texts sharing each minimal passage over `passage_words` that contains the line."""
    texts_by_passage = defaultdict(set)
    groups_by_line = defaultdict(list)
    for text, direction in product(texts, (1, -1)):
        lines = tokenize_lines(text)[::direction]
        for start in range(len(lines)):
            window = lines[start : start + params.passage_words + 1]
            n_short = sum(
                total <= params.passage_words
                for total in accumulate(len(tokens) for _, tokens in window)
            )
            if n_short < len(window):
                line_numbers, passage = zip(*sorted(window[: n_short + 1]))
                texts_by_passage[passage].add(text)
                for n in line_numbers:
                    groups_by_line[text, n].append(texts_by_passage[passage])
    return {
        line: [group for group in groups if len(group) > 1]
        for line, groups in groups_by_line.items()
    }


def reference_clean_documents(
    docs: list[tuple], params: TemplateTreeParams
) -> list[tuple[str | None, int]]:
    texts = [text for _, text, *_ in docs]
    min_id_by_text = defaultdict(lambda: math.inf)
    for doc_id, text, *_ in docs:
        min_id_by_text[text] = min(
            min_id_by_text[text], math.inf if doc_id is None else doc_id
        )
    texts_by_line = defaultdict(set)
    for text in filter(None, texts):
        for tokens in filter(None, map(words_of, text.split("\n"))):
            texts_by_line[tuple(tokens)].add(text)

    def extract_fields(tokens: tuple) -> list[tuple]:
        masked = [
            "<*>" if re.search("[0-9@]|://", token) else token for token in tokens
        ]
        return [
            (len(masked), *masked[: params.leading_tokens], pos, token)
            for pos, token in enumerate(masked)
        ]

    def get_min_support(n_tokens: int) -> int:
        return 2 if n_tokens > params.passage_words else params.min_documents

    support = Counter()
    for tokens, matching_texts in texts_by_line.items():
        support.update(dict.fromkeys(extract_fields(tokens), len(matching_texts)))
    frequent = {
        field: count
        for field, count in support.items()
        if count >= get_min_support(field[0])
    }
    n_values = Counter(field[:-1] for field in frequent)
    uniformity = {field: 1 / n_values[field[:-1]] for field in frequent}

    def get_candidate_templates(tokens: tuple) -> set[tuple]:
        candidates = set()
        for scores in (dict.fromkeys(frequent, 1), frequent, uniformity):
            scored = [
                (scores.get(field, 0), field[-1]) for field in extract_fields(tokens)
            ]
            threshold = (
                sorted(scored)[int(len(tokens) * params.max_rare_share)][0]
                * params.min_fixed_share
            )
            fixed = [
                token if score and score >= threshold else None
                for score, token in scored
            ]
            if fixed.count(None) / len(fixed) <= params.max_rare_share and set(
                fixed
            ) - {None, "<*>"}:
                candidates.add(tuple(token or "<*>" for token in fixed))
        return candidates or {tokens}

    templates = {tokens: get_candidate_templates(tokens) for tokens in texts_by_line}
    texts_by_template = defaultdict(set)
    for tokens, matching_texts in texts_by_line.items():
        for template in templates[tokens]:
            texts_by_template[template] |= matching_texts
    passage_lines = reference_passage_lines(set(filter(None, texts)), params)
    passage_groups = reference_texts_by_passage(
        {text for text, _ in passage_lines}, params
    )

    def should_keep_line(text: str, n: int, tokens: tuple) -> bool:
        groups = [
            texts_by_template[template]
            for template in templates[tokens]
            if len(texts_by_template[template]) >= get_min_support(len(tokens))
        ]
        if len(tokens) <= params.passage_words:
            if (text, n) not in passage_lines:
                return not groups
            if max(map(len, groups), default=0) > 2 * max(
                map(len, passage_groups[text, n])
            ):
                return False
            groups = passage_groups[text, n]
        return all(min(group, key=min_id_by_text.get) == text for group in groups)

    def clean_text(text: str) -> tuple[str, int]:
        dropped = {
            n
            for n, tokens in tokenize_lines(text)
            if not should_keep_line(text, n, tokens)
        }
        return "\n".join(
            line for n, line in enumerate(text.split("\n")) if n not in dropped
        ), len(dropped)

    return [(None, 0) if text is None else clean_text(text) for text in texts]


def test_boilerplate_removal_matches_reference(spark, any_corpus):
    docs = read_corpus(spark, any_corpus, "documents").collect()
    cleaned = reference_clean_documents(docs, TemplateTreeParams())
    assert_rows(
        texts_without_boilerplate(spark, any_corpus),
        [(doc.doc_id, *row) for doc, row in zip(docs, cleaned)],
    )


def test_drops_lines_differing_only_in_variable_fields_and_keeps_prose(either_spark):
    bodies = [
        f"It was {generate_text(name, 6)}\n\n{n}0 {n}1\r"
        for n, name in enumerate(NAMES)
    ]
    texts = [
        f"Page {n} of 6\n{body}\n Posted by {name}  on 2020-01-0{n + 1} via {name}@mail.test"
        for n, (name, body) in enumerate(zip(NAMES, bodies))
    ]
    docs = make_documents_df(either_spark, make_document_rows([*texts, "Page 7 of 9"]))
    templates = find_recurring_lines(docs).select("template", "documents").distinct()
    assert_rows(
        templates, [("Page <*> of <*>", 7), ("Posted by <*> on <*> via <*>", 6)]
    )
    cleaned = drop_recurring_lines(docs).select("text", "n_dropped_lines")
    assert_rows(cleaned, [("", 1), *((body, 2) for body in bodies)])


@pytest.mark.parametrize("count", [50, 2_000, 20_000])
def test_finds_template_with_word_fields_at_any_corpus_size(spark, count):
    docs = make_documents_df(
        spark,
        make_document_rows(make_byline_texts(count, "in the general news section")),
    )
    template_counts = Counter(
        line.template for line in find_recurring_lines(docs).collect()
    )
    assert template_counts.total() == count
    assert set(template_counts) == {"Posted by <*> <*> in the general news section"}


def test_drops_rare_templates_and_keeps_prose_in_leaf_with_dominant_template(spark):
    boilerplate = make_byline_texts(
        5_000, "in the general news section"
    ) + make_byline_texts(12, "on our local sports page")
    boilerplate += [
        f"Posted by our staff after {n} hours of work\n{n}" for n in range(5)
    ]
    prose_texts = [f"Posted by {generate_text(n, 7)}" for n in range(40)]
    cleaned = drop_recurring_lines(
        make_documents_df(spark, make_document_rows(boilerplate + prose_texts))
    )
    assert_rows(
        cleaned.filter("n_dropped_lines = 0").select("text"),
        [(text,) for text in prose_texts],
    )


def test_drops_shared_long_line_from_second_text(spark):
    long_line, dated_line, short_line = (
        generate_text(n_words, n_words).replace("\n", " ") for n_words in (51, 150, 50)
    )
    bodies = [f"{generate_text(name)}\n{short_line}\n{name}" for name in NAMES[:2]]
    texts = [
        f"{long_line}\n{body}\n{dated_line} by {NAMES[n]} in 202{n}"
        for n, body in enumerate(bodies)
    ]
    cleaned = drop_recurring_lines(make_documents_df(spark, make_document_rows(texts)))
    assert_rows(
        cleaned.select("text", "n_dropped_lines"), [(texts[0], 0), (bodies[1], 2)]
    )


def test_drops_shared_passage_from_second_text_and_keeps_non_contiguous_lines(spark):
    passage = [
        *generate_text("passage", 51).split("\n"),
        generate_text("long", 60).replace("\n", " "),
        "The end.",
    ]
    interleaved = "\n".join(f"{line}\n{name}" for line, name in zip(passage[:5], NAMES))
    texts = [
        "\n".join([generate_text("first"), *passage]),
        "\n\n".join([*passage, generate_text("second")]),
        interleaved,
    ]
    cleaned = drop_recurring_lines(
        make_documents_df(spark, make_document_rows(texts) * 2)
    )
    expected = [
        (texts[0], 0),
        ("\n" * 7 + generate_text("second"), 7),
        (interleaved, 0),
    ]
    assert_rows(cleaned.select("text", "n_dropped_lines"), expected * 2)


def test_first_document_in_near_duplicate_cluster_keeps_body_without_boilerplate(spark):
    footer, pair_body, cluster_body = (
        "All rights reserved",
        generate_text("pair", 600),
        generate_text("family", 300),
    )
    cluster_body += "\n" + generate_text("paragraph", 90).replace("\n", " ")
    texts = [
        f"{pair_body}\n{footer}",
        f"{pair_body}\n{footer}\nadded",
        *[f"{cluster_body}\n{footer}\n{name}" for name in NAMES],
    ]
    other_texts = [f"{generate_text(n, 9)}\n{footer}" for n in range(10)]
    cleaned = drop_recurring_lines(
        make_documents_df(spark, make_document_rows(texts + other_texts))
    ).filter(f"doc_id < {len(texts)}")
    assert_rows(
        cleaned.select("doc_id", "text"),
        enumerate([pair_body, "added", f"{cluster_body}\n{NAMES[0]}", *NAMES[1:]]),
    )


def test_exact_duplicates_and_repeats_within_a_text_do_not_count_as_recurring(spark):
    texts = (
        [generate_text("copied")] * 9
        + ["chorus line\n" * 9]
        + [f"in four texts\n{name}" for name in NAMES[:4]]
    )
    assert_rows(
        drop_recurring_lines(
            make_documents_df(spark, make_document_rows(texts))
        ).select("doc_id", "text"),
        enumerate(texts),
    )


def test_applies_custom_params_and_preserves_other_columns(odd_docs):
    params = TemplateTreeParams(min_documents=2, leading_tokens=1, max_rare_share=0.5)
    cleaned = drop_recurring_lines(
        odd_docs.selectExpr("*", "'extra' AS n_dropped_lines"), params
    )
    expected = reference_clean_documents(odd_docs.collect(), params)
    assert any(n_dropped for _, n_dropped in expected)
    assert_rows(cleaned.select("text", "n_dropped_lines"), expected)
    assert_rows(
        cleaned.drop("text", "n_dropped_lines"), collect_rows(odd_docs.drop("text"))
    )


def test_skips_parsing_unrelated_long_lines_in_same_leaf_and_finds_borderline_match(
    spark,
):
    def spy_frequent_tokens(distinct_lines, params):
        n_parsed.append(distinct_lines.count())
        return original_frequent_tokens(distinct_lines, params)

    def make_line(seed: int) -> list[str]:
        return ["It", "was", *random.Random(seed).choices(MANY_NAMES, k=98)]

    def replace_tokens(tokens: list[str], n_edits: int) -> list[str]:
        positions = range(3, 3 * n_edits + 1, 3)
        return [
            "x" * n_edits if pos in positions else token
            for pos, token in enumerate(tokens)
        ]

    n_parsed = []
    original_frequent_tokens = line_dedup._frequent_tokens
    lines = [
        make_line(0),
        replace_tokens(make_line(0), 30),
        replace_tokens(make_line(1), 31),
        *map(make_line, range(1, 200)),
    ]
    with patch.object(line_dedup, "_frequent_tokens", spy_frequent_tokens):
        cleaned = drop_recurring_lines(
            make_documents_df(
                spark, make_document_rows([" ".join(tokens) for tokens in lines])
            )
        )
    assert_rows(cleaned.filter("n_dropped_lines > 0").select("doc_id"), [(1,)])
    assert n_parsed == [2]
