import random
from collections import Counter

from pyspark.sql import functions as F

from rankfolio.llm.documents import read_corpus
from rankfolio.llm.quality_rules import (
    DEFAULT_RULES,
    REPEATED_PHRASES,
    TOO_FEW_WORDS,
    Rule,
    drop_low_quality,
    estimate_rules,
    evaluate_quality_rules,
    order_rules,
)
from rankfolio.llm.queries import quality_verdicts
from rankfolio.llm.queries_sql import QUALITY_VERDICTS
from tests.llm.corpus import make_documents_df, make_document_rows, generate_text
from tests.support import assert_matches_sql, assert_rows, collect_rows


def repeated_words(words: list[str]) -> int:
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    return len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )


def test_counts_and_verdicts_match_sql(spark, any_corpus):
    assert_matches_sql(
        quality_verdicts(spark, any_corpus), QUALITY_VERDICTS, any_corpus
    )


def test_repeated_word_count_matches_reference_despite_hash_collisions(spark):
    rng = random.Random(0)
    texts = [
        rng.choices(["a", "b", "ab", "A"], k=length)
        for length in range(30)
        for _ in range(8)
    ]
    # Use enough distinct trigrams to cause 32-bit hash collisions.
    texts.append([f"w{n}" for n in range(300_000)])
    evaluated = evaluate_quality_rules(
        make_documents_df(spark, make_document_rows(map(" ".join, texts))),
        [],
        ["n_repeat_words"],
    )
    assert_rows(
        evaluated.select("doc_id", "n_repeat_words"),
        enumerate(map(repeated_words, texts)),
    )


def test_each_rule_rejects_its_target_defect(spark):
    # Synthetic texts, each deliberately corrupted in one way.
    texts = {
        None: generate_text(0, 50),
        "too_few_words": generate_text(0, 49),
        "repeated_phrases": " ".join(
            [generate_text(0, 20), generate_text(1, 20), generate_text(0, 20)]
        ),
        "repeated_lines": generate_text(0, 60)
        + "".join(f"\nmenu\n{word}\nhome" for word in generate_text(1, 20).split()),
        "too_many_symbols": generate_text(0).replace(" ", "# "),
        "too_many_capitals": generate_text(0).upper(),
        "too_few_letters": " ".join(map(str, range(1000, 1100))),
        "odd_word_length": generate_text(0, 1000).replace(" ", ""),
    }
    evaluated = evaluate_quality_rules(
        make_documents_df(spark, make_document_rows(texts.values())), DEFAULT_RULES
    )
    assert_rows(evaluated.select("doc_id", "rejected_by"), enumerate(texts))


def test_rules_short_circuit_after_first_rejection(spark):
    failing_rule = Rule(
        "fails_on_short_texts",
        lambda metrics: F.assert_true(metrics["n_words"] >= 50).isNotNull(),
    )
    filtered = drop_low_quality(
        make_documents_df(spark, make_document_rows(["short", generate_text(0)])),
        [TOO_FEW_WORDS, failing_rule],
    )
    assert_rows(filtered.select("doc_id"), [(1,)])


def test_orders_cheap_and_selective_rules_first(spark):
    def slow_predicate(metrics):
        digests = F.transform(
            F.sequence(metrics["n_words"], F.lit(30_000)),
            lambda n: F.md5(n.cast("string")),
        )
        return (F.array_min(digests) != "") & (metrics["n_words"] < 60)

    rules = [
        Rule("never", lambda metrics: F.lit(None).cast("boolean")),
        Rule("slow", slow_predicate),
        TOO_FEW_WORDS,
    ]
    docs = make_documents_df(
        spark, make_document_rows(generate_text(n, n) for n in range(100))
    )
    assert [
        estimate.rejected_share for estimate in estimate_rules(docs, rules[::2], 100)
    ] == [0, 0.5]
    assert order_rules(docs, rules) == rules[::-1]


def test_rule_cost_excludes_metrics_already_reported(spark):
    docs = make_documents_df(
        spark, make_document_rows(generate_text(n, 20_000, "a b c") for n in range(20))
    )
    (baseline,), (with_reported,) = (
        estimate_rules(docs, [REPEATED_PHRASES], 20, reported_metrics)
        for reported_metrics in ([], ["n_repeat_words"])
    )
    assert (
        baseline.rejected_share == with_reported.rejected_share
        and with_reported.seconds < baseline.seconds / 2
    )


def test_keeps_high_quality_and_drops_low_quality_sample_documents(spark, data_dir):
    verdicts = quality_verdicts(spark, data_dir).join(
        read_corpus(spark, data_dir, "labels"), "doc_id"
    )
    pass_rates = dict(
        verdicts.filter("NOT base_failed")
        .groupBy("quality")
        .agg(F.expr("avg(int(kept))"))
        .collect()
    )
    assert pass_rates[1] > 0.99 and pass_rates[0] < 0.3


def test_filtering_is_independent_of_rule_order_and_preserves_columns(odd_docs):
    expected = (
        evaluate_quality_rules(odd_docs, DEFAULT_RULES)
        .filter("rejected_by IS NULL")
        .drop("rejected_by", "n_words")
    )
    filtered = drop_low_quality(odd_docs, DEFAULT_RULES[::-1])
    assert filtered.columns == odd_docs.columns
    assert_rows(filtered.drop("rejected_by", "n_words"), collect_rows(expected))
