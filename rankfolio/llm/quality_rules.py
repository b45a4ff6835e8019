"""Filter out low-quality documents with a short-circuiting cascade of rules, using only built-in functions.

Each rule's cost and rejection rate are measured on a sample, and the rules are ordered by rejection rate per unit cost.
They are combined into one CASE expression, so evaluation stops at the first rule that rejects a document. Rule order
affects the cost and the reported reason, but never whether a document is kept. Filtering requires no shuffle.
"""

import time
from collections import ChainMap
from collections.abc import Callable, Mapping, Sequence
from operator import itemgetter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm.measures import TextMetrics
from rankfolio.llm.text import let, null_to_empty, words
from rankfolio.sources.scratch import materialize, scratch_scope

Metrics = Mapping[str, Column]

# Background load can only inflate a timing, so take the minimum of several runs.
_TIMING_RUNS = 3
# Timing differences below this fraction of the sample's word-splitting time are noise, so rule costs are floored at it.
_TIMING_NOISE_RATIO = 0.25


class Rule(NamedTuple):
    """A named rejection predicate over a document's ``TextMetrics``. A null result does not reject the document."""

    name: str
    rejects: Callable[[Metrics], Column]


class RuleEstimate(NamedTuple):
    """A rule's rejection rate on a sample and its runtime in seconds, excluding word splitting."""

    rule: Rule
    rejected_share: float
    seconds: float


TOO_FEW_WORDS = Rule("too_few_words", lambda m: m["n_words"] < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"]
)
DEFAULT_RULES = (
    TOO_FEW_WORDS,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 100 * m["n_dup_lines"] > 50 * m["n_lines"]),
    Rule("too_many_symbols", lambda m: 100 * m["n_symbols"] > 10 * m["n_words"]),
    Rule("too_many_capitals", lambda m: 100 * m["n_capitals"] > 40 * m["word_chars"]),
    Rule("too_few_letters", lambda m: 100 * m["n_non_letters"] > 50 * m["word_chars"]),
    Rule(
        "odd_word_length",
        lambda m: let(
            F.try_divide(m["word_chars"], m["n_words"]), lambda n: ~n.between(2, 15)
        ),
    ),
)


def _build_metrics_expr(build_expr: Callable[[Metrics], Column]) -> Column:
    """Build an expression over the metrics of ``text``, splitting it into words only once."""
    return let(
        words("text"),
        lambda word_array: build_expr(TextMetrics(null_to_empty("text"), word_array)),
    )


def _first_failed_rule(rules: Sequence[Rule], metrics: Metrics) -> Column:
    case_expr = F.when(F.lit(False), F.lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule.rejects(metrics), rule.name)
    return case_expr


def estimate_rules(
    docs: DataFrame, rules: Sequence[Rule], sample_rows: int, report: Sequence[str] = ()
) -> list[RuleEstimate]:
    """Benchmark each rule in isolation on a random sample of about ``sample_rows`` full documents.

    The metrics in ``report`` are computed for every text anyway, so they are excluded from rule costs.
    """

    def build_sample_expr(build_expr: Callable[[Metrics], Column]) -> Column:
        return _build_metrics_expr(
            lambda metrics: build_expr(
                ChainMap({name: F.col(name) for name in report}, metrics)
            )
        )

    def time_query(df: DataFrame) -> float:
        start_time = time.perf_counter()
        df.write.format("noop").mode("append").save()
        return time.perf_counter() - start_time

    sampled_docs = docs.select("text").sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed=0
    )
    with scratch_scope(docs.sparkSession):
        # Use a single partition so that job timings reflect the rule's cost rather than scheduler overhead.
        sample = materialize(
            evaluate_quality_rules(sampled_docs, [], report).repartition(1), "sample"
        )
        # Computing the rejection rates first also warms up the code that is timed next.
        reject_flags = build_sample_expr(
            lambda metrics: F.array(
                *[rule.rejects(metrics).cast("int") for rule in rules]
            )
        )
        reject_rates = dict(
            sample.select(F.posexplode(reject_flags))
            .groupBy("pos")
            .agg(F.avg(F.zeroifnull("col")))
            .collect()
        )
        queries = [
            sample.select(build_sample_expr(fn))
            for fn in (itemgetter("n_words"), *(rule.rejects for rule in rules))
        ]
        baseline, *timings = map(
            min, zip(*[list(map(time_query, queries)) for _ in range(_TIMING_RUNS)])
        )
    return [
        RuleEstimate(
            rule,
            reject_rates.get(index, 0.0),
            max(seconds - baseline, _TIMING_NOISE_RATIO * baseline),
        )
        for index, (rule, seconds) in enumerate(zip(rules, timings))
    ]


def order_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    *,
    sample_rows: int = 400,
    report: Sequence[str] = ()
) -> list[Rule]:
    """Sort rules by descending rejection rate per unit cost on ``docs``. Break ties (e.g. on empty input) by cost."""
    estimates = estimate_rules(docs, rules, sample_rows, report)
    return [
        rule
        for rule, _, _ in sorted(
            estimates, key=lambda e: (-e.rejected_share / e.seconds, e.seconds)
        )
    ]


def evaluate_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[str] = ("n_words",)
) -> DataFrame:
    """Add the metrics named in ``report``, and ``rejected_by``: the name of the first rule to reject the text, or null.

    Reported metrics are computed once over each full text and reused by the rules. Null texts are treated as empty,
    with all counts 0. All rows and columns are preserved, except that existing columns with the added names are
    replaced. Empty input returns no rows.
    """

    def evaluate(metrics: Metrics) -> Column:
        def build_result(precomputed: Column) -> Column:
            failed_rule = _first_failed_rule(
                rules, ChainMap({name: precomputed[name] for name in report}, metrics)
            )
            return F.struct(precomputed.alias("measures"), failed_rule.alias("rule"))

        return let(
            F.struct(*[metrics[name].alias(name) for name in report]), build_result
        )

    # The explode stops the optimizer from inlining the whole expression into every column and filter that uses it.
    evaluated = docs.withColumn(
        "rejected_by", F.explode(F.array(_build_metrics_expr(evaluate)))
    )
    metric_cols = {name: F.col("rejected_by.measures")[name] for name in report}
    return evaluated.withColumns(
        {**metric_cols, "rejected_by": F.col("rejected_by.rule")}
    )


def drop_low_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that pass all rules, including duplicates, with all columns unchanged.

    The rules run in the given order; see ``order_rules``. The default rules reject null and empty texts.
    """
    return docs.filter(
        _build_metrics_expr(lambda metrics: _first_failed_rule(rules, metrics).isNull())
    )
