"""Queries that run each corpus operator on a full table in a data directory and return a compact result per row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankfolio.llm import bpe, quality_rules
from rankfolio.llm.documents import read_corpus
from rankfolio.llm.exact_dedup import find_exact_duplicates
from rankfolio.llm.inverted_index import build_index
from rankfolio.llm.jaccard_join import find_near_duplicates
from rankfolio.llm.language_id import fit_language_id_model, identify_language
from rankfolio.llm.line_dedup import drop_recurring_lines
from rankfolio.llm.manifest import build_manifest
from rankfolio.llm.merkle import digest, proof_siblings
from rankfolio.llm.mixing import build_cyclic_weights, plan_mix
from rankfolio.llm.pii import find_pii, fit_pii_tagger
from rankfolio.llm.pii_examples import generate_synthetic_examples
from rankfolio.llm.pii_patterns import PATTERN_KINDS
from rankfolio.llm.quality_classifier import fit_quality_model, score_quality
from rankfolio.llm.search import search
from rankfolio.llm.url_filter import ALLOW, BLOCK, UrlRule, judge_urls, create_rules_df
from rankfolio.llm.vocabulary import load_vocabulary
from rankfolio.llm.warc import read_warc, write_warc
from rankfolio.sources.scratch import frees_scratch, new_scoped_temp_path

MIN_QUALITY_SCORE = 0.7
SOURCE_WEIGHT_CYCLE = (5, 2, 1)
URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Check whether a row is in ``fold``, using the CRC-32 of ``doc_id`` as a string. Null IDs match no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the labels of the ``held_out`` quarter."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(2, 4)
    model = fit_quality_model(
        docs, read_corpus(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int").alias("predicted")
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def token_digests(
    spark: SparkSession, data_dir: str, *, tokenizer_path: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token IDs and decoded text."""
    return bpe.round_trip(
        read_corpus(spark, data_dir, "documents"), load_vocabulary(tokenizer_path)
    ).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained from its group of exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents")).drop(
        "doc_key"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the ``held_out`` third."""
    docs = read_corpus(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    predictions = identify_language(docs, fit_language_id_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words ``taken`` per document for a corpus-sized mix with source weights cycling through 5, 2, 1."""
    docs = read_corpus(spark, data_dir, "documents")
    plan = plan_mix(docs, build_cyclic_weights(docs, SOURCE_WEIGHT_CYCLE))
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by applying ``URL_RULES`` to its URL and aliases."""
    return judge_urls(
        read_corpus(spark, data_dir, "pages"), create_rules_df(spark, URL_RULES)
    ).drop("url")


@frees_scratch
def _round_trip_warc(pages: DataFrame) -> DataFrame:
    archive_dir = new_scoped_temp_path(pages.sparkSession, "archives")
    write_warc(pages, archive_dir)
    return read_warc(pages.sparkSession, archive_dir).selectExpr(
        "bigint(headers['warc-page-id']) AS page_id",
        "bigint(http_headers['content-length']) AS payload_bytes",
        "substring_index(headers['warc-payload-digest'], ':', -1) AS payload_digest",
        "headers['warc-type'] AS record_type",
        "bigint(headers['warc-refers-to-page-id']) AS refers_to",
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in scratch space, then read back and return the validated records."""
    return _round_trip_warc(read_corpus(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic counts, whether it is too short or repetitive, and whether it passes all rules."""
    docs = read_corpus(spark, data_dir, "documents")
    counts = {
        name: F.col(name)
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    }
    base_failed = quality_rules.TOO_FEW_WORDS.rejects(
        counts
    ) | quality_rules.REPEATED_PHRASES.rejects(counts)
    rules = quality_rules.order_rules(docs, report=list(counts))
    results = quality_rules.evaluate_quality_rules(docs, rules, report=list(counts))
    return results.select(
        "doc_id",
        *counts,
        base_failed.alias("base_failed"),
        F.isnull("rejected_by").alias("kept"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines whose template recurs across documents."""
    return drop_recurring_lines(
        read_corpus(spark, data_dir, "documents").select("doc_id", "text")
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the minimum ID in its connected component (Jaccard >= 0.75 on 5-word shingles)."""
    groups = find_near_duplicates(read_corpus(spark, data_dir, "documents"))
    return groups.select("doc_id", "n_shingles", "component_id")


@frees_scratch
def audit_copy(docs: DataFrame, copy: DataFrame) -> DataFrame:
    """Build a manifest for ``docs`` and verify each document's row in ``copy`` against the Merkle root."""
    proof_digest = digest(proof_siblings("proof")).alias("proof_sha256")
    results = build_manifest(docs).verify(copy)
    return results.select(
        "doc_id", "leaf", "subroot", "root", proof_digest, "folded_root", "verified"
    )


@frees_scratch
def _index_and_search(docs: DataFrame, queries: DataFrame) -> DataFrame:
    return search(queries, build_index(docs))


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item, to surface likely contamination."""
    return _index_and_search(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect PII in each document, returning counts and a digest of the pattern matches, and all spans as a string."""

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter("matched", lambda span: span.kind == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    tagged = find_pii(
        read_corpus(spark, data_dir, "documents"),
        fit_pii_tagger(generate_synthetic_examples(spark)),
    )
    return tagged.withColumn(
        "matched", F.filter("pii", lambda span: ~span.is_learned)
    ).select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        F.sha2(format_spans("matched"), 256).alias("base_sha256"),
        format_spans("pii").alias("spans"),
    )
