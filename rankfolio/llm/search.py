"""Ranked lexical search: retrieve the top-k documents by BM25 score for any number of queries.

Queries are hash-partitioned into blocks of bounded size. Each task searches one index segment for one block, using
only the posting lists that the block needs, and emits its top-k documents per query. Term weights and length
normalization use corpus-wide statistics, so these partial rankings merge into the exact global ranking.
"""

import math
from collections import defaultdict
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankfolio.llm.batches import (
    to_list_array,
    flatten_lists,
    sanitized_text,
    with_batch_column,
)
from rankfolio.llm.inverted_index import InvertedIndex, split_terms
from rankfolio.llm.traversal import ScoredPostings, top_k_documents
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import frees_scratch, materialize

_HIT_SCHEMA = pa.schema(
    {"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()}
)


@dataclass(frozen=True)
class Bm25Params:
    """BM25 scoring in integer arithmetic, so scores do not depend on term order or platform.

    Attributes:
        k1_tenths: Term frequency saturation parameter k1, in tenths. Higher values saturate more slowly.
        b_percent: Document length normalization parameter b, in percent.
    """

    k1_tenths: int = 8
    b_percent: int = 90

    def __post_init__(self) -> None:
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise ValueError(
                "k1 must not be negative, and b must lie between 0 and 100 percent"
            )

    @staticmethod
    def weight(doc_freq: Column, n_docs: int) -> Column:
        """Return the inverse document frequency, in thousandths, of a term found in ``doc_freq`` documents."""
        return F.floor(1000 * F.log(float(2 * n_docs + 2) / (2 * doc_freq + 1)))

    def damping(self, lengths: list[int], n_docs: int, n_terms: int) -> np.ndarray:
        """Return the length-normalized k1 (the half-saturation term frequency) per document, in thousandths."""
        length_norms = [
            100 - self.b_percent + self.b_percent * length * n_docs // n_terms
            for length in lengths
        ]
        return self.k1_tenths * np.array(length_norms, np.int64)

    @staticmethod
    def saturation(counts: np.ndarray, damping: np.ndarray) -> np.ndarray:
        """Return the saturation factor applied to the term weight for each term frequency, in millionths."""
        counts_int64 = counts.astype(np.int64)
        return 1_000_000_000 * counts_int64 // (1000 * counts_int64 + damping)


@dataclass(frozen=True)
class _SegmentSearcher:
    k: int
    scoring: Bm25Params
    short_share: float
    n_docs: int
    n_terms: int

    def hits(self, postings: pa.Table, segment: pa.Table) -> pa.Table:
        doc_ids = segment["doc_ids"][0].as_py()
        max_short = int(self.short_share * len(doc_ids))
        hit_rows = [
            {"item_id": item_id, "doc_id": doc_ids[doc], "score": score}
            for item_id, posting_lists in self._lists_by_query(
                postings, segment
            ).items()
            for doc, score in top_k_documents(posting_lists, self.k, max_short)
        ]
        return pa.Table.from_pylist(hit_rows, _HIT_SCHEMA)

    def _lists_by_query(
        self, postings: pa.Table, segment: pa.Table
    ) -> dict[int | None, list[ScoredPostings]]:
        postings_by_query = defaultdict(list)
        if not len(postings):
            return postings_by_query
        damping = self.scoring.damping(
            segment["lengths"][0].as_py(), self.n_docs, self.n_terms
        )
        (docs, offsets), (counts, _) = flatten_lists(postings["docs"]), flatten_lists(
            postings["counts"]
        )
        weights = np.repeat(postings["weight"].to_numpy(), np.diff(offsets))
        scores = weights * self.scoring.saturation(counts, damping[docs])
        for (start, end), item_ids in zip(
            pairwise(offsets), postings["item_ids"].to_pylist()
        ):
            scored_postings = ScoredPostings(docs[start:end], scores[start:end])
            for item_id in item_ids:
                postings_by_query[item_id].append(scored_postings)
        return postings_by_query


def _distinct_query_terms(queries: DataFrame) -> DataFrame:
    def tokenize(texts: pa.Array) -> pa.Array:
        terms, offsets = split_terms(texts)
        return to_list_array(terms.dictionary_decode().cast(pa.string()), offsets)

    texts = queries.select(F.col("item_id").cast("bigint"), sanitized_text())
    tokenized = with_batch_column(
        texts, "terms", "array<string>", tokenize, F.col("text")
    )
    return tokenized.select("item_id", F.explode("terms").alias("term")).distinct()


def _compute_term_weights(
    terms: DataFrame, index: InvertedIndex, n_blocks: int, weight: Column
) -> DataFrame:
    """Return one row per ``block`` and indexed ``term``, with its ``weight`` and the ``item_ids`` that query it."""
    matched_postings = skew_join(
        index.postings, terms.select("term").distinct(), ["term"], "left_semi"
    )
    weights = (
        matched_postings.groupBy("term")
        .agg(weight.alias("weight"))
        .filter("weight > 0")
    )
    # Wrap the ID in a struct because collect_list drops nulls.
    item_ids = F.collect_list(F.struct("item_id"))["item_id"].alias("item_ids")
    by_block = terms.groupBy(
        F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)).alias("block"), "term"
    ).agg(item_ids)
    return skew_join(by_block, weights, ["term"])


@frees_scratch
def search(
    queries: DataFrame,
    index: InvertedIndex,
    k: int = 10,
    scoring: Bm25Params = Bm25Params(),
    *,
    short_share: float = 0.1,
    terms_per_block: int = 100_000,
) -> DataFrame:
    """Return the top ``k`` documents for each query's ``text``: ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Query terms are deduplicated, query length is unlimited, and only positive scores are returned. Ranks start at 1,
    with ties broken by ascending ``doc_id``, nulls last. A document indexed twice can be ranked twice. Rows with the
    same ``item_id``, including null, form a single query. Null or empty texts, an empty table and an empty index
    produce no rows. Other columns are ignored.

    Args:
        short_share: Posting lists covering at most this fraction of a segment's documents are pre-aggregated instead
            of traversed. Does not affect the result.
        terms_per_block: Approximate number of query terms per task. Does not affect the result.
    """
    if k < 1:
        raise ValueError("at least one document must be asked for")
    n_docs, n_terms = index.totals()
    terms = materialize(_distinct_query_terms(queries), "terms")
    n_blocks = max(math.ceil(terms.count() / terms_per_block), 1)
    weights = materialize(
        _compute_term_weights(
            terms, index, n_blocks, scoring.weight(F.sum("n_docs"), n_docs)
        ),
        "wanted",
    )

    postings = skew_join(index.postings, weights, ["term"]).drop("term", "n_docs")
    segments = index.segments.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1).cast("bigint")))
    )
    cogrouped = postings.groupBy("segment", "block").cogroup(
        segments.groupBy("segment", "block")
    )
    searcher = _SegmentSearcher(k, scoring, short_share, n_docs, n_terms)
    hits = cogrouped.applyInArrow(
        lambda rows, segment: searcher.hits(rows, segment),
        "item_id long, doc_id long, score long",
    )

    # Spark also applies the rank limit before the shuffle, so each task emits at most k rows per query.
    rank_window = Window.partitionBy("item_id").orderBy(
        F.desc("score"), F.asc_nulls_last("doc_id")
    )
    ranked = hits.withColumn("rank", F.row_number().over(rank_window)).filter(
        F.col("rank") <= k
    )
    return ranked.select("item_id", "rank", "doc_id", "score")
