"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering by connected components.

Identical texts collapse into one node. Nodes are indexed by their prefix signatures (see ``compute_signatures``), and
candidate pairs that share a posting list are verified on their full sets. Shingles are compared by 64-bit hashes.

A large near-duplicate cluster has too many pairs to enumerate, and connected components do not need them all. Each
iteration therefore compares a few pivots per posting list with its other members, then removes those pivots. A list
is resolved once all its members are in one component, which takes a single pivot for near duplicates. Unresolved
lists continue with increasingly many pivots until none remain, so every candidate pair is either already connected
or verified exactly once, regardless of how many lists contain it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import batches
from rankfolio.llm.documents import doc_key, select_documents_by_key
from rankfolio.llm.shingles import ranked_shingle_sets, text_digest
from rankfolio.llm.signatures import SimilarityParams, compute_signatures
from rankfolio.operators.components import connected_components
from rankfolio.operators.skew import skew_join
from rankfolio.sources.scratch import frees_scratch, materialize
from rankfolio.sources.store import create_empty_df

_PIVOT_GROWTH_FACTOR = 32
_SAMPLING_HASH_RANGE = 1 << 40


def _compute_batch_signatures(
    sets: pa.RecordBatch, similarity: SimilarityParams
) -> Iterator[pa.RecordBatch]:
    (tokens, offsets), (frequencies, _) = batches.flatten_lists(
        sets["tokens"]
    ), batches.flatten_lists(sets["frequencies"])
    signature_arrays = []
    for size, (start, end) in zip(sets["size"].to_pylist(), pairwise(offsets)):
        signatures = compute_signatures(
            size,
            tokens[start:end].tolist(),
            frequencies[start:end].tolist(),
            similarity,
        )
        signature_arrays.append(
            np.array(list(signatures.items()), np.int64).reshape(-1, 2)
        )
    nodes = sets.select(["node", "size"]).take(
        np.repeat(np.arange(len(sets)), list(map(len, signature_arrays)))
    )
    keys, overlaps = np.concatenate(signature_arrays).T
    yield nodes.append_column("signature", pa.array(keys)).append_column(
        "overlap", pa.array(overlaps)
    )


def _index(
    docs: DataFrame, similarity: SimilarityParams
) -> tuple[DataFrame, DataFrame]:
    """Build the shingle set of each distinct text and one posting for each of its signatures."""
    shingle_words = similarity.shingle_words
    threshold = similarity.threshold
    sets = ranked_shingle_sets(
        docs, shingle_words, threshold, similarity.block_bytes, similarity.fan_out
    )
    schema = "node bigint, size bigint, signature bigint, overlap bigint"
    postings = batches.map_batches(
        sets.filter("size(tokens) > 0"),
        schema,
        partial(_compute_batch_signatures, similarity=similarity),
    )
    return sets, materialize(postings, "postings")


def _meets_threshold(
    overlap: Column, size: str, other_size: str, similarity: SimilarityParams
) -> Column:
    """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
    union_size = F.col(size) + F.col(other_size) - overlap
    return (
        similarity.ratio.denominator * overlap
        >= similarity.ratio.numerator * union_size
    )


def _prefix_pivot_columns(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"pivot_{name}" for name in rows.columns if name != "signature"}
    )


def _find_candidate_pairs(
    postings: DataFrame,
    pivots: DataFrame,
    pair_filter: Column,
    similarity: SimilarityParams,
) -> DataFrame:
    """Find ``node`` and ``pivot_node`` pairs that share a signature, pass the filter and could meet the threshold.

    Pairs are deduplicated on their ordered endpoints, ``low`` and ``high``.
    """
    joined = skew_join(postings, _prefix_pivot_columns(pivots), ["signature"])
    can_meet_threshold = _meets_threshold(
        F.least("overlap", "pivot_overlap"), "size", "pivot_size", similarity
    )
    endpoints = F.least("node", "pivot_node").alias("low"), F.greatest(
        "node", "pivot_node"
    ).alias("high")
    pairs = (
        joined.filter(pair_filter & can_meet_threshold)
        .groupBy(*endpoints)
        .agg(F.min("pivot_node").alias("pivot_node"))
    )
    return pairs.withColumn("node", F.expr("if(pivot_node = low, high, low)"))


def _verified_links(
    sets: DataFrame, candidates: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return ``node``, ``pivot_node`` and ``jaccard`` for the candidate pairs that meet the threshold."""
    token_sets = sets.filter("size(tokens) > 0").select("node", "size", "tokens")
    # Join the pivots last, when rows are already wide and their byte size reveals which pivot keys are skewed.
    pairs = skew_join(
        skew_join(candidates, token_sets, ["node"]),
        _prefix_pivot_columns(token_sets),
        ["pivot_node"],
    )
    overlap = F.size(F.array_intersect("tokens", "pivot_tokens")).cast("bigint")
    jaccard = (overlap / (F.col("size") + F.col("pivot_size") - overlap)).alias(
        "jaccard"
    )
    return pairs.filter(
        _meets_threshold(overlap, "size", "pivot_size", similarity)
    ).select("node", "pivot_node", jaccard)


def _with_roots(rows: DataFrame, roots: DataFrame) -> DataFrame:
    return rows.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )


def _select_unresolved_postings(
    postings: DataFrame, n_pivots: int, similarity: SimilarityParams
) -> DataFrame:
    """Return postings from lists that span multiple components, setting ``is_pivot`` on about ``n_pivots`` per list.

    With one pivot, choose the member with the fewest rarer tokens, which is likely the text the others derive from.
    Otherwise, sample pivots from outside the list's largest component, using the same node hash order in every list.
    """
    centrality = F.struct((F.col("overlap") / F.col("size")).alias("share"), "node")
    component_stats = postings.groupBy("signature", "root").agg(
        F.count("*").alias("members"),
        F.min("size").alias("least_size"),
        F.max(centrality).alias("central"),
    )
    signature_stats = component_stats.groupBy("signature").agg(
        (F.sum("members") - F.max("members")).alias("outsiders"),
        F.max(F.struct("members", "root"))["root"].alias("main_root"),
        F.min("least_size").alias("least_size"),
        F.max("central")["node"].alias("central_node"),
    )
    unresolved = skew_join(
        postings, signature_stats.filter("outsiders > 0"), ["signature"]
    )
    hash_fraction = (
        F.pmod(F.xxhash64("node"), F.lit(_SAMPLING_HASH_RANGE)) / _SAMPLING_HASH_RANGE
    )
    is_sampled = (F.col("root") != F.col("main_root")) & (
        hash_fraction * F.col("outsiders") < float(n_pivots)
    )
    is_pivot = F.col("node") == F.col("central_node") if n_pivots == 1 else is_sampled
    can_meet_threshold = _meets_threshold(
        F.col("overlap"), "size", "least_size", similarity
    )
    return unresolved.filter(can_meet_threshold).select(
        *postings.columns, is_pivot.alias("is_pivot")
    )


def _find_connected_components(
    sets: DataFrame, postings: DataFrame, similarity: SimilarityParams
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is directly or transitively linked to a smaller node id."""
    roots = create_empty_df(sets.sparkSession, "node bigint, root bigint")
    checked_pairs = create_empty_df(sets.sparkSession, "low bigint, high bigint")
    pair_filter = F.expr("root != pivot_root AND (NOT is_pivot OR node < pivot_node)")
    for iteration in count():
        unresolved = materialize(
            _select_unresolved_postings(
                _with_roots(postings, roots),
                _PIVOT_GROWTH_FACTOR**iteration,
                similarity,
            ),
            "lists",
        )
        if unresolved.isEmpty():
            return roots
        pairs = _find_candidate_pairs(
            unresolved, unresolved.filter("is_pivot"), pair_filter, similarity
        )
        candidates = materialize(
            pairs.join(checked_pairs.hint("merge"), checked_pairs.columns, "left_anti"),
            "candidates",
        )
        checked_pairs = checked_pairs.union(candidates.select(*checked_pairs.columns))
        links = materialize(
            _verified_links(sets, candidates, similarity).drop("jaccard"), "links"
        )
        if not links.isEmpty():
            roots = connected_components(roots.union(links))
        postings = unresolved.filter("NOT is_pivot").select(*postings.columns)


def _join_docs_to_nodes(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Join documents to nodes on the text digest, returning ``doc_key`` and the node columns."""
    return materialize(
        skew_join(docs.select(doc_key(), text_digest()), nodes, ["digest"]).drop(
            "digest"
        ),
        "members",
    )


@frees_scratch
def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Group documents into connected components, linking pairs that meet the Jaccard threshold.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id``, ``is_first`` and ``doc_key``. A
    component is identified by its smallest id, nulls last, and ``is_first`` marks that row and its duplicates. Null
    texts and texts without words have no shingles and never match, not even each other. Texts are compared in full,
    and rows that share an id are evaluated independently by their text. Other columns are ignored, and empty input
    returns no rows.
    """
    sets, postings = _index(docs, similarity)
    members = _join_docs_to_nodes(
        docs,
        _with_roots(
            sets.select("digest", "node", "size"),
            _find_connected_components(sets, postings, similarity),
        ),
    )
    first_key = F.min(F.struct(F.isnull("doc_key.doc_id"), "doc_key"))["doc_key"].alias(
        "first_key"
    )
    grouped = skew_join(
        members,
        members.filter("size > 0").groupBy("root").agg(first_key),
        ["root"],
        "left",
    )
    return grouped.withColumn(
        "first_key", F.coalesce("first_key", "doc_key")
    ).selectExpr(
        "doc_key.doc_id",
        "size AS n_shingles",
        "first_key.doc_id AS component_id",
        "doc_key = first_key AS is_first",
        "doc_key",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Keep the row with the smallest id in each ``find_near_duplicates`` component, preserving all columns."""
    return select_documents_by_key(
        docs, find_near_duplicates(docs, similarity).filter("is_first")
    )


@frees_scratch
def similar_pairs(
    docs: DataFrame, similarity: SimilarityParams = SimilarityParams()
) -> DataFrame:
    """Return all pairs of distinct texts that meet the threshold, as ``doc_id`` <= ``other_id`` and ``jaccard``.

    Identical texts are represented by their smallest id. Output size is quadratic in the size of a near-duplicate
    cluster, unlike that of ``find_near_duplicates``. Both functions handle edge cases the same way.
    """
    sets, postings = _index(docs, similarity)
    links = _verified_links(
        sets,
        _find_candidate_pairs(
            postings, postings, F.expr("node < pivot_node"), similarity
        ),
        similarity,
    )
    ids = (
        _join_docs_to_nodes(docs, sets.select("digest", "node"))
        .groupBy("node")
        .agg(F.min("doc_key.doc_id").alias("id"))
    )
    links_with_ids = skew_join(
        skew_join(links, ids, ["node"]),
        ids.toDF("pivot_node", "pivot_id"),
        ["pivot_node"],
    )
    sorted_ids = F.array_sort(F.array("id", "pivot_id"))
    return links_with_ids.select(
        sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "jaccard"
    )
