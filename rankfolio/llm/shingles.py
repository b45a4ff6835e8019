"""Build word shingle sets ordered by corpus-wide document frequency.

Each shingle is represented by a 64-bit hash, called a token. Tokens are counted per block of texts, and the counts are
shuffled as arrays, one row per block and token range. Even a shingle shared by a third of the corpus thus costs one
entry per block. Most tokens occur in a single text and cannot be in any intersection, so only their count is kept.

The numbers of blocks and ranges both grow with the corpus. Each block is therefore split into a bounded number of
ranges, and larger corpora are aggregated in stages: groups of blocks sum their counts per range and repartition the
sums into finer ranges. Totals propagate back the same way, so each stage's row count is linear in the corpus size.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import batches
from rankfolio.llm.documents import get_shuffle_partitions
from rankfolio.sources.scratch import frees_scratch, materialize

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_RANGES_PER_PARTITION = 4
_COUNTS_SCHEMA = (
    "range bigint, block bigint, tokens array<bigint>, counts array<bigint>"
)
_SETS_SCHEMA = "digest binary, node bigint, size bigint, tokens array<bigint>, frequencies array<bigint>"


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct tokens of each text after ASCII lowercasing.

    A text with at least one word but fewer than ``width`` produces a single short shingle.
    """
    words, offsets = batches.split_words(pc.ascii_lower(texts))
    vocab = words.dictionary.cast(pa.large_binary()).to_pylist()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, vocab), np.uint64, len(vocab))[
        words.indices.to_numpy()
    ]
    for start, end in pairwise(offsets.tolist()):
        span = min(width, end - start)
        tokens = np.zeros(end - start - span + 1 if span else 0, np.uint64)
        for position in range(start, start + span):
            tokens = (
                tokens + hashes[position : position + len(tokens)]
            ) * _HASH_MULTIPLIER
        yield batches.value_counts((tokens ^ tokens >> 32).view(np.int64))[0]


def _partition_by_token_range(
    block: int, tokens: np.ndarray, counts: np.ndarray, n_ranges: int
) -> pa.RecordBatch:
    """Partition a block's sorted tokens into one ``_COUNTS_SCHEMA`` row per non-empty range."""
    ranges = (tokens >> 32) * n_ranges >> 32
    offsets = batches.run_offsets(ranges)
    key_cols = {
        "range": ranges[offsets[:-1]],
        "block": np.full(len(offsets) - 1, block),
    }
    list_cols = {
        "tokens": batches.to_list_array(tokens, offsets),
        "counts": batches.to_list_array(counts, offsets),
    }
    return pa.record_batch(key_cols | list_cols)


def _count_tokens_per_block(
    batch: pa.RecordBatch, width: int, n_ranges: int
) -> Iterator[pa.RecordBatch]:
    """Yield each token's document frequency per block, partitioned by token range."""
    blocks = batch["block"].to_numpy()
    for start, end in pairwise(batches.run_offsets(blocks)):
        tokens, counts = batches.value_counts(
            np.concatenate(list(shingle_sets(batch["text"][start:end], width)))
        )
        yield _partition_by_token_range(blocks[start], tokens, counts, n_ranges)


def _sort_token_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the flattened tokens in ascending order, with their counts and original indices."""
    tokens = batches.flatten_lists(rows["tokens"])[0]
    counts = batches.flatten_lists(rows["counts"])[0]
    order = tokens.argsort()
    return tokens[order], counts[order], order


def _sum_group_counts(rows: pa.Table, n_ranges: int) -> pa.Table:
    """Sum one range's counts over a ``group`` of blocks and emit them as a single block with finer ranges."""
    tokens, counts, _ = _sort_token_counts(rows)
    starts = batches.run_offsets(tokens)[:-1]
    sums = np.add.reduceat(counts, starts)
    return pa.Table.from_batches(
        [
            _partition_by_token_range(
                rows["group"][0].as_py(), tokens[starts], sums, n_ranges
            )
        ]
    )


def _replace_counts_with_totals(rows: pa.Table, totals: np.ndarray) -> pa.Table:
    """Replace token counts with their corpus-wide totals, dropping tokens that occur in only one text."""
    tokens, offsets = batches.flatten_lists(rows["tokens"])
    shared = np.flatnonzero(totals > 1)
    offsets = shared.searchsorted(offsets)
    list_cols = {
        "tokens": batches.to_list_array(tokens[shared], offsets),
        "counts": batches.to_list_array(totals[shared], offsets),
    }
    return pa.table(
        {"range": rows["range"], "block": rows["block"], **list_cols}
    ).filter(np.diff(offsets) > 0)


def _aggregate_range_totals(rows: pa.Table) -> pa.Table:
    """Sum token counts across all rows of one range and apply ``_replace_counts_with_totals``."""
    tokens, counts, order = _sort_token_counts(rows)
    offsets = batches.run_offsets(tokens)
    totals = np.empty_like(counts)
    totals[order] = np.repeat(np.add.reduceat(counts, offsets[:-1]), np.diff(offsets))
    return _replace_counts_with_totals(rows, totals)


def _build_totals_lookup(shared: pa.Table) -> Callable[[np.ndarray], np.ndarray]:
    """Build a function that maps tokens to their totals in ``shared``, or to 0 if missing."""
    # Append a sentinel because searchsorted can return an index past the last token.
    sorted_tokens, totals = (
        np.append(values, 0) for values in _sort_token_counts(shared)[:2]
    )

    def lookup_totals(tokens: np.ndarray) -> np.ndarray:
        indices = sorted_tokens[:-1].searchsorted(tokens)
        return np.where(sorted_tokens[indices] == tokens, totals[indices], 0)

    return lookup_totals


def _propagate_totals(rows: pa.Table, shared: pa.Table) -> pa.Table:
    """Propagate a group's totals to the rows of its blocks using ``_replace_counts_with_totals``."""
    return _replace_counts_with_totals(
        rows, _build_totals_lookup(shared)(batches.flatten_lists(rows["tokens"])[0])
    )


def _compute_shared_token_totals(
    counts: DataFrame, n_ranges: int, min_ranges: int, fan_out: int
) -> DataFrame:
    """Compute totals from counts split into ``n_ranges`` ranges. With ``min_ranges`` or more, each fits in a task."""
    if n_ranges >= min_ranges:
        return materialize(
            counts.groupBy("range").applyInArrow(
                _aggregate_range_totals, _COUNTS_SCHEMA
            ),
            "shared",
        )
    n_splits = min(math.ceil(min_ranges / n_ranges), fan_out)
    materialized = materialize(
        counts.withColumn("group", F.expr(f"block div {fan_out}")), "counts"
    )
    groups = materialized.groupBy("range", "group")
    subtotals = groups.applyInArrow(
        lambda rows: _sum_group_counts(rows, n_ranges * n_splits), _COUNTS_SCHEMA
    )
    totals = _compute_shared_token_totals(
        subtotals, n_ranges * n_splits, min_ranges, fan_out
    ).withColumnRenamed("block", "group")
    grouped_totals = totals.withColumn(
        "range", F.floor(F.col("range") / n_splits)
    ).groupBy("range", "group")
    return materialize(
        groups.cogroup(grouped_totals).applyInArrow(_propagate_totals, _COUNTS_SCHEMA),
        "shared",
    )


def _build_block_sets(
    texts: pa.Table, shared: pa.Table, width: int, min_shared: float
) -> pa.Table:
    """Build the shingle sets for one block, given the totals of its shared tokens."""
    lookup_totals = _build_totals_lookup(shared)
    sizes = []
    ranked_tokens = []
    ranked_frequencies = []
    for tokens in shingle_sets(texts["text"].combine_chunks(), width):
        frequencies = lookup_totals(tokens)
        shared_indices = np.flatnonzero(frequencies)
        if len(shared_indices) < math.floor(min_shared * len(tokens)):
            shared_indices = shared_indices[:0]
        shared_indices = shared_indices[
            frequencies[shared_indices].argsort(kind="stable")
        ]
        sizes.append(len(tokens))
        ranked_tokens.append(tokens[shared_indices])
        ranked_frequencies.append(frequencies[shared_indices])
    list_cols = {"tokens": ranked_tokens, "frequencies": ranked_frequencies}
    arrow_cols = {
        name: pa.array(values, pa.list_(pa.int64()))
        for name, values in list_cols.items()
    }
    return pa.table(
        {"digest": texts["digest"], "node": texts["node"], "size": sizes, **arrow_cols}
    )


def text_digest() -> Column:
    """Return the ``digest`` of ``text``, the join key between a document and its shingle set."""
    return F.unhex(F.sha2(batches.sanitized_text(), 256)).alias("digest")


@frees_scratch
def ranked_shingle_sets(
    docs: DataFrame, width: int, min_shared: float, block_bytes: int, fan_out: int
) -> DataFrame:
    """Return one row per distinct text, with its ``digest``, a unique ``node`` ID and its shingle set ``size``.

    ``tokens`` contains the tokens shared with other texts, sorted by ``frequencies`` and then by value. It is empty if
    the shared fraction of the set is below ``min_shared``. Each task processes about ``block_bytes`` of text and
    partitions its counts into at most ``fan_out`` rows.
    """
    distinct_texts = docs.select(batches.sanitized_text()).distinct()
    metadata_cols = (
        text_digest(),
        F.monotonically_increasing_id().alias("node"),
        F.octet_length("text").alias("bytes"),
    )
    materialized = materialize(distinct_texts.select("text", *metadata_cols), "texts")
    n_texts, n_bytes = materialized.agg(F.count("*"), F.sum("bytes")).first()
    n_blocks = math.ceil((n_bytes or 1) / block_bytes)
    # Texts are in hash order, so blocks with equal row counts have roughly equal byte sizes.
    texts = materialized.withColumn(
        "block", F.expr(f"node div {math.ceil(max(n_texts, 1) / n_blocks)}")
    )

    n_ranges = min(
        max(2 * n_blocks, _RANGES_PER_PARTITION * get_shuffle_partitions(docs)), fan_out
    )
    count_tokens = partial(_count_tokens_per_block, width=width, n_ranges=n_ranges)
    counts = batches.map_batches(
        texts.select("block", "text"), _COUNTS_SCHEMA, count_tokens
    )
    shared = _compute_shared_token_totals(counts, n_ranges, 2 * n_blocks, fan_out).drop(
        "range"
    )
    blocks = texts.groupBy("block").cogroup(shared.groupBy("block"))
    return blocks.applyInArrow(
        lambda rows, totals: _build_block_sets(rows, totals, width, min_shared),
        _SETS_SCHEMA,
    )
