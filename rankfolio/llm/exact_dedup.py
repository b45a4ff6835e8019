"""Exact deduplication using Grace hash partitioning. Texts are compared by full content, never by digest alone.

Records are hash-partitioned into spill files on shared storage. Buckets that fit in memory are deduplicated with an
open-addressing hash table; oversized buckets are recursively repartitioned with a new hash. Copies of a text always
hash to the same bucket, so they are pre-aggregated: first per batch, then per sub-partition of an oversized bucket.
Each sub-partition holds several records regardless of their length, so the record count of a hot key shrinks at
every level and the recursion terminates.
"""

import math
import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankfolio.llm import batches
from rankfolio.llm.documents import (
    doc_key,
    select_documents_by_key,
    get_shuffle_partitions,
)
from rankfolio.llm.text import null_to_empty, remove_whitespace
from rankfolio.sources.filesystem import get_input_size_bytes
from rankfolio.sources.scratch import frees_scratch, materialize, new_scoped_temp_path

DEFAULT_BUCKET_BYTES = 32 << 20

_BUCKETS_PER_FILE = 8
_BYTES_PER_MEMBER = 32
# A bucket with at most this many records is never treated as oversized, regardless of text length.
_MIN_BUCKET_RECORDS = 4
# Spark's default limit on the number of buckets in a bucketed table.
_MAX_SPILL_FILES = 100_000
_EMPTY_SLOT = -1


def find_first_occurrences(contents: Sequence[bytes]) -> np.ndarray:
    """Return the index of each value's first occurrence, using a linear-probing hash table with load factor < 0.5."""
    slots = [_EMPTY_SLOT] * (2 * len(contents) + 1)
    first_indices = np.empty(len(contents), np.int64)
    for index, content in enumerate(contents):
        slot = hash(content) % len(slots)
        while slots[slot] != _EMPTY_SLOT and contents[slots[slot]] != content:
            slot = (slot + 1) % len(slots)
        if slots[slot] == _EMPTY_SLOT:
            slots[slot] = index
        first_indices[index] = slots[slot]
    return first_indices


def _merge_equal(records: pa.Table) -> pa.Table:
    """Merge records with equal content into the top-ranked one, listing its members first in the merged record."""
    group_ids = find_first_occurrences(records["content"].to_pylist())
    ranking = records.select(["length", "keep_id"]).append_column("group", [group_ids])
    order = pc.sort_indices(
        ranking,
        [("group", "ascending"), ("length", "descending"), ("keep_id", "ascending")],
    )
    order = order.to_numpy()
    offsets = batches.run_offsets(group_ids[order])
    members = records["members"].take(order).combine_chunks()
    canonical = records.select(["content", "length", "keep_id"]).take(
        order[offsets[:-1]]
    )
    with_sizes = canonical.append_column(
        "group_size",
        [np.add.reduceat(records["group_size"].to_numpy()[order], offsets[:-1])],
    )
    return with_sizes.append_column(
        "members",
        batches.to_list_array(members.values, members.offsets.to_numpy()[offsets]),
    )


def _spill(records: DataFrame, n_files: int, depth: int) -> DataFrame:
    """Hash-partition records into spill files, seeding the hash with ``depth`` and adding ``bucket`` and ``record``.

    The files are written as an external bucketed table, so that Spark reads whole buckets without another shuffle.
    The returned plan retains the bucketing metadata, so the catalog entry can be dropped.
    """
    spark = records.sparkSession
    bucket = F.pmod(
        F.xxhash64(F.lit(depth), "content"), F.lit(n_files * _BUCKETS_PER_FILE)
    )
    # Rebalance to spread the write of a skewed bucket across multiple tasks.
    rebalanced = records.withColumn("bucket", bucket).hint(
        "rebalance", n_files, "bucket"
    )
    with_ids = rebalanced.withColumn("record", F.monotonically_increasing_id())

    table = f"dedup_spill_{uuid.uuid4().hex}"
    with_ids.write.bucketBy(n_files, "bucket").saveAsTable(
        table, "parquet", path=new_scoped_temp_path(spark, "spill")
    )
    try:
        return spark.table(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def _resolve_duplicates(
    records: DataFrame, estimated_bytes: int, depth: int, bucket_bytes: int
) -> DataFrame:
    """Recursively resolve each ``member`` to its ``keep_id``, ``group_size``, ``kept`` flag and ``digest``."""
    schema = records.schema
    record_bytes = F.octet_length("content").cast(
        "bigint"
    ) + _BYTES_PER_MEMBER * F.size("members")
    with_bytes = records.withColumn(
        "bytes", F.least(record_bytes, F.lit(bucket_bytes // _MIN_BUCKET_RECORDS))
    )
    spilled = _spill(
        with_bytes,
        min(math.ceil(estimated_bytes / bucket_bytes), _MAX_SPILL_FILES),
        depth,
    )
    oversized_buckets = (
        spilled.groupBy("bucket")
        .agg(F.sum("bytes").alias("total"))
        .filter(F.col("total") > bucket_bytes)
    )
    (oversized_bytes,) = oversized_buckets.agg(F.sum("total")).first()

    def deduplicate_buckets(bucketed_records: DataFrame) -> DataFrame:
        groups = bucketed_records.groupBy("bucket").applyInArrow(_merge_equal, schema)
        return groups.selectExpr(
            "members",
            "keep_id",
            "group_size",
            "true AS kept",
            "sha2(content, 256) AS digest",
        )

    if oversized_bytes is None:
        results = deduplicate_buckets(spilled)
    else:
        # Safe to broadcast: the spill file limit bounds the number of buckets.
        oversized_buckets = F.broadcast(materialize(oversized_buckets, "buckets"))
        # Recurse on record ids instead of member lists, so a hot key's lists do not accumulate in one task.
        oversized_records = spilled.join(oversized_buckets, "bucket")
        salt = F.pmod(
            F.xxhash64(F.lit(depth), "record"), F.ceil(F.col("total") / bucket_bytes)
        )
        record_refs = oversized_records.withColumn("members", F.array("record"))
        salted_groups = record_refs.withColumn("part", salt).groupBy("bucket", "part")
        merged = salted_groups.applyInArrow(
            _merge_equal, record_refs.select(*records.columns).schema.toNullable()
        )
        recursive_results = _resolve_duplicates(
            merged, oversized_bytes, depth + 1, bucket_bytes
        ).withColumnRenamed("member", "record")
        oversized_results = (
            oversized_records.select("record", "members")
            .join(recursive_results, "record")
            .drop("record")
        )
        results = deduplicate_buckets(
            spilled.join(oversized_buckets, "bucket", "left_anti")
        ).unionByName(oversized_results)

    members = results.select("*", F.posexplode("members").alias("place", "member"))
    return members.selectExpr(
        "member", "keep_id", "group_size", "kept AND place = 0 AS kept", "digest"
    )


@frees_scratch
def find_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Group documents whose texts are identical, ignoring ASCII whitespace.

    Returns one row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256`` of the text
    without whitespace, and ``doc_key``. The row with the most code points is kept; ties are broken by smallest id,
    nulls last. Exactly one row per group is ``kept``, even if rows are fully duplicated. Null, empty and blank texts
    form one group. Other columns are ignored, and empty input returns no rows.

    Args:
        bucket_bytes: Maximum bytes of content a task loads at once. Longer texts are still compared in full.
    """
    records = docs.select(
        remove_whitespace("text").cast("binary").alias("content"),
        F.length(null_to_empty("text")).alias("length"),
        F.col("doc_id").alias("keep_id"),
        F.lit(1).cast("bigint").alias("group_size"),
        F.array(doc_key()).alias("members"),
    )
    schema = records.schema.toNullable()
    merged = batches.map_batches(
        records, schema, lambda batch: _merge_equal(pa.table(batch)).to_batches()
    )
    results = _resolve_duplicates(
        merged,
        max(get_input_size_bytes(docs), get_shuffle_partitions(docs) * bucket_bytes),
        0,
        bucket_bytes,
    )
    columns = (
        "member.doc_id",
        "keep_id",
        "group_size",
        "kept",
        "digest AS text_sha256",
        "member AS doc_key",
    )
    return results.selectExpr(*columns)


def drop_exact_duplicates(
    docs: DataFrame, *, bucket_bytes: int = DEFAULT_BUCKET_BYTES
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, with all columns unchanged."""
    return select_documents_by_key(
        docs, find_exact_duplicates(docs, bucket_bytes=bucket_bytes).filter("kept")
    )
