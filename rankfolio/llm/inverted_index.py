"""An inverted index partitioned by document into segments of bounded size.

Each task indexes its own partition, so building the index requires no shuffle. A term has one posting list per
segment that contains it, so posting list length does not grow with the corpus.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankfolio.llm.batches import (
    to_list_array,
    flatten_bytes,
    limit_arrow_batch_bytes,
    run_offsets,
    split_words,
    sanitized_text,
    value_counts,
)
from rankfolio.operators.reshape import union_with_label
from rankfolio.sources.scratch import new_scoped_temp_path

SEGMENT_BYTES = 16 << 20

# Lowercases A-Z and maps every non-alphanumeric ASCII byte to a space.
_BYTE_NORMALIZATION_TABLE = bytes(
    code if code >= 128 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

# Each segment is stored as one row of document metadata, followed by one row per term.
_INDEX_SCHEMA = pa.schema(
    {
        "segment": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "lengths": pa.list_(pa.int64()),
        "term": pa.string(),
        "n_docs": pa.int64(),
        "docs": pa.list_(pa.int32()),
        "counts": pa.list_(pa.int32()),
    }
)
_ROWS_PER_BATCH = 20_000


def split_terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize texts, returning the flattened terms and each text's offsets into them.

    A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A-Z are lowercased.
    """
    data, offsets = flatten_bytes(texts)
    normalized = pa.py_buffer(data.tobytes().translate(_BYTE_NORMALIZATION_TABLE))
    return split_words(
        pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), normalized)
    )


def _build_segment_index(segment_id: int, docs: pa.Table) -> pa.Table:
    """Build the index rows for one segment.

    Documents are numbered in ascending id order, so a search that keeps the first of equal scores breaks ties by id.
    """
    sorted_docs = docs.sort_by("doc_id")
    terms, term_offsets = split_terms(sorted_docs["text"].combine_chunks())
    lengths = np.diff(term_offsets)
    term_doc_keys = terms.indices.to_numpy().astype(np.int64) << 32 | np.repeat(
        np.arange(len(lengths)), lengths
    )
    postings, counts = value_counts(term_doc_keys)
    posting_offsets = run_offsets(postings >> 32)
    segment_offsets = np.array([0, len(lengths)])
    doc_columns = {
        "doc_ids": to_list_array(
            sorted_docs["doc_id"].combine_chunks(), segment_offsets
        ),
        "lengths": to_list_array(lengths, segment_offsets),
    }
    term_columns = {
        "term": terms.dictionary,
        "n_docs": np.diff(posting_offsets),
        "docs": to_list_array(postings.astype(np.int32), posting_offsets),
        "counts": to_list_array(counts.astype(np.int32), posting_offsets),
    }
    rows = pa.concat_tables(
        [pa.table(doc_columns), pa.table(term_columns)], promote_options="default"
    )
    return rows.add_column(0, "segment", pa.repeat(segment_id, len(rows))).cast(
        _INDEX_SCHEMA
    )


def _iter_segments(
    batches: Iterable[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.Table]:
    """Yield segments of whole documents, flushing once the text size plus 8 bytes per id reaches ``max_bytes``."""
    pending, remaining_bytes = [], max_bytes
    for batch in batches:
        while len(batch):
            cumulative_bytes = flatten_bytes(batch["text"])[1][1:] + 8 * np.arange(
                1, len(batch) + 1
            )
            n_rows = min(
                int(np.searchsorted(cumulative_bytes, remaining_bytes)) + 1, len(batch)
            )
            pending.append(batch[:n_rows])
            batch = batch[n_rows:]
            remaining_bytes = remaining_bytes - cumulative_bytes[n_rows - 1]
            if remaining_bytes <= 0:
                yield pa.Table.from_batches(pending)
                pending, remaining_bytes = [], max_bytes
    if pending:
        yield pa.Table.from_batches(pending)


@dataclass(frozen=True)
class InvertedIndex:
    """A persisted inverted index.

    Attributes:
        segments: One row per ``segment``, with its ``doc_ids`` and their ``lengths`` in terms.
        postings: One row per ``segment`` and ``term``, with the document frequency (``n_docs``), ascending indices
            into ``doc_ids`` (``docs``) and the corresponding term frequencies (``counts``).
    """

    segments: DataFrame
    postings: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "InvertedIndex":
        """Load the index that ``build_index`` wrote to ``path``."""
        reader = spark.read.schema(from_arrow_schema(_INDEX_SCHEMA))
        segments = (
            reader.parquet(path)
            .where("n_docs IS NULL")
            .select("segment", "doc_ids", "lengths")
        )
        return cls(
            segments,
            reader.parquet(path).where("term IS NOT NULL").drop("doc_ids", "lengths"),
        )

    def joined_with(self, *others: "InvertedIndex") -> "InvertedIndex":
        """Union this index with others, so that a growing corpus can be indexed incrementally.

        No data is rewritten. Term weights are not stored, so search rankings exactly match those of a full rebuild.
        A document present in two indexes is counted twice, and an empty index has no effect.
        """

        def union_index_tables(tables: Iterable[DataFrame]) -> DataFrame:
            with_string_ids = [
                table.withColumn("segment", F.col("segment").cast("string"))
                for table in tables
            ]
            combined = union_with_label(dict(enumerate(with_string_ids)), "part")
            return combined.withColumn(
                "segment", F.concat_ws("/", "part", "segment")
            ).drop("part")

        indexes = (self, *others)
        return InvertedIndex(
            union_index_tables(index.segments for index in indexes),
            union_index_tables(index.postings for index in indexes),
        )

    def totals(self) -> tuple[int, int]:
        """Return the number of documents with at least one term and the total number of term occurrences."""
        lengths = self.segments.select(F.explode("lengths").alias("length"))
        return tuple(
            lengths.agg(
                F.count_if(F.col("length") > 0), F.zeroifnull(F.sum("length"))
            ).first()
        )


def build_index(
    docs: DataFrame, path: str | None = None, segment_bytes: int = SEGMENT_BYTES
) -> InvertedIndex:
    """Index the terms of each ``text`` by ``doc_id``, writing to a new directory ``path`` (default: scratch space).

    Each row is a document, even if its id is null or duplicated. Null and empty texts have no terms, and texts longer
    than ``segment_bytes`` are indexed in full. Other columns are ignored, and empty input produces an empty index.
    """

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, segment_docs in enumerate(
            _iter_segments(batches, segment_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield from _build_segment_index(segment_id, segment_docs).to_batches(
                _ROWS_PER_BATCH
            )

    path = path or new_scoped_temp_path(docs.sparkSession, "index")
    texts = limit_arrow_batch_bytes(
        docs.select(F.col("doc_id").cast("bigint"), sanitized_text())
    )
    texts.mapInArrow(index_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        path
    )
    return InvertedIndex.load(docs.sparkSession, path)
