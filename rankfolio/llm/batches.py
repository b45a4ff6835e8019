"""Helpers for processing size-limited Arrow batches with NumPy inside Spark tasks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from rankfolio.llm.text import null_to_empty

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# A task needs roughly 20x its batch size in working memory, so Spark's 64 MB default is too large.
_MAX_BATCH_BYTES = 8 << 20


def limit_arrow_batch_bytes(df: DataFrame) -> DataFrame:
    """Cap the Arrow batch size in bytes for the DataFrame's session, unless a limit is already set."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, str(_MAX_BATCH_BYTES))
    return df


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 replaced by U+FFFD."""
    return F.make_valid_utf8(null_to_empty("text")).alias("text")


def with_batch_column(
    df: DataFrame,
    name: str,
    return_type: str,
    batch_fn: Callable[[pa.Array], pa.Array],
    input_col: Column,
) -> DataFrame:
    """Add or replace a column by applying ``batch_fn`` to ``input_col`` as an Arrow UDF with a DDL ``return_type``."""

    @F.arrow_udf(return_type)
    def compute_batch(values: pa.Array) -> pa.Array:
        return batch_fn(values)

    # Mark the UDF nondeterministic so the optimizer does not duplicate it in every filter and expression that uses it.
    return limit_arrow_batch_bytes(df).withColumn(
        name, compute_batch.asNondeterministic()(input_col)
    )


def map_batches(
    df: DataFrame,
    schema: StructType | str,
    transform: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
) -> DataFrame:
    """Flat-map each Arrow batch of a DataFrame to zero or more output batches."""
    return limit_arrow_batch_bytes(df).mapInArrow(
        lambda batches: chain.from_iterable(map(transform, batches)), schema
    )


def run_offsets(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal keys, followed by the end offset of the last run."""
    is_boundary = np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return np.flatnonzero(is_boundary)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert consecutive segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a column of numeric lists into its values and list offsets."""
    return pc.list_flatten(lists).to_numpy(), sizes_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def flatten_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Flatten a string column into its raw bytes and string offsets."""
    binary = strings.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = binary.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        binary.offset : binary.offset + len(binary) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def iter_text_chunks(texts: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Split a batch into chunks of about ``max_bytes`` that fit in the CPU cache, without splitting any text."""
    starts = flatten_bytes(texts)[1][:-1]
    return (
        texts[start:end] for start, end in pairwise(run_offsets(starts // max_bytes))
    )


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split texts on ASCII whitespace, returning the dictionary-encoded words and each text's offsets into them."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    return (
        tokens.values.filter(is_word).dictionary_encode(),
        sizes_to_offsets(is_word)[tokens.offsets.to_numpy()],
    )
