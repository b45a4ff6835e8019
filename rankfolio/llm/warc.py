"""Read and write Zstandard-compressed WARC archives of web pages.

I/O goes through Spark's built-in readers and writers, so any file system that Spark supports works, and failed or
retried tasks leave no partial or duplicate archives. Spark loads each file fully into memory, so archives that are too
large for that are opened directly by the task and streamed a few megabytes at a time.
"""

import re
import string
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import suppress
from datetime import datetime, timezone
from functools import partial
from typing import Any, TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from rankfolio.llm import batches, warc_format
from rankfolio.llm.text import null_to_empty
from rankfolio.llm.warc_format import ArchiveBuffer, WarcError
from rankfolio.operators.skew import skew_join
from rankfolio.sources import filesystem
from rankfolio.sources.scratch import materialize, scratch_scope

WARC_SUFFIX = ".warc.zst"

# The standard WARC profile for a revisit record with the same payload as an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)
_PART_FILE_GLOB = "part-*.txt"
_OUTPUT_BATCH_BYTES = 4 << 20
_HEADER_BYTES = 1 << 10
_WINDOW_BYTES = 8 << 20

Item = TypeVar("Item")


def _chunk_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    """Group consecutive items into chunks, starting a new chunk once the total size reaches ``target_size``."""
    chunk, chunk_size = [], 0
    for item in items:
        chunk.append(item)
        chunk_size += size_fn(item)
        if chunk_size >= target_size:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def _record_id_and_uri(page: dict[str, Any], digest: str, date: str) -> tuple[str, str]:
    """Return a page's record id and target URI. The id is deterministic so revisits can reference it across tasks."""
    uri = quote(page["url"] or "about:blank", safe=string.punctuation)
    name = f"{uri} {page['page_id']} {digest} {date}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>", uri


def _format_page_record(row: dict[str, Any], date: str) -> bytes:
    payload = row["payload"]
    original = row["original"]
    record_id, uri = _record_id_and_uri(row["page"], row["digest"], date)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Page-ID": row["page"]["page_id"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = _IDENTICAL_PAYLOAD_PROFILE
        fields["WARC-Refers-To"], fields["WARC-Refers-To-Target-URI"] = (
            _record_id_and_uri(original, row["digest"], date)
        )
        fields["WARC-Refers-To-Date"], fields["WARC-Refers-To-Page-ID"] = (
            date,
            original["page_id"],
        )
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_header = warc_format.format_header("HTTP/1.1 200 OK", http_fields)
    return warc_format.format_record(
        fields, http_header if original else http_header + payload
    )


def _with_revisit_targets(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each ``page`` with its ``payload``, SHA-1 ``digest`` and the ``original`` page it revisits, if any."""
    payloads = pages.select(
        F.struct("page_id", "url").alias("page"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256 because SHA-1 is vulnerable to collision attacks.
    hashed = payloads.withColumn("content", F.unhex(F.sha2("payload", 256)))
    groups = hashed.where(F.octet_length("payload") >= min_revisit_bytes).groupBy(
        "content"
    )
    duplicates = groups.agg(
        F.max("page").alias("original"), F.count("*").alias("pages")
    ).where("pages > 1")
    joined = skew_join(
        hashed, materialize(duplicates, "originals"), ["content"], "left"
    )
    original = F.when(
        ~F.col("page.page_id").eqNullSafe(F.col("original.page_id")), F.col("original")
    )
    return joined.select(
        "page", "payload", F.sha1("payload").alias("digest"), original.alias("original")
    )


def _resolve_filesystem(name: str) -> tuple[FileSystem, str]:
    """Return the PyArrow file system and path for a file URI listed by Spark."""
    # Hadoop uses connector-specific schemes (s3a, s3n), while PyArrow expects s3.
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", quote(name, safe=":/@")))


def _to_archive_name(part_path: str) -> str:
    return part_path.removesuffix(".txt") + WARC_SUFFIX


def _rename_files(files: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
    """Rename part files, skipping those renamed by an earlier attempt and ignoring unreachable file systems."""
    with suppress(pa.ArrowException, OSError):
        for fs, path in map(_resolve_filesystem, files["path"].to_pylist()):
            with suppress(FileNotFoundError):
                fs.move(path, _to_archive_name(path))
    return ()


def _rename_archives(spark: SparkSession, path: str) -> None:
    """Replace the text writer's hardcoded ``.txt`` suffix. Executors rename first, and the driver handles the rest."""
    part_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", _PART_FILE_GLOB)
        .load(path)
        .select("path")
    )
    batches.map_batches(part_files, "path string", _rename_files).count()
    for part_path in filesystem.glob_paths(
        spark, filesystem.join(path, _PART_FILE_GLOB)
    ):
        filesystem.rename(spark, part_path, _to_archive_name(part_path))


def write_warc(
    pages: DataFrame,
    path: str,
    *,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 32 << 20,
    captured_at: datetime | None = None,
) -> None:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to archives in the new directory ``path``.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id becomes a ``response``
    record and the others become ``revisit`` records. Null ids sort lowest, and rows tied for the largest id are all
    responses. Ids are stored in ``WARC-Page-ID`` and ``WARC-Refers-To-Page-ID``. Null ``html`` becomes an empty payload,
    a missing URL becomes ``about:blank``, and invalid URI characters are percent-encoded. Other columns are ignored,
    and an empty DataFrame produces one empty archive.

    Args:
        archive_bytes: The uncompressed size at which to roll over to a new archive. Records are never split.
        captured_at: The capture timestamp of the records. Defaults to the current time.
    """
    spark = pages.sparkSession
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def to_archives(page_batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (
            _format_page_record(row, date)
            for batch in page_batches
            for row in batch.to_pylist()
        )
        for chunk in _chunk_by_size(records, len, archive_bytes):
            # Spark's text writer appends a newline to each file, so wrap that byte in a skippable frame.
            archive = warc_format.compress_archive(
                chunk
            ) + warc_format.skippable_frame_header(1)
            yield pa.record_batch({"archive": pa.array([archive], pa.binary())})

    with scratch_scope(spark):
        prepared_pages = batches.limit_arrow_batch_bytes(
            _with_revisit_targets(pages, min_revisit_bytes)
        )
        archives = prepared_pages.mapInArrow(to_archives, "archive binary").select(
            F.col("archive").cast("string")
        )
        archives.write.option("maxRecordsPerFile", 1).text(
            path, compression="none", lineSep="\n"
        )
    _rename_archives(spark, path)


class _BufferedFileView:
    """A bytes-like, sliceable view of an open file that buffers only the window around the last slice."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._start, self._held = 0, b""

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, byte_range: slice) -> bytes:
        start, stop, _ = byte_range.indices(self._size)
        if start < self._start or stop > self._start + len(self._held):
            self._start, self._held = start, self._file.read_at(
                max(stop - start, _WINDOW_BYTES), start
            )
        return self._held[start - self._start : stop - self._start]


def _iter_archive_rows(name: str, archive: ArchiveBuffer) -> Iterator[dict[str, Any]]:
    try:
        for offset, frame in warc_format.read_frames(archive):
            try:
                yield {
                    "archive": name,
                    "offset": offset,
                    **warc_format.parse_record(frame)._asdict(),
                }
            except WarcError as error:
                yield {
                    "archive": name,
                    "offset": offset,
                    "error": f"at byte {offset}, {error}",
                }
    except WarcError as error:
        yield {"archive": name, "error": str(error)}


def _stream_archive_rows(name: str) -> Iterator[dict[str, Any]]:
    fs, path = _resolve_filesystem(name)
    with fs.open_input_file(path) as file:
        yield from _iter_archive_rows(name, _BufferedFileView(file))


def _read_files(files: pa.RecordBatch, strict: bool) -> Iterator[pa.RecordBatch]:
    for name, content in zip(files["path"].to_pylist(), files["content"]):
        rows = (
            _iter_archive_rows(name, memoryview(content.as_buffer()))
            if content.is_valid
            else _stream_archive_rows(name)
        )
        for chunk in _chunk_by_size(
            rows,
            lambda row: _HEADER_BYTES + len(row.get("payload", b"")),
            _OUTPUT_BATCH_BYTES,
        ):
            if strict and (errors := [row["error"] for row in chunk if "error" in row]):
                raise WarcError(f"{name}: {errors[0]}")
            yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def read_warc(
    spark: SparkSession,
    path: str,
    *,
    strict: bool = True,
    max_whole_bytes: int = 128 << 20,
) -> DataFrame:
    """Read and validate every record in the ``.warc.zst`` files at ``path``, regardless of file size.

    Returns ``archive``, the ``offset`` of the record's frame, ``headers`` and ``http_headers`` keyed by lowercase
    name, ``payload`` and ``error``. Corrupt data fails the job. With ``strict=False`` it produces a row with an ``error``
    instead; reading continues after an invalid record, but the rest of an archive is skipped after an undecodable frame.

    Args:
        max_whole_bytes: Archives up to this size (at most 2 GB) are loaded into memory by Spark. Larger ones are
            streamed through PyArrow, which must be able to access their file system from the executors.
    """
    binary_files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{WARC_SUFFIX}")
        .load(path)
    )
    small_files = binary_files.where(F.col("length") <= max_whole_bytes).select(
        "path", "content"
    )
    files = small_files.unionByName(
        binary_files.where(F.col("length") > max_whole_bytes).select("path"),
        allowMissingColumns=True,
    )
    return batches.map_batches(
        files, from_arrow_schema(_RECORD_SCHEMA), partial(_read_files, strict=strict)
    )
