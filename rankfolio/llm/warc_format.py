"""Serialization and parsing of WARC 1.1 records and Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing its dictionary, followed by one frame per record. Any other
skippable frame is an extension frame, which readers ignore.
"""

import base64
import hashlib
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple, Protocol

import zstandard

# Zstandard magic numbers for compressed frames, skippable frames and the WARC dictionary frame.
_FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_SKIPPABLE_HEADER_FORMAT = "<II"
_SKIPPABLE_HEADER_BYTES = struct.calcsize(_SKIPPABLE_HEADER_FORMAT)

# The versions, mandatory fields and common digest algorithms of the WARC standard.
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_MANDATORY_FIELDS = ("warc-record-id", "content-length", "warc-date", "warc-type")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

_HEADER_TERMINATOR = b"\r\n\r\n"
_DICTIONARY_BYTES = 32 << 10
_SAMPLE_RECORDS, _SAMPLE_BYTES = 256, 8 << 10
_READ_BYTES = 16 << 10


class WarcError(ValueError):
    """Raised when an archive or record is malformed."""


class ArchiveBuffer(Protocol):
    """A sliceable view of an archive's bytes, which need not be fully loaded into memory."""

    def __len__(self) -> int: ...

    def __getitem__(self, byte_range: slice) -> bytes | memoryview: ...


class WarcRecord(NamedTuple):
    """A validated record with lowercase header names. For non-HTTP records, the payload is the entire block."""

    headers: dict[str, str]
    http_headers: dict[str, str]
    payload: bytes


def format_header(first_line: str, fields: Mapping[str, object]) -> bytes:
    """Serialize a WARC or HTTP header, including the terminating blank line. Fields set to None are omitted."""
    lines = [
        first_line,
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return "\r\n".join(lines).encode() + _HEADER_TERMINATOR


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a WARC record, adding the block digest and content length to the given fields."""
    computed_fields = {
        "WARC-Block-Digest": f"sha1:{hashlib.sha1(block).hexdigest()}",
        "Content-Length": len(block),
    }
    return (
        format_header(_VERSIONS[-1], {**fields, **computed_fields})
        + block
        + _HEADER_TERMINATOR
    )


def skippable_frame_header(size: int) -> bytes:
    """Return the header of a skippable frame with ``size`` bytes of content."""
    return struct.pack(_SKIPPABLE_HEADER_FORMAT, _SKIPPABLE_MAGICS[0], size)


def compress_archive(records: Sequence[bytes]) -> bytes:
    """Compress one or more records into an archive, using a dictionary trained on an evenly spaced sample."""
    samples = [
        records[i * len(records) // _SAMPLE_RECORDS][:_SAMPLE_BYTES]
        for i in range(_SAMPLE_RECORDS)
    ]
    dictionary = zstandard.train_dictionary(_DICTIONARY_BYTES, samples, k=256, d=8)
    compressed_dict = zstandard.compress(dictionary.as_bytes())
    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
    header = struct.pack(
        _SKIPPABLE_HEADER_FORMAT, _DICTIONARY_MAGIC, len(compressed_dict)
    )
    return b"".join([header, compressed_dict, *map(compressor.compress, records)])


def _decode_frame(
    archive: ArchiveBuffer, offset: int, decompressor: zstandard.ZstdDecompressor
) -> tuple[bytes, int]:
    """Decompress the frame at ``offset`` and return its content and end offset."""
    decoder, parts = decompressor.decompressobj(), []
    while not decoder.eof:
        chunk = archive[offset : offset + _READ_BYTES]
        if not chunk:
            raise zstandard.ZstdError("it is cut off")
        parts.append(decoder.decompress(chunk))
        offset += len(chunk)
    return b"".join(parts), offset - len(decoder.unused_data)


def read_frames(archive: ArchiveBuffer) -> Iterator[tuple[int, bytes]]:
    """Yield each record frame's offset and content. Raise on a corrupt frame, as later frames cannot be located."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    while offset < len(archive):
        try:
            magic, size = struct.unpack(
                _SKIPPABLE_HEADER_FORMAT,
                archive[offset : offset + _SKIPPABLE_HEADER_BYTES],
            )
            if magic not in _SKIPPABLE_MAGICS:
                content, end = _decode_frame(archive, offset, decompressor)
                yield offset, content
            elif (end := offset + _SKIPPABLE_HEADER_BYTES + size) > len(archive):
                raise zstandard.ZstdError("it is cut off")
            elif magic == _DICTIONARY_MAGIC and offset == 0:
                dict_data = archive[_SKIPPABLE_HEADER_BYTES:end]
                content = (
                    _decode_frame(dict_data, 0, decompressor)[0]
                    if bytes(dict_data[:4]) == _FRAME_MAGIC
                    else dict_data
                )
                decompressor = zstandard.ZstdDecompressor(
                    zstandard.ZstdCompressionDict(bytes(content))
                )
        except (struct.error, zstandard.ZstdError) as error:
            raise WarcError(f"the frame at byte {offset} is broken: {error}") from error
        offset = end


def _split_header(message: bytes) -> tuple[str, dict[str, str], bytes | None]:
    """Split a message into its first line, header fields and body. Lines without a colon get an empty field name."""
    header, terminator, body = message.partition(_HEADER_TERMINATOR)
    first_line, *lines = (
        header.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    fields: dict[str, str] = {}
    for line in filter(None, lines):
        name, colon, value = line.partition(":")
        name, value = (
            (name.strip().lower(), value.strip(" \t")) if colon else ("", line)
        )
        fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return first_line, fields, body if terminator else None


def _check_digest(headers: Mapping[str, str], field: str, content: bytes) -> None:
    algorithm, _, expected = headers.get(field, "").lower().partition(":")
    if algorithm in _DIGEST_ALGORITHMS:
        digest = hashlib.new(algorithm, content).digest()
        if expected != digest.hex() and expected.rstrip("=") != base64.b32encode(
            digest
        ).decode().lower().rstrip("="):
            raise WarcError(f"{field} does not match")


def parse_record(frame: bytes) -> WarcRecord:
    """Parse a frame's content, which must be exactly one record with valid headers, length and digests."""
    version, headers, body = _split_header(frame)
    if version not in _VERSIONS or body is None or "" in headers:
        raise WarcError("the record header is malformed")
    if missing := [field for field in _MANDATORY_FIELDS if not headers.get(field)]:
        raise WarcError(f"the record lacks {', '.join(missing)}")
    block = body[: -len(_HEADER_TERMINATOR)]
    content_length = headers["content-length"]
    if (
        not body.endswith(_HEADER_TERMINATOR)
        or not content_length.isdecimal()
        or int(content_length) != len(block)
    ):
        raise WarcError(
            f"content-length is {content_length}, but the frame holds {len(body)} bytes after the header"
        )
    _check_digest(headers, "warc-block-digest", block)

    is_http = headers.get("content-type", "").startswith("application/http")
    _, http_headers, payload = _split_header(block) if is_http else ("", {}, block)
    if (
        headers["warc-type"] != "revisit"
        and not {"warc-truncated", "warc-segment-number"} & headers.keys()
    ):
        _check_digest(headers, "warc-payload-digest", payload or b"")
    return WarcRecord(headers, http_headers, payload or b"")
