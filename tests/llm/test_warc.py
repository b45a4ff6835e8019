"""Test WARC reading and writing. All records are synthetic, and invalid ones are corrupted intentionally."""

import base64
import hashlib
import struct
from collections import Counter

import pytest
import zstandard

from rankfolio.llm.queries import archived_pages
from rankfolio.llm.queries_sql import ARCHIVED_PAGES
from rankfolio.llm.warc import read_warc, write_warc
from rankfolio.llm.warc_format import (
    WarcError,
    compress_archive,
    parse_record,
    read_frames,
)
from rankfolio.sources import filesystem
from tests.llm.corpus import EDGE_CASE_PAGES, SCHEMAS, generate_text
from tests.support import assert_matches_sql, assert_rows, create_df

RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-01T00:00:00Z\r\n"
    b"Note: folded\r\n line\r\nWARC-Block-Digest: sha1:%b\r\nContent-Length: 5\r\n\r\nhello\r\n\r\n"
) % base64.b32encode(hashlib.sha1(b"hello").digest())


def make_skippable_frame(magic: int, content: bytes) -> bytes:
    return struct.pack("<II", magic, len(content)) + content


def read_frame_contents(archive: bytes) -> list[bytes]:
    return [content for _, content in read_frames(memoryview(archive))]


def test_round_trip_matches_sql(spark, any_corpus):
    assert_matches_sql(archived_pages(spark, any_corpus), ARCHIVED_PAGES, any_corpus)


def test_round_trip_preserves_payloads_including_revisits(spark, odd_pages, tmp_path):
    write_warc(odd_pages, str(tmp_path / "crawl"), archive_bytes=4_000)
    records = read_warc(spark, str(tmp_path / "crawl")).collect()
    payloads_by_id = {
        record.headers["warc-record-id"]: record.payload.decode() for record in records
    }
    restored = [
        payloads_by_id[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        for record in records
    ]
    assert Counter(restored) == Counter(html or "" for _, _, html in EDGE_CASE_PAGES)
    assert [
        record.payload for record in records if record.headers["warc-type"] == "revisit"
    ] == [b"", b""]
    assert len({record.archive for record in records}) > 2


def test_archives_are_named_without_driver_side_rename(
    spark, odd_pages, tmp_path, monkeypatch
):
    output_dir = tmp_path / "a crawl of 100%"
    monkeypatch.delattr(filesystem, "rename")
    write_warc(odd_pages, str(output_dir), archive_bytes=4_000)
    assert {"".join(path.suffixes[-2:]) for path in output_dir.glob("part-*")} == {
        ".warc.zst"
    }
    assert read_warc(spark, str(output_dir)).count() == len(EDGE_CASE_PAGES)


def test_archives_are_named_on_hadoop_only_filesystem(spark, odd_pages, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./mount", tmp_path.as_uri()
    )
    write_warc(odd_pages, "viewfs://archives/mount/crawl", archive_bytes=4_000)
    assert read_warc(spark, "viewfs://archives/mount/crawl").count() == len(
        EDGE_CASE_PAGES
    )


def test_standard_zstd_decompresses_archive_with_embedded_dictionary(spark, tmp_path):
    pages_df = create_df(
        spark,
        [(n, f"http://a.test/{n}", generate_text(n)) for n in range(30)],
        SCHEMAS["pages"],
    )
    write_warc(pages_df.coalesce(1), str(tmp_path / "crawl"))
    decompressed = b""
    for path in (tmp_path / "crawl").glob("*.warc.zst"):
        archive = path.read_bytes()
        magic, size = struct.unpack_from("<II", archive)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(archive[8 : 8 + size])
        )
        assert magic == 0x184D2A5D
        decompressed += (
            zstandard.ZstdDecompressor(dictionary)
            .stream_reader(archive, read_across_frames=True)
            .read()
        )
    assert decompressed.count(b"WARC/1.1\r\n") == 30 and all(
        generate_text(n).encode() in decompressed for n in range(30)
    )


def test_reads_third_party_archives_with_optional_raw_dictionary_and_extension_frames():
    dictionary = zstandard.train_dictionary(
        1_000, [RECORD + generate_text(n).encode() for n in range(50)]
    )
    frames = (
        zstandard.ZstdCompressor(
            dict_data=dictionary, write_content_size=False
        ).compress(RECORD)
        * 2
    )
    assert (
        read_frame_contents(
            make_skippable_frame(0x184D2A5D, dictionary.as_bytes()) + frames
        )
        == [RECORD] * 2
    )
    assert (
        read_frame_contents(
            make_skippable_frame(0x184D2A53, b"other").join(
                [zstandard.compress(RECORD)] * 2
            )
        )
        == [RECORD] * 2
    )
    with pytest.raises(WarcError, match="byte 0"):
        read_frame_contents(frames)
    record = parse_record(RECORD)
    assert (record.headers["note"], record.payload) == ("folded line", b"hello")


@pytest.mark.parametrize(
    ("content", "complaint"),
    [
        (RECORD.replace(b"WARC/1.0", b"HTTP/1.0"), "malformed"),
        (RECORD.replace(b"Note:", b"Note"), "malformed"),
        (RECORD.replace(b"WARC-Date", b"Date"), "lacks warc-date"),
        (RECORD.replace(b"Length: 5", b"Length: 4"), "content-length"),
        (RECORD.replace(b"Length: 5", b"Length: five"), "content-length"),
        (RECORD[:-2], "content-length"),
        (RECORD * 2, "content-length"),
        (RECORD.replace(b"hello", b"jello"), "block-digest"),
        (RECORD.replace(b"Note:", b"WARC-Payload-Digest: sha1:"), "payload-digest"),
    ],
)
def test_invalid_records_are_rejected(content, complaint):
    with pytest.raises(WarcError, match=complaint):
        parse_record(content)


def test_archive_truncated_mid_frame_raises():
    archive = compress_archive([RECORD] * 2)
    frame_offsets = [offset for offset, _ in read_frames(memoryview(archive))]
    for end in set(range(1, len(archive))) - set(frame_offsets):
        with pytest.raises(WarcError):
            read_frame_contents(archive[:end])


def test_corrupt_records_raise_in_strict_mode_and_yield_error_rows_otherwise(
    spark, tmp_path
):
    (tmp_path / "a.warc.zst").write_bytes(
        compress_archive([RECORD, RECORD[:-2], RECORD, RECORD])[:-3]
    )
    with pytest.raises(Exception, match="a.warc.zst.*content-length"):
        read_warc(spark, str(tmp_path)).collect()
    records_df = read_warc(spark, str(tmp_path), strict=False).selectExpr(
        "string(payload)", "error IS NULL"
    )
    assert_rows(records_df, [("hello", True), (None, False)] * 2)


def test_streamed_read_matches_whole_file_read(spark, odd_pages, tmp_path):
    output_dir = tmp_path / "a crawl"
    write_warc(odd_pages, str(output_dir))
    (output_dir / "cut.warc.zst").write_bytes(
        compress_archive([RECORD, RECORD[:-2], RECORD])[:-3]
    )
    whole_file_rows, streamed_rows = (
        read_warc(spark, str(output_dir), strict=False, max_whole_bytes=limit)
        .orderBy("archive", "offset")
        .collect()
        for limit in (1 << 30, 0)
    )
    assert (
        len(whole_file_rows) == len(EDGE_CASE_PAGES) + 3
        and streamed_rows == whole_file_rows
    )


def test_reads_multi_gigabyte_archive(spark, tmp_path):
    padding_bytes = 3 << 30
    compressed = zstandard.compress(RECORD)
    with (tmp_path / "sparse.warc.zst").open("wb") as file:
        file.write(compressed + struct.pack("<II", 0x184D2A50, padding_bytes))
        second_offset = file.seek(padding_bytes, 1)
        file.write(compressed)
    records_df = read_warc(spark, str(tmp_path)).selectExpr("offset", "string(payload)")
    assert_rows(records_df, [(0, "hello"), (second_offset, "hello")])
