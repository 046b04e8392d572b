"""Tests for WARC archives: round trips, arbitrary input splits and corruption."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.errors import PythonException

from abasto.llm import queries
from abasto.llm.tables import read_table
from abasto.llm.warc import build_page_index, read_warc, write_warc
from abasto.llm.warc_records import (
    CorruptArchiveError,
    encode_record,
    read_records_in_range,
)
from tests.llm.corpus import with_duplicate_and_null_ids
from tests.support import get_data_dir, frame, collect_sorted_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"
INDEX_COLUMNS = (
    "page_id",
    "payload_bytes",
    "payload_digest",
    "record_type",
    "refers_to",
)


def member(block: bytes, level: int = 6) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": "<urn:x>",
        "WARC-Date": "2024-01-01",
    }
    return encode_record(headers, block, level)


def read_record_blocks(archive: bytes, split_bytes: int) -> list[bytes]:
    file, size = io.BytesIO(archive), len(archive)
    splits = (
        read_records_in_range(file, start, start + split_bytes, size)
        for start in range(0, size, split_bytes)
    )
    return [record.block for records in splits for record in records]


def get_payload_size_and_digest(html: str | None) -> tuple[int, str]:
    payload = (html or "").encode()
    return len(payload), hashlib.sha1(payload).hexdigest()


@pytest.mark.parametrize("split", [1, 2, 61, 500, 10**6])
def test_reads_each_record_once_and_ignores_false_boundaries(split):
    # Synthetic payloads that look like the start of a record, stored without compression.
    record_like_payloads = [
        b"\x1f\x8b\x08" * 9,
        gzip.compress(b"not a record"),
        member(b"a") + member(b"b"),
    ]
    blocks = [b"first", *record_like_payloads, b"", b"\r\n\r\n", b"last"]
    assert (
        read_record_blocks(b"".join(member(block, level=0) for block in blocks), split)
        == blocks
    )


def test_large_nested_archive_is_read_as_payload():
    rng = random.Random(0)
    nested_archive = b"".join(member(rng.randbytes(3000)) for _ in range(100))
    blocks = [b"first", nested_archive, rng.randbytes(3_000_000), b"last"]
    assert (
        read_record_blocks(b"".join(member(block, level=0) for block in blocks), 20_011)
        == blocks
    )


@pytest.mark.parametrize("split", [37, 400, 10**6])
def test_corrupt_archive_always_raises(split):
    # Corrupt the archive by flipping one byte in each gzip member in turn, then by truncating it.
    members = [member(f"record {i}".encode()) for i in range(9)]
    for i, original in enumerate(members):
        corrupted = original[:30] + bytes([original[30] ^ 0xFF]) + original[31:]
        with pytest.raises(CorruptArchiveError):
            read_record_blocks(
                b"".join([*members[:i], corrupted, *members[i + 1 :]]), split
            )
    with pytest.raises(CorruptArchiveError):
        read_record_blocks(b"".join(members)[:-3], split)


def test_pages_round_trip_with_duplicates_as_revisit_records(spark, tmp_path, any_size):
    large, small = "é" * 500, "x" * 999
    huge = "<p>\r\n\r\n" + random.Random(1).randbytes(10**6).hex()
    htmls = [large, small, None, large, "", small, large, huge, large + " "]
    urls = ["http://a.example/é b\r\nWARC-Type: forged", None, ""] + [
        "http://a.example/"
    ] * 6
    pages = with_duplicate_and_null_ids(
        frame(spark, zip(range(9), urls, htmls, strict=True), PAGES_SCHEMA)
    )
    archive_dir = tmp_path / "with blank"

    write_warc(pages, str(archive_dir), file_bytes=900)
    index = build_page_index(read_warc(spark, str(archive_dir), split_bytes=40_009))

    revisits = {0: ("revisit", 6), 3: ("revisit", 6)}
    expected = [
        (i, *get_payload_size_and_digest(html), *revisits.get(i, ("response", None)))
        for i, html in enumerate(htmls)
    ]
    assert collect_sorted_tuples(index, *INDEX_COLUMNS) == expected
    assert [url for _, url in collect_sorted_tuples(index, "page_id", "url")[:3]] == [
        "http://a.example/é%20b%0D%0AWARC-Type:%20forged",
        "urn:page:1",
        "urn:page:2",
    ]
    decompressed = b"".join(
        gzip.decompress(file.read_bytes()) for file in archive_dir.glob("*.warc.gz")
    )
    assert decompressed.startswith(b"WARC/1.1\r\nWARC-Type: warcinfo\r\n")
    assert decompressed.count(large.encode()) == 2


def test_ignores_files_from_failed_task_attempts(spark, tmp_path):
    write_warc(frame(spark, [(1, None, "kept")], PAGES_SCHEMA), f"file://{tmp_path}")
    (tmp_path / "lost.warc.gz").write_bytes(member(b"half written")[:-9])
    index = build_page_index(read_warc(spark, f"file://{tmp_path}"))
    assert collect_sorted_tuples(index, *INDEX_COLUMNS) == [
        (1, *get_payload_size_and_digest("kept"), "response", None)
    ]


def test_discovers_external_archives_and_reports_corrupt_file_name(spark, tmp_path):
    archive_dir = tmp_path / "a crawl"
    archive_dir.mkdir()
    blocks = [b"%03d" % i for i in range(300)]
    (archive_dir / "one.warc.gz").write_bytes(b"".join(map(member, blocks)))
    (archive_dir / "empty.warc.gz").write_bytes(b"")
    records = read_warc(spark, str(tmp_path), split_bytes=1000)
    assert collect_sorted_tuples(records, "payload") == [(block,) for block in blocks]

    (archive_dir / "cut.warc.gz").write_bytes(member(b"cut short on purpose")[:-1])
    with pytest.raises(PythonException, match="cut.warc.gz"):
        read_warc(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_index(spark, tmp_path):
    write_warc(frame(spark, [], PAGES_SCHEMA), str(tmp_path))
    assert build_page_index(read_warc(spark, str(tmp_path))).isEmpty()


def test_pages_round_trip_on_shared_dataset(spark):
    data_dir = get_data_dir("sf0.01")
    pages = collect_sorted_tuples(
        read_table(spark, data_dir, "pages"), "page_id", "html"
    )
    actual = collect_sorted_tuples(
        queries.archived_pages(spark, data_dir), *INDEX_COLUMNS[:3]
    )
    assert actual == [
        (page_id, *get_payload_size_and_digest(html)) for page_id, html in pages
    ]
