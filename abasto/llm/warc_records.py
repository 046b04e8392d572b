"""Encode and decode WARC 1.1 records (ISO 28500), each stored as a separate gzip member."""

import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO, NamedTuple

# The two identification bytes of a gzip member, followed by its compression method.
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE_PATTERN = re.compile(rb"WARC/\d+\.\d+\r\n")
_HEADER_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_MANDATORY_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_INITIAL_READ_BYTES = 4096
_MAX_READ_BYTES = 1024**2
# Deflate may store a payload uncompressed, in blocks of at most this size.
_STORED_BLOCK_BYTES = 65_535


class CorruptArchiveError(ValueError):
    """Raised when an archive contains a malformed or truncated record."""


class Record(NamedTuple):
    """A WARC record with its gzip member's start and end offsets and lowercased field names."""

    offset: int
    end: int
    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block, excluding the header if it is an HTTP message."""
        is_http = (
            self.fields.get("content-type", "").lower().startswith("application/http")
        )
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def encode_record(
    fields: Mapping[str, object], block: bytes, compression_level: int
) -> bytes:
    """Encode a record as a single gzip member."""
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    header = f"WARC/1.1\r\n{lines}Content-Length: {len(block)}".encode()
    return zlib.compress(
        _BLANK_LINE.join([header, block, b""]), compression_level, _GZIP_WBITS
    )


def read_records_in_range(
    file: BinaryIO, start: int, end: int, file_size: int
) -> Iterator[Record]:
    """Yield the records whose gzip member starts in the byte range ``[start, end)``.

    Ranges that partition a file yield each record exactly once. Each range also checks that the
    next will accept its first record, so corruption always raises instead of silently losing data.
    """
    candidates = _find_gzip_magic_offsets(file, start, end)
    offset = (
        next(
            (
                pos
                for pos in candidates
                if _starts_valid_record_chain(file, pos, file_size)
            ),
            None,
        )
        if start
        else 0
    )
    if offset is None:
        return
    while offset < min(end, file_size) and (record := _read_record_at(file, offset)):
        yield record
        offset = record.end
    if not _starts_valid_record_chain(file, offset, file_size):
        raise CorruptArchiveError(
            f"There is a damaged record at or soon after byte {offset}"
        )


def _find_gzip_magic_offsets(file: BinaryIO, start: int, end: int) -> Iterator[int]:
    for chunk_start in range(start, end, _MAX_READ_BYTES):
        file.seek(chunk_start)
        data = file.read(min(_MAX_READ_BYTES, end - chunk_start) + len(_GZIP_MAGIC) - 1)
        yield from (
            chunk_start + match.start() for match in re.finditer(_GZIP_MAGIC, data)
        )


def _starts_valid_record_chain(file: BinaryIO, start: int, file_size: int) -> bool:
    """Return whether valid records run from ``start`` to EOF or beyond the stored block limit.

    This rules out false positives: a payload may embed a crawled archive verbatim, whose gzip
    members also decode successfully.
    """
    offset = start
    while offset < file_size and offset - start <= _STORED_BLOCK_BYTES:
        record = _read_record_at(file, offset)
        if record is None:
            return False
        offset = record.end
    return True


def _read_record_at(file: BinaryIO, offset: int) -> Record | None:
    """Read the record at ``offset``; return None if its checksum, header or length is invalid."""
    file.seek(offset)
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    chunks = []
    read_size = _INITIAL_READ_BYTES
    try:
        while not decompressor.eof and (data := file.read(read_size)):
            chunks.append(decompressor.decompress(data))
            read_size = min(2 * read_size, _MAX_READ_BYTES)
    except zlib.error:
        return None
    header, _, body = b"".join(chunks).partition(_BLANK_LINE)
    if not (
        decompressor.eof
        and _VERSION_LINE_PATTERN.match(header)
        and body.endswith(_BLANK_LINE)
    ):
        return None

    lines = _HEADER_FOLD_PATTERN.sub(" ", header.decode(errors="replace")).split(
        "\r\n"
    )[1:]
    field_parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip(" \t") for name, _, value in field_parts}
    block = body.removesuffix(_BLANK_LINE)
    if not _MANDATORY_FIELDS <= fields.keys():
        return None
    if fields["content-length"].lstrip("0") != str(len(block)).lstrip("0"):
        return None
    return Record(offset, file.tell() - len(decompressor.unused_data), fields, block)
