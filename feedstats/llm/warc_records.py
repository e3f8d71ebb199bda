"""Parse and serialize WARC 1.1 (ISO 28500) records, uncompressed or with one gzip member per record."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import BinaryIO, NamedTuple, NoReturn

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# Gzip header with one extra field, "sl": the member's compressed and uncompressed sizes. Standard readers ignore it.
_SIZED_HEADER = struct.Struct("<4s6x6sII")
_DEFLATE_WITH_EXTRA = _GZIP_MAGIC + b"\x08\x04"
_SIZES_FIELD = b"\x0c\x00sl\x08\x00"
_HEADER_STEP_BYTES = 1024
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class CorruptArchiveError(ValueError):
    """Raised when the input is not valid WARC or is truncated mid-record."""


class WarcRecord(NamedTuple):
    """A record with lowercase header names. Call ``read_block`` at most once, before advancing to the next record."""

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding Content-Length and percent-encoding control characters in the headers."""
    fields = (
        f"{name}: {value}"
        for name, value in {**headers, "Content-Length": len(block)}.items()
    )
    lines = (
        _CONTROL_CHARS.sub(lambda match: f"%{ord(match[0]):02X}", field)
        for field in fields
    )
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def compress_gzip_member(record: bytes, level: int) -> bytes:
    """Compress a record into a gzip member that stores its own size, so readers can skip it without decompressing."""
    body = zlib.compress(record, level, -zlib.MAX_WBITS) + struct.pack(
        "<II", zlib.crc32(record), len(record)
    )
    return (
        _SIZED_HEADER.pack(
            _DEFLATE_WITH_EXTRA,
            _SIZES_FIELD,
            _SIZED_HEADER.size + len(body),
            len(record),
        )
        + body
    )


def read_records(file: BinaryIO) -> Iterator[WarcRecord]:
    """Yield the records of a seekable file, parsing only their headers.

    Unread blocks are skipped with a seek in uncompressed files, and stay compressed in gzip members that store their
    size. Other gzip files must be decompressed to find the next record, but unread blocks are never kept in memory.
    """
    while prefix := file.read(_SIZED_HEADER.size):
        signature, extra_field, size, _ = _SIZED_HEADER.unpack(
            prefix.ljust(_SIZED_HEADER.size)
        )
        if (signature, extra_field) != (
            _DEFLATE_WITH_EXTRA,
            _SIZES_FIELD,
        ) or size < len(prefix):
            file.seek(-len(prefix), io.SEEK_CUR)
            yield from _read_plain_records(
                gzip.GzipFile(fileobj=file) if prefix.startswith(_GZIP_MAGIC) else file
            )
            return
        yield _read_sized_record(prefix + _read_exactly(file, size - len(prefix)))


def split_http(block: bytes) -> tuple[str, bytes]:
    """Split an HTTP message into headers and body. Decodes chunked transfer encoding, but not content encoding."""
    head, *rest = re.split(rb"\r?\n\r?\n", block, maxsplit=1)
    body = b"".join(rest)
    is_chunked = re.search(rb"(?im)^transfer-encoding:.*chunked", head)
    return head.decode(errors="replace"), (
        _decode_chunked_body(body) if is_chunked else body
    )


def _decode_chunked_body(body: bytes) -> bytes:
    """Decode a chunked body. Other bodies are returned unchanged, as some crawlers dechunk but keep the header."""
    size_pattern = re.compile(rb"\s*([0-9a-fA-F]+)(;[^\n]*|\r)?\n")
    chunks = []
    offset = 0
    while size_match := size_pattern.match(body, offset):
        size = int(size_match[1], 16)
        if not size:
            return b"".join(chunks)
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    return body


def _read_sized_record(member: bytes) -> WarcRecord:
    stream = io.BufferedReader(_GzipMemberReader(member), _HEADER_STEP_BYTES)
    record = _read_next_record(stream) or _raise_corrupt_archive(
        "a gzip member is empty"
    )

    def read_block() -> bytes:
        block = record.read_block()
        # Read to the end of the member to verify its checksum.
        stream.read()
        return block

    return WarcRecord(record.headers, read_block)


def _read_plain_records(stream: BinaryIO) -> Iterator[WarcRecord]:
    while record := _read_next_record(stream):
        block_end = stream.tell() + int(record.headers["content-length"])
        yield record
        stream.seek(block_end)
        _read_exactly(stream, 1)


def _read_next_record(stream: BinaryIO) -> WarcRecord | None:
    lines = iter(stream.readline, b"")
    version = next((line for line in lines if line.strip()), None)
    if version is None:
        return None
    if not version.startswith(b"WARC/"):
        _raise_corrupt_archive(f"a record begins with {version[:20]!r}")
    headers, name = {}, ""
    for line in lines:
        if not line.strip():
            break
        if line[0] in b" \t" and name:
            headers[name] += " " + line.strip().decode(errors="replace")
        else:
            name, _, value = (
                part.strip().decode(errors="replace") for part in line.partition(b":")
            )
            name = name.lower()
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    if not headers.get("content-length", "").isdecimal():
        _raise_corrupt_archive("a record has no length")
    return WarcRecord(
        headers, lambda: _read_exactly(stream, int(headers["content-length"]))
    )


def _read_exactly(stream: BinaryIO, size: int) -> bytes:
    content = stream.read(size)
    return (
        content
        if len(content) == size
        else _raise_corrupt_archive("the file ends within a record")
    )


def _raise_corrupt_archive(reason: str) -> NoReturn:
    raise CorruptArchiveError(reason)


class _GzipMemberReader(io.RawIOBase):
    """A stream that lazily decompresses a single gzip member."""

    def __init__(self, compressed: bytes):
        self._packed = compressed
        self._inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        content = self._inflater.decompress(self._packed, len(buffer))
        if not content and not self._inflater.eof:
            _raise_corrupt_archive("a gzip member is damaged")
        self._packed = self._inflater.unconsumed_tail
        buffer[: len(content)] = content
        return len(content)
