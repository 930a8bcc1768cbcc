"""Serialize and parse WARC 1.1 records (ISO 28500), uncompressed or one per gzip member."""

import gzip
import io
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO

# A gzip header with one extra field, ``sl``, holding the member's compressed and uncompressed
# sizes. This lets a reader skip a record without decompressing it.
_GZIP_START = b"\x1f\x8b\x08\x04"
_SIZES_FIELD = b"\x0c\x00sl\x08\x00"
_GZIP_HEADER, _GZIP_TRAILER = "<4s6x6sII", "<II"
_COMPRESSION_LEVEL = 3
# Buffer size for incrementally decompressing a member until its WARC headers have been read.
_HEADER_STEP = 512


def pack_record(headers: Mapping[str, str], block: bytes) -> bytes:
    """Serialize one record as a gzip member, adding the ``Content-Length`` header."""
    lines = [f"{name}: {value}" for name, value in headers.items()]
    if any("\r" in line or "\n" in line for line in lines):
        raise ValueError(f"a WARC header holds a line break: {lines}")
    warc_header = "\r\n".join(
        ["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""]
    )
    record = warc_header.encode() + block + b"\r\n\r\n"
    compressed = zlib.compress(record, _COMPRESSION_LEVEL, -zlib.MAX_WBITS)
    size = (
        struct.calcsize(_GZIP_HEADER) + len(compressed) + struct.calcsize(_GZIP_TRAILER)
    )
    gzip_header = struct.pack(
        _GZIP_HEADER, _GZIP_START, _SIZES_FIELD, size, len(record)
    )
    return (
        gzip_header
        + compressed
        + struct.pack(_GZIP_TRAILER, zlib.crc32(record), len(record))
    )


class _Inflater(io.RawIOBase):
    """A raw stream that lazily decompresses a single gzip member."""

    def __init__(self, member: bytes):
        self._state = zlib.decompressobj(16 + zlib.MAX_WBITS)
        self._rest = member

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self._state.decompress(self._rest, len(buffer))
        self._rest = self._state.unconsumed_tail
        buffer[: len(data)] = data
        return len(data)

    def readall(self) -> bytes:
        data, self._rest = self._state.decompress(self._rest), b""
        if not self._state.eof:
            raise EOFError("a gzip member of the archive is damaged")
        return data


def _peek(file: BinaryIO, count: int) -> bytes:
    data = file.read(count)
    file.seek(-len(data), io.SEEK_CUR)
    return data.ljust(count, b"\0")


def _member_size(file: BinaryIO) -> int:
    """Return the next gzip member's size, or 0 if there is no member or it has no size field."""
    header = _peek(file, struct.calcsize(_GZIP_HEADER))
    magic, extra_field, size, _ = struct.unpack(_GZIP_HEADER, header)
    return size if (magic, extra_field) == (_GZIP_START, _SIZES_FIELD) else 0


def _read_exactly(stream: BinaryIO, count: int) -> bytes:
    data = stream.read(count)
    if len(data) < count:
        raise EOFError("the archive ends inside a record")
    return data


def _read_and_verify(member: BinaryIO, count: int) -> bytes:
    """Return the next ``count`` bytes, reading the member to EOF to verify its checksum."""
    return _read_exactly(io.BytesIO(member.read()), count)


def _read_headers(stream: BinaryIO) -> dict[str, str]:
    """Parse the next record's headers, keyed by lowercase name. Return an empty dict at EOF."""
    version = next((line for line in stream if line.strip()), None)
    if version is None:
        return {}
    if not version.startswith(b"WARC/"):
        raise ValueError(f"a WARC record cannot start with {version[:40]!r}")
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    if "content-length" not in headers:
        raise ValueError("a WARC record has no Content-Length")
    return headers


def scan_records(
    file: BinaryIO,
) -> Iterator[tuple[dict[str, str], Callable[[], bytes]]]:
    """Yield each record's headers and a callable that reads its content block.

    The callable is valid only until the iterator advances. Unread blocks are skipped without
    decompression, except in gzip members that have no size field.
    """
    while size := _member_size(file):
        stream = io.BufferedReader(_Inflater(_read_exactly(file, size)), _HEADER_STEP)
        headers = _read_headers(stream)
        yield headers, partial(_read_and_verify, stream, int(headers["content-length"]))

    stream = gzip.GzipFile(fileobj=file) if _peek(file, 2) == _GZIP_START[:2] else file
    while headers := _read_headers(stream):
        length = int(headers["content-length"])
        end = stream.tell() + length
        yield headers, partial(_read_exactly, stream, length)
        stream.seek(end)
        _read_exactly(stream, len(b"\r\n"))
