"""WARC record serialization and parsing. Headers are parsed eagerly; blocks are decoded lazily."""

import gzip
import io
import re
import struct
import zlib
from collections.abc import Callable, Iterator, Mapping
from functools import partial
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
# A gzip header whose "sl" extra field stores the member's compressed and uncompressed lengths.
# Other readers ignore it; ours uses it to skip a record without decompressing it.
_SKIP_HEADER = _GZIP_MAGIC + b"\x08\x04\x00\x00\x00\x00\x00\xff\x0c\x00sl\x08\x00"
_TWO_WORDS, _TWO_WORDS_SIZE = "<II", 8
_HEADER_READ_BYTES = 512
_CONTROL_CHARS = re.compile(r"[\x00-\x1f\x7f]")


class Record(NamedTuple):
    """A WARC record with headers keyed by lowercase name.

    ``read_block`` can be called only once, and only before advancing to the next record.
    """

    headers: dict[str, str]
    read_block: Callable[[], bytes]


def compress_record(headers: Mapping[str, str], block: bytes, level: int) -> bytes:
    """Serialize a record as its own gzip member, percent-encoding control characters in headers."""
    fields = {**headers, "Content-Length": len(block)}
    lines = (
        _CONTROL_CHARS.sub(lambda c: f"%{ord(c[0]):02X}", f"{k}: {v}")
        for k, v in fields.items()
    )
    record = (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )
    deflated = zlib.compress(record, level, wbits=-zlib.MAX_WBITS)
    size = len(_SKIP_HEADER) + len(deflated) + 2 * _TWO_WORDS_SIZE
    trailer = struct.pack(_TWO_WORDS, zlib.crc32(record), len(record))
    return (
        _SKIP_HEADER + struct.pack(_TWO_WORDS, size, len(record)) + deflated + trailer
    )


def read_records(stream: io.BufferedReader, size: int) -> Iterator[Record]:
    """Yield records from a plain or gzipped file of ``size`` bytes. Raise ValueError if corrupt."""
    while (start := stream.tell()) < size:
        prefix = stream.read(len(_SKIP_HEADER) + _TWO_WORDS_SIZE)
        stream.seek(start)
        if prefix[:-_TWO_WORDS_SIZE] != _SKIP_HEADER:
            is_gzip = prefix.startswith(_GZIP_MAGIC)
            yield from _read_sequentially(
                gzip.GzipFile(fileobj=stream) if is_gzip else stream
            )
            return
        end = start + struct.unpack(_TWO_WORDS, prefix[-_TWO_WORDS_SIZE:])[0]
        if end > size:
            raise ValueError("the archive ends inside a record")
        yield _read_member(stream, end)
        stream.seek(end)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the blank line) and its raw body."""
    end = match.end() if (match := re.search(rb"\r?\n\r?\n", block)) else len(block)
    return block[:end], block[end:]


def _read_member(stream: BinaryIO, end: int) -> Record:
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    head = b""
    while _BLANK_LINE not in head:
        data = inflater.unconsumed_tail or stream.read(
            min(_HEADER_READ_BYTES, end - stream.tell())
        )
        chunk = inflater.decompress(data, _HEADER_READ_BYTES)
        if not data and not chunk:
            raise ValueError("a record ends inside its headers")
        head += chunk
    head, _, block_prefix = head.partition(_BLANK_LINE)
    headers = _parse_headers(head)

    def read_block() -> bytes:
        rest = inflater.decompress(
            inflater.unconsumed_tail + stream.read(end - stream.tell())
        )
        if not inflater.eof:
            raise ValueError("a record ends before its checksum")
        return _read_exactly(
            io.BytesIO(block_prefix + rest), int(headers["content-length"])
        )

    return Record(headers, read_block)


def _read_sequentially(stream: BinaryIO) -> Iterator[Record]:
    while line := stream.readline():
        lines = []
        while line.strip(b"\r\n"):
            lines.append(line)
            line = stream.readline()
        if lines:
            headers = _parse_headers(b"".join(lines))
            length = int(headers["content-length"])
            end = stream.tell() + length
            yield Record(headers, partial(_read_exactly, stream, length))
            if stream.tell() < end:
                stream.seek(end - 1)
                _read_exactly(stream, 1)


def _read_exactly(stream: BinaryIO, length: int) -> bytes:
    if len(data := stream.read(length)) < length:
        raise ValueError("the archive ends inside a record")
    return data


def _parse_headers(head: bytes) -> dict[str, str]:
    version, *lines = (
        re.sub(r"\r?\n[ \t]+", " ", head.decode(errors="replace")).strip().split("\n")
    )
    fields = (line.partition(":") for line in lines)
    headers = {name.strip().lower(): value.strip(" \t\r") for name, _, value in fields}
    if (
        not version.startswith("WARC/")
        or not headers.get("content-length", "").isdecimal()
    ):
        raise ValueError(
            f"expected a WARC record with a length, found {version[:40]!r}"
        )
    return headers
