"""Byte-range input splits for reading a large WARC file in parallel.

A ``.warc.gz`` file usually stores each record as a separate gzip member. Every task uses the same
rule to advance both ends of its split to the next such member, so each record is read exactly once.
An archive that is uncompressed, or gzipped as a single member, is read entirely by its first split.
"""

import io
import re
import zlib
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa

_MEMBER_MAGIC = b"\x1f\x8b\x08"
_RECORD_MAGIC = b"WARC/"
# Upper bound on the size of a stored (uncompressed) deflate block.
_MAX_STORED_BYTES = 2**16
_BUFFER_BYTES = 2**18
_INFLATE_CHUNK_BYTES = 2**12


class Split(NamedTuple):
    """An input split covering the records that begin in the byte range ``[start, end)``."""

    path: str
    start: int
    end: int


def split_file(path: str, size: int, max_bytes: int) -> list[Split]:
    """Divide a ``.gz`` file into equal splits of at most ``max_bytes``; other files stay whole."""
    n_splits = max(-(-size // max_bytes), 1) if path.endswith(".gz") else 1
    offsets = (size * i // n_splits for i in range(n_splits + 1))
    return [Split(path, start, end) for start, end in pairwise(offsets)]


def open_split(file: pa.NativeFile, split: Split) -> tuple[io.BufferedReader, int]:
    """Open a split as a standalone archive and return the stream and its size in bytes."""
    size = file.size()
    stream = _open_byte_range(file, 0, size)
    is_gzip = stream.read(len(_MEMBER_MAGIC)) == _MEMBER_MAGIC

    def find_boundary(start: int, end: int) -> int:
        return _find_first_record(stream, start, end, size) if is_gzip else end

    start = find_boundary(split.start, split.end) if split.start else 0
    end = find_boundary(split.end, size) if start < split.end else start
    return _open_byte_range(file, start, end - start), end - start


def _find_first_record(
    stream: io.BufferedReader, start: int, end: int, size: int
) -> int:
    """Return the offset of the first record in ``[start, end)``, or ``end`` if there is none."""
    for offset in range(start, end, _BUFFER_BYTES):
        stream.seek(offset)
        window = stream.read(min(_BUFFER_BYTES, end - offset) + len(_MEMBER_MAGIC) - 1)
        for match in re.finditer(_MEMBER_MAGIC, window):
            if _is_record_boundary(stream, offset + match.start(), size):
                return offset + match.start()
    return end


def _is_record_boundary(stream: io.BufferedReader, start: int, size: int) -> bool:
    """Check that valid records continue from ``start`` for ``_MAX_STORED_BYTES`` or until EOF.

    This rules out an archive nested in a payload, which stays intact for at most one stored block.
    """
    stream.seek(start)
    while stream.tell() < min(start + _MAX_STORED_BYTES, size):
        if not _skip_and_validate_record(stream):
            return False
    return True


def _skip_and_validate_record(stream: io.BufferedReader) -> bool:
    """Skip one gzip member and return whether it is a WARC record with a valid checksum."""
    decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    try:
        while not decompressor.eof and (data := stream.read(_INFLATE_CHUNK_BYTES)):
            prefix += decompressor.decompress(data)[: len(_RECORD_MAGIC) - len(prefix)]
    except zlib.error:
        return False
    stream.seek(-len(decompressor.unused_data), io.SEEK_CUR)
    return decompressor.eof and prefix == _RECORD_MAGIC


def _open_byte_range(file: pa.NativeFile, start: int, size: int) -> io.BufferedReader:
    return io.BufferedReader(_ByteRangeReader(file, start, size), _BUFFER_BYTES)


class _ByteRangeReader(io.RawIOBase):
    """A seekable, read-only view of a contiguous byte range of a file."""

    def __init__(self, file: pa.NativeFile, start: int, size: int):
        self.file = file
        self.start = start
        self.size = size
        self.position = 0

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        origins = {io.SEEK_SET: 0, io.SEEK_CUR: self.position, io.SEEK_END: self.size}
        self.position = origins[whence] + offset
        return self.position

    def readinto(self, buffer: memoryview) -> int:
        n_bytes = min(len(buffer), self.size - self.position)
        data = (
            self.file.read_at(n_bytes, self.start + self.position)
            if n_bytes > 0
            else b""
        )
        buffer[: len(data)] = data
        self.position += len(data)
        return len(data)
