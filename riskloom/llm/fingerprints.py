"""Document fingerprints and containment scores based on content-defined chunking.

A chunk ends where a rolling gear hash falls below a threshold. The hash depends only on the last
16 bytes, so an edit affects only the next few chunk boundaries. Chunking is normalised
(Xia et al., 2016): the threshold is stricter before the target size and looser after it, which
keeps chunks close to that size. A fingerprint is the set of a text's chunk digests, each weighted
by its chunk length.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from riskloom.llm.ragged import Ragged
from riskloom.llm.texts import map_slices, text_or_empty

_WINDOW = 16
GEAR_TABLE = np.array(
    [xxhash.xxh64_intdigest(bytes([b])) % 2**_WINDOW for b in range(256)], np.uint16
)
# Each chunk is packed into a non-negative long: 51 high bits of digest and 12 low bits of length.
_LENGTH_BITS = 12
_LENGTH_MASK = 2**_LENGTH_BITS - 1
_DIGEST_MASK = 2**63 - 1 - _LENGTH_MASK


@dataclass(frozen=True)
class ChunkingSettings:
    """Chunk sizes in bytes. ``fold`` normalises whitespace and ASCII case before chunking."""

    minimum: int = 16
    target: int = 32
    maximum: int = 256
    fold: bool = True

    def __post_init__(self) -> None:
        if not _WINDOW <= self.minimum <= self.target <= self.maximum <= _LENGTH_MASK:
            raise ValueError(
                f"chunk sizes must ascend from {_WINDOW} to at most {_LENGTH_MASK}"
            )


def fingerprint(
    text_col: str, chunking: ChunkingSettings = ChunkingSettings()
) -> Column:
    """Return a text's distinct chunk digests as a sorted array, empty for null or empty text."""
    return map_slices(
        partial(_compute_fingerprints, chunking), text_or_empty(text_col), "array<long>"
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of ``query`` bytes in chunks that also occur in ``reference``.

    An empty ``query`` fingerprint scores 1 against an empty ``reference`` and 0 against any other.
    """
    overlap = F.try_divide(
        _total_chunk_bytes(F.array_intersect(query, reference)),
        _total_chunk_bytes(query),
    )
    return F.coalesce(overlap, (F.size(reference) == 0).cast("double"))


def as_hex(chunks: Column) -> Column:
    """Format a fingerprint as a hex string with 16 digits per chunk."""
    return F.lower(
        F.array_join(F.transform(chunks, lambda c: F.lpad(F.hex(c), 16, "0")), "")
    )


def split_chunks(
    texts: list[bytes], chunking: ChunkingSettings
) -> Iterator[list[bytes]]:
    """Yield the chunks of each text. Concatenating them reproduces the text."""
    raw = Ragged.from_bytes(texts)
    hashes = GEAR_TABLE[raw.values]
    # Doubling the window four times is equivalent to ``hash = 2 * hash + gear[byte]`` in 16 bits.
    for shift in (1, 2, 4, 8):
        hashes[shift:] += hashes[:-shift] << shift
    threshold = 2**_WINDOW // chunking.target
    strict_mask = (hashes < threshold // 2).tobytes()
    loose_mask = (hashes < threshold * 2).tobytes()
    data = raw.values.tobytes()
    for start, end in pairwise(raw.offsets.tolist()):
        chunks = []
        while start < end:
            target_pos = start + chunking.target - 1
            limit = start + chunking.maximum
            strict_stop = (
                strict_mask.find(1, start + chunking.minimum - 1, target_pos) + 1
            )
            stop = min(
                strict_stop or loose_mask.find(1, target_pos, limit) + 1 or limit, end
            )
            chunks.append(data[start:stop])
            start = stop
        yield chunks


def _compute_fingerprints(chunking: ChunkingSettings, texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.binary()).to_pylist()
    if chunking.fold:
        encoded = [b" ".join(text.lower().split()) for text in encoded]
    digests = [
        sorted(
            {
                xxhash.xxh3_64_intdigest(chunk) & _DIGEST_MASK | len(chunk)
                for chunk in chunks
            }
        )
        for chunks in split_chunks(encoded, chunking)
    ]
    return pa.array(digests, pa.list_(pa.int64()))


def _total_chunk_bytes(chunks: Column) -> Column:
    zero = F.lit(0).cast("long")
    return F.aggregate(
        chunks, zero, lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK)
    )
