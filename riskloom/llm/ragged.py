"""Ragged arrays: variable-length rows stored as flat value and offset arrays."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Ragged:
    """Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: Sequence[int]) -> "Ragged":
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def from_bytes(cls, rows: Sequence[bytes]) -> "Ragged":
        return cls.from_lengths(
            np.frombuffer(b"".join(rows), np.uint8), list(map(len, rows))
        )

    @classmethod
    def stack(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of several ragged arrays, preserving order."""
        values = np.concatenate([array.values for array in arrays])
        return cls.from_lengths(
            values, np.concatenate([array.lengths for array in arrays])
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Sum each row of integers. Empty rows sum to 0."""
        return np.diff(lengths_to_offsets(self.values)[self.offsets])

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array with one row per ``(start, length)`` slice of the values."""
        return Ragged.from_lengths(self.values[concat_ranges(starts, lengths)], lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        return self.cut(self.offsets[indices], self.lengths[indices])

    def regroup(self, bounds: np.ndarray) -> "Ragged":
        """Merge the rows between each pair of consecutive bounds into one row."""
        return Ragged(self.values, self.offsets[bounds])


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the cumulative sum of ``lengths`` with a leading 0."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def slice_by_size(sizes: Sequence[int], limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``. An oversized item gets its own."""
    offsets = lengths_to_offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
