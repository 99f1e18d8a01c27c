"""Helpers for converting text columns between Spark, Arrow and NumPy."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.functions.sql import quote_identifier
from riskloom.llm.ragged import Ragged, slice_by_size

# Bounds task memory, since intermediate arrays take about 20x the size of the text.
SLICE_BYTES = 2 * 2**20

# Word separator bytes: tab, line feed, vertical tab, form feed, carriage return and space.
IS_SPACE = np.isin(np.arange(256), list(b"\t\n\v\f\r "))


def column(name: str) -> Column:
    """Reference a column by name, quoting it to allow special characters."""
    return F.col(quote_identifier(name))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing invalid UTF-8 and coalescing null to an empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def map_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply a vectorised function to non-null string or binary values in size-bounded slices."""

    def apply(batch: pa.Array) -> pa.Array:
        return pa.concat_arrays([func(chunk) for chunk in slices(batch, slice_bytes)])

    return F.arrow_udf(apply, result_type)(values)


def stream_slices(
    func: Callable[[pa.Array], pa.Array],
    values: Column,
    result_type: str | StructType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Like ``map_slices``, but yield each slice's result immediately, for input-sized outputs.

    The trade-off is that Spark runs a separate Python worker for each such column.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(func, slices(batch, slice_bytes))

    return F.arrow_udf(apply, result_type)(values)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded with the ``inline`` generator. Unlike a projection, a generator is never
    copied into a downstream filter, so the struct is evaluated only once per row.
    """
    expanded = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(expanded).columns}
    return df.select(
        *(column(c) for c in df.columns if c.lower() not in field_names), expanded
    )


def slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive slices of at most ``slice_bytes``. An oversized text gets its own slice."""
    for row_slice in slice_by_size(pc.binary_length(texts).to_numpy(), slice_bytes):
        yield texts[row_slice]


def as_ragged_bytes(texts: pa.Array) -> Ragged:
    """Return a zero-copy ragged view of the bytes of non-null string or binary values."""
    binary_array = texts.cast(pa.large_binary())
    _, offsets, data = binary_array.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        binary_array.offset : binary_array.offset + len(binary_array) + 1
    ]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
    return Ragged(values, offsets - offsets[0])


def as_binary(rows: Ragged) -> pa.Array:
    """Return an Arrow binary array of each row's raw bytes."""
    offsets = pa.array(rows.offsets * rows.values.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(rows), [None, offsets, pa.py_buffer(rows.values)]
    )


def as_strings(rows: Ragged) -> pa.Array:
    """Convert rows of UTF-8 bytes to an Arrow string array."""
    return as_binary(rows).view(pa.string())


def split_words(
    texts: pa.Array, separators: np.ndarray = IS_SPACE
) -> tuple[Ragged, pa.Array]:
    """Split texts into words, returning each text's word indices and the word dictionary."""
    text_bytes = as_ragged_bytes(texts)
    in_word = ~separators[text_bytes.values]
    continues_word = np.concatenate([[False], in_word[1:] & in_word[:-1], [False]])[
        : len(in_word) + 1
    ]
    continues_word[text_bytes.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    words = as_strings(
        Ragged.from_lengths(text_bytes.values[in_word], ends - starts)
    ).dictionary_encode()
    return (
        Ragged(words.indices.to_numpy(), np.searchsorted(starts, text_bytes.offsets)),
        words.dictionary,
    )


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    """Return a boolean mask of the texts that contain a match for ``pattern``."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
