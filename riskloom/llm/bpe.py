"""BPE encoding and decoding that matches the output of the ``tokenizers`` library.

The symbols of a pre-token form a linked list. A segment tree stores ``(rank, position)`` for every
adjacent pair, so its root is the leftmost lowest-rank merge. Each merge updates three leaves in
logarithmic time, and merging stops when no mergeable pair remains. Pre-tokens of similar length are
batched and merged with vectorised NumPy operations.

Token ids are stored as binary (little-endian uint32), so a data loader can read them as an array.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.pre_tokens import BATCH_BYTES, pre_tokenize
from riskloom.llm.ragged import Ragged, concat_ranges
from riskloom.llm.texts import (
    as_binary,
    as_ragged_bytes,
    column,
    stream_slices,
    text_or_empty,
    with_struct_fields,
)
from riskloom.llm.vocabulary import NO_MERGE, Vocabulary, broadcast_vocabulary

ID_TYPE = np.dtype("<u4")

_EMPTY = -1
_MAX_LEAVES_PER_BATCH = 2**16
# Longer pre-tokens are too rare to benefit from vectorisation and merge faster in plain Python.
_MAX_ARRAY_WIDTH = 256


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    ids_col: str = "token_ids",
) -> DataFrame:
    """Add a column of binary token ids. Null or empty text produces no tokens.

    No special tokens are inserted, and no truncation or padding is applied. Special token strings
    found in the text are encoded as those tokens.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def encode_slice(texts: pa.Array) -> pa.Array:
        return as_binary(encode_texts(texts, vocabulary.value))

    ids = stream_slices(encode_slice, text_or_empty(text_col), "binary", BATCH_BYTES)
    return with_struct_fields(docs, F.struct(ids.alias(ids_col)))


def decode(
    docs: DataFrame,
    tokenizer_path: str,
    ids_col: str = "token_ids",
    text_col: str = "decoded",
) -> DataFrame:
    """Add a column of decoded text, including special tokens. Null ids decode to an empty string.

    Out-of-vocabulary ids are skipped, malformed UTF-8 is replaced with U+FFFD, and end-of-word
    markers, if the vocabulary uses them, become spaces.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def decode_slice(packed: pa.Array) -> pa.Array:
        return decode_ids(_unpack_ids(packed), vocabulary.value)

    texts = stream_slices(decode_slice, _packed_ids_or_empty(ids_col), "string")
    return with_struct_fields(docs, F.struct(texts.alias(text_col)))


def round_trip(
    docs: DataFrame, tokenizer_path: str, text_col: str = "text"
) -> DataFrame:
    """Encode text to ``token_ids`` and decode it back to ``decoded`` in one Python process."""
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def round_trip_slice(texts: pa.Array) -> pa.Array:
        ids = encode_texts(texts, vocabulary.value)
        fields = [as_binary(ids), decode_ids(ids, vocabulary.value)]
        return pa.StructArray.from_arrays(fields, ["token_ids", "decoded"])

    schema = "token_ids binary, decoded string"
    return with_struct_fields(
        docs,
        stream_slices(round_trip_slice, text_or_empty(text_col), schema, BATCH_BYTES),
    )


def ids_to_array(ids_col: str = "token_ids") -> Column:
    """Convert binary token ids to an integer array for inspection or use in SQL."""

    def unpack_slice(packed: pa.Array) -> pa.Array:
        ids = _unpack_ids(packed)
        return pa.ListArray.from_arrays(
            ids.offsets.astype(np.int32), ids.values.astype(np.int32)
        )

    return stream_slices(unpack_slice, _packed_ids_or_empty(ids_col), "array<int>")


def encode_texts(texts: pa.Array, vocabulary: Vocabulary) -> Ragged:
    """Encode a batch of non-null texts to token ids."""
    pre_tokens = pre_tokenize(texts, vocabulary)
    return pre_tokens.text_ids(merge_symbols(pre_tokens.symbols, vocabulary))


def decode_ids(ids: Ragged, vocabulary: Vocabulary) -> pa.Array:
    """Decode each row of token ids to text."""
    valid_ids = _filter_ragged(ids, ids.values < len(vocabulary.spellings))
    text_bytes = as_binary(
        vocabulary.spellings.take(valid_ids.values).regroup(valid_ids.offsets)
    )
    return pa.array(
        [raw.decode(errors="replace") for raw in text_bytes.to_pylist()], pa.string()
    )


def merge_symbols(symbols: Ragged, vocabulary: Vocabulary) -> Ragged:
    """Apply all merges to each row of symbols."""
    ids = symbols.values.copy()
    lengths = symbols.lengths
    # Pad to the next larger power of two, which leaves an empty slot as a sentinel for both ends.
    widths = 1 << np.frexp(lengths)[1]
    for width in np.unique(
        widths[(lengths > 1) & (widths <= _MAX_ARRAY_WIDTH)]
    ).tolist():
        bucket = np.flatnonzero(widths == width)
        for rows in np.array_split(
            bucket, -(-len(bucket) * width // _MAX_LEAVES_PER_BATCH)
        ):
            source = concat_ranges(symbols.offsets[rows], lengths[rows])
            target = concat_ranges(np.arange(len(rows)) * width, lengths[rows])
            padded = np.full(len(rows) * width, _EMPTY, np.int32)
            padded[target] = ids[source]
            _merge_vectorized(padded, width, vocabulary)
            ids[source] = padded[target]
    if len(long_rows := np.flatnonzero(widths > _MAX_ARRAY_WIDTH)):
        pair_ranks = {pair: rank for rank, pair in enumerate(vocabulary.pairs.tolist())}
        merged_ids = vocabulary.merged_ids.tolist()
        for start, end in zip(
            symbols.offsets[long_rows], symbols.offsets[long_rows + 1]
        ):
            ids[start:end] = _merge_single_pre_token(
                ids[start:end].tolist(), pair_ranks, merged_ids
            )
    return _filter_ragged(Ragged(ids.astype(ID_TYPE), symbols.offsets), ids != _EMPTY)


class _SegmentTrees:
    """One min segment tree per row. Node 1 is the root, and node ``width + position`` is a leaf."""

    def __init__(self, ranks: np.ndarray):
        n_rows, self.width = ranks.shape
        nodes = np.empty((n_rows, 2 * self.width), np.int64)
        nodes[:, self.width :] = ranks * self.width + np.arange(self.width)
        level = self.width
        while level := level // 2:
            children = nodes[:, 2 * level : 4 * level]
            nodes[:, level : 2 * level] = np.minimum(
                children[:, ::2], children[:, 1::2]
            )
        self.nodes = nodes.ravel()

    def lowest(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the minimum rank in each row and its leftmost position."""
        roots = self.nodes[2 * self.width * rows + 1]
        return roots // self.width, roots & (self.width - 1)

    def update(
        self, rows: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        """Update one leaf in each row and propagate the minimum to the root."""
        row_offsets = 2 * self.width * rows
        node = self.width + positions
        min_keys = ranks * self.width + positions
        for _ in range(self.width.bit_length() - 1):
            indices = row_offsets + node
            self.nodes[indices] = min_keys
            min_keys = np.minimum(min_keys, self.nodes[indices ^ 1])
            node = node >> 1
        self.nodes[row_offsets + 1] = min_keys


def _merge_vectorized(ids: np.ndarray, width: int, vocabulary: Vocabulary) -> None:
    """Apply merges in place to each row of ``width`` ids, setting freed slots to ``_EMPTY``."""
    rows = np.arange(len(ids) // width)
    next_pos = np.tile(np.roll(np.arange(width), -1), len(rows))
    prev_pos = np.tile(np.roll(np.arange(width), 1), len(rows))
    trees = _SegmentTrees(vocabulary.ranks(ids, np.roll(ids, -1)).reshape(-1, width))
    while True:
        rank, left = trees.lowest(rows)
        if not (can_merge := rank != NO_MERGE).any():
            return
        rows = rows[can_merge]
        left = left[can_merge]
        merged = vocabulary.merged_ids[rank[can_merge]]
        row_offsets = rows * width
        before = prev_pos[row_offsets + left]
        right = next_pos[row_offsets + left]
        after = next_pos[row_offsets + right]
        ids[row_offsets + left], ids[row_offsets + right] = merged, _EMPTY
        next_pos[row_offsets + left], prev_pos[row_offsets + after] = after, left
        trees.update(rows, right, NO_MERGE)
        trees.update(rows, left, vocabulary.ranks(merged, ids[row_offsets + after]))
        trees.update(rows, before, vocabulary.ranks(ids[row_offsets + before], merged))


def _merge_single_pre_token(
    symbols: list[int], pair_ranks: dict[int, int], merged_ids: list[int]
) -> list[int]:
    """Apply merges to one pre-token of any length, setting freed slots to ``_EMPTY``."""
    width = 1 << len(symbols).bit_length()
    ids = symbols + [_EMPTY] * (width - len(symbols))
    next_pos = [*range(1, width), 0]
    prev_pos = [width - 1, *range(width - 1)]
    tree = [NO_MERGE * width] * (2 * width)

    def update_leaf(position: int) -> None:
        pair = ids[position] << 32 | ids[next_pos[position]]
        node = width + position
        min_key = pair_ranks.get(pair, NO_MERGE) * width + position
        while node and tree[node] != min_key:
            tree[node] = min_key
            min_key = min(min_key, tree[node ^ 1])
            node = node >> 1

    for position in range(len(symbols)):
        update_leaf(position)
    while tree[1] < NO_MERGE * width:
        rank, left = divmod(tree[1], width)
        right = next_pos[left]
        ids[left], ids[right] = merged_ids[rank], _EMPTY
        next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
        for position in (right, left, prev_pos[left]):
            update_leaf(position)
    return ids[: len(symbols)]


def _filter_ragged(rows: Ragged, mask: np.ndarray) -> Ragged:
    return Ragged.from_lengths(rows.values[mask], Ragged(mask, rows.offsets).sums())


def _packed_ids_or_empty(ids_col: str) -> Column:
    return F.coalesce(column(ids_col), F.lit(b""))


def _unpack_ids(packed: pa.Array) -> Ragged:
    raw = as_ragged_bytes(packed)
    if (raw.offsets % ID_TYPE.itemsize).any():
        raise ValueError("token ids take four bytes each")
    return Ragged(raw.values.view(ID_TYPE), raw.offsets // ID_TYPE.itemsize)
