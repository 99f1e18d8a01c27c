"""Exact BPE token counts, computed without materializing per-document token ids.

The distinct pre-tokens of a batch are stored in one ragged array. In each iteration, every
pre-token merges all occurrences of its lowest-ranked pair. Pre-tokens with no merges left are
removed from the array, and their remaining symbols are their final tokens.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.pre_tokens import BATCH_BYTES, pre_tokenize
from riskloom.llm.ragged import Ragged, slice_by_size, lengths_to_offsets
from riskloom.llm.texts import map_slices, text_or_empty, with_struct_fields
from riskloom.llm.vocabulary import NO_MERGE, Vocabulary, broadcast_vocabulary

_MAX_SYMBOLS_PER_BATCH = 2**17


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    text_col: str = "text",
    count_col: str = "n_tokens",
) -> DataFrame:
    """Add a column with the token count of each full text, or 0 if it is null or empty.

    BOS and EOS tokens are not added. A special token's string in the text counts as one token.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def count_slice(texts: pa.Array) -> pa.Array:
        return pa.array(count_batch_tokens(texts, vocabulary.value))

    counts = map_slices(count_slice, text_or_empty(text_col), "long", BATCH_BYTES)
    return with_struct_fields(docs, F.struct(counts.alias(count_col)))


def count_batch_tokens(texts: pa.Array, vocabulary: Vocabulary) -> np.ndarray:
    """Return the token count of each text in a batch of non-null texts."""
    pre_tokens = pre_tokenize(texts, vocabulary)
    symbols = pre_tokens.symbols
    counts = pre_tokens.symbols.lengths
    for chunk in slice_by_size(symbols.lengths, _MAX_SYMBOLS_PER_BATCH):
        ids = symbols.values[symbols.offsets[chunk.start] : symbols.offsets[chunk.stop]]
        counts[chunk] = count_symbols_after_merges(
            Ragged.from_lengths(ids, counts[chunk]), vocabulary
        )
    return pre_tokens.text_counts(counts)


def count_symbols_after_merges(symbols: Ragged, vocabulary: Vocabulary) -> np.ndarray:
    """Return the symbol count of each row after all BPE merges. Rows must be non-empty."""
    ids = symbols.values.copy()
    counts = symbols.lengths
    active_rows = np.arange(len(symbols))
    # ranks[i] is the merge rank of the pair starting at symbol i.
    ranks = vocabulary.ranks(ids, np.roll(ids, -1))
    while len(active_rows):
        lengths = counts[active_rows]
        offsets = lengths_to_offsets(lengths)
        ranks[offsets[1:] - 1] = NO_MERGE
        min_ranks = np.minimum.reduceat(ranks, offsets[:-1])
        target_ranks = np.repeat(min_ranks, lengths)
        keep_mask = target_ranks != NO_MERGE
        merge_idx = _drop_overlapping_pairs(
            np.flatnonzero(keep_mask & (ranks == target_ranks))
        )
        ids[merge_idx], keep_mask[merge_idx + 1] = (
            vocabulary.merged_ids[ranks[merge_idx]],
            False,
        )
        counts[active_rows] -= np.diff(np.searchsorted(merge_idx, offsets))

        keep_idx = np.flatnonzero(keep_mask)
        ids = ids[keep_idx]
        ranks = ranks[keep_idx]
        active_rows = active_rows[min_ranks != NO_MERGE]
        merge_idx = np.searchsorted(keep_idx, merge_idx)
        ranks[merge_idx - 1] = vocabulary.ranks(ids[merge_idx - 1], ids[merge_idx])
        ranks[merge_idx] = vocabulary.ranks(
            ids[merge_idx], ids.take(merge_idx + 1, mode="wrap")
        )
    return counts


def _drop_overlapping_pairs(starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs (e.g. ``aaaa``), leftmost first."""
    is_run_start = np.diff(starts, prepend=-2) > 1
    run_starts = np.maximum.accumulate(starts * is_run_start)
    return starts[(starts - run_starts) % 2 == 0]
