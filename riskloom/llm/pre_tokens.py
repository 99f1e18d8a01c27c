"""Batch pre-tokenization: split texts into the units within which BPE merges apply.

Words repeat across texts, so the batch is first split into fragments at pre-token boundaries that
can be detected from ASCII bytes alone. Only the distinct fragments are split further and merged.
"""

import re
import string
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.texts import IS_SPACE, as_strings, as_ragged_bytes, matches_regex
from riskloom.llm.vocabulary import Vocabulary

# Larger batches deduplicate better, but a batch needs about 30x its size in memory.
BATCH_BYTES = 4 * 2**20

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
# Fast path: most fragments are a single Latin word, which is one already normalised pre-token.
_LATIN_WORD = r"^ ?[A-Za-zÀ-ÖØ-öø-ÿ]+$"


@dataclass(frozen=True)
class PreTokens:
    """Texts encoded as rows of fragment indices, with a pre-token range per distinct fragment."""

    texts: Ragged
    fragment_bounds: np.ndarray
    symbols: Ragged

    def text_ids(self, merged_ids: Ragged) -> Ragged:
        """Assemble each text's token ids from the token ids of its pre-tokens."""
        fragment_token_ids = merged_ids.regroup(self.fragment_bounds)
        return fragment_token_ids.take(self.texts.values).regroup(self.texts.offsets)

    def text_counts(self, counts: np.ndarray) -> np.ndarray:
        """Compute each text's token count from the token counts of its pre-tokens."""
        fragment_token_counts = Ragged(counts, self.fragment_bounds).sums()
        return Ragged(
            fragment_token_counts[self.texts.values], self.texts.offsets
        ).sums()


def pre_tokenize(texts: pa.Array, vocabulary: Vocabulary) -> PreTokens:
    """Split non-null texts into pre-tokens, with one symbol per byte or per special token."""
    text_bytes = as_ragged_bytes(texts)
    boundaries = _find_fragment_boundaries(
        text_bytes, _find_special_token_spans(text_bytes, vocabulary)
    )
    encoded = as_strings(Ragged(text_bytes.values, boundaries)).dictionary_encode()
    fragments = encoded.dictionary
    special_tokens = pa.array(list(vocabulary.special_ids), pa.string())
    is_special = pc.is_in(fragments, special_tokens).to_numpy(zero_copy_only=False)
    is_word = matches_regex(fragments, _LATIN_WORD) & ~is_special
    is_mixed = ~is_word & ~is_special

    special_ids = [
        vocabulary.special_ids[token]
        for token in fragments.filter(is_special).to_pylist()
    ]
    words = fragments.filter(is_word)
    if vocabulary.folds:
        words = pc.utf8_lower(pc.ascii_ltrim(words, " "))
    mixed_pre_tokens = [
        vocabulary.pre_tokens(text) for text in fragments.filter(is_mixed).to_pylist()
    ]
    pre_token_bytes = Ragged.stack(
        [
            as_ragged_bytes(words),
            Ragged.from_bytes([t for tokens in mixed_pre_tokens for t in tokens]),
        ]
    )
    ids = vocabulary.byte_ids[pre_token_bytes.values]
    last_positions = pre_token_bytes.offsets[1:] - 1
    ids[last_positions] = vocabulary.last_byte_ids[
        pre_token_bytes.values[last_positions]
    ]

    order = np.concatenate(
        [np.flatnonzero(mask) for mask in (is_special, is_word, is_mixed)]
    )
    fragment_indices = np.argsort(order)[encoded.indices.to_numpy()]
    special_symbols = Ragged(
        np.array(special_ids, np.int32), np.arange(len(special_ids) + 1)
    )
    return PreTokens(
        texts=Ragged(fragment_indices, np.searchsorted(boundaries, text_bytes.offsets)),
        fragment_bounds=lengths_to_offsets(
            [1] * (len(special_ids) + len(words)) + list(map(len, mixed_pre_tokens))
        ),
        symbols=Ragged.stack([special_symbols, Ragged(ids, pre_token_bytes.offsets)]),
    )


def _find_special_token_spans(
    text_bytes: Ragged, vocabulary: Vocabulary
) -> list[tuple[int, int]]:
    longest_first = sorted(
        (t.encode() for t in vocabulary.special_ids), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
    text_ranges = pairwise(text_bytes.offsets.tolist())
    return [
        match.span()
        for start, end in text_ranges
        for match in pattern.finditer(text_bytes.values, start, end)
    ]


def _find_fragment_boundaries(
    text_bytes: Ragged, special_spans: list[tuple[int, int]]
) -> np.ndarray:
    """Return byte offsets where the text on either side can be pre-tokenized independently."""
    data = text_bytes.values
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_bytes.offsets] = True
    is_boundary[[offset for span in special_spans for offset in span]] = True
    is_space = IS_SPACE[data]
    is_letter = _IS_LETTER[data]
    is_visible = (data > 32) & (data < 127)
    # A whitespace run's last byte joins the next word if it is a space; otherwise it is a fragment.
    ends_whitespace_run = is_space[:-1] & is_visible[1:] & ~is_boundary[1:-1]
    is_boundary[:-2] |= ends_whitespace_run
    is_boundary[1:-1] |= ends_whitespace_run & (data[:-1] != ord(" "))
    is_boundary[1:-1] |= is_visible[:-1] & is_space[1:]
    is_boundary[1:-1] |= is_letter[:-1] & is_visible[1:] & ~is_letter[1:]
    for start, end in special_spans:
        is_boundary[start + 1 : end] = False
    return np.flatnonzero(is_boundary)
