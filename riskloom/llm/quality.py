"""Quality filtering: remove low-quality lines, then filter documents by the fraction removed.

A page with a menu and a cookie notice keeps its article; a page of mostly such lines is dropped.
Each document is evaluated independently, so no shuffle is needed.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.ragged import Ragged, lengths_to_offsets
from riskloom.llm.texts import (
    column,
    matches_regex,
    split_words,
    stream_slices,
    text_or_empty,
    with_struct_fields,
)

# Patterns for symbols that are rare in prose, sentence punctuation, and menu item separators.
SYMBOL = r"[#*$%&|<>]"
SENTENCE_PUNCTUATION = r"[.!?:;,…。！？，؟।]"
DIVIDER = r"^(\|+|>+|[»›•·▸/])$"

# Link and button labels, matched only when they make up the whole line.
NAVIGATION_LABELS = (
    "home",
    "menu",
    "search",
    "log ?in",
    "sign (in|up)",
    "contact( us)?",
    "about us",
    "(next|previous) page",
    "read more",
    "back to top",
    "skip to (main )?content",
)

# Common phrases in legal notices, consent banners and placeholder text.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "alle rechte vorbehalten",
    "tous droits réservés",
    "todos los derechos reservados",
    "privacy policy",
    "terms of (use|service)",
    "cookie policy",
    "uses? cookies",
    "enable javascript",
    "subscribe to our newsletter",
    "lorem ipsum",
)

_HASH_MULTIPLIER = 6364136223846793005
_ASSESSMENT_SCHEMA = """n_words long, word_chars long, n_symbols long, n_dup_lines long,
    n_repeat_words long, base_failed boolean, n_navigation_lines long, n_punctuation_lines long,
    n_boilerplate_lines long, lost_share double, kept boolean, cleaned_text string"""


@dataclass(frozen=True)
class QualityRules:
    """Document-level thresholds, followed by line-level thresholds."""

    min_words: int = 20
    repeat_window: int = 8
    max_repeat_percent: int = 30
    max_lost_share: float = 0.5

    max_divider_share: float = 0.2
    max_symbol_share: float = 0.1
    max_shouted_share: float = 0.25
    max_fragment_words: int = 9
    max_notice_words: int = 30
    min_copied_words: int = 5
    max_stutter_share: float = 0.5


def assess_quality(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics, ``cleaned_text`` and a ``kept`` flag to each document.

    Words are split on ASCII whitespace and lines on line feeds. These metrics use the raw text:
    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
    duplicates of an earlier line) and ``n_repeat_words`` (words covered by a repeated n-gram).
    ``base_failed`` flags too few words (including null or empty text) or too much repetition.

    A line is removed by the first of these rules that it fails, and counted in ``n_<rule>_lines``:

    - navigation: a delimited list of menu items, or a standalone link label;
    - punctuation: a short unpunctuated line, or excessive symbols or ``!!`` and ``??``;
    - boilerplate: a short standard notice, a duplicate line, or consecutive repeated words.

    Blank lines are preserved. ``lost_share`` is the fraction of ``word_chars`` removed. A document
    is kept unless it fails the base rules or ``lost_share`` exceeds ``max_lost_share``.
    """
    return with_struct_fields(
        docs,
        stream_slices(
            partial(_assess_batch, rules), text_or_empty(text_col), _ASSESSMENT_SCHEMA
        ),
    )


def clean_documents(
    docs: DataFrame, text_col: str = "text", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass ``assess_quality``, with the input columns and cleaned text."""
    nested_df = docs.select(F.struct("*").alias("row"), column(text_col).alias("text"))
    passed_df = assess_quality(nested_df, "text", rules).where("kept")
    cleaned_text = F.col("cleaned_text")
    row = F.col("row")
    return passed_df.select(
        *(
            (cleaned_text if c.lower() == text_col.lower() else row[c]).alias(c)
            for c in docs.columns
        )
    )


class _Lines:
    """Flattened lines of a batch of texts. Word metrics are computed once per distinct word."""

    def __init__(self, texts: pa.Array):
        lines_by_text = pc.split_pattern(texts, "\n")
        self.texts = lines_by_text.flatten()
        self.bounds = lines_by_text.offsets.to_numpy()
        self.words, self.spellings = split_words(self.texts)
        self.n_words = self.words.lengths
        self.n_chars = self.total(pc.utf8_length(self.spellings).to_numpy())
        self.n_symbols = self.total(
            pc.count_substring_regex(self.spellings, SYMBOL).to_numpy()
        )
        self.is_copy = self._copies() & (self.n_words > 0)

    def total(self, word_metric: np.ndarray) -> np.ndarray:
        """Sum a metric over each line's words, given its value for each distinct word."""
        return Ragged(word_metric[self.words.values], self.words.offsets).sums()

    def count(self, pattern: str) -> np.ndarray:
        """Count the words in each line that contain a match for ``pattern``."""
        return self.total(matches_regex(self.spellings, pattern))

    def per_text(self, line_metric: np.ndarray) -> np.ndarray:
        return Ragged(line_metric, self.bounds).sums()

    def stutters(self) -> np.ndarray:
        """Count the words in each line that repeat the previous word."""
        is_repeat = np.zeros(len(self.words.values) + 1, bool)
        is_repeat[1:-1] = self.words.values[1:] == self.words.values[:-1]
        is_repeat[self.words.offsets] = False
        return Ragged(is_repeat[:-1], self.words.offsets).sums()

    def rejoin(self, keep_mask: np.ndarray) -> pa.Array:
        """Rebuild each text from the lines selected by ``keep_mask``."""
        offsets = pa.array(lengths_to_offsets(self.per_text(keep_mask)), pa.int32())
        lines = self.texts.filter(keep_mask).cast(pa.string())
        return pc.binary_join(pa.ListArray.from_arrays(offsets, lines), "\n")

    def _copies(self) -> np.ndarray:
        line_ids = Ragged(
            self.texts.dictionary_encode().indices.to_numpy(), self.bounds
        )
        _, first_indices = np.unique(
            line_ids.owners() << 32 | line_ids.values, return_index=True
        )
        return np.bincount(first_indices, minlength=len(self.texts)) == 0


def _is_navigation(lines: _Lines, rules: QualityRules) -> np.ndarray:
    n_dividers = lines.count(DIVIDER)
    is_menu = (n_dividers >= 2) & (n_dividers > rules.max_divider_share * lines.n_words)
    label_pattern = rf"(?i)^[^\pL\pN]*({'|'.join(NAVIGATION_LABELS)})[^\pL\pN]*$"
    return is_menu | matches_regex(lines.texts, label_pattern)


def _is_badly_punctuated(lines: _Lines, rules: QualityRules) -> np.ndarray:
    is_fragment = (lines.n_words <= rules.max_fragment_words) & ~matches_regex(
        lines.texts, SENTENCE_PUNCTUATION
    )
    has_excess_punctuation = (
        lines.count("[!?]{2}") > rules.max_shouted_share * lines.n_words
    )
    return (
        is_fragment
        | has_excess_punctuation
        | (lines.n_symbols > rules.max_symbol_share * lines.n_chars)
    )


def _is_boilerplate(lines: _Lines, rules: QualityRules) -> np.ndarray:
    has_phrase = matches_regex(lines.texts, f"(?i){'|'.join(BOILERPLATE_PHRASES)}")
    is_notice = has_phrase & (lines.n_words <= rules.max_notice_words)
    is_duplicate = lines.is_copy & (lines.n_words >= rules.min_copied_words)
    return (
        is_notice
        | is_duplicate
        | (lines.stutters() > rules.max_stutter_share * lines.n_words)
    )


_LINE_RULES = {
    "navigation": _is_navigation,
    "punctuation": _is_badly_punctuated,
    "boilerplate": _is_boilerplate,
}


def _assess_batch(rules: QualityRules, texts: pa.Array) -> pa.Array:
    lines = _Lines(texts)
    n_words = lines.per_text(lines.n_words)
    word_chars = lines.per_text(lines.n_chars)
    n_repeated = _count_repeated_ngram_words(
        lines.words.regroup(lines.bounds), rules.repeat_window
    )
    is_repetitive = 100 * n_repeated > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    fields = {
        "n_words": n_words,
        "word_chars": word_chars,
        "n_symbols": lines.per_text(lines.n_symbols),
        "n_dup_lines": lines.per_text(lines.is_copy),
        "n_repeat_words": n_repeated,
        "base_failed": base_failed,
    }
    keep_mask = np.ones(len(lines.texts), bool)
    for name, rule in _LINE_RULES.items():
        fails_rule = keep_mask & (lines.n_words > 0) & rule(lines, rules)
        fields[f"n_{name}_lines"] = lines.per_text(fails_rule)
        keep_mask &= ~fails_rule
    fields["lost_share"] = lines.per_text(lines.n_chars * ~keep_mask) / np.maximum(
        word_chars, 1
    )
    fields["kept"] = ~base_failed & (fields["lost_share"] <= rules.max_lost_share)
    fields["cleaned_text"] = lines.rejoin(keep_mask)
    return pa.record_batch(fields).to_struct_array()


def _count_repeated_ngram_words(words: Ragged, ngram_size: int) -> np.ndarray:
    """Count the words in each text covered by an n-gram that repeats within that text.

    N-grams are prefiltered by hash, then compared word by word to rule out hash collisions.
    """
    if len(words.values) < ngram_size:
        return np.zeros(len(words), np.int64)
    text_indices = words.owners()
    ngrams = sliding_window_view(words.values, ngram_size)
    hashes = text_indices[: len(ngrams)]
    for word_ids in ngrams.T:
        hashes = hashes * _HASH_MULTIPLIER + word_ids
    in_same_text = text_indices[: len(ngrams)] == text_indices[ngram_size - 1 :]
    starts = np.flatnonzero(pd.Index(hashes).duplicated(keep=False) & in_same_text)
    candidates = pd.DataFrame(np.column_stack([text_indices[starts], ngrams[starts]]))
    starts = starts[candidates.duplicated(keep=False).to_numpy()]
    newly_covered = np.minimum(np.diff(starts, append=len(text_indices)), ngram_size)
    return np.bincount(text_indices[starts], newly_covered, len(words)).astype(np.int64)
