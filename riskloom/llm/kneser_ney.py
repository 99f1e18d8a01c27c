"""Interpolated Kneser-Ney language models for several text classes, fitted together in Spark.

Each class has a word bigram model. It backs off to a character-level spelling model conditioned on
the word's prefix, which in turn backs off to character trigram counts shared by all classes. As a
result, rarely seen expressions are equally likely in every class, and an unseen form of a known
word inherits the likelihood of its stem.

All counts are continuation counts: the number of distinct contexts in which an n-gram occurs.
Duplicate documents, shared passages and repeated filler words are therefore counted once.
"""

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.llm.ragged import Ragged, slice_by_size, lengths_to_offsets
from riskloom.llm.sharing import MAX_SHARED_BYTES
from riskloom.llm.texts import SLICE_BYTES, split_words
from riskloom.sources.workspace import checkpoint

SPELLING_ORDER = 12
SHARED_DISCOUNT = 0.75

# Shared n-gram orders in ascending order, followed by the per-class levels.
_SHARED_LEVELS = (1, 2, 3)
_SPELLING, _WORDS = SPELLING_ORDER, 0
_CHARACTER_LEVELS = (*_SHARED_LEVELS, _SPELLING)
_TRIGRAM_SCHEMA = "first long, context long, gram long, word string, classes long"
_ALPHABET_SIZE = 256
_MIN_LOG_PROB = -300
_HASH_MULTIPLIER = np.int64(-0x61C8864680B583EB)
_IS_SEPARATOR = (np.arange(256) < 128) & ~np.isin(
    np.arange(256), list((string.ascii_letters + string.digits).encode())
)


@dataclass(frozen=True)
class Level:
    """Tables for one n-gram order, with a column per class and a final row for unseen keys."""

    grams: pd.Index
    discounted: np.ndarray
    contexts: pd.Index
    totals: np.ndarray
    freed: np.ndarray

    def interpolate(
        self, contexts: np.ndarray, grams: np.ndarray, lower_order_probs: np.ndarray
    ) -> np.ndarray:
        """Interpolate discounted counts with lower-order probabilities weighted by backoff mass."""
        context_idx = self.contexts.get_indexer(contexts)
        gram_idx = self.grams.get_indexer(grams)
        backoff = self.freed.take(context_idx, axis=0) * lower_order_probs
        return (self.discounted.take(gram_idx, axis=0) + backoff) / self.totals.take(
            context_idx, axis=0
        )

    def select(self, classes: Sequence[int]) -> "Level":
        discounted, totals, backoff_mass = (
            table.take(classes, axis=1)
            for table in (self.discounted, self.totals, self.freed)
        )
        return Level(self.grams, discounted, self.contexts, totals, backoff_mass)


@dataclass(frozen=True)
class ClassModels:
    """Per-class word and spelling levels, and the shared levels they back off to."""

    words: Level
    spelling: Level
    shared: tuple[Level, ...]

    def select(self, classes: Sequence[int]) -> "ClassModels":
        return ClassModels(
            self.words.select(classes), self.spelling.select(classes), self.shared
        )

    def likelihoods(self, texts: pa.Array) -> Ragged:
        """Return the per-class likelihood of each word in each text.

        Likelihoods of very long words are scaled up equally across classes to avoid underflow.
        """
        word_ids, words = _tokenize_words(texts)
        log_probs = self.spelling_log_likelihoods(words)
        log_probs -= np.minimum(log_probs.max(axis=1, keepdims=True) - _MIN_LOG_PROB, 0)
        keys = Ragged(_hash_words(words)[word_ids.values], word_ids.offsets)
        contexts = _lag_keys(keys)
        spelling_probs = np.exp(log_probs.clip(min=2 * _MIN_LOG_PROB)).take(
            word_ids.values, axis=0
        )
        bigram_probs = self.words.interpolate(
            contexts, _extend_hash(contexts, keys.values), spelling_probs
        )
        return Ragged(bigram_probs, keys.offsets)

    def spelling_log_likelihoods(self, words: list[str]) -> np.ndarray:
        """Return each word's character-level log-likelihood per class, including its terminator."""
        characters = _to_code_points(words)
        grams = _hash_char_ngrams(characters)
        likelihoods = np.full((len(characters.values), 1), 1 / _ALPHABET_SIZE)
        for order, level in zip(_CHARACTER_LEVELS, (*self.shared, self.spelling)):
            likelihoods = level.interpolate(*grams[order], likelihoods)
        return np.add.reduceat(np.log(likelihoods), characters.offsets[:-1])


def fit_class_models(
    samples: DataFrame, n_classes: int, discount: float
) -> ClassModels:
    """Fit models on ``(text, classes)`` rows, where bit ``k`` of ``classes`` marks class ``k``.

    Only counts above the discount affect a likelihood, so only those are collected. Raises
    ``ValueError`` if the models exceed ``MAX_SHARED_BYTES``.
    """
    count_cols = [f"n{k}" for k in range(n_classes)]
    count_aggs = [
        F.sum(F.getbit("classes", F.lit(k))).alias(name)
        for k, name in enumerate(count_cols)
    ]
    class_mask = F.bit_or("classes").alias("classes")
    bigram_cols = ("context", "gram", "word")
    trigrams = (
        samples.mapInArrow(_extract_word_trigrams, _TRIGRAM_SCHEMA)
        .groupBy("first", *bigram_cols)
        .agg(class_mask)
    )
    bigrams = checkpoint(trigrams.groupBy(*bigram_cols).agg(class_mask, *count_aggs))
    words = bigrams.groupBy("word").agg(*count_aggs)

    word_counts = bigrams.select(
        F.lit(_WORDS).alias("level"), "context", "gram", *count_cols
    )
    ngram_counts = reduce(
        DataFrame.union, _count_char_ngrams(words, count_cols), word_counts
    )
    discounts = F.when(F.col("level").isin(*_SHARED_LEVELS), SHARED_DISCOUNT).otherwise(
        discount
    )
    levels = _collect_levels(ngram_counts, count_cols, discounts)
    shared = tuple(levels[order].select([0]) for order in _SHARED_LEVELS)
    return ClassModels(levels[_WORDS], levels[_SPELLING], shared)


def _count_char_ngrams(
    words: DataFrame, count_cols: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield ``(level, context, gram, *counts)`` for the spelling level, then each shared order."""
    keys = [
        f"{prefix}{order}"
        for order in _CHARACTER_LEVELS
        for prefix in ("context", "gram")
    ]
    exploded = words.mapInArrow(
        _explode_char_ngrams, ", ".join(f"{c} long" for c in (*keys, *count_cols))
    )
    grams = checkpoint(
        exploded.groupBy(keys).agg(*(F.sum(c).alias(c) for c in count_cols))
    )
    yield grams.select(F.lit(_SPELLING), *keys[-2:], *count_cols)
    for order in reversed(_SHARED_LEVELS):
        keys = keys[:-2]
        grams = grams.groupBy(keys).count()
        yield grams.select(F.lit(order), *keys[-2:], *["count"] * len(count_cols))


def _collect_levels(
    ngram_counts: DataFrame, count_cols: Sequence[str], discount: Column
) -> dict[int, Level]:
    above_discount = F.greatest(*count_cols, F.lit(0)) > discount
    discounted = F.array(
        *(F.greatest(F.col(c) - discount, F.lit(0)) for c in count_cols)
    )
    grams = ngram_counts.where(above_discount).select(
        "level", F.lit(False), "gram", discounted
    )
    sums = F.array(
        *map(F.sum, count_cols), *(F.sum(F.least(c, discount)) for c in count_cols)
    )
    by_context = ngram_counts.groupBy("level", "context")
    contexts = by_context.agg(sums.alias("sums"), F.max(above_discount).alias("any"))
    combined = grams.union(
        contexts.where("any").select("level", F.lit(True), "context", "sums")
    )
    entries = combined.toDF("level", "is_context", "key", "values")
    entries = checkpoint(
        entries.withColumn("values", F.col("values").cast("array<float>"))
    )
    if (
        entries.selectExpr("sum(8 + 4 * size(values))").first()[0] or 0
    ) > MAX_SHARED_BYTES:
        raise ValueError(
            f"the models exceed {MAX_SHARED_BYTES} bytes; fit them on fewer texts"
        )
    table = entries.toArrow()

    def build_lookup(
        order: int, is_context: bool, width: int
    ) -> tuple[pd.Index, np.ndarray]:
        rows = table.filter(
            (pc.field("level") == order) & (pc.field("is_context") == is_context)
        )
        values = pc.list_flatten(rows["values"]).to_numpy().reshape(-1, width)
        return pd.Index(rows["key"].to_numpy()), np.pad(values, ((0, 1), (0, 0)))

    levels = {}
    for order in (_WORDS, _SPELLING, *_SHARED_LEVELS):
        context_keys, values = build_lookup(order, True, 2 * len(count_cols))
        totals, backoff_mass = np.hsplit(values, 2)
        # A context unseen in a class backs off entirely to the lower order.
        totals, backoff_mass = totals + (totals == 0), backoff_mass + (totals == 0)
        levels[order] = Level(
            *build_lookup(order, False, len(count_cols)),
            context_keys,
            totals,
            backoff_mass,
        )
    return levels


def _extract_word_trigrams(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slice_by_size(
            pc.binary_length(batch["text"]).to_numpy(), SLICE_BYTES
        ):
            word_ids, words = _tokenize_words(batch["text"][row_slice])
            keys = Ragged(_hash_words(words)[word_ids.values], word_ids.offsets)
            contexts = _lag_keys(keys)
            yield pa.record_batch(
                {
                    "first": _lag_keys(Ragged(contexts, keys.offsets)),
                    "context": contexts,
                    "gram": _extend_hash(contexts, keys.values),
                    "word": pa.array(words, pa.string()).take(word_ids.values),
                    "classes": batch["classes"][row_slice].take(word_ids.owners()),
                }
            )


def _explode_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        characters = _to_code_points(batch["word"].to_pylist())
        keys = {
            f"{prefix}{order}": values
            for order, hashes in _hash_char_ngrams(characters).items()
            for prefix, values in zip(("context", "gram"), hashes)
        }
        counts = batch.drop_columns("word").take(characters.owners())
        yield pa.record_batch(keys | dict(zip(counts.schema.names, counts.columns)))


def _tokenize_words(texts: pa.Array) -> tuple[Ragged, list[str]]:
    """Split texts into lowercase alphanumeric words, returning word ids and their vocabulary."""
    word_ids, words = split_words(pc.utf8_lower(texts), _IS_SEPARATOR)
    return word_ids, pc.replace_substring_regex(words, r"[\pP\pZ\pC]+", "").to_pylist()


def _hash_words(words: list[str]) -> np.ndarray:
    digests = (xxhash.xxh3_64_intdigest(word.encode()) for word in words)
    return np.fromiter(digests, np.uint64, len(words)).view(np.int64)


def _to_code_points(words: list[str]) -> Ragged:
    """Return the code points of each word, with a trailing space as the terminator."""
    code_points = np.frombuffer(" ".join([*words, ""]).encode("utf-32-le"), "<u4")
    return Ragged(
        code_points.astype(np.int64),
        lengths_to_offsets([len(word) + 1 for word in words]),
    )


def _hash_char_ngrams(characters: Ragged) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return each character's within-word context hash and n-gram hash, keyed by order."""
    hashes_by_order = {}
    contexts = np.zeros_like(characters.values)
    for order in range(1, SPELLING_ORDER + 1):
        grams = _extend_hash(contexts, characters.values)
        if order in _CHARACTER_LEVELS:
            hashes_by_order[order] = contexts, grams
        contexts = _lag_keys(Ragged(grams, characters.offsets))
    return hashes_by_order


def _lag_keys(keys: Ragged) -> np.ndarray:
    """Return the previous key at each position, using 1 as the start-of-row sentinel."""
    shifted = np.concatenate([[1], keys.values])
    shifted[keys.offsets] = 1
    return shifted[:-1]


def _extend_hash(contexts: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    return contexts * _HASH_MULTIPLIER + symbols
