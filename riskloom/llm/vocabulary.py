"""Byte-level BPE vocabularies, loaded from the JSON files of the ``tokenizers`` library."""

import json
import os
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.normalizers import Normalizer
from tokenizers.pre_tokenizers import PreTokenizer

from riskloom.llm.ragged import Ragged
from riskloom.llm.sharing import broadcast_or_raise

NO_MERGE = 2**31 - 1

# The only supported alternative to plain byte-level pre-tokenization: these normalizers, followed
# by the split pattern below.
_FOLDING_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_UNSUPPORTED_MODEL_OPTIONS = ("dropout", "continuing_subword_prefix", "ignore_merges")
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")

# Byte-level BPE maps printable bytes to themselves and the rest to code points starting at U+0100.
_UNPRINTABLE = [
    byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
]
_UNICODE_TO_BYTE = dict(enumerate(_UNPRINTABLE, 256))
_BYTE_TO_UNICODE = {byte: code_point for code_point, byte in _UNICODE_TO_BYTE.items()}


@dataclass(frozen=True)
class Vocabulary:
    """Lookup tables for encoding and decoding. ``pairs`` and ``merged_ids`` are ordered by rank."""

    byte_ids: np.ndarray
    last_byte_ids: np.ndarray
    pairs: pd.Index
    merged_ids: np.ndarray
    spellings: Ragged
    special_ids: dict[str, int]
    normalizer: Normalizer | None
    pre_tokenizer: PreTokenizer

    @property
    def folds(self) -> bool:
        """Whether the tokenizer lowercases text and drops whitespace."""
        return self.normalizer is not None

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of ids, or ``NO_MERGE`` if it has none."""
        # get_indexer returns -1 (all bits set) for a missing pair, so the mask yields NO_MERGE.
        return self.pairs.get_indexer(left.astype(np.int64) << 32 | right) & NO_MERGE

    def pre_tokens(self, text: str) -> list[bytes]:
        """Split text into pre-tokens using the Unicode tables of the ``tokenizers`` library."""
        normalized = self.normalizer.normalize_str(text) if self.folds else text
        return [
            _token_to_bytes(word)
            for word, _ in self.pre_tokenizer.pre_tokenize_str(normalized)
        ]


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    if not (folder := folder or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(f"pass the folder that holds {name}, or set TOKENIZER_DIR")
    return str(Path(folder) / name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Load a vocabulary on the driver and broadcast it, so executors do not need the file."""
    return broadcast_or_raise(spark, load_vocabulary(path))


def load_vocabulary(path: str) -> Vocabulary:
    """Load a tokenizer file, raising ValueError if its behavior cannot be reproduced exactly."""
    raw_json = Path(path).read_text(encoding="utf-8")
    config = json.loads(raw_json)
    if not _is_supported(config):
        raise ValueError(
            f"{path} is not byte-level BPE with a supported way of splitting"
        )
    model = config["model"]
    tokenizer = Tokenizer.from_str(raw_json)
    ids = model["vocab"]
    word_suffix = model.get("end_of_word_suffix") or ""
    merges = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    triples = np.array(
        [(ids[a], ids[b], ids[a + b]) for a, b in merges], np.int64
    ).reshape(-1, 3)
    special_ids = {token["content"]: token["id"] for token in config["added_tokens"]}

    token_bytes = [b""] * (max(*ids.values(), *special_ids.values()) + 1)
    for token, token_id in ids.items():
        ends_word = bool(word_suffix) and token.endswith(word_suffix)
        token_bytes[token_id] = (
            _token_to_bytes(token.removesuffix(word_suffix)) + b" " * ends_word
        )
    for token, token_id in special_ids.items():
        token_bytes[token_id] = token.encode()

    ranks = np.arange(len(triples))
    creation_ranks = np.full(len(token_bytes), -1)
    np.maximum.at(creation_ranks, triples[:, 2], ranks)
    if (creation_ranks[triples[:, :2]] >= ranks[:, None]).any():
        raise ValueError(f"{path} ranks a merge before one that makes a part of it")

    alphabet = [chr(_BYTE_TO_UNICODE.get(byte, byte)) for byte in range(256)]
    return Vocabulary(
        byte_ids=np.array([ids[char] for char in alphabet], np.int32),
        last_byte_ids=np.array(
            [ids[char + word_suffix] for char in alphabet], np.int32
        ),
        pairs=pd.Index(triples[:, 0] << 32 | triples[:, 1]),
        merged_ids=triples[:, 2].astype(np.int32),
        spellings=Ragged.from_bytes(token_bytes),
        special_ids=special_ids,
        normalizer=tokenizer.normalizer,
        pre_tokenizer=tokenizer.pre_tokenizer,
    )


def _token_to_bytes(token: str) -> bytes:
    return token.translate(_UNICODE_TO_BYTE).encode("latin-1")


def _is_supported(config: dict) -> bool:
    model = config["model"]
    normalizer = config["normalizer"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    *splits, byte_level = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    if byte_level.get("use_regex", True):
        is_split_supported = not splits and normalizer is None
    else:
        steps = (normalizer or {}).get("normalizers")
        is_split_supported = splits == [_WORD_SPLIT] and steps == _FOLDING_NORMALIZERS
    return (
        is_split_supported
        and (model.get("type"), byte_level.get("type")) == ("BPE", "ByteLevel")
        and not byte_level["add_prefix_space"]
        and not any(map(model.get, _UNSUPPORTED_MODEL_OPTIONS))
        and not any(
            t.get(o) for t in config["added_tokens"] for o in _UNSUPPORTED_TOKEN_OPTIONS
        )
    )
