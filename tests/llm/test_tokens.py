"""Test encoding, decoding and token counting against the ``tokenizers`` library."""

import hashlib
import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import bpe, jobs
from riskloom.llm.ragged import Ragged
from riskloom.llm.token_counts import count_batch_tokens, count_tokens
from riskloom.llm.vocabulary import load_vocabulary
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    documents,
    generate_prose,
    read_document_texts,
    edge_case_text_strategy,
    tokenizer_paths,
)
from tests.support import collect_by_key, get_data_dir, get_physical_plan


@pytest.fixture(scope="module", params=[0, 1], ids=["bytes", "words"])
def both(request):
    path = tokenizer_paths()[request.param]
    return load_vocabulary(path), Tokenizer.from_file(path)


def encode_with_reference_tokenizer(tokenizer: Tokenizer, texts) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def assert_matches_reference_tokenizer(vocabulary_and_tokenizer, texts):
    vocabulary, tokenizer = vocabulary_and_tokenizer
    batch = pa.array([text or "" for text in texts])
    expected = encode_with_reference_tokenizer(tokenizer, texts)
    ids = bpe.encode_texts(batch, vocabulary)
    assert [row.tolist() for row in np.split(ids.values, ids.offsets[1:-1])] == expected
    assert count_batch_tokens(batch, vocabulary).tolist() == list(map(len, expected))


def test_matches_reference_on_stored_and_edge_case_texts(both):
    assert_matches_reference_tokenizer(both, read_document_texts() + EDGE_CASE_TEXTS)


@pytest.mark.parametrize("texts", [[""], ["", ""], [" "], ["<|endoftext|>"], ["a"]])
def test_matches_reference_on_minimal_batches(both, texts):
    assert_matches_reference_tokenizer(both, texts)


@settings(max_examples=150, deadline=None)
@given(st.lists(edge_case_text_strategy, min_size=1, max_size=20))
def test_matches_reference_on_generated_texts(both, texts):
    assert_matches_reference_tokenizer(both, texts)


def test_matches_reference_on_latin_characters_next_to_letters_and_whitespace(both):
    assert_matches_reference_tokenizer(
        both, [f"{c} {c}a{c}{c} a{c} \n{c}" for c in map(chr, range(0x250))]
    )


def test_matches_reference_on_very_long_words(both):
    rng = random.Random(0)
    lengths = (127, 128, 254, 255, 256, 257, 512, 20_000)
    assert_matches_reference_tokenizer(
        both, ["".join(rng.choices("aeionst", k=n)) for n in lengths] + ["z" * 30_001]
    )


def test_decoding_matches_reference_on_arbitrary_ids():
    path = tokenizer_paths()[0]
    vocabulary = load_vocabulary(path)
    tokenizer = Tokenizer.from_file(path)
    rng = np.random.default_rng(0)
    rows = [
        rng.integers(0, upper_bound, 40)
        for upper_bound in (256, 50_257, 60_000)
        for _ in range(30)
    ]
    rows += [np.arange(50_257), np.arange(0)]
    ids = Ragged.from_lengths(np.concatenate(rows), list(map(len, rows)))
    expected = [
        tokenizer.decode(row.tolist(), skip_special_tokens=False) for row in rows
    ]
    assert bpe.decode_ids(ids, vocabulary).to_pylist() == expected


def test_round_trip_in_spark_without_a_shuffle(spark):
    path = tokenizer_paths()[0]
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 1000) * 900]
    result = bpe.decode(bpe.encode(documents(spark, texts, 1), path), path)
    assert collect_column_by_id(result, "decoded") == [text or "" for text in texts]
    assert "Exchange" not in get_physical_plan(result)


def test_ids_to_array_matches_reference(spark):
    path = tokenizer_paths()[1]
    result = bpe.encode(documents(spark, EDGE_CASE_TEXTS), path).withColumn(
        "ids", bpe.ids_to_array()
    )
    assert collect_column_by_id(result, "ids") == encode_with_reference_tokenizer(
        Tokenizer.from_file(path), EDGE_CASE_TEXTS
    )


def test_handles_edge_case_dataframes(awkward_docs):
    path = tokenizer_paths()[0]

    def round_trip_and_count(docs):
        return count_tokens(bpe.decode(bpe.encode(docs, path), path), path).collect()

    rows = round_trip_and_count(awkward_docs)
    assert len(rows) == awkward_docs.count()
    for row in rows:
        assert (row.decoded, 4 * row.n_tokens) == (row.text or "", len(row.token_ids))
        assert row["odd.name"] == "mine"
    assert round_trip_and_count(awkward_docs.limit(0)) == []


def test_rejects_unsupported_pre_tokenizer(tmp_path):
    config = json.loads(Path(tokenizer_paths()[0]).read_text(encoding="utf-8"))
    (tmp_path / "other.json").write_text(
        json.dumps(config | {"pre_tokenizer": {"type": "Whitespace"}})
    )
    with pytest.raises(ValueError, match="supported"):
        load_vocabulary(str(tmp_path / "other.json"))


def test_token_jobs_match_reference(spark):
    texts = read_document_texts()
    data_dir = get_data_dir("sf0.001")
    byte_token_ids, word_token_ids = (
        encode_with_reference_tokenizer(Tokenizer.from_file(p), texts)
        for p in tokenizer_paths()
    )

    def sha256(data) -> str:
        return hashlib.sha256(data).hexdigest()

    assert collect_by_key(jobs.token_round_trip(spark, data_dir)) == {
        doc_id: (len(ids), sha256(np.array(ids, "<u4")), sha256(text.encode()))
        for doc_id, (text, ids) in enumerate(zip(texts, byte_token_ids))
    }
    assert collect_by_key(jobs.count_document_tokens(spark, data_dir)) == {
        doc_id: (len(text.encode()), len(ids), len(ids) > 2048)
        for doc_id, (text, ids) in enumerate(zip(texts, word_token_ids))
    }
