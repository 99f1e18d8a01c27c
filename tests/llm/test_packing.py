"""Test that sequence packing preserves all tokens, minimizes padding and balances steps."""

import zlib
from collections import Counter, defaultdict
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import jobs
from riskloom.llm.packing import (
    PackingSettings,
    assemble_sequences,
    balance_steps,
    fill_windows,
    pack_documents,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    read_document_texts,
    tokenizer_paths,
)
from tests.support import get_data_dir, table

SMALL_SHARDS = replace(jobs.DEFAULT_PACKING_SETTINGS, shard_bytes=150_000)


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 100), max_size=60),
    st.sampled_from([(8,), (4, 16), (4, 8, 32)]),
)
def test_packs_each_token_once_and_pads_only_last_window(lengths, tiers):
    windows = fill_windows(lengths, tiers)
    pieces = [piece for window in windows for piece in window.pieces]
    packed_tokens = [(p.document, p.start + i) for p in pieces for i in range(p.length)]
    assert sorted(packed_tokens) == [
        (doc, i) for doc, length in enumerate(lengths) for i in range(length)
    ]
    assert all(window.gap == 0 for window in windows[:-1])
    assert all(window.gap >= 0 and window.size in tiers for window in windows)


def test_long_windows_are_filled_from_shorter_tiers():
    windows = fill_windows([3, 13, 2, 2, 7, 1], (4, 8, 16))
    layout = [
        (window.size, [piece.length for piece in window.pieces]) for window in windows
    ]
    assert layout == [(16, [13, 3]), (8, [7, 1]), (4, [2, 2])]


def test_steps_balance_tokens_and_attention_cost_across_replicas():
    lengths = np.random.default_rng(0).lognormal(6.3, 1, 4000).astype(int) + 1
    windows = fill_windows(lengths.tolist(), jobs.DEFAULT_PACKING_SETTINGS.tiers)
    steps = list(balance_steps(windows, jobs.DEFAULT_PACKING_SETTINGS))
    assert sum(map(len, steps)) == len(windows)
    costs, token_counts = np.zeros(
        (2, len(steps), jobs.DEFAULT_PACKING_SETTINGS.replicas)
    )
    for i, step in enumerate(steps):
        assert len({window.size for _, window in step}) == 1
        for replica, window in step:
            costs[i, replica] += window.attention_cost
            token_counts[i, replica] += window.size
    assert (token_counts != 4096).any(axis=1).sum() <= len(
        jobs.DEFAULT_PACKING_SETTINGS.tiers
    )
    assert costs.mean(axis=1).sum() > 0.97 * costs.max(axis=1).sum()


def test_pieces_reassemble_into_documents_and_sequences(spark):
    path = tokenizer_paths()[1]
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 70_000), *read_document_texts()]
    pieces_df = pack_documents(documents(spark, texts), path, SMALL_SHARDS)
    rows = pieces_df.collect()
    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for row in sorted(rows, key=lambda row: row.start):
        assert (4 * row.start, 4 * row.length) == (
            len(by_document[row.doc_id]),
            len(row.token_ids),
        )
        by_document[row.doc_id] += row.token_ids
    for row in sorted(rows, key=lambda row: row.offset):
        assert 4 * row.offset == len(by_sequence[row.sequence_id])
        assert row.offset + row.length <= row.window
        assert 4 * row.doc_tokens == len(by_document[row.doc_id])
        by_sequence[row.sequence_id] += row.token_ids

    reference_tokenizer = Tokenizer.from_file(path)
    expected = (
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    )
    assert by_document == {
        doc_id: np.array(ids, "<u4").tobytes() for doc_id, ids in enumerate(expected)
    }
    assert by_sequence == {
        r.sequence_id: r.token_ids for r in assemble_sequences(pieces_df).collect()
    }
    assert sorted(rows) == sorted(
        pack_documents(documents(spark, texts, 7), path, SMALL_SHARDS).collect()
    )


def test_packs_all_duplicate_rows_when_they_exceed_shard_size(spark):
    docs_df = table(
        spark, [(1, generate_prose(0, 100))] * 300, "doc_id long, text string", 2
    )
    rows = pack_documents(
        docs_df,
        tokenizer_paths()[1],
        replace(jobs.DEFAULT_PACKING_SETTINGS, shard_bytes=20_000),
    ).collect()
    assert sum(row.length for row in rows) == 300 * rows[0].doc_tokens
    assert len({(row.sequence_id, row.offset) for row in rows}) == len(rows)


def test_job_padding_is_below_one_percent(spark):
    pieces = jobs.pack_corpus(spark, get_data_dir("sf0.01")).toPandas()
    sequence_lengths = pieces.groupby("sequence_id").length.sum()
    assert (
        ~sequence_lengths.isin(jobs.DEFAULT_PACKING_SETTINGS.tiers)
    ).sum() <= 1 and 4096 < 0.01 * sequence_lengths.sum()
    short_doc_pieces = pieces[pieces.doc_tokens <= 4096]
    assert (
        short_doc_pieces.length == short_doc_pieces.doc_tokens
    ).sum() > 0.85 * short_doc_pieces.doc_id.nunique()


def test_handles_edge_case_and_empty_inputs(awkward_docs):
    rows = jobs.pack_for_training(awkward_docs).collect()
    assert Counter(row.doc_id for row in rows if row.start == 0) == {
        1: 2,
        2: 2,
        None: 2,
        5: 1,
    }
    assert all(row.ids_crc32 == zlib.crc32(row.token_ids) for row in rows)
    assert jobs.pack_for_training(awkward_docs.limit(0)).collect() == []


def test_rejects_non_ascending_tiers():
    with pytest.raises(ValueError, match="ascending"):
        PackingSettings(end_id=2, tiers=(2048, 1024))
