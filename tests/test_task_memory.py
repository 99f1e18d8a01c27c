"""Tests that task memory usage stays bounded regardless of batch count or model size."""

import gc
import tracemalloc
import weakref

import numpy as np
import pyarrow as pa

from riskloom.models.scoring import BatchSplitEvaluator
from riskloom.models.trees import Node, Tree
from riskloom.operators import auc_series


def stump(threshold):
    leaves = [Node(leaf_value=0.0), Node(leaf_value=1.0)]
    return Tree(1, [Node("a", float(threshold), None, True, 1, 2), *leaves])


def test_scored_batch_is_freed_without_cyclic_gc():
    evaluator = BatchSplitEvaluator(["a"], [pa.array([1.0])], 1)
    evaluator_ref = weakref.ref(evaluator)
    gc.disable()
    try:
        evaluator.margins([stump(0)])
        del evaluator
        assert evaluator_ref() is None
    finally:
        gc.enable()


def test_memory_is_bounded_with_thousands_of_distinct_splits():
    values = np.arange(20_000.0)
    trees = list(map(stump, range(2_000)))
    evaluator = BatchSplitEvaluator(["a"], [pa.array(values)], len(values))
    tracemalloc.start()
    try:
        margins = evaluator.margins(trees)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert np.array_equal(margins, values.clip(max=2_000))
    assert peak_bytes < 16 * 2**20


def test_learning_curve_score_counts_are_emitted_in_small_batches():
    scores = np.arange(40_000.0)
    labels = np.arange(40_000) % 2

    def generate_score_series(batch):
        return ((series, scores, labels) for series in range(64))

    batch_bytes = [
        batch.nbytes
        for batch in auc_series._emit_score_counts(generate_score_series, {}, [None])
    ]
    assert sum(batch_bytes) >= 64 * 40_000 * 16
    assert max(batch_bytes) < 2 * 2**20
