"""Tests that lookup-table scoring matches tree traversal for trees with few distinct splits."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.models import scoring
from riskloom.models.trees import Node, Tree
from tests import plain_trees

SPLITS = [
    Node("a", 0.5, None, True),
    Node("kind", None, ("x",), True),
    Node("a", 1.5, None, False),
]
ROWS = [
    {"a": a, "kind": kind} for a in (None, 0.0, 1.0, 2.0) for kind in (None, "x", "y")
]


@pytest.fixture
def tree():
    nodes = [Node(leaf_value=n * n / 7, cover=n) for n in range(15)]
    for n in reversed(range(7)):
        left, right = 2 * n + 1, 2 * n + 2
        split = SPLITS[(n + 1).bit_length() - 1]
        cover = nodes[left].cover + nodes[right].cover
        nodes[n] = split._replace(left_node=left, right_node=right, cover=cover)
    return Tree(1, nodes)


@pytest.fixture
def router():
    return scoring.BatchSplitEvaluator(
        ["a", "kind"], pa.array(ROWS).flatten(), len(ROWS)
    )


def test_symmetric_tree_is_scored_from_single_lookup_table(tree, router):
    lookup = scoring.tabulated(tree)
    assert lookup.splits == SPLITS
    assert np.array_equal(
        router.margins([lookup]), [plain_trees.margin([tree], r) for r in ROWS]
    )
