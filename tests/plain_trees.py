"""Naive row-by-row reference implementations of tree scoring and Shapley values."""

import math
from collections import Counter
from functools import cache
from itertools import combinations


def goes_left(node, value):
    if value is None:
        return node.missing_left
    return (
        value in node.left_levels if node.threshold is None else value <= node.threshold
    )


def compute_coalition_value(nodes, row, coalition, index=0):
    node = nodes[index]
    if node.is_leaf:
        return node.leaf_value
    children = (node.left_node, node.right_node)
    if node.feature in coalition:
        return compute_coalition_value(
            nodes, row, coalition, children[not goes_left(node, row[node.feature])]
        )
    return sum(
        nodes[c].cover / node.cover * compute_coalition_value(nodes, row, coalition, c)
        for c in children
    )


def margin(trees, row):
    return sum(compute_coalition_value(tree.nodes, row, row) for tree in trees)


def probability(ensemble, row):
    return sum(1 / (1 + math.exp(-margin(t, row))) for t in ensemble.values()) / len(
        ensemble
    )


def compute_reference_shapley_values(ensemble, row):
    """Compute exact Shapley values by enumerating every feature coalition of each tree."""
    values = Counter()
    for tree in (tree for trees in ensemble.values() for tree in trees):
        features = {node.feature for node in tree.nodes} - {None}
        coalition_value = cache(
            lambda coalition, nodes=tree.nodes: compute_coalition_value(
                nodes, row, coalition
            )
        )
        for feature in features:
            for size in range(len(features)):
                weight = 1 / (
                    len(features) * math.comb(len(features) - 1, size) * len(ensemble)
                )
                for subset in map(frozenset, combinations(features - {feature}, size)):
                    values[feature] += weight * (
                        coalition_value(subset | {feature}) - coalition_value(subset)
                    )
    return values
