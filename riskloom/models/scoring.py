"""Batch scoring of DataFrames with gradient-boosted trees.

A SQL expression for thousands of trees would be too large to compile, so rows are scored in batches
by an Arrow UDF. Only the columns that the trees split on are transferred out of the JVM.
"""

from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.arrays import array_mean
from riskloom.functions.scalars import sigmoid
from riskloom.functions.sql import array, literal, quote_identifier, quote_identifiers
from riskloom.models.trees import MAX_DEPTH, Ensemble, Node, Tree, get_used_features
from riskloom.operators.columns import feature_columns, string_columns

PROBABILITY = "probability"
ENSEMBLE_FOLD = 0
MAX_DECISION_BYTES = 8 * 2**20


class TreeLookupTable(NamedTuple):
    """A tree's distinct splits and the leaf value for each bitmask of split outcomes."""

    splits: Sequence[Node]
    values: np.ndarray


class BatchSplitEvaluator:
    """Evaluates trees on one batch of rows, with a bounded cache of split outcomes."""

    def __init__(
        self, features: Sequence[str], columns: Sequence[pa.Array], n_rows: int
    ):
        self.n_rows = n_rows
        self._columns = dict(zip(features, columns))
        self._numbers: dict[str, np.ndarray] = {}
        self._decisions: dict[tuple, np.ndarray] = {}

    def goes_left(self, split: Node) -> np.ndarray:
        """Return a boolean mask of the rows that take the split's left branch."""
        if (rule := split.rule) not in self._decisions:
            if len(self._decisions) * self.n_rows >= MAX_DECISION_BYTES:
                self._decisions.clear()
            self._decisions[rule] = self._decide(split)
        return self._decisions[rule]

    def patterns(self, splits: Sequence[Node]) -> np.ndarray:
        """Return a bitmask per row, with bit ``i`` set if the row goes left at ``splits[i]``."""
        bitmasks = np.zeros(self.n_rows, np.uint16)
        for split in reversed(splits):
            bitmasks += bitmasks + self.goes_left(split)
        return bitmasks.astype(np.intp)

    def leaf_values(self, tree: Tree | TreeLookupTable) -> np.ndarray:
        """Return the value of the leaf that each row reaches."""
        if isinstance(tree, TreeLookupTable):
            return tree.values.take(self.patterns(tree.splits))
        values = np.array([node.leaf_value or 0.0 for node in tree.nodes])
        return values.take(np.broadcast_to(self._leaf_below(tree, 0), self.n_rows))

    def margins(self, trees: Iterable[Tree | TreeLookupTable]) -> np.ndarray:
        """Sum each row's leaf values in tree order, so identical paths give identical margins."""
        return sum(map(self.leaf_values, trees), np.zeros(self.n_rows))

    def _leaf_below(self, tree: Tree, index: int) -> np.ndarray:
        node = tree.nodes[index]
        if node.is_leaf:
            return np.int16(index)
        left = self._leaf_below(tree, node.left_node)
        right = self._leaf_below(tree, node.right_node)
        return right + self.goes_left(node) * (left - right)

    def _decide(self, split: Node) -> np.ndarray:
        column = self._columns[split.feature]
        if split.threshold is None:
            levels = (
                [*split.left_levels, None] if split.missing_left else split.left_levels
            )
            return pc.is_in(column, pa.array(levels, column.type)).to_numpy(
                zero_copy_only=False
            )
        if split.feature not in self._numbers:
            values = column.to_numpy(zero_copy_only=False).astype(np.float64)
            self._numbers[split.feature] = np.where(np.isfinite(values), values, np.nan)
        values = self._numbers[split.feature]
        return (
            ~(values > split.threshold)
            if split.missing_left
            else values <= split.threshold
        )


class PatternSplitEvaluator:
    """A substitute for ``BatchSplitEvaluator`` with one row per combination of split outcomes."""

    def __init__(self, splits: Sequence[Node]):
        self.n_rows = 2 ** len(splits)
        self.bits = {split.rule: 1 << i for i, split in enumerate(splits)}

    def goes_left(self, split: Node) -> np.ndarray:
        """Return a boolean mask of the combinations that take the split's left branch."""
        return np.arange(self.n_rows) & self.bits[split.rule] > 0


def get_lookup_splits(tree: Tree) -> list[Node] | None:
    """Return a tree's distinct splits, or ``None`` if there are too many for a lookup table.

    Symmetric trees are always within the limit.
    """
    rules = dict.fromkeys(node.rule for node in tree.nodes if not node.is_leaf)
    return [Node(*rule) for rule in rules] if len(rules) <= MAX_DEPTH else None


def tabulated(tree: Tree) -> Tree | TreeLookupTable:
    """Convert a tree to a lookup table if possible, for faster serialization and scoring."""
    if (splits := get_lookup_splits(tree)) is None:
        return tree
    evaluator = PatternSplitEvaluator(splits)
    values = [0.0] * evaluator.n_rows
    stack = [(0, range(evaluator.n_rows))]
    while stack:
        index, bitmasks = stack.pop()
        node = tree.nodes[index]
        if node.is_leaf:
            for mask in bitmasks:
                values[mask] = node.leaf_value or 0.0
        else:
            bit = evaluator.bits[node.rule]
            stack.append((node.left_node, [mask for mask in bitmasks if mask & bit]))
            stack.append(
                (node.right_node, [mask for mask in bitmasks if not mask & bit])
            )
    return TreeLookupTable(splits, np.array(values))


def build_model_inputs(
    df: DataFrame, ensembles: Sequence[Ensemble]
) -> tuple[list[str], Column]:
    """Return the features used by the models and a struct of their columns in the same order.

    Raises an error if a feature is missing or its type (string or numeric) does not match a split.
    """
    features = get_used_features(ensembles)
    columns = feature_columns(df, features)
    string_cols = set(string_columns(df))
    is_string = {
        feature: column in string_cols for feature, column in zip(features, columns)
    }
    type_mismatches = {
        node.feature
        for ensemble in ensembles
        for trees in ensemble.values()
        for tree in trees
        for node in tree.nodes
        if not node.is_leaf and is_string[node.feature] != (node.threshold is None)
    }
    if type_mismatches:
        raise ValueError(
            f"the model expects another type for {', '.join(sorted(type_mismatches))}"
        )
    fields = [f"{quote_identifier(column)} AS f{i}" for i, column in enumerate(columns)]
    return features, F.expr(f"struct({', '.join(fields) or '0 AS unused'})")


def to_arrow_lists(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per matrix column."""
    width, n_rows = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.T.ravel()
    )


def fold_margins(df: DataFrame, ensembles: Sequence[Ensemble]) -> Column:
    """Return an array column of each row's log-odds for every fold of every model, in order."""
    features, inputs = build_model_inputs(df, ensembles)
    folds = [
        list(map(tabulated, trees))
        for ensemble in ensembles
        for trees in ensemble.values()
    ]

    @F.arrow_udf("array<double>")
    def margins(rows: pa.Array) -> pa.Array:
        evaluator = BatchSplitEvaluator(features, rows.flatten(), len(rows))
        return to_arrow_lists(np.array([evaluator.margins(trees) for trees in folds]))

    return margins(inputs)


def assigned_fold_margin(df: DataFrame, ensemble: Ensemble, fold_col: str) -> Column:
    """Return each row's log-odds from the fold model identified by ``fold_col``."""
    features, inputs = build_model_inputs(df, [ensemble])
    folds = {
        fold_id: list(map(tabulated, trees)) for fold_id, trees in ensemble.items()
    }

    @F.arrow_udf("double")
    def margin(rows: pa.Array, fold_ids: pa.Array) -> pa.Array:
        margins = np.zeros(len(rows))
        row_folds = fold_ids.to_numpy()
        for fold_id in np.unique(row_folds):
            indices = np.flatnonzero(row_folds == fold_id)
            evaluator = BatchSplitEvaluator(
                features, rows.take(indices).flatten(), len(indices)
            )
            margins[indices] = evaluator.margins(folds[fold_id])
        return pa.array(margins)

    return margin(inputs, fold_col)


def with_probability(
    df: DataFrame, ensemble: Ensemble, name: str = PROBABILITY
) -> DataFrame:
    """Add a column with the unweighted mean of the per-fold probabilities."""
    scored_df = df.withColumn("_margins", fold_margins(df, [ensemble]))
    return scored_df.withColumn(name, F.expr(_mean_probability_expr("_margins"))).drop(
        "_margins"
    )


def predicted_label_expr(probability: str) -> str:
    """Return a SQL expression for the 0/1 prediction. A probability of exactly 0.5 maps to 0."""
    return f"IF({probability} > 0.5D, 1, 0)"


def score_models(
    df: DataFrame,
    models: Mapping[str, Ensemble],
    passthrough_cols: Sequence[str],
    each_fold: bool,
) -> DataFrame:
    """Return one row with a ``probability`` per input row, ``model_name`` and ``fold``.

    Fold 0 is the mean over a model's folds. Individual folds are included only with ``each_fold``.
    """
    score_structs, offset = [], 0
    for name, ensemble in models.items():
        model_margins = f"slice(_margins, {offset + 1}, {len(ensemble)})"
        scores = {ENSEMBLE_FOLD: _mean_probability_expr(model_margins)}
        if each_fold:
            scores |= {
                fold: sigmoid(f"_margins[{offset + i}]")
                for i, fold in enumerate(ensemble)
            }
        score_structs += [
            f"struct({literal(name)} AS model_name, {fold} AS fold, {score} AS {PROBABILITY})"
            for fold, score in scores.items()
        ]
        offset += len(ensemble)
    scored_df = df.select(
        *quote_identifiers(passthrough_cols),
        fold_margins(df, [*models.values()]).alias("_margins"),
    )
    return scored_df.selectExpr(
        *quote_identifiers(passthrough_cols), f"inline({array(score_structs)})"
    )


def probabilities_expr(margins: str) -> str:
    """Return a SQL expression that converts an array of log-odds to probabilities."""
    return f"transform({margins}, _margin -> {sigmoid('_margin')})"


def _mean_probability_expr(margins: str) -> str:
    return array_mean(probabilities_expr(margins))
