"""Gradient-boosted trees, trained by aggregating gradient histograms across the cluster.

Spark's built-in GBT lacks leaf regularization, missing value support and early stopping on AUC, and
it runs one job per level, tree and fold. Here all models share each pass over the data, and tree
growth is pipelined: each pass starts a tree, adds a level to the pending trees and computes leaf
values for the oldest. Splits are therefore chosen from gradients that are a few trees stale, but
leaf values always use the current gradients. When the lookahead equals the tree depth, each pass
completes one tree per model.
"""

import math
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote_identifier
from riskloom.models.binning import Bins, fit_bins, pack_bins
from riskloom.models.histograms import Split, SymmetricTree
from riskloom.models.passes import Order, Request, TrainingRows
from riskloom.models.stopping import AucCurve, find_stopping_point
from riskloom.models.trees import MAX_DEPTH, Node, Tree
from riskloom.session import run_concurrently

# Minimum and maximum number of trees grown between AUC evaluations.
_TREES_PER_ROUND = (4, 64)


@dataclass(frozen=True)
class BoostingSettings:
    """Boosting hyperparameters. The defaults match the final credit model.

    ``bins`` applies to numeric features; categorical features get one bin per category. A new tree
    starts when at most ``lookahead`` earlier trees are pending: 0 is standard boosting, which takes
    ``depth + 1`` passes per tree. A ``feature_fraction`` below 1 samples a seeded random subset of
    the features for each tree level. Rows are spread over more tasks once each task would hold
    ``shard_rows`` rows per fitted model; this affects performance only, never the model.
    """

    max_trees: int = 2000
    learning_rate: float = 0.01
    depth: int = 6
    bins: int = 20
    l2: float = 20.0
    patience: int = 50
    seed: int = 44452
    lookahead: int = 6
    feature_fraction: float = 1.0
    shard_rows: int = 32_768

    def __post_init__(self) -> None:
        positive_fields = ("max_trees", "learning_rate", "l2", "patience", "shard_rows")
        bounds = {
            "depth": (1, MAX_DEPTH),
            "bins": (2, 255),
            "lookahead": (0, MAX_DEPTH),
            "feature_fraction": (0.001, 1),
        }
        for name in positive_fields:
            if getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")
        for name, (low, high) in bounds.items():
            if not low <= getattr(self, name) <= high:
                raise ValueError(f"{name} must lie between {low} and {high}")


class Trial(NamedTuple):
    """A model to fit: feature columns, training parts and a validation part for early stopping."""

    columns: Sequence[str]
    train_parts: Sequence[int]
    valid_part: int


class FitResult(NamedTuple):
    """The trees up to the best iteration, and the AUC at each iteration until training stopped."""

    trees: list[Tree]
    valid_auc: AucCurve
    train_auc: AucCurve


def train_boosters(
    df: DataFrame,
    label_col: str,
    part_expr: str,
    trials: Sequence[Trial],
    settings: BoostingSettings,
    track_train_auc: bool = False,
    ordinal_columns: Collection[str] = (),
) -> list[FitResult]:
    """Train one model per trial, sharing passes over the data.

    ``part_expr`` is a SQL expression that assigns each row a part (data subset) ID from 0 to 255.
    String columns are unordered categoricals, ``ordinal_columns`` are ordered categoricals, and all
    others are numeric. A split can send missing values to either branch.
    """
    trial_columns = set().union(*(trial.columns for trial in trials))
    columns = [column for column in df.columns if column in trial_columns]
    train_parts = {part_id for trial in trials for part_id in trial.train_parts}
    train_df = df.filter(F.expr(part_expr).isin(*train_parts))
    class_counts, bins = run_concurrently(
        df.sparkSession,
        lambda: _count_rows_by_class(df, label_col, part_expr),
        lambda: fit_bins(train_df, columns, settings.bins, ordinal_columns),
    )
    boosters = [
        _BoosterState(trial, columns, class_counts, settings) for trial in trials
    ]
    rows = TrainingRows(
        pack_bins(df, columns, bins, label_col, part_expr),
        widths=np.array([feature.width for feature in bins], int),
        is_text=np.array([feature.levels is not None for feature in bins], bool),
        part_sizes=class_counts.sum(axis=1),
        train_parts=sorted(train_parts),
        n_models=len(trials),
        shard_rows=settings.shard_rows,
    )
    try:
        while active := [booster for booster in boosters if booster.trees_wanted()]:
            n_needed = np.clip(
                max(booster.trees_wanted() for booster in active), *_TREES_PER_ROUND
            )
            n_trees = min(int(n_needed), settings.max_trees - len(active[0].trees))
            _grow_trees(rows, boosters, active, n_trees, settings)
            _update_auc_curves(rows, boosters, active, n_trees, track_train_auc)
            rows.carry_margins([booster.trees for booster in boosters])
    finally:
        rows.release()
    return [booster.result(bins) for booster in boosters]


class _BoosterState:
    """Training state of one model: completed trees, pending trees (oldest first) and AUC curves."""

    def __init__(
        self,
        trial: Trial,
        columns: Sequence[str],
        classes: np.ndarray,
        settings: BoostingSettings,
    ):
        negatives, positives = classes[list(trial.train_parts)].sum(axis=0)
        if negatives + positives == 0:
            raise ValueError("there are no rows to train on")
        self.trial = trial
        self.settings = settings
        self.features = np.isin(columns, trial.columns)
        # Base margin (prior log-odds). Reset to 0 once added to the first tree's leaf values.
        self.start = math.log((positives + 0.5) / (negatives + 0.5))
        self.trees: list[SymmetricTree] = []
        self.covers: list[np.ndarray] = []
        self.growing: list[list[Split | None]] = []
        self.valid_auc: list[float | None] = []
        self.train_auc: list[float | None] = []

    def trees_wanted(self) -> int:
        """Return how many more trees are needed before training can stop, or 0 once it has."""
        best_iteration = max(
            find_stopping_point(self.valid_auc, self.settings.patience).best, 1
        )
        n_needed = min(best_iteration + self.settings.patience, self.settings.max_trees)
        return max(n_needed - len(self.valid_auc), 0)

    def order(self, is_active: bool) -> Order:
        """Start a new tree if allowed, and build the next pass's request for each pending tree."""
        remaining_trees = self.settings.max_trees - len(self.trees)
        if not is_active:
            self.growing.clear()
        elif len(self.growing) < min(self.settings.lookahead + 1, remaining_trees):
            self.growing.append([])
        requests = [
            self._request(*entry) for entry in enumerate(self.growing, len(self.trees))
        ]
        return self.trial.train_parts, self.start, list(self.trees), requests

    def advance(self, pass_results: Sequence[list]) -> None:
        """Apply the results of a pass, given as one list per pending tree."""
        for levels, tree_results in zip(list(self.growing), pass_results):
            if len(levels) == self.settings.depth:
                self._finish(self.growing.pop(0), *tree_results[0])
            else:
                ranked_splits = sorted(
                    (-gain, split) for gain, split in filter(None, tree_results)
                )
                levels.append(ranked_splits[0][1] if ranked_splits else None)

    def result(self, bins: Sequence[Bins]) -> FitResult:
        """Return the trees up to the best iteration, with bins mapped back to feature values."""
        best_iteration, n_evaluated = find_stopping_point(
            self.valid_auc, self.settings.patience
        )
        trees = []
        for (splits, values), covers in zip(self.trees[:best_iteration], self.covers):
            rules = [bins[feature].split(left_bins) for feature, left_bins in splits]
            trees.append(
                Tree(
                    len(trees) + 1,
                    _build_nodes(rules, values.tolist(), covers.tolist()),
                )
            )
        return FitResult(
            trees, self.valid_auc[:n_evaluated], self.train_auc[:n_evaluated]
        )

    def _request(self, tree_index: int, levels: Sequence[Split | None]) -> Request:
        splits = list(filter(None, levels))
        if len(levels) == self.settings.depth:
            return splits, None
        if self.settings.feature_fraction == 1:
            return splits, self.features
        seed = [
            self.settings.seed % 2**64,
            self.trial.valid_part,
            tree_index,
            len(levels),
        ]
        n_sampled = math.ceil(self.settings.feature_fraction * self.features.sum())
        sample = np.random.default_rng(seed).choice(
            np.flatnonzero(self.features), n_sampled, False
        )
        return splits, np.isin(np.arange(len(self.features)), sample)

    def _finish(
        self,
        levels: list,
        residual: np.ndarray,
        hessian: np.ndarray,
        covers: np.ndarray,
    ) -> None:
        """Compute each leaf's regularized Newton step. An empty branch copies its sibling's values."""
        splits = list(filter(None, levels))
        newton_step = residual / (hessian + self.settings.l2)
        values = self.start + self.settings.learning_rate * newton_step
        for level in reversed(range(len(splits))):
            branches = values.reshape(2**level, 2, -1)
            is_empty = covers.reshape(branches.shape).sum(axis=2, keepdims=True) == 0
            values = np.where(is_empty, branches[:, ::-1], branches).ravel()
        self.trees.append((splits, values))
        self.covers.append(covers)
        self.start = 0.0


def _grow_trees(
    rows: TrainingRows,
    boosters: Sequence[_BoosterState],
    active: Sequence[_BoosterState],
    n_trees: int,
    settings: BoostingSettings,
) -> None:
    """Run passes until the active models, which train in lockstep, have ``n_trees`` more trees."""
    target_trees = len(active[0].trees) + n_trees
    while len(active[0].trees) < target_trees:
        orders = [booster.order(booster in active) for booster in boosters]
        for booster, pass_results in zip(boosters, rows.answer(orders, settings.l2)):
            booster.advance(pass_results)


def _update_auc_curves(
    rows: TrainingRows,
    boosters: Sequence[_BoosterState],
    active: Sequence[_BoosterState],
    n_trees: int,
    track_train_auc: bool,
) -> None:
    """Extend the AUC curves with the exact AUC after each of the last ``n_trees`` trees."""
    eval_sets = [
        (booster, [booster.trial.valid_part], booster.valid_auc) for booster in active
    ]
    if track_train_auc:
        eval_sets += [
            (booster, booster.trial.train_parts, booster.train_auc)
            for booster in active
        ]
    series = [(boosters.index(booster), parts) for booster, parts, _ in eval_sets]
    auc_by_series = rows.staged_auc(
        [booster.trees for booster in boosters], series, n_trees
    )
    for (*_, curve), values in zip(eval_sets, auc_by_series):
        curve.extend(values)


def _build_nodes(
    rules: Sequence[Node],
    values: Sequence[float],
    covers: Sequence[float],
    idx: int = 0,
) -> list[Node]:
    """Flatten a symmetric tree into nodes indexed from ``idx``, pruning zero-cover branches."""
    if not rules:
        return [Node(leaf_value=values[0], cover=int(covers[0]))]
    mid = len(values) // 2
    right = (values[:mid], covers[:mid])
    left = (values[mid:], covers[mid:])
    if not (any(left[1]) and any(right[1])):
        return _build_nodes(rules[1:], *(left if any(left[1]) else right), idx)
    left_nodes = _build_nodes(rules[1:], *left, idx + 1)
    right_idx = idx + 1 + len(left_nodes)
    split = Node(
        *rules[0].rule, left_node=idx + 1, right_node=right_idx, cover=int(sum(covers))
    )
    return [split, *left_nodes, *_build_nodes(rules[1:], *right, right_idx)]


def _count_rows_by_class(df: DataFrame, label_col: str, part_expr: str) -> np.ndarray:
    """Return row counts indexed by part ID and label."""
    label_expr = f"IF({quote_identifier(label_col)} IN (0, 1), int({quote_identifier(label_col)}), NULL) AS _label"
    counts_df = (
        df.selectExpr(f"{part_expr} AS _part", label_expr)
        .groupBy("_part", "_label")
        .count()
    )
    class_counts = np.zeros((256, 2), np.int64)
    for part_id, label, count in counts_df.collect():
        if label is None:
            raise ValueError(f"{label_col} must be 0 or 1, but is not in {count} rows")
        class_counts[part_id, label] = count
    return class_counts
