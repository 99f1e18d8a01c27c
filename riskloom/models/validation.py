"""Cross-validation and hold-out validation of boosted trees, and the metrics they record."""

from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import sigmoid
from riskloom.functions.sql import quote_identifiers
from riskloom.models.boosting import BoostingSettings, FitResult, Trial, train_boosters
from riskloom.models.scoring import PROBABILITY, assigned_fold_margin, with_probability
from riskloom.models.trees import Ensemble
from riskloom.operators.auc import roc_auc
from riskloom.operators.splits import FOLD, SPLIT, assign_folds, holdout_split

FOLD_SEED = 1234123
HOLDOUT_SHARES = (0.7, 0.2, 0.1)

# Decimal places per metric. Metrics not listed here are not rounded.
_METRIC_DECIMALS = {"fold_auc": 5, "valid_auc": 4, "test_auc": 4}

_SPLIT_NUMBER = f"array_position(array('train', 'valid', 'test'), {SPLIT})"


class ValidationResult(NamedTuple):
    """A trained ensemble and its validation predictions.

    ``scored`` has the key, label, fold or split, and probability of every row. ``evidence`` has
    the key, label and probability of the rows evaluated for each ``metric`` and ``step``.
    """

    ensemble: Ensemble
    scored: DataFrame
    evidence: DataFrame


def cross_validate(
    df: DataFrame,
    key: str,
    label: str,
    feature_sets: Sequence[Sequence[str]],
    settings: BoostingSettings,
    n_folds: int = 5,
    fold_seed: int = FOLD_SEED,
) -> list[ValidationResult]:
    """Run k-fold cross-validation for each feature set, scoring every row out of fold."""
    folds_df = assign_folds(df, key, n_folds, fold_seed)
    fold_ids = range(1, n_folds + 1)
    trials = [
        Trial(
            columns, [train_fold for train_fold in fold_ids if train_fold != fold], fold
        )
        for columns in feature_sets
        for fold in fold_ids
    ]
    fit_results = iter(train_boosters(folds_df, label, FOLD, trials, settings))
    metrics_expr = (
        f"stack(2, 'fold_auc', string({FOLD}), 'oof_auc', '0') AS (metric, step)"
    )

    def score_ensemble(ensemble: Ensemble) -> ValidationResult:
        scored_df = folds_df.withColumn(
            "_margin", assigned_fold_margin(folds_df, ensemble, FOLD)
        ).selectExpr(
            *quote_identifiers([key, label]),
            FOLD,
            f"{sigmoid('_margin')} AS {PROBABILITY}",
        )
        evaluation_df = scored_df.selectExpr(
            metrics_expr, *quote_identifiers([key, label]), PROBABILITY
        )
        return ValidationResult(ensemble, scored_df, evaluation_df)

    return [
        score_ensemble({fold: next(fit_results).trees for fold in fold_ids})
        for _ in feature_sets
    ]


def validate_on_holdout(
    df: DataFrame,
    key: str,
    label: str,
    feature_sets: Sequence[Sequence[str]],
    settings: BoostingSettings,
    fractions: Sequence[float] = HOLDOUT_SHARES,
) -> list[ValidationResult]:
    """Train one model per feature set, with early stopping on valid and evaluation on test."""
    split_df = split_by_shares(df, key, settings.seed, fractions)

    def score_ensemble(ensemble: Ensemble) -> ValidationResult:
        scored_df = with_probability(split_df, ensemble).select(
            *quote_identifiers([key, label]), SPLIT, PROBABILITY
        )
        evaluation_df = scored_df.filter(f"{SPLIT} != 'train'").selectExpr(
            f"concat({SPLIT}, '_auc') AS metric",
            "'0' AS step",
            *quote_identifiers([key, label]),
            PROBABILITY,
        )
        return ValidationResult(ensemble, scored_df, evaluation_df)

    return [
        score_ensemble({1: fit.trees})
        for fit in fit_on_split(split_df, label, feature_sets, settings)
    ]


def split_by_shares(
    df: DataFrame, key: str, seed: int, fractions: Sequence[float]
) -> DataFrame:
    """Add ``split_name`` using the train, valid and (optional) test fractions."""
    if len(fractions) not in (2, 3) or abs(sum(fractions) - 1) > 1e-9:
        raise ValueError(f"give two or three shares that add up to 1, not {fractions}")
    return holdout_split(df, key, seed, fractions[0], sum(fractions[2:]))


def fit_on_split(
    split_df: DataFrame,
    label: str,
    feature_sets: Sequence[Sequence[str]],
    settings: BoostingSettings,
    track_train_auc: bool = False,
    encoded_columns: Collection[str] = (),
) -> list[FitResult]:
    """Fit one model per feature set on the train split, with early stopping on the valid split."""
    trials = [Trial(columns, train_parts=[1], valid_part=2) for columns in feature_sets]
    return train_boosters(
        split_df,
        label,
        _SPLIT_NUMBER,
        trials,
        settings,
        track_train_auc,
        encoded_columns,
    )


def build_metrics_table(
    evaluation_df: DataFrame, label: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact AUC for each ``metric`` and ``step``, returned in the ``value`` column."""
    rounding_cases = " ".join(
        f"WHEN '{name}' THEN round(auc, {n})" for name, n in _METRIC_DECIMALS.items()
    )
    group_keys = [*group_by, "metric", "step"]
    value_expr = F.expr(f"CASE metric {rounding_cases} ELSE auc END AS value")
    return roc_auc(evaluation_df, label, PROBABILITY, group_keys).select(
        *group_keys, value_expr
    )
