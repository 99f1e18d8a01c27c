"""A ``pyspark.ml`` stage for gradient-boosted trees with built-in validation."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any, Self

from pyspark.sql import DataFrame, SparkSession

from riskloom.models.boosting import BoostingSettings
from riskloom.models.scoring import PROBABILITY, predicted_label_expr, with_probability
from riskloom.models.trees import Ensemble, load_model, build_trees_table
from riskloom.models.validation import (
    HOLDOUT_SHARES,
    ValidationResult,
    cross_validate,
    validate_on_holdout,
)
from riskloom.operators.columns import columns_except
from riskloom.transforms.stage import Learner, Stage

FINAL = "final"
SELECTOR = "selector"


@dataclass(eq=False)
class BoostedClassifierModel(Stage):
    """Appends ``probability``, averaged over the fold models, and a binary ``prediction``.

    ``validation`` is available only on a freshly fitted model; it is not persisted.
    """

    ensemble: Ensemble
    validation: ValidationResult | None = None

    def _transform(self, df: DataFrame) -> DataFrame:
        scored_df = with_probability(df, self.ensemble)
        return scored_df.selectExpr(
            "*", f"{predicted_label_expr(PROBABILITY)} AS prediction"
        )

    def last_fold(self) -> Self:
        """Return a model that uses only the last fold instead of averaging all folds."""
        fold = max(self.ensemble)
        return type(self)({fold: self.ensemble[fold]}, self.validation)

    def state(self) -> dict[str, Any]:
        return {
            "trees": build_trees_table(SparkSession.active(), {FINAL: self.ensemble})
        }

    @classmethod
    def from_state(cls, state: dict[str, Any]) -> Self:
        return cls(load_model(state["trees"], FINAL))


@dataclass(eq=False)
class BoostedClassifier(Learner):
    """Trains with k-fold cross-validation, or with hold-out validation if ``folds`` is below 2.

    ``columns`` lists the features and defaults to all columns except the key and the label.
    ``shares`` sets the train, validation and test proportions of the hold-out split.
    """

    key: str
    label: str
    settings: BoostingSettings = BoostingSettings()
    folds: int = 5
    columns: Sequence[str] | None = None
    shares: Sequence[float] = HOLDOUT_SHARES

    def _fit(self, df: DataFrame) -> BoostedClassifierModel:
        columns = self.columns or columns_except(df, self.key, self.label)
        return self.fit_each(df, [columns])[0]

    def fit_each(
        self, df: DataFrame, feature_sets: Sequence[Sequence[str]]
    ) -> list[BoostedClassifierModel]:
        """Fit one model per feature set, sharing the data splits and the passes over the data."""
        args = (df, self.key, self.label, feature_sets, self.settings)
        validation_results = (
            cross_validate(*args, self.folds)
            if self.folds > 1
            else validate_on_holdout(*args, self.shares)
        )
        return [
            BoostedClassifierModel(result.ensemble, result)
            for result in validation_results
        ]
