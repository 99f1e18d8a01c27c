"""Drop numeric features that are highly correlated with a preceding feature."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from riskloom.operators.covariance import column_moments
from riskloom.transforms.pca import GAP_VALUE
from riskloom.transforms.stage import Learner, Stage


@dataclass(eq=False)
class CorrelationFilterModel(Stage):
    """Drops columns whose maximum absolute correlation (``strongest``) exceeds the threshold."""

    strongest: Mapping[str, float]
    threshold: float

    @property
    def dropped(self) -> list[str]:
        """The names of the columns to drop."""
        return [
            column for column, value in self.strongest.items() if value > self.threshold
        ]

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.drop(*self.dropped)


@dataclass(eq=False)
class CorrelationFilter(Learner):
    """Computes each column's maximum absolute correlation with preceding ones, dropped or not."""

    columns: Sequence[str]
    threshold: float = 0.9
    fill_value: float = GAP_VALUE

    def _fit(self, df: DataFrame) -> CorrelationFilterModel:
        abs_corr = np.abs(
            column_moments(df, self.columns, self.fill_value).correlation()
        )
        lower_triangle_mask = np.tri(len(self.columns), k=-1, dtype=bool) & ~np.isnan(
            abs_corr
        )
        max_corr = abs_corr.max(axis=1, where=lower_triangle_mask, initial=-1)
        max_by_column = {
            c: float(value) for c, value in zip(self.columns, max_corr) if value >= 0
        }
        return CorrelationFilterModel(max_by_column, self.threshold)
