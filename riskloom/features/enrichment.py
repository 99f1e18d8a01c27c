"""Feature enrichment as the first stage of a ``pyspark.ml`` pipeline."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.features.history import collect_history_levels
from riskloom.features.table import build_features
from riskloom.operators.levels import Level
from riskloom.sources.tables import SideTables
from riskloom.sources.workspace import stage
from riskloom.transforms.stage import Learner, Stage


@dataclass(eq=False)
class EnrichmentModel(Stage):
    """Joins features onto applications and materialises the result for downstream stages.

    Saving the model also saves a copy of the side tables.
    """

    profiles: DataFrame
    payments: DataFrame
    history: DataFrame
    levels: Sequence[Sequence[str]]

    def _transform(self, df: DataFrame) -> DataFrame:
        side_tables = SideTables(self.profiles, self.payments, self.history)
        return stage(
            build_features(df, side_tables, [Level(*level) for level in self.levels])
        )


@dataclass(eq=False)
class Enrichment(Learner):
    """Learns the category levels to count, so that every transform outputs the same columns."""

    sides: SideTables

    def _fit(self, df: DataFrame) -> EnrichmentModel:
        side_tables = self.sides
        levels = collect_history_levels(side_tables.history)
        return EnrichmentModel(
            side_tables.profiles, side_tables.payments, side_tables.history, levels
        )
