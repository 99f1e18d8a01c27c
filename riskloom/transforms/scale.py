"""Standard scaling using the population standard deviation."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import double, literal, quote_identifier
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import unpivot_numeric_columns
from riskloom.operators.columns import with_columns
from riskloom.transforms.stage import Learner, Stage


@dataclass(eq=False)
class StandardScalerModel(Stage):
    """Computes ``(value - mean) / scale``. Missing values and columns empty at fit time yield null."""

    means: Mapping[str, float | None]
    scales: Mapping[str, float | None]

    def _transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            c: f"({finite_or_null(double(quote_identifier(c)))} - {literal(mean)}) / {literal(self.scales[c])}"
            for c, mean in self.means.items()
        }
        return with_columns(df, scaled_exprs)

    def values_table(self, spark: SparkSession) -> DataFrame:
        """Return the fitted mean and scale of each column."""
        rows = [
            (column, mean, self.scales[column]) for column, mean in self.means.items()
        ]
        return create_local_table(
            spark, rows, "column_name string, mean double, scale double"
        )


@dataclass(eq=False)
class StandardScaler(Learner):
    """Fits each column's mean and population standard deviation; constant columns get scale 1."""

    columns: Sequence[str]

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        is_constant = "min(value) = max(value) OR stddev_pop(value) = 0"
        stats_df = (
            unpivot_numeric_columns(df, self.columns)
            .groupBy("slot")
            .agg(
                F.expr(f"IF({is_constant}, min(value), avg(value))"),
                F.expr(f"IF({is_constant}, 1D, stddev_pop(value))"),
            )
        )
        means = dict.fromkeys(self.columns)
        scales = dict.fromkeys(self.columns)
        for slot, mean, scale in stats_df.collect():
            means[self.columns[slot]], scales[self.columns[slot]] = mean, scale
        return StandardScalerModel(means, scales)
