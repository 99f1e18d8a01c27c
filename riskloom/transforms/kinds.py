"""Infer whether features are categorical or numeric and cast them accordingly."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import double, quote_identifier
from riskloom.operators.cells import explode_finite_values, unpivot_numeric_columns
from riskloom.operators.columns import numeric_columns, require_columns, with_columns
from riskloom.operators.levels import category_exprs
from riskloom.operators.profiling import LOW_CARDINALITY_THRESHOLD
from riskloom.transforms.stage import Learner, Stage

MISSING_TEXT = "Missing"


@dataclass(eq=False)
class FeatureTypeCasterModel(Stage):
    """Casts categoricals to strings with missing values filled, and numerics to finite doubles."""

    categorical: Sequence[str]
    numeric: Sequence[str]
    filled: Mapping[str, int]
    missing: str = MISSING_TEXT

    def kind_of(self, column: str) -> str:
        """Return the column's feature type: ``numeric`` or ``categorical``."""
        return "numeric" if column in self.numeric else "categorical"

    def _transform(self, df: DataFrame) -> DataFrame:
        require_columns(df, [*self.categorical, *self.numeric], "the feature table")
        numeric_exprs = {
            column: finite_or_null(double(quote_identifier(column)))
            for column in self.numeric
        }
        return with_columns(
            df, category_exprs(df, self.categorical, self.missing) | numeric_exprs
        )


@dataclass(eq=False)
class FeatureTypeCaster(Learner):
    """Treats a feature as categorical if it is non-numeric or has fewer than ten distinct values.

    The first pass hashes each column's values into a 64-bit bitmap. The number of set bits is a
    lower bound on cardinality and avoids shuffling the values, so only the few numeric columns
    with fewer than ten set bits need an exact distinct count.
    """

    columns: Sequence[str]
    missing: str = MISSING_TEXT

    def _fit(self, df: DataFrame) -> FeatureTypeCasterModel:
        numeric_typed = set(numeric_columns(df))
        value_exprs = [
            (
                double(quote_identifier(column))
                if column in numeric_typed
                else f"nvl2({quote_identifier(column)}, 0D, NULL)"
            )
            for column in self.columns
        ]
        lower_bound_expr = (
            "bit_count(bit_or(shiftleft(1L, int(xxhash64(value + 0D) & 63))))"
        )
        stats_df = (
            explode_finite_values(df, value_exprs)
            .groupBy("slot")
            .agg(F.count("*"), F.expr(lower_bound_expr))
        )
        non_missing_counts, cardinality = dict.fromkeys(self.columns, 0), dict.fromkeys(
            self.columns, 0
        )
        for slot, n_non_missing, lower_bound in stats_df.collect():
            non_missing_counts[self.columns[slot]], cardinality[self.columns[slot]] = (
                n_non_missing,
                lower_bound,
            )

        if candidates := [
            c
            for c in self.columns
            if c in numeric_typed and cardinality[c] < LOW_CARDINALITY_THRESHOLD
        ]:
            exact_counts_df = (
                unpivot_numeric_columns(df, candidates)
                .distinct()
                .groupBy("slot")
                .count()
            )
            cardinality |= {
                candidates[slot]: count for slot, count in exact_counts_df.collect()
            }
        numeric = [
            column
            for column in self.columns
            if cardinality[column] >= LOW_CARDINALITY_THRESHOLD
        ]
        categorical = [
            column
            for column in self.columns
            if cardinality[column] < LOW_CARDINALITY_THRESHOLD
        ]
        return FeatureTypeCasterModel(
            categorical, numeric, non_missing_counts, self.missing
        )
