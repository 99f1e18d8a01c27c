"""Impute missing values with a constant or a fitted statistic."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from numbers import Real
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.scalars import fill_null, finite_or_null
from riskloom.functions.sql import quote_identifier, quote_identifiers
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import explode_values, unpivot_numeric_columns
from riskloom.operators.columns import float_columns, with_columns
from riskloom.operators.medians import approx_medians, exact_medians
from riskloom.transforms.stage import Learner, Stage


@dataclass(eq=False)
class ImputerModel(Stage):
    """Imputes nulls and non-finite values per column. A ``None`` fill value leaves them null."""

    values: Mapping[str, Any]

    def _transform(self, frame: DataFrame) -> DataFrame:
        cleaning_exprs = _build_cleaning_exprs(frame, list(self.values))
        return with_columns(
            frame,
            {
                c: fill_null(cleaning_exprs[c], value)
                for c, value in self.values.items()
            },
        )

    def values_table(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with each column's fitted fill value, as a string or a number."""
        rows = [
            (
                (column, None, float(value))
                if isinstance(value, Real)
                else (column, value, None)
            )
            for column, value in self.values.items()
        ]
        schema = "column_name string, text_value string, number_value double"
        return create_local_table(spark, rows, schema)


@dataclass(eq=False)
class Imputer(Learner):
    """Fits a fill value per column.

    ``strategy`` is ``mean``, ``median`` (exact), ``approx_median`` (one pass), ``most_frequent``
    (ties go to the smallest value) or ``constant``, which uses ``fill_value``.
    """

    columns: Sequence[str]
    strategy: str = "mean"
    fill_value: Any = None

    def _fit(self, frame: DataFrame) -> ImputerModel:
        if self.strategy == "constant":
            return ImputerModel(dict.fromkeys(self.columns, self.fill_value))
        if self.strategy not in _STRATEGIES:
            raise ValueError(f"unknown strategy {self.strategy!r}")
        fill_values = (
            _STRATEGIES[self.strategy](frame, self.columns) if self.columns else {}
        )
        return ImputerModel(
            {column: fill_values.get(slot) for slot, column in enumerate(self.columns)}
        )


def _build_cleaning_exprs(frame: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    float_cols = set(float_columns(frame))
    return {
        c: (
            finite_or_null(quote_identifier(c))
            if c in float_cols
            else quote_identifier(c)
        )
        for c in columns
    }


def _compute_means(frame: DataFrame, columns: Sequence[str]) -> dict[int, Any]:
    return dict(
        unpivot_numeric_columns(frame, columns).groupBy("slot").avg("value").collect()
    )


def _compute_medians(frame: DataFrame, columns: Sequence[str]) -> dict[int, Any]:
    return dict(
        exact_medians(unpivot_numeric_columns(frame, columns), ["slot"]).collect()
    )


def _compute_approx_medians(frame: DataFrame, columns: Sequence[str]) -> dict[int, Any]:
    return dict(
        approx_medians(unpivot_numeric_columns(frame, columns), ["slot"]).collect()
    )


def _compute_modes(frame: DataFrame, columns: Sequence[str]) -> dict[int, Any]:
    """Compute each column's mode, using a struct with one field per data type to avoid coercion."""
    column_types = {
        column: frame.schema[column].dataType.simpleString() for column in columns
    }
    distinct_types = list(dict.fromkeys(column_types.values()))

    def build_struct_expr(column: str, value_expr: str) -> str:
        fields = (
            f"CAST({value_expr if dtype == column_types[column] else 'NULL'} AS {dtype}) AS {quote_identifier(dtype)}"
            for dtype in distinct_types
        )
        return f"struct({', '.join(fields)})"

    exploded_df = explode_values(
        frame,
        [
            build_struct_expr(*item)
            for item in _build_cleaning_exprs(frame, columns).items()
        ],
    )
    modes_df = (
        exploded_df.selectExpr("slot", "value.*")
        .filter(
            " OR ".join(
                f"{dtype} IS NOT NULL" for dtype in quote_identifiers(distinct_types)
            )
        )
        .groupBy("slot", *quote_identifiers(distinct_types))
        .agg(F.expr("-count(*) AS rarity"))
        .groupBy("slot")
        .agg(F.min(F.struct("rarity", *quote_identifiers(distinct_types))))
    )
    return {
        slot: mode_row[column_types[columns[slot]]]
        for slot, mode_row in modes_df.collect()
    }


_STRATEGIES = {
    "mean": _compute_means,
    "median": _compute_medians,
    "approx_median": _compute_approx_medians,
    "most_frequent": _compute_modes,
}
