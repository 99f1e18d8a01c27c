"""Unpivot wide tables to long format.

A single aggregate over the long format replaces one aggregate per column, so query plans stay the
same size regardless of the number of features.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    array,
    literal_array,
    double,
    quote_identifier,
    quote_identifiers,
)
from riskloom.operators.columns import feature_name, string_columns


def explode_values(
    df: DataFrame, value_exprs: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Explode expressions into rows of ``id_columns``, a zero-based ``slot`` and ``value``."""
    packed_df = df.selectExpr(
        *quote_identifiers(id_columns), f"{array(value_exprs)} AS _values"
    )
    # posexplode_outer stops Spark from building the array twice to check that it is not empty.
    generator = "posexplode_outer" if value_exprs else "posexplode"
    return packed_df.selectExpr(
        *quote_identifiers(id_columns), f"{generator}(_values) AS (slot, value)"
    )


def explode_finite_values(
    df: DataFrame, value_exprs: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``explode_values`` to double expressions, dropping nulls, NaN and infinities."""
    return explode_values(df, value_exprs, id_columns).filter(
        "abs(value) < double('inf')"
    )


def unpivot_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot the finite values of numeric columns as doubles; ``slot`` indexes ``columns``."""
    return explode_finite_values(
        df, [double(quote_identifier(column)) for column in columns], id_columns
    )


def feature_name_expr(columns: Sequence[str]) -> str:
    """Build a SQL expression that maps ``slot`` back to its feature name."""
    return f"string({literal_array(map(feature_name, columns))}[slot])"


def unpivot_features(
    df: DataFrame, columns: Sequence[str], id_columns: Sequence[str]
) -> DataFrame:
    """Unpivot columns into rows of ``slot``, ``feature``, ``text_value`` and ``number_value``."""
    all_string_columns = set(string_columns(df))
    string_indices = {
        c: i for i, c in enumerate(c for c in columns if c in all_string_columns)
    }
    numeric_exprs = [
        double("NULL" if column in string_indices else quote_identifier(column))
        for column in columns
    ]
    packed_df = df.selectExpr(
        "*",
        f"CAST({array(quote_identifiers(string_indices))} AS ARRAY<STRING>) AS _texts",
    )
    return explode_values(packed_df, numeric_exprs, [*id_columns, "_texts"]).selectExpr(
        *quote_identifiers(id_columns),
        "slot",
        f"{feature_name_expr(columns)} AS feature",
        f"get(_texts, {literal_array(string_indices.get(c, -1) for c in columns)}[slot]) AS text_value",
        "value AS number_value",
    )
