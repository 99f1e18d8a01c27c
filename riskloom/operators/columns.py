"""Helpers for selecting, renaming and transforming the columns of wide tables.

Feature names may be derived from categorical values and so can contain arbitrary text, whereas
Spark column names are case-insensitive. ``column_name`` escapes such text reversibly. Reports and
saved models always use the unescaped name returned by ``feature_name``.
"""

import re
from collections.abc import Collection, Iterable, Mapping
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, FloatType, NumericType, StringType

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import quote_identifier


def require_columns(
    df: DataFrame, columns: Iterable[str], table_name: str
) -> DataFrame:
    """Return ``df`` unchanged, or raise a ``ValueError`` listing all missing columns."""
    existing = set(df.columns)
    missing = [column for column in dict.fromkeys(columns) if column not in existing]
    if missing:
        raise ValueError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )
    return df


def lowercase_columns(df: DataFrame) -> DataFrame:
    """Convert all column names to lowercase."""
    names = [column.lower() for column in df.columns]
    return df if names == df.columns else df.toDF(*names)


def prefix_columns(df: DataFrame, prefix: str, keep: Collection[str] = ()) -> DataFrame:
    """Prefix all column names except those in ``keep``."""
    return df.toDF(
        *(column if column in keep else prefix + column for column in df.columns)
    )


def columns_except(df: DataFrame, *excluded: str) -> list[str]:
    """Return all column names except those in ``excluded``, such as the key and the label."""
    return [column for column in df.columns if column not in excluded]


def columns_containing(df: DataFrame, substring: str) -> list[str]:
    """Return the column names that contain ``substring``."""
    return [column for column in df.columns if substring in column]


def string_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [field.name for field in df.schema if isinstance(field.dataType, StringType)]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def float_columns(df: DataFrame) -> list[str]:
    """Return the names of the floating-point columns, which can hold NaN and infinities."""
    return [
        f.name for f in df.schema if isinstance(f.dataType, (DoubleType, FloatType))
    ]


def with_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Add or replace columns from SQL expressions in a single projection."""
    return df.selectExpr(
        *(
            (
                f"{expressions[column]} AS {quote_identifier(column)}"
                if column in expressions
                else quote_identifier(column)
            )
            for column in dict.fromkeys([*df.columns, *expressions])
        )
    )


def nullify_non_finite(df: DataFrame) -> DataFrame:
    """Replace NaN and infinities with null in all floating-point columns."""
    return with_columns(
        df,
        {
            column: finite_or_null(quote_identifier(column))
            for column in float_columns(df)
        },
    )


def column_name(text: str) -> str:
    """Escape text for use in a column name.

    ``A-Z`` are prefixed with ``^``; other characters outside ``[a-z0-9_]`` are percent-encoded.
    """

    def escape(match: re.Match) -> str:
        char = match[0]
        return (
            f"^{char}"
            if "A" <= char <= "Z"
            else "".join(f"%{b:02x}" for b in char.encode())
        )

    return re.sub("[^a-z0-9_]", escape, text)


def feature_name(column: str) -> str:
    """Unescape a column name to recover its feature name."""
    return unquote(column.replace("^", ""))


def feature_columns(df: DataFrame, features: Iterable[str]) -> list[str]:
    """Resolve feature names to column names, raising ``ValueError`` if any are missing."""
    column_by_feature = {feature_name(column): column for column in df.columns}
    requested = list(features)
    missing = [feature for feature in requested if feature not in column_by_feature]
    if missing:
        raise ValueError(
            f"these features cannot be found or built: {', '.join(missing)}"
        )
    return [column_by_feature[feature] for feature in requested]
