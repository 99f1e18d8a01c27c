"""Categorical columns and their levels (distinct values)."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.scalars import fill_null, finite_or_null, number_as_text
from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators.bounded import collect_at_most, create_local_table
from riskloom.operators.cells import explode_values, unpivot_features
from riskloom.operators.columns import column_name, numeric_columns, with_columns
from riskloom.operators.ranking import running_total

MISSING_LEVEL = "MISSING"
MAX_LEVELS = 10_000


class Level(NamedTuple):
    """A distinct value of a categorical column."""

    column: str
    value: str

    @property
    def name(self) -> str:
        """A unique column name for this level, independent of the other levels."""
        return f"{self.column}_{column_name(self.value)}"

    @property
    def condition(self) -> str:
        """The SQL predicate that matches rows with this level."""
        return f"{quote_identifier(self.column)} = {literal(self.value)}"

    @property
    def indicator(self) -> str:
        """The one-hot SQL expression: 1 for rows with this level, otherwise 0."""
        return f"IF({self.condition}, 1, 0)"


def as_categories(
    df: DataFrame, columns: Sequence[str], fill_value: str = MISSING_LEVEL
) -> DataFrame:
    """Cast columns to strings (numbers as ``1.0``) and fill missing values with ``fill_value``."""
    return with_columns(df, category_exprs(df, columns, fill_value))


def category_exprs(
    df: DataFrame, columns: Sequence[str], fill_value: str
) -> dict[str, str]:
    """Build the SQL expressions used by ``as_categories``, keyed by column name."""
    all_numeric_columns = set(numeric_columns(df))
    return {
        c: fill_null(
            (
                number_as_text(quote_identifier(c))
                if c in all_numeric_columns
                else f"string({quote_identifier(c)})"
            ),
            fill_value,
        )
        for c in columns
    }


def find_levels(
    df: DataFrame, columns: Sequence[str], max_levels: int = MAX_LEVELS
) -> list[Level]:
    """Collect the levels of columns prepared by ``as_categories`` in a single pass.

    Each level becomes a column, so exceeding ``max_levels`` raises an error. Levels are never
    silently dropped.
    """
    values_df = explode_values(df, [quote_identifier(column) for column in columns])
    rows = collect_at_most(values_df.distinct(), max_levels)
    if rows is None:
        raise ValueError(
            f"{', '.join(columns)} hold more than {max_levels} levels together"
        )
    return sort_levels((Level(columns[row.slot], row.value) for row in rows), columns)


def level_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per level of the given columns, with no cardinality limit.

    A level is a ``text_value`` or a ``number_value``. ``level_no`` ranks the levels within each
    column by code point or numeric value, with the missing level last.
    """
    number_expr = f"{finite_or_null('number_value')} + 0D AS number_value"
    values_df = unpivot_features(df, columns, []).selectExpr(
        "feature AS column_name", "text_value", number_expr
    )
    text_expr = (
        f"IF(number_value IS NULL, {fill_null('text_value', MISSING_LEVEL)}, NULL)"
    )
    counts_df = (
        with_columns(values_df, {"text_value": text_expr})
        .groupBy(*values_df.columns)
        .count()
    )
    flagged_df = counts_df.selectExpr(
        "*", f"text_value <=> '{MISSING_LEVEL}' AS is_missing"
    )
    order_by = ["is_missing", "text_value", "number_value"]
    return running_total(
        flagged_df, ["column_name"], order_by, "1", "level_no"
    ).selectExpr(
        "column_name",
        "int(level_no) AS level_no",
        "text_value",
        "number_value",
        "count AS n_rows",
    )


def sort_levels(levels: Iterable[Level], columns: Sequence[str]) -> list[Level]:
    """Deduplicate levels and sort by column, then by code point, with the missing level last."""
    return sorted(
        set(levels),
        key=lambda level: (
            columns.index(level.column),
            level.value == MISSING_LEVEL,
            level.value,
        ),
    )


def levels_table(spark: SparkSession, levels: Sequence[Level]) -> DataFrame:
    """Convert an ordered list of levels to a DataFrame with a zero-based ``position``."""
    rows = [(position, *level) for position, level in enumerate(levels)]
    return create_local_table(
        spark, rows, "position int, column_name string, level string"
    )


def levels_from_table(levels_df: DataFrame) -> list[Level]:
    """Read the ordered list of levels from a DataFrame created by ``levels_table``."""
    rows = collect_at_most(
        levels_df.select("position", "column_name", "level"), MAX_LEVELS
    )
    if rows is None:
        raise ValueError(f"the table lists more than {MAX_LEVELS} levels")
    return [Level(column, value) for _, column, value in sorted(rows)]
