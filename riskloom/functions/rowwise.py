"""Row-wise statistics across columns. All except the product and weighted sum ignore nulls."""

from collections.abc import Sequence

from riskloom.functions import arrays
from riskloom.functions.sql import array, double, literal


def row_sum(values: Sequence[str]) -> str:
    """Return the row-wise sum, or 0 if all values are null."""
    return (
        "(" + " + ".join(["0D", *(f"coalesce({value}, 0D)" for value in values)]) + ")"
    )


def row_product(values: Sequence[str]) -> str:
    """Return the row-wise product, or null if any value is null."""
    return "(" + " * ".join(map(double, values)) + ")"


def row_weighted_sum(values: Sequence[str], weights: Sequence[float]) -> str:
    """Return the unnormalised weighted sum, or null if any value is null."""
    terms = (
        f"{literal(float(w))} * ({value})"
        for value, w in zip(values, weights, strict=True)
    )
    return "(" + " + ".join(terms) + ")"


def row_min(values: Sequence[str]) -> str:
    """Return the row-wise minimum."""
    return f"array_min({_to_double_array(values)})"


def row_max(values: Sequence[str]) -> str:
    """Return the row-wise maximum."""
    return f"array_max({_to_double_array(values)})"


def row_mean(values: Sequence[str]) -> str:
    """Return the row-wise mean."""
    non_null_count = " + ".join(
        ["0", *(f"IF({value} IS NULL, 0, 1)" for value in values)]
    )
    return f"try_divide({row_sum(values)}, {non_null_count})"


def row_median(values: Sequence[str]) -> str:
    """Return the row-wise median, averaging the two middle values for an even count."""
    return _aggregate_non_null(values, arrays.sorted_median("_present"))


def row_variance(values: Sequence[str]) -> str:
    """Return the row-wise population variance, which is 0 for a single value."""
    return _aggregate_non_null(values, arrays.population_variance("_present"))


def row_kurtosis(values: Sequence[str]) -> str:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if constant."""
    return _aggregate_non_null(values, arrays.array_kurtosis("_present"))


def _to_double_array(values: Sequence[str]) -> str:
    return f"CAST({array(values)} AS ARRAY<DOUBLE>)"


def _aggregate_non_null(values: Sequence[str], agg_expr: str) -> str:
    """Evaluate ``agg_expr`` over the sorted non-null values, bound once as ``_present``."""
    non_null_values = f"sort_array(array_compact({_to_double_array(values)}))"
    return f"transform(array({non_null_values}), _present -> {agg_expr})[0]"
