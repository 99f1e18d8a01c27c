"""Statistics over arrays of non-null doubles. A statistic that overflows evaluates to null."""

from riskloom.functions.scalars import finite_or_null, stable_mean

SUMMARY_STATS = ("min", "max", "mean", "median", "var")


def array_mean(values: str) -> str:
    """Return the mean, or null for an empty array."""
    return f"try_divide({_array_sum(values, '_x')}, size({values}))"


def sorted_median(values: str) -> str:
    """Return the median of a sorted array (averaging the middle pair), or null if it is empty."""
    lower = f"get({values}, shiftright(size({values}) - 1, 1))"
    upper = f"get({values}, shiftright(size({values}), 1))"
    return f"({lower} / 2 + {upper} / 2)"


def sorted_summary(values: str) -> str:
    """Return the ``SUMMARY_STATS`` of a sorted array (using sample variance), or null if empty."""
    minimum = f"{values}[0]"
    maximum = f"{values}[size({values}) - 1]"
    zero_variance = f"IF(size({values}) > 1, 0D, NULL)"
    finish_expr = stable_mean(f"_total / size({values})", minimum, maximum)
    mean = f"aggregate({values}, 0D, (_sum, _x) -> _sum + _x, _total -> {finish_expr})"
    variance = f"{_central_moment_sum(values, 2)} / (size({values}) - 1)"
    return (
        f"CASE WHEN size({values}) = 0 THEN NULL"
        f" WHEN {minimum} = {maximum} THEN array({minimum}, {minimum}, {minimum}, {minimum}, {zero_variance})"
        f" ELSE array({minimum}, {maximum}, {mean}, {sorted_median(values)}, {variance}) END"
    )


def population_variance(values: str) -> str:
    """Return the population variance: null for an empty array, exactly 0 for a constant one."""
    return f"IF({_is_constant(values)}, 0D, try_divide({_central_moment_sum(values, 2)}, size({values})))"


def array_kurtosis(values: str) -> str:
    """Return the bias-corrected excess kurtosis: null for fewer than four values, 0 if constant."""
    n = f"CAST(size({values}) AS DOUBLE)"
    moment_ratio = f"try_divide({_central_moment_sum(values, 4)}, pow({_central_moment_sum(values, 2)}, 2))"
    return (
        f"CASE WHEN {n} < 4 THEN NULL WHEN {_is_constant(values)} THEN 0D"
        f" ELSE ({n} * ({n} + 1) * {moment_ratio} - 3 * ({n} - 1)) * ({n} - 1)"
        f" / (({n} - 2) * ({n} - 3)) END"
    )


def _is_constant(values: str) -> str:
    return f"array_min({values}) = array_max({values})"


def _array_sum(values: str, term: str) -> str:
    return f"aggregate({values}, 0D, (_sum, _x) -> _sum + {term}, _sum -> {finite_or_null('_sum')})"


def _central_moment_sum(values: str, power: int) -> str:
    second_pass = _array_sum(values, f"pow(_x - _total / size({values}), {power})")
    return f"aggregate({values}, 0D, (_sum, _x) -> _sum + _x, _total -> {second_pass})"
