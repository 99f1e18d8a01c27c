"""Scalar arithmetic expressions. Missing or undefined numbers are always null, never NaN."""

import math
import sys

from riskloom.functions.sql import double, literal

_MAX_DOUBLE = literal(sys.float_info.max)
_MIN_POSITIVE_DOUBLE = literal(math.ulp(0.0))
_CANCELLATION_TOLERANCE = 1e-15


def finite_or_null(value: str) -> str:
    """Replace NaN and positive or negative infinity with null."""
    return f"IF(abs({value}) <= {_MAX_DOUBLE}, {value}, NULL)"


def sentinel_to_null(value: str, sentinel: float) -> str:
    """Replace a missing-value sentinel with null."""
    return f"nullif({value}, {literal(sentinel)})"


def fill_null(value: str, replacement: str | float | None) -> str:
    """Replace null with a constant."""
    return f"coalesce({value}, {literal(replacement)})"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return the quotient, or null if the denominator is zero."""
    return f"try_divide({numerator}, {denominator})"


def stable_mean(mean: str, minimum: str, maximum: str) -> str:
    """Return ``mean``, or exactly 0 if it is within rounding error of zero, or null on overflow.

    The tolerance scales with the ``minimum`` and ``maximum`` of the averaged values.
    Floating-point cancellation leaves an error whose sign depends on row order, and a logarithm
    or a tree split would turn that noise into a feature.
    """
    is_near_zero = f"abs({mean}) <= {literal(_CANCELLATION_TOLERANCE)} * greatest(-({minimum}), {maximum})"
    return f"IF({is_near_zero}, 0D, {finite_or_null(mean)})"


def number_as_text(value: str) -> str:
    """Cast any numeric type to a category string such as ``1.0``, or null if not finite."""
    return f"CAST({finite_or_null(double(value))} + 0D AS STRING)"


def square_root(value: str) -> str:
    """Return the square root, or null for a negative value."""
    return f"IF({value} >= 0, sqrt({value}), NULL)"


def log2(value: str) -> str:
    """Return the base-2 logarithm, or null for a non-positive value."""
    return f"log2({value})"


def square(value: str) -> str:
    """Return the square, or null on overflow."""
    return finite_or_null(f"pow({value}, 2)")


def sigmoid(margin: str) -> str:
    """Convert log-odds to a probability."""
    return f"1 / (1 + exp(-({margin})))"


def magnitude_bucket(value: str, bits: int) -> str:
    """Map a value to a monotonic log-scale bucket id, with relative bucket width ``2 ** -bits``.

    Bucket boundaries do not depend on the data, so they are deterministic across executors and
    retries. There are fewer than ``2 ** (bits + 12)`` buckets.
    """
    log_magnitude = (
        f"ln(least(greatest(abs({value}), {_MIN_POSITIVE_DOUBLE}), {_MAX_DOUBLE}))"
    )
    return (
        f"CAST(signum({value}) * rint(({log_magnitude} + 746) * {2**bits}) AS BIGINT)"
    )
