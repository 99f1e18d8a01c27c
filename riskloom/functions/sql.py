"""Quoting and escaping of SQL identifiers and literals."""

import math
import re
from collections.abc import Iterable

_PLAIN_TEXT = re.compile(r"[\w .,:/+-]*", re.ASCII)


def quote_identifier(name: str) -> str:
    """Quote a column name, escaping any backticks it contains."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    """Quote each column name."""
    return [quote_identifier(name) for name in names]


def literal(value: str | float | bool | None) -> str:
    """Format a value as a SQL literal.

    Strings with special characters are hex-encoded so that parser settings cannot affect them.
    """
    if value is None:
        return "NULL"
    if isinstance(value, str):
        if _PLAIN_TEXT.fullmatch(value):
            return f"'{value}'"
        return f"CAST(X'{value.encode().hex()}' AS STRING)"
    if isinstance(value, float):
        return (
            f"{float(value)!r}D"
            if math.isfinite(value)
            else f"CAST('{value}' AS DOUBLE)"
        )
    if isinstance(value, int):
        return str(value)
    raise TypeError(f"cannot spell a {type(value).__name__} as a SQL constant")


def array(exprs: Iterable[str]) -> str:
    """Build a SQL array from expressions."""
    return f"array({', '.join(exprs)})"


def literal_array(values: Iterable[str | float | None]) -> str:
    """Build a SQL array of literals."""
    return array(map(literal, values))


def double(value: str) -> str:
    """Cast an expression to double."""
    return f"CAST({value} AS DOUBLE)"
