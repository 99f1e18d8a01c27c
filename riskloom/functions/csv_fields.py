"""Strict parsing and validation of CSV lines and fields.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``15d``. Incoming files
must be validated line by line instead, so the rules are defined as regular expressions.
"""

from collections.abc import Sequence

from riskloom.functions.sql import literal

# Strings that represent a missing value.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "nan")

# Possessive quantifiers keep matching linear-time and avoid stack overflows on long lines.
_FIELD = r'"(?:[^"]++|"")*+"|[^",]*+'
_LINE = rf"\A(?:{_FIELD})(?:,(?:{_FIELD}))*+\z"
_INTEGER = r"\A *+[+-]?[0-9]++ *+\z"
_NUMBER = (
    r"\A *+(?:[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|-?inf) *+\z"
)


def split_line(line: str) -> str:
    """Split a line into unquoted fields, or return null if its quoting is malformed."""
    raw_fields = (
        f"regexp_extract_all(concat({line}, ','), {literal(f'({_FIELD}),')}, 1)"
    )
    unquoted = """replace(substr(_field, 2, length(_field) - 2), '""', '"')"""
    return (
        f"""CASE WHEN NOT contains({line}, '"') THEN split({line}, ',')"""
        f" WHEN {line} RLIKE {literal(_LINE)}"
        f""" THEN transform({raw_fields}, _field -> IF(startswith(_field, '"'), {unquoted}, _field)) END"""
    )


def null_if_token(field: str, null_tokens: Sequence[str] = NULL_TOKENS) -> str:
    """Replace the field with null if it matches one of ``null_tokens``."""
    return f"IF({field} IN ({', '.join(map(literal, null_tokens))}), NULL, {field})"


def fits(field: str, data_type: str) -> str:
    """Check whether a field parses as the given numeric type. Return null for a null field."""
    if data_type == "double":
        return f"({field} RLIKE {literal(_NUMBER)})"
    in_range = f"({field} IS NULL OR try_cast({field} AS {data_type}) IS NOT NULL)"
    return f"({field} RLIKE {literal(_INTEGER)} AND {in_range})"
