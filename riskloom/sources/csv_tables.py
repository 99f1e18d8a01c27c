"""Read CSV exports from any tool, with column types declared or inferred from all rows.

Parsing tolerates formatting differences, but a value that is invalid for its type raises an error.
In contrast, ``sources.deliveries`` enforces a fixed grammar and quarantines malformed lines.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions import csv_fields
from riskloom.functions.sql import array, literal, quote_identifier, quote_identifiers
from riskloom.operators.columns import lowercase_columns, require_columns, with_columns

# Null tokens written by spreadsheets, databases and DataFrame libraries.
NULL_VALUES = (
    *(
        "",
        "NA",
        "N/A",
        "n/a",
        "#N/A",
        "#N/A N/A",
        "#NA",
        "<NA>",
        "NULL",
        "null",
        "None",
    ),
    *("NaN", "-NaN", "nan", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN"),
)

_INFINITY = r"(?i)\A *+[+-]?inf(?:inity)? *+\z"
_ZERO_FRACTION = r"(?<=[0-9])\.0*+ *+\z"


def read_csv(
    spark: SparkSession,
    path: str,
    types: Mapping[str, str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read a CSV file, or a directory of files with the same columns in any order and case.

    Column names are lowercased and null tokens become null. Integers may end in ``.0`` and are
    parsed without loss of precision; infinities are preserved. Columns absent from ``types`` are
    inferred in one extra pass. By default, only files with a quoted line break are read as
    ``multiline``, since multiline files cannot be split across tasks.
    """
    layouts = _group_files_by_layout(spark, path, multiline)
    group_dfs = {
        files[0]: _read_file_group(spark, files, is_multiline)
        for (_, is_multiline), files in layouts.items()
    }
    if not group_dfs:
        raise ValueError(f"{path} holds no CSV file with a header")
    columns = list(
        dict.fromkeys(column for df in group_dfs.values() for column in df.columns)
    )
    column_types = {
        column: dtype for column, dtype in (types or {}).items() if column in columns
    }
    untyped_columns = [column for column in columns if column not in column_types]
    validated_dfs = (
        require_columns(df, columns, file) for file, df in group_dfs.items()
    )
    raw_df = reduce(DataFrame.unionByName, validated_dfs).select(
        *quote_identifiers([*column_types, *untyped_columns])
    )

    string_df = with_columns(
        raw_df,
        {
            c: csv_fields.null_if_token(quote_identifier(c), NULL_VALUES)
            for c in columns
        },
    )
    if untyped_columns:
        fields = string_df.selectExpr(
            f"posexplode({array(quote_identifiers(untyped_columns))}) AS (slot, field)"
        )
        for row in infer_types(fields, ["slot"], _is_castable_expr).collect():
            column_types[untyped_columns[row.slot]] = row.inferred_type
    cast_exprs = {
        column: _strict_cast_expr(column, dtype)
        for column, dtype in column_types.items()
        if dtype != "string"
    }
    return with_columns(string_df, cast_exprs)


def infer_types(
    fields: DataFrame,
    group_by: Sequence[str],
    is_castable: Callable[[str, str], str] = csv_fields.fits,
) -> DataFrame:
    """Infer the narrowest type (bigint, double or string) valid for every ``field`` in a group.

    All-null groups default to double. The result also includes ``n_rows`` and ``n_filled``.
    """
    type_rank = (
        f"CASE WHEN field IS NULL THEN NULL WHEN {is_castable('field', 'bigint')} THEN 0"
        f" WHEN {is_castable('field', 'double')} THEN 1 ELSE 2 END"
    )
    return fields.groupBy(*group_by).agg(
        F.expr(
            f"array('bigint', 'double', 'string')[coalesce(max({type_rank}), 1)] AS inferred_type"
        ),
        F.expr("count(*) AS n_rows"),
        F.expr("count(field) AS n_filled"),
    )


def _group_files_by_layout(
    spark: SparkSession, path: str, multiline: bool | None
) -> dict[tuple[int, bool], list[str]]:
    """Group files by header hash and multiline mode, detected from unbalanced quotes if unset."""
    lines = spark.read.text(path, recursiveFileLookup=True).selectExpr(
        "_metadata.file_path AS file",
        "IF(_metadata.file_block_start = 0, monotonically_increasing_id(), NULL) AS place",
        "xxhash64(value) AS content",
        """(octet_length(value) - octet_length(replace(value, '"'))) % 2 = 1 AS is_open""",
    )
    # Safe to collect: one row per file, like the file listing Spark already keeps on the driver.
    file_summaries = (
        lines.groupBy("file")
        .agg(F.min_by("content", "place"), F.max("is_open"))
        .collect()
    )
    layouts = defaultdict(list)
    for file, header_hash, has_open_quote in sorted(file_summaries):
        layouts[header_hash, has_open_quote if multiline is None else multiline].append(
            unquote(file)
        )
    return layouts


def _read_file_group(
    spark: SparkSession, files: Sequence[str], multiline: bool
) -> DataFrame:
    escaped_paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", file) for file in files]
    options = {"header": True, "escape": '"', "mode": "FAILFAST"}
    schema = spark.read.csv(escaped_paths[0], **options).schema
    return lowercase_columns(
        spark.read.csv(escaped_paths, schema, multiLine=multiline, **options)
    )


def _strip_zero_fraction(field: str, data_type: str) -> str:
    is_integer = data_type.endswith("int")
    return (
        f"regexp_replace({field}, {literal(_ZERO_FRACTION)}, '')"
        if is_integer
        else field
    )


def _is_castable_expr(field: str, data_type: str) -> str:
    if data_type.endswith("int"):
        return csv_fields.fits(_strip_zero_fraction(field, data_type), data_type)
    if data_type in ("double", "float"):
        return f"({csv_fields.fits(field, 'double')} OR {field} RLIKE {literal(_INFINITY)})"
    return f"({field} IS NULL OR try_cast({field} AS {data_type}) IS NOT NULL)"


def _strict_cast_expr(column: str, data_type: str) -> str:
    field = quote_identifier(column)
    error_message = f"concat({literal(f'{column} is not a {data_type}: ')}, {field})"
    cast_expr = f"try_cast({_strip_zero_fraction(field, data_type)} AS {data_type})"
    return f"IF(NOT {_is_castable_expr(field, data_type)}, raise_error({error_message}), {cast_expr})"
