"""Data profiling: non-null counts, cardinality, join key audits and dataset comparisons."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import (
    array,
    literal_array,
    double,
    literal,
    quote_identifier,
)
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import unpivot_features

# Columns with fewer distinct values than this are considered categorical rather than continuous.
LOW_CARDINALITY_THRESHOLD = 10

_KINDS = (
    (IntegralType, "integer"),
    (FractionalType, "float"),
    (StringType, "string"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def table_profile(frame: DataFrame) -> DataFrame:
    """Return each column's position, type kind, row count and count of non-null, non-NaN values."""
    kinds = [_get_type_kind(field) for field in frame.schema]
    count_exprs = [
        (
            f"count(nanvl({quote_identifier(column)}, NULL))"
            if kind == "float"
            else f"count({quote_identifier(column)})"
        )
        for column, kind in zip(frame.columns, kinds)
    ]
    counts_df = frame.selectExpr(
        "count(*) AS n_rows", f"{array(count_exprs)} AS filled"
    )
    return counts_df.selectExpr(
        "n_rows", "posexplode_outer(filled) AS (slot, n_filled)"
    ).selectExpr(
        _column_name_expr(frame),
        "slot + 1 AS column_no",
        f"{literal_array(kinds)}[slot] AS data_kind",
        "n_rows",
        "n_filled",
    )


def column_cardinality(frame: DataFrame) -> DataFrame:
    """Return the exact ``n_distinct`` of each column, excluding nulls, NaN and infinities."""
    unpivoted_df = frame.selectExpr(
        f"inline({array(_typed_value_expr(index, field) for index, field in enumerate(frame.schema))})"
    )
    distinct_df = unpivoted_df.dropna(
        "all", subset=["whole", "fraction", "text"]
    ).distinct()
    zero_counts_df = create_local_table(
        frame.sparkSession,
        [(index, 0) for index in range(len(frame.columns))],
        "slot int, n int",
    )
    return (
        distinct_df.selectExpr("slot", "1 AS n")
        .union(zero_counts_df)
        .groupBy("slot")
        .agg(F.sum("n").alias("n_distinct"))
        .selectExpr(_column_name_expr(frame), "n_distinct")
    )


def approx_column_cardinality(frame: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate ``column_cardinality`` with one theta sketch per column, without shuffling values.

    Counts below ``2 ** precision`` are exact. Above that, the relative standard error is
    ``2 ** (-precision / 2)``, which is 0.8% by default.
    """
    counts_expr = array(
        _approx_distinct_expr(field, precision) for field in frame.schema
    )
    return (
        frame.selectExpr(f"{counts_expr} AS counts")
        .selectExpr("posexplode_outer(counts) AS (slot, n_distinct)")
        .selectExpr(_column_name_expr(frame), "n_distinct")
    )


def _approx_distinct_expr(field: StructField, precision: int) -> str:
    """Build an approximate distinct count expression that is exact up to ``2 ** precision``."""
    value_expr = _normalized_value_expr(field)
    hash_expr = f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))"
    return f"theta_sketch_estimate(theta_sketch_agg({hash_expr}, {precision}))"


def audit_join_keys(
    key: str,
    side_tables: Mapping[str, DataFrame],
    spine_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Report null, duplicate, skewed and orphaned keys and unmatched spine rows per side table.

    All tables are counted by key in one pre-aggregated shuffle, which avoids skewed joins.
    """
    tables = [*side_tables.values(), *spine_tables.values()]
    tagged_dfs = (
        df.selectExpr(f"{quote_identifier(key)} AS key", f"{i} AS source")
        for i, df in enumerate(tables)
    )
    key_counts_df = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("key")
        .agg(
            *(F.expr(f"count_if(source = {i}) AS rows_{i}") for i in range(len(tables)))
        )
    )
    spine_count_cols = {
        name: f"rows_{len(side_tables) + i}" for i, name in enumerate(spine_tables)
    }

    def build_audit_expr(table_name: str, count_col: str) -> str:
        non_null_count = f"IF(key IS NULL, 0, {count_col})"
        metrics = {
            "n_rows": f"sum({count_col})",
            "null_key_rows": f"sum({count_col} - {non_null_count})",
            "n_keys": f"count_if({non_null_count} > 0)",
            "repeated_keys": f"count_if({non_null_count} > 1)",
            "max_rows_per_key": f"max({non_null_count})",
            "orphan_rows": f"sum(IF({' + '.join(spine_count_cols.values())} = 0, {non_null_count}, 0))",
            **{
                f"{spine}_unmatched": f"sum(IF({non_null_count} = 0, {col}, 0))"
                for spine, col in spine_count_cols.items()
            },
        }
        fields = ", ".join(
            f"coalesce({expr}, 0) AS {alias}" for alias, expr in metrics.items()
        )
        return f"struct({literal(table_name)} AS table_name, {fields})"

    audits_expr = array(
        build_audit_expr(name, f"rows_{i}") for i, name in enumerate(side_tables)
    )
    return key_counts_df.selectExpr(f"{audits_expr} AS audits").selectExpr(
        "inline_outer(audits)"
    )


def compare_datasets(
    frame: DataFrame,
    columns: Sequence[str],
    dataset_col: str,
    dataset_names: Sequence[str],
) -> DataFrame:
    """Return non-null counts and numeric min, max and mean per feature and non-empty dataset.

    For string features, ``unseen_rows`` counts the rows whose value never appears in the first
    dataset in ``dataset_names``.
    """
    partial_aggs = []
    for i, name in enumerate(dataset_names):
        in_dataset = f"{quote_identifier(dataset_col)} = {literal(name)}"
        numeric_expr = f"IF({in_dataset}, number_value, NULL)"
        partial_aggs += [
            f"count_if({in_dataset}) AS rows_{i}",
            f"count(IF({in_dataset}, text_value, NULL)) AS texts_{i}",
            *(
                f"{agg}({numeric_expr}) AS {agg}_{i}"
                for agg in ("count", "min", "max", "sum")
            ),
        ]
    partial_stats_df = (
        unpivot_features(frame, columns, [dataset_col])
        .groupBy("slot", "feature", "text_value")
        .agg(*map(F.expr, partial_aggs))
    )
    summaries_expr = array(
        f"struct({literal(name)} AS {quote_identifier(dataset_col)}, sum(rows_{i}) AS n_rows,"
        f" sum(count_{i} + texts_{i}) AS n_filled, min(min_{i}) AS min_value,"
        f" max(max_{i}) AS max_value, try_divide(sum(sum_{i}), sum(count_{i})) AS mean_value,"
        f" sum(IF(texts_0 = 0, texts_{i}, 0)) AS unseen_rows)"
        for i, name in enumerate(dataset_names)
    )
    is_text = literal_array(
        _get_type_kind(frame.schema[column]) == "string" for column in columns
    )
    return (
        partial_stats_df.groupBy("slot", "feature")
        .agg(F.expr(f"{summaries_expr} AS summaries"))
        .selectExpr("slot", "feature", "inline_outer(summaries)")
        .filter("n_rows > 0")
        .withColumn("unseen_rows", F.expr(f"IF({is_text}[slot], unseen_rows, NULL)"))
        .drop("slot")
    )


def _get_type_kind(field: StructField) -> str:
    matches = (kind for types, kind in _KINDS if isinstance(field.dataType, types))
    return next(matches, field.dataType.typeName())


def _column_name_expr(frame: DataFrame) -> str:
    return f"{literal_array(frame.columns)}[slot] AS column_name"


def _normalized_value_expr(field: StructField) -> str:
    """Build a column expression that maps non-finite floats to null and -0.0 to 0.0."""
    if isinstance(field.dataType, (DoubleType, FloatType)):
        return f"({finite_or_null(double(quote_identifier(field.name)))} + 0D)"
    return quote_identifier(field.name)


def _typed_value_expr(column_index: int, field: StructField) -> str:
    """Build a struct holding the value as bigint, double or string, whichever keeps precision."""
    field_exprs = {"whole": "NULL", "fraction": "NULL", "text": "NULL"}
    value_expr = _normalized_value_expr(field)
    if isinstance(field.dataType, IntegralType):
        field_exprs["whole"] = value_expr
    elif _get_type_kind(field) == "timestamp":
        # Hashing a single 64-bit value is collision-free and cheaper than formatting a timestamp.
        field_exprs["whole"] = f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))"
    elif isinstance(field.dataType, (DoubleType, FloatType)):
        field_exprs["fraction"] = value_expr
    else:
        field_exprs["text"] = value_expr
    return (
        f"struct({column_index} AS slot, bigint({field_exprs['whole']}) AS whole,"
        f" double({field_exprs['fraction']}) AS fraction, string({field_exprs['text']}) AS text)"
    )
