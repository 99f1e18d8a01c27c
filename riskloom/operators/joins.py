"""Lookup joins and key filters, with hot key detection and salting to handle skew."""

import heapq
from collections.abc import Callable, Sequence
from itertools import batched, chain, pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import quote_identifier, quote_identifiers
from riskloom.operators.bounded import (
    broadcast_if_small,
    is_broadcastable,
    measure_size_bytes,
)
from riskloom.operators.columns import columns_except, require_columns
from riskloom.sources.workspace import checkpoint

MAX_KEY_ROWS = 100_000
MAX_PUSHED_RANGES = 64
_KEY_BUCKETS = 4_096


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame | None:
    """Return keys with over ``max_rows`` rows and their ``_rows`` counts, or ``None`` if none."""
    counts_df = df.groupBy(*keys).agg(F.expr("count(*) AS _rows"))
    return _prepare_hot_keys(counts_df.filter(f"_rows > {max_rows}"))


def filter_hot_keys(
    hot_keys_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame | None:
    """Return the hot keys present in ``keys_df``, or ``None`` if there are none."""
    return _prepare_hot_keys(
        hot_keys_df.join(keys_df.select(*keys), list(keys), "left_semi")
    )


def filter_by_keys(
    df: DataFrame,
    keys_df: DataFrame,
    keys: Sequence[str],
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Keep rows whose key is in ``keys_df``, filtering hot keys separately to avoid shuffle skew."""
    keys = list(keys)
    df = df.dropna(subset=keys)
    hot_keys_df = find_hot_keys(df, keys, max_key_rows)
    if hot_keys_df is None:
        return df.join(keys_df, keys, "left_semi")
    small_groups_df = df.join(hot_keys_df, keys, "left_anti").join(
        keys_df, keys, "left_semi"
    )
    requested_hot_keys_df = filter_hot_keys(hot_keys_df, keys_df, keys)
    return (
        small_groups_df
        if requested_hot_keys_df is None
        else small_groups_df.union(df.join(requested_hot_keys_df, keys, "left_semi"))
    )


def build_key_range_filter(keys_df: DataFrame, key: str) -> str:
    """Build a range predicate covering the integer keys, for page skipping in key-sorted files.

    The ranges exclude the widest gaps between keys. The predicate only prunes the scan, so the
    caller must still join to get an exact match.
    """
    column = quote_identifier(key)
    non_null_keys_df = keys_df.select(key).dropna()
    min_key, max_key = non_null_keys_df.agg(F.min(key), F.max(key)).first()
    if min_key is None:
        return "false"
    bucket = F.expr(f"{column} DIV {(max_key - min_key) // _KEY_BUCKETS + 1}")
    bucket_bounds = sorted(
        row[1:]
        for row in non_null_keys_df.groupBy(bucket)
        .agg(F.min(key), F.max(key))
        .collect()
    )
    gaps = ((previous[1], current[0]) for previous, current in pairwise(bucket_bounds))
    widest_gaps = heapq.nlargest(
        MAX_PUSHED_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0]
    )
    ranges = batched(sorted([min_key, *chain(*widest_gaps), max_key]), 2)
    return " OR ".join(
        f"({column} >= {lower} AND {column} <= {upper})" for lower, upper in ranges
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    match_nulls: bool = False,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    max_key_rows: int = MAX_KEY_ROWS,
) -> DataFrame:
    """Left-join a lookup table, then apply the optional ``transform`` to the result.

    Duplicate join keys fan out rows. Non-key columns present in both tables get the suffixes ``_x``
    and ``_y``. ``match_nulls`` makes the join null-safe. A small lookup table is broadcast;
    otherwise, keys with more than ``max_key_rows`` rows on either side are salted.
    """
    require_columns(df, keys, "the table to enrich")
    require_columns(lookup_df, keys, "the side table")
    lookup_columns = columns_except(lookup_df, *keys)
    overlapping_columns = set(lookup_columns) & set(df.columns)
    left = df.withColumnsRenamed(
        {column: f"{column}_x" for column in overlapping_columns}
    )
    right = lookup_df.withColumnsRenamed(
        {column: f"{column}_y" for column in overlapping_columns}
    )
    if not match_nulls:
        right = right.filter(
            " AND ".join(f"{key} IS NOT NULL" for key in quote_identifiers(keys))
        )
    output_columns = quote_identifiers([*left.columns, *columns_except(right, *keys)])
    if is_broadcastable(right):
        joined_df = _null_safe_left_join(left, F.broadcast(right), keys)
    else:
        joined_df = _salted_left_join(left, right, keys, max_key_rows)
    result_df = joined_df.select(*output_columns)
    return result_df.transform(transform) if transform else result_df


def _prepare_hot_keys(counts_df: DataFrame) -> DataFrame | None:
    """Checkpoint the hot keys and broadcast them if small; return ``None`` if there are none.

    For larger tables, the join strategy is left to adaptive query execution.
    """
    checkpointed_df = checkpoint(counts_df)
    return (
        broadcast_if_small(checkpointed_df, n_bytes)
        if (n_bytes := measure_size_bytes(checkpointed_df))
        else None
    )


def _null_safe_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join with null-safe equality, keeping only the left side's key columns."""
    right_aliases = {key: f"_side_{i}" for i, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(
            f"{quote_identifier(key)} <=> {alias}"
            for key, alias in right_aliases.items()
        )
    )
    return left.join(right.withColumnsRenamed(right_aliases), condition, "left").drop(
        *right_aliases.values()
    )


def _salted_left_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], max_rows: int
) -> DataFrame:
    left_hot_keys_df = find_hot_keys(left, keys, max_rows)
    right_hot_keys_df = find_hot_keys(right, keys, max_rows)
    join_keys = list(keys)
    if left_hot_keys_df is not None:
        left, right = _salt_hot_keys(
            left, right, keys, left_hot_keys_df, max_rows, "_left_salt"
        )
        join_keys.append("_left_salt")
    if right_hot_keys_df is None:
        return _null_safe_left_join(left, right, join_keys)
    right, left = _salt_hot_keys(
        right, left, keys, right_hot_keys_df, max_rows, "_right_salt"
    )
    joined_df = _null_safe_left_join(
        left, right.withColumn("_matched", F.lit(True)), [*join_keys, "_right_salt"]
    )
    # Right-side hot keys always have a match, so drop replicated rows whose salt bucket was empty.
    return joined_df.filter("_matched OR _right_salt IS NULL")


def _salt_hot_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    hot_keys_df: DataFrame,
    max_rows: int,
    salt_column: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys on the skewed side and replicate the other side's rows for each salt value."""
    n_buckets_expr = f"(_rows DIV {max_rows} + 1)"
    # Hash row content and partition ID, not row order, so that task retries produce the same salt.
    hash_expr = f"xxhash64({', '.join(quote_identifiers(skewed_df.columns))}, spark_partition_id())"
    skewed_with_counts_df = _null_safe_left_join(
        skewed_df.withColumn(salt_column, F.expr(hash_expr)), hot_keys_df, keys
    )
    other_with_counts_df = _null_safe_left_join(other_df, hot_keys_df, keys)
    return (
        skewed_with_counts_df.withColumn(
            salt_column, F.expr(f"pmod({salt_column}, {n_buckets_expr})")
        ).drop("_rows"),
        other_with_counts_df.withColumn(
            salt_column, F.expr(f"explode_outer(sequence(0L, {n_buckets_expr} - 1))")
        ).drop("_rows"),
    )
