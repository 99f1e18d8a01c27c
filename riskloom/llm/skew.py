"""Salted joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.operators.bounded import MAX_BROADCAST_BYTES

_SALT_COLUMN = "_skew_salt"


def join_skewed_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    spread: str,
    lookup_bytes: int | None = None,
) -> DataFrame:
    """Left join a skewed DataFrame to a lookup table with one or a few rows per key.

    Rows are salted by a hash of the ``spread`` column, and lookup rows are replicated only for the
    salts that occur with their key. If ``lookup_bytes`` is within the broadcast limit, the lookup
    table is broadcast instead.
    """
    join_keys = list(join_keys)
    if lookup_bytes is not None and lookup_bytes <= MAX_BROADCAST_BYTES:
        return df.join(F.broadcast(lookup_df), join_keys, "left")
    salted_df = _add_salt(df, spread)
    lookup_with_salts_df = (
        salted_df.groupBy(join_keys)
        .agg(F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN))
        .join(lookup_df, join_keys)
    )
    return _join_salted(salted_df, lookup_with_salts_df, join_keys)


def with_group_aggregate(
    df: DataFrame, key: str, spread: str, agg_expr: Column
) -> DataFrame:
    """Add an aliased group aggregate to each row. Unlike a window, a group can span partitions."""
    salted_df = _add_salt(df, spread)
    aggregated_df = salted_df.groupBy(key).agg(
        agg_expr, F.collect_set(_SALT_COLUMN).alias(_SALT_COLUMN)
    )
    return _join_salted(salted_df, aggregated_df, [key])


def _add_salt(df: DataFrame, spread: str) -> DataFrame:
    n_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.withColumn(
        _SALT_COLUMN, F.pmod(F.xxhash64(spread), F.lit(n_salts)).cast("int")
    )


def _join_salted(
    salted_df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    replicated_df = lookup_df.withColumn(_SALT_COLUMN, F.explode(_SALT_COLUMN))
    return salted_df.join(replicated_df, [*join_keys, _SALT_COLUMN], "left").drop(
        _SALT_COLUMN
    )
