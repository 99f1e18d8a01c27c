"""Global running totals and ranks without a single-partition window.

Rows are partitioned into ordered buckets. Each bucket is computed independently, then offset by the
total of the preceding buckets.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskloom.functions.sql import literal, quote_identifier
from riskloom.operators.bounded import create_local_table
from riskloom.sources.workspace import checkpoint

MAX_BUCKET_ROWS = 1_000_000
_MIN_BUCKET_BITS = 8


def random_hash_expr(key: str, seed: int, salt: str) -> str:
    """Build a uniform, seeded 64-bit hash of the key, independent of row order and partitioning."""
    return f"xxhash64({literal(f'{salt}:{seed}')}, {quote_identifier(key)})"


def bucket_bits(n_rows: int) -> int:
    """Return the number of leading hash bits needed to cap buckets at about ``MAX_BUCKET_ROWS``."""
    return max(_MIN_BUCKET_BITS, (n_rows // MAX_BUCKET_ROWS).bit_length())


def hash_bucket_expr(hash_expr: str, bits: int) -> str:
    """Build an expression mapping a hash to one of ``2 ** bits`` ordered, equal-width buckets."""
    return f"shiftright({hash_expr}, {64 - bits})"


def random_rank(
    df: DataFrame, key: str, seed: int, salt: str, output_col: str
) -> DataFrame:
    """Add a random 1-based rank whose order depends only on the unique key, seed and salt."""
    hash_expr = random_hash_expr(key, seed, salt)
    bucket_expr = hash_bucket_expr(hash_expr, bucket_bits(df.count()))
    hashed_df = df.selectExpr("*", f"{hash_expr} AS _draw", f"{bucket_expr} AS _bucket")
    # Safe to collect: a few hundred rows, or up to two per million rows of a very large table.
    bucket_sizes = dict(sorted(hashed_df.groupBy("_bucket").count().collect()))
    bucket_offsets = zip(bucket_sizes, accumulate(bucket_sizes.values(), initial=0))
    offsets_df = create_local_table(
        df.sparkSession, bucket_offsets, "_bucket bigint, _offset bigint"
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("_bucket").orderBy("_draw", key)
    )
    return (
        hashed_df.join(F.broadcast(offsets_df), "_bucket")
        .withColumn(output_col, F.col("_offset") + rank_in_bucket)
        .drop("_draw", "_bucket", "_offset")
    )


def running_total(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    weight_expr: str,
    output_col: str,
) -> DataFrame:
    """Add the inclusive running sum of ``weight_expr`` per group. Group keys must be non-null."""
    partitioned_df = df.repartitionByRange(*group_cols, *order_cols)
    # Range bounds are sampled, so checkpoint to ensure both branches see the same partitions.
    bucketed_df = checkpoint(
        partitioned_df.withColumn("_bucket", F.spark_partition_id())
    )
    bucket_keys = [*group_cols, "_bucket"]
    totals_df = bucketed_df.groupBy(*bucket_keys).agg(
        F.expr(f"sum({weight_expr}) AS _total")
    )
    cumulative_total = F.sum("_total").over(
        Window.partitionBy(*group_cols).orderBy("_bucket")
    )
    offsets_df = totals_df.select(
        *bucket_keys, (cumulative_total - F.col("_total")).alias("_offset")
    )
    bucket_window = (
        Window.partitionBy(*bucket_keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    total = F.col("_offset") + F.sum(F.expr(weight_expr)).over(bucket_window)
    return (
        bucketed_df.join(offsets_df, bucket_keys)
        .withColumn(output_col, total)
        .drop("_bucket", "_offset")
    )
