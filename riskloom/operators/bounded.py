"""Collect and broadcast helpers guarded by size limits."""

from collections.abc import Iterable, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MAX_BROADCAST_BYTES = 32 * 2**20


def collect_at_most(df: DataFrame, limit: int) -> list[Row] | None:
    """Collect all rows, or return ``None`` if there are more than ``limit``. Never truncates."""
    rows = df.limit(limit + 1).collect()
    return rows if len(rows) <= limit else None


def broadcast_if_small(df: DataFrame, n_bytes: int) -> DataFrame:
    """Add a broadcast hint if the measured size ``n_bytes`` is within the broadcast threshold."""
    return F.broadcast(df) if n_bytes <= MAX_BROADCAST_BYTES else df


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the size of a materialized table with a full scan. Returns 0 only if it is empty."""
    return df.selectExpr(f"coalesce(sum({_row_bytes_expr(df)}), 0)").first()[0]


def is_broadcastable(df: DataFrame, max_rows: int = 10_000) -> bool:
    """Check whether a table is small enough to broadcast, without fully scanning a large one."""
    row_sizes = collect_at_most(df.selectExpr(_row_bytes_expr(df)), max_rows)
    return (
        row_sizes is not None
        and sum(size for (size,) in row_sizes) <= MAX_BROADCAST_BYTES
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from driver-side rows, such as fitted values or metrics.

    The rows are transferred with Arrow to avoid triggering a Spark job.
    """
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    arrow_table = pa.Table.from_pylist(records, to_arrow_schema(struct_type))
    return spark.createDataFrame(arrow_table, struct_type).coalesce(1)


def _row_bytes_expr(df: DataFrame) -> str:
    return f"octet_length(string(struct(*))) + {8 * len(df.columns)}"
