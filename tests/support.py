"""Helpers for setting up test data and comparing results."""

import math
import os
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.bounded import create_local_table

NAN, INF = math.nan, math.inf
TABLES = (
    "train_applications",
    "test_applications",
    "client_profile",
    "payments",
    "applications_history",
    "csv_lines",
    "region_terms",
    "model_trees",
)


def get_data_dir(name: str) -> str:
    if not (root := os.environ.get("TEST_DATA_DIR")):
        raise pytest.UsageError(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01"
        )
    return str(Path(root) / name)


def open_duckdb_tables(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def write_source_csv_files(
    connection: duckdb.DuckDBPyConnection, output_dir: Path, where: str = "true"
) -> None:
    """Reconstruct the source CSV files from the ``csv_lines`` rows that match ``where``."""
    query = f"""SELECT file_name, list(line_text ORDER BY line_no) FROM csv_lines
        WHERE {where} GROUP BY file_name"""
    for name, lines in connection.sql(query).fetchall():
        (output_dir / name).parent.mkdir(parents=True, exist_ok=True)
        (output_dir / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )


def table(spark: SparkSession, rows, schema: str, partitions: int = 1) -> DataFrame:
    df = create_local_table(spark, rows, schema)
    return df.repartition(partitions) if partitions > 1 else df


def collect_by_key(df: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column, which must be unique."""
    rows = df.collect()
    rows_by_key = {row[0]: tuple(row[1:]) for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def compute_pairwise_auc(labels, scores) -> float | None:
    """Compute AUC over all positive-negative pairs, or return None if a class is missing."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, float)
    positives = scores[labels == 1, None]
    negatives = scores[None, labels == 0]
    if not positives.size or not negatives.size:
        return None
    return float(((positives > negatives) + (positives == negatives) / 2).mean())


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and rows match, ignoring row order.

    Floats are compared with a tolerance for rounding. Null and NaN are treated as distinct.
    """
    actual, expected = (
        t.toArrow() if isinstance(t, DataFrame) else t for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-9
    )


def _sort_rows(arrow_table: pa.Table) -> pd.DataFrame:
    exact_cols, float_cols = {}, {}
    for name, column in zip(arrow_table.column_names, arrow_table.columns):
        if pa.types.is_floating(column.type):
            exact_cols[f"{name} is null"] = column.is_null().to_numpy()
            float_cols[name] = column.to_numpy()
        elif pa.types.is_list(column.type):
            exact_cols[name] = [str(value) for value in column.to_pylist()]
        else:
            exact_cols[name] = (
                pc.cast(column, pa.string()).fill_null("<null>").to_numpy()
            )
    rounded_cols = {
        f"{name} coarse": values.astype(np.float32)
        for name, values in float_cols.items()
    }
    order = (
        pd.DataFrame(exact_cols | rounded_cols)
        .sort_values([*exact_cols, *rounded_cols])
        .index
    )
    return pd.DataFrame(exact_cols | float_cols).loc[order].reset_index(drop=True)
