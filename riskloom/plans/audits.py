"""Data quality jobs that audit the inputs and features before training or scoring."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskloom.features.table import get_feature_columns
from riskloom.operators import profiling
from riskloom.plans.inputs import build_all_features
from riskloom.sources.schemas import DATASET, KEY
from riskloom.sources.tables import INPUT_TABLES, DataFolder

_LOW_CARDINALITY_EXPR = (
    f"n_distinct < {profiling.LOW_CARDINALITY_THRESHOLD} AS few_values"
)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the shape, column types and non-null counts of the five input tables."""
    return _profile_input_tables(spark, data_dir, profiling.table_profile)


def column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of each input column."""
    counts_df = _profile_input_tables(spark, data_dir, profiling.column_cardinality)
    return counts_df.selectExpr("*", _LOW_CARDINALITY_EXPR)


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each input column's distinct count with sketches; exact at low cardinality."""
    counts_df = _profile_input_tables(
        spark, data_dir, profiling.approx_column_cardinality
    )
    return counts_df.selectExpr("*", _LOW_CARDINALITY_EXPR)


def key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null, duplicate, skewed and orphan keys and unmatched applications per side table."""
    side_names = ("client_profile", "payments", "applications_history")
    train_df, test_df, *side_dfs = DataFolder(spark, data_dir).tables(
        "train_applications", "test_applications", *side_names
    )
    return profiling.audit_join_keys(
        KEY, dict(zip(side_names, side_dfs)), {"train": train_df, "test": test_df}
    )


def train_test_feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare train and test features by non-null counts, ranges, means and unseen categories."""
    features_df = build_all_features(DataFolder(spark, data_dir))
    return profiling.compare_datasets(
        features_df, get_feature_columns(features_df), DATASET, ["train", "test"]
    )


def _profile_input_tables(
    spark: SparkSession, data_dir: str, profile_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    tables = zip(INPUT_TABLES, DataFolder(spark, data_dir).tables(*INPUT_TABLES))
    profile_dfs = (
        profile_fn(df).selectExpr(f"'{name}' AS table_name", "*") for name, df in tables
    )
    return reduce(DataFrame.union, profile_dfs)
