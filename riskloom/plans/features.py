"""Jobs that derive features from profiles, payments and previous applications."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.features import history, payments
from riskloom.features.profile import profile_features
from riskloom.features.table import (
    ID_COLUMNS,
    join_features,
    build_features,
    get_fixed_feature_columns,
)
from riskloom.functions.scalars import finite_or_null
from riskloom.functions.sql import array, quote_identifiers
from riskloom.operators.cells import explode_values, feature_name_expr, unpivot_features
from riskloom.operators.columns import columns_except
from riskloom.operators.group_stats import PackedColumns, Stat, approx_group_stats
from riskloom.operators.levels import as_categories, level_frequencies, levels_table
from riskloom.sources.schemas import DATASET, KEY, LOAN_KEY
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import resolve_output_folder


def feature_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the wide feature table for all applications; return its fixed features unpivoted."""
    data = DataFolder(spark, data_dir)
    features_df = build_features(data.applications, data.sides)
    written_df = write_table(
        features_df, resolve_output_folder(spark, output_dir), "feature_table"
    )
    return unpivot_features(
        written_df, get_fixed_feature_columns(written_df), ID_COLUMNS
    ).drop("slot")


def client_profile_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with its client profile and 29 derived features."""
    data = DataFolder(spark, data_dir)
    return _join_to_applications(data, profile_features(data.table("client_profile")))


def payment_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application with 16 aggregated payment and delinquency features."""
    data = DataFolder(spark, data_dir)
    return _join_to_applications(data, payments.payment_stats(data.table("payments")))


def history_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write history statistics per application; return them unpivoted by slice and measure."""
    data = DataFolder(spark, data_dir)
    wide_df = _join_to_applications(
        data, history.aggregate_history(data.table("applications_history"))
    )
    written_df = write_table(
        wide_df, resolve_output_folder(spark, output_dir), "history_features"
    )
    return history.unpivot_history_stats(written_df, [DATASET, KEY])


def instalment_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment with its delay, shortfall, overdue ratio and days-past-due flags."""
    delinquency_df = payments.add_delinquency_columns(
        DataFolder(spark, data_dir).table("payments")
    )
    return delinquency_df.select(
        KEY, LOAN_KEY, "num_instalment", *payments.DERIVED_COLUMNS
    )


def history_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history's inferred categorical columns as strings, with nulls as MISSING."""
    history_df = DataFolder(spark, data_dir).table("applications_history")
    categorical_columns = history.find_categorical_columns(history_df)
    return as_categories(history_df, categorical_columns).select(
        KEY, LOAN_KEY, *quote_identifiers(categorical_columns)
    )


def history_levels_by_rule(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history with inferred categorical columns as strings; return level frequencies."""
    history_df = DataFolder(spark, data_dir).table("applications_history")
    categorical_columns = history.find_categorical_columns(history_df)
    write_table(
        as_categories(history_df, categorical_columns),
        resolve_output_folder(spark, output_dir),
        "history",
    )
    return level_frequencies(history_df, categorical_columns)


def history_level_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count previous applications per applicant and category level; write the levels table."""
    history_df = DataFolder(spark, data_dir).table("applications_history")
    levels = history.collect_history_levels(history_df)
    write_table(
        levels_table(spark, levels), resolve_output_folder(spark, output_dir), "levels"
    )
    counts_df = history.level_counts(history_df, levels)
    columns = columns_except(counts_df, KEY)
    return explode_values(counts_df, quote_identifiers(columns), [KEY]).selectExpr(
        KEY, f"{feature_name_expr(columns)} AS feature", "bigint(value) AS n_rows"
    )


def history_one_hot(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the history's categorical columns; write the levels table."""
    history_df = DataFolder(spark, data_dir).table("applications_history")
    levels = history.collect_history_levels(history_df)
    write_table(
        levels_table(spark, levels), resolve_output_folder(spark, output_dir), "levels"
    )
    indicators_expr = f"CAST({array(level.indicator for level in levels)} AS ARRAY<INT>) AS indicators"
    return history.prepare_history(history_df).selectExpr(
        KEY, LOAN_KEY, indicators_expr
    )


def history_stats_by_slice(
    spark: SparkSession, data_dir: str, category: str = "name_portfolio"
) -> DataFrame:
    """Aggregate previous applications by applicant and the ``category`` column."""
    history_df = DataFolder(spark, data_dir).table("applications_history")
    return history.aggregate_by_category(history_df, category)


def approx_payment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each applicant's median payment using a quantile sketch."""
    amount_expr = finite_or_null("double(amt_payment)")
    stats = [
        Stat("n_values", "count", amount_expr),
        Stat("amt_payment_median", "median", amount_expr),
    ]
    return approx_group_stats(
        DataFolder(spark, data_dir).table("payments"), [KEY], stats
    )


def approx_history_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each applicant's 39 history medians using quantile sketches."""
    return history.compute_approx_medians(
        DataFolder(spark, data_dir).table("applications_history")
    )


def _join_to_applications(data: DataFolder, features: PackedColumns) -> DataFrame:
    return join_features(data.applications.select(DATASET, KEY), features)
