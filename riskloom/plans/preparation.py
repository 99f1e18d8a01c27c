"""Jobs that impute, scale and encode input columns, fitted on the labelled applications."""

from collections.abc import Sequence

from pyspark.ml import Pipeline
from pyspark.sql import DataFrame, SparkSession

from riskloom.features.profile import clean_profiles, deduplicate_profiles
from riskloom.operators.columns import columns_containing
from riskloom.operators.joins import filter_by_keys
from riskloom.sources.schemas import (
    BUREAU_COLUMN_PATTERN,
    HISTORY_AMOUNTS,
    KEY,
    LOAN_KEY,
    RATINGS,
)
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import checkpoint, resolve_output_folder
from riskloom.transforms.basic import NumericExpansion
from riskloom.transforms.encode import LabelEncoder
from riskloom.transforms.impute import Imputer
from riskloom.transforms.kinds import MISSING_TEXT
from riskloom.transforms.pca import PrincipalComponents
from riskloom.transforms.scale import StandardScaler
from riskloom.transforms.stage import save_stage
from riskloom.transforms.union import Branch, FeatureUnion

TEXT_COLUMNS = ("region_code", "education_level", "family_status", "occupation")
DISCRETE_COLUMNS = ("children", "flag_phone", "family_size")
CONTINUOUS_COLUMNS = (
    "total_salary",
    "amount_credit",
    "amount_annuity",
    "age",
    "days_on_last_job",
    "region_population",
)
MEAN_IMPUTED_COLUMNS = (
    "guarantor_salary",
    "total_salary",
    "amount_annuity",
    "days_on_last_job",
    "own_car_age",
    *RATINGS,
)
SCALED_COLUMNS = ("flag_consent", "guarantor_salary", *CONTINUOUS_COLUMNS)


def feature_union(
    spark: SparkSession, data_dir: str, branches: Sequence[Branch] | None = None
) -> DataFrame:
    """Transform groups of profile columns separately and concatenate the output columns."""
    text_columns = TEXT_COLUMNS[1:]
    amount_columns = ("total_salary", "amount_credit")
    branches = branches or [
        Branch(text_columns, Imputer(text_columns, "constant", MISSING_TEXT)),
        Branch(("age", "own_car_age")),
        Branch(amount_columns, NumericExpansion(amount_columns)),
    ]
    profiles_df = clean_profiles(DataFolder(spark, data_dir).table("client_profile"))
    return FeatureUnion(KEY, branches).fit(profiles_df).transform(profiles_df)


def label_encode(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Label-encode profile text columns as consecutive codes in sort order; write the mapping."""
    profiles_df = (
        DataFolder(spark, data_dir).table("client_profile").select(KEY, *TEXT_COLUMNS)
    )
    encoder = LabelEncoder(TEXT_COLUMNS).fit(profiles_df)
    write_table(
        encoder.codes_table(spark), resolve_output_folder(spark, output_dir), "codes"
    )
    return encoder.transform(deduplicate_profiles(profiles_df))


def impute_mean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute numeric profile columns with their training means; write the means."""
    return _fit_transform_profiles(
        spark, data_dir, output_dir, Imputer(MEAN_IMPUTED_COLUMNS, "mean")
    )


def impute_most_frequent(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute text and discrete profile columns with their training modes; write the modes."""
    imputer = Imputer(TEXT_COLUMNS + DISCRETE_COLUMNS, "most_frequent")
    return _fit_transform_profiles(spark, data_dir, output_dir, imputer)


def standard_scale(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise numeric profile columns; write each column's training mean and scale."""
    return _fit_transform_profiles(
        spark, data_dir, output_dir, StandardScaler(SCALED_COLUMNS)
    )


def impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Impute history amount columns with exact training medians; write the medians."""
    data = DataFolder(spark, data_dir)
    history_df = data.table("applications_history").select(
        KEY, LOAN_KEY, *HISTORY_AMOUNTS
    )
    model = Imputer(HISTORY_AMOUNTS, "median").fit(
        filter_by_keys(history_df, data.train, [KEY])
    )
    write_table(
        model.values_table(spark),
        resolve_output_folder(spark, output_dir),
        "fitted_values",
    )
    return model.transform(history_df)


def scaled_pca_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 10,
) -> DataFrame:
    """Apply PCA to mean-imputed, standardised profile columns; save the fitted pipeline."""
    data = DataFolder(spark, data_dir)
    profiles_df = clean_profiles(data.table("client_profile"))
    columns = [
        *CONTINUOUS_COLUMNS,
        "own_car_age",
        *RATINGS,
        *columns_containing(profiles_df, BUREAU_COLUMN_PATTERN),
    ]
    profiles_df = profiles_df.selectExpr(KEY, *columns)
    stages = [
        Imputer(columns, "mean"),
        StandardScaler(columns),
        PrincipalComponents(columns, components, fill_value=0.0),
    ]
    pipeline_model = Pipeline(stages=stages).fit(
        checkpoint(profiles_df.join(data.train, KEY, "left_semi"))
    )
    save_stage(spark, pipeline_model, resolve_output_folder(spark, output_dir), "chain")
    return pipeline_model.transform(profiles_df).selectExpr(
        KEY, *pipeline_model.stages[-1].outputs
    )


def _fit_transform_profiles(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    estimator: Imputer | StandardScaler,
) -> DataFrame:
    """Fit on the training profiles, write the fitted values and transform all profiles."""
    data = DataFolder(spark, data_dir)
    profiles_df = clean_profiles(data.table("client_profile")).selectExpr(
        KEY, *estimator.columns
    )
    model = estimator.fit(profiles_df.join(data.train, KEY, "left_semi"))
    write_table(
        model.values_table(spark),
        resolve_output_folder(spark, output_dir),
        "fitted_values",
    )
    return model.transform(profiles_df)
