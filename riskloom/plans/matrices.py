"""Jobs that analyse the wide feature table and transform it into a model matrix."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.features.table import (
    get_feature_columns,
    get_category_levels,
    filter_train_rows,
    filter_unlabelled_rows,
)
from riskloom.functions.sql import literal_array
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import unpivot_features
from riskloom.operators.columns import feature_name
from riskloom.operators.covariance import column_moments
from riskloom.operators.levels import levels_table
from riskloom.plans.inputs import build_all_features, build_labelled_features
from riskloom.session import run_concurrently
from riskloom.sources.schemas import DATASET, KEY
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import resolve_output_folder
from riskloom.transforms.basic import EXPANSIONS
from riskloom.transforms.correlation import CorrelationFilter
from riskloom.transforms.impute import Imputer
from riskloom.transforms.kinds import FeatureTypeCaster
from riskloom.transforms.matrix import ModelMatrix, ModelMatrixModel
from riskloom.transforms.pca import GAP_VALUE, PrincipalComponents
from riskloom.transforms.stage import save_stage


def feature_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each feature is categorical or numeric from the labelled applications."""
    train_df = build_labelled_features(DataFolder(spark, data_dir))
    columns = get_feature_columns(train_df)
    type_model = FeatureTypeCaster(columns).fit(train_df)
    rows = [
        (
            feature_name(column),
            feature_no,
            type_model.kind_of(column),
            type_model.filled[column],
        )
        for feature_no, column in enumerate(columns, 1)
    ]
    return create_local_table(
        spark, rows, "feature string, feature_no int, kind string, n_filled bigint"
    )


def model_matrix_pca(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    components: int = 15,
) -> DataFrame:
    """Fit the default transform on train and write the full matrix; return its PCA columns."""
    features_df = build_all_features(DataFolder(spark, data_dir))
    model, matrix_df = _fit_and_write_matrix(
        features_df, components, resolve_output_folder(spark, output_dir)
    )
    return matrix_df.selectExpr(DATASET, KEY, *model.derived.outputs)


def model_matrix_expanded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the matrix with sqrt, log2 and square features; return its test rows unpivoted."""
    features_df = build_all_features(DataFolder(spark, data_dir))
    type_model = _fit_and_write_matrix(
        features_df, 0, resolve_output_folder(spark, output_dir)
    )[0].kinds
    columns = get_feature_columns(features_df)
    is_numeric_expr = (
        f"{literal_array(column in type_model.numeric for column in columns)}[slot]"
    )
    missing_expr = f"IF(NOT {is_numeric_expr} AND number_value IS NULL, '{type_model.missing}', NULL)"
    return unpivot_features(
        filter_unlabelled_rows(features_df), columns, [KEY]
    ).selectExpr(
        KEY,
        "feature",
        f"coalesce(text_value, {missing_expr}) AS text_value",
        "number_value",
        *(
            f"IF({is_numeric_expr}, {expand('number_value')}, NULL) AS {suffix}_value"
            for suffix, expand in EXPANSIONS.items()
        ),
    )


def pca_components(
    spark: SparkSession, data_dir: str, components: int = 15
) -> DataFrame:
    """Return the loadings and explained variance of each principal component."""
    train_df = build_labelled_features(DataFolder(spark, data_dir))
    pca = PrincipalComponents(numeric_features(train_df), components).fit(train_df)
    rows = [
        (
            component_no,
            feature_name(column),
            mean,
            loading,
            variance,
            variance / pca.total_variance,
        )
        for component_no, (axis, variance) in enumerate(zip(pca.axes, pca.variances))
        for column, mean, loading in zip(pca.columns, pca.means, axis)
    ]
    schema = (
        "component int, feature string, feature_mean double, loading double,"
        " explained_variance double, variance_share double"
    )
    return create_local_table(spark, rows, schema)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise Pearson correlations of numeric features on the labelled applications."""
    train_df = build_labelled_features(DataFolder(spark, data_dir))
    columns = numeric_features(train_df)
    coefficients = column_moments(train_df, columns, GAP_VALUE).correlation()
    names = pa.array(list(map(feature_name, columns)), pa.string())
    row_indices, col_indices = np.triu_indices(len(columns), 1)
    arrow_columns = {
        "feature_a": names.take(row_indices),
        "feature_b": names.take(col_indices),
        "correlation": pa.array(
            coefficients[row_indices, col_indices], from_pandas=True
        ),
    }
    return spark.createDataFrame(pa.table(arrow_columns))


def drop_correlated(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = 0.9,
) -> DataFrame:
    """Drop features highly correlated with earlier ones; write the table and return a report."""
    features_df = build_all_features(DataFolder(spark, data_dir))
    train_df = filter_train_rows(features_df)
    model = CorrelationFilter(numeric_features(train_df), threshold).fit(train_df)
    write_table(
        model.transform(features_df),
        resolve_output_folder(spark, output_dir),
        "reduced_features",
    )
    dropped = set(model.dropped)
    rows = [
        (feature_name(c), model.strongest.get(c), c in dropped)
        for c in get_feature_columns(features_df)
    ]
    return create_local_table(
        spark, rows, "feature string, max_abs_correlation double, dropped boolean"
    )


def approx_impute_median(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the training table with numeric nulls imputed; return the approximate medians used."""
    train_df = build_labelled_features(DataFolder(spark, data_dir))
    type_model, n_rows = run_concurrently(
        spark,
        lambda: FeatureTypeCaster(get_feature_columns(train_df)).fit(train_df),
        train_df.count,
    )
    model = Imputer(type_model.numeric, "approx_median").fit(train_df)
    write_table(
        model.transform(train_df),
        resolve_output_folder(spark, output_dir),
        "filled_features",
    )
    rows = [
        (
            feature_name(column),
            type_model.filled[column],
            n_rows - type_model.filled[column],
            fill_value,
        )
        for column, fill_value in model.values.items()
    ]
    schema = "feature string, n_values bigint, n_gaps bigint, fill_value double"
    return create_local_table(spark, rows, schema)


def numeric_features(train_df: DataFrame) -> Sequence[str]:
    """Return the feature columns inferred as numeric from ``train_df``."""
    return FeatureTypeCaster(get_feature_columns(train_df)).fit(train_df).numeric


def _fit_and_write_matrix(
    features_df: DataFrame, components: int, output_dir: str
) -> tuple[ModelMatrixModel, DataFrame]:
    """Fit on the labelled rows, then write the matrix and the artifacts needed to reproduce it."""
    spark = features_df.sparkSession
    model = ModelMatrix(get_feature_columns(features_df), components).fit(
        filter_train_rows(features_df)
    )
    matrix_df, *_ = run_concurrently(
        spark,
        lambda: write_table(model.transform(features_df), output_dir, "model_matrix"),
        lambda: write_table(
            levels_table(spark, get_category_levels(features_df)), output_dir, "levels"
        ),
        lambda: save_stage(spark, model, output_dir, "transform"),
    )
    return model, matrix_df
