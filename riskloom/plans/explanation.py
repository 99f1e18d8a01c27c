"""Jobs that explain stored models and rank features by importance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.table import get_all_feature_names, build_named_features
from riskloom.functions.sql import quote_identifiers
from riskloom.models import permutation, shapley
from riskloom.models.classifier import FINAL, SELECTOR
from riskloom.models.selection import Ranking, kept_count, rank_features
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import unpivot_features
from riskloom.operators.columns import feature_columns
from riskloom.plans.inputs import SEED, build_model_features, load_stored_model
from riskloom.session import run_concurrently
from riskloom.sources.schemas import KEY, LABEL
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import resolve_output_folder


def shap_values(spark: SparkSession, data_dir: str, model: str = SELECTOR) -> DataFrame:
    """Compute exact SHAP values, in log-odds, per test application and model feature."""
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, model)
    features_df = build_model_features(data.test, data.sides, [ensemble])
    shap_df = shapley.shapley_cells(features_df, ensemble, [KEY])
    return shap_df.withColumn("base_value", F.lit(shapley.base_value(ensemble)))


def shap_top_reasons(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Return the features that most raise the stored ensemble's risk score per test application."""
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, FINAL)
    features_df = build_model_features(data.test, data.sides, [ensemble])
    return shapley.top_reasons(features_df, ensemble, [KEY], count)


def shap_importance(
    spark: SparkSession, data_dir: str, count: int = 20, share: float = 0.05
) -> DataFrame:
    """Rank all features by mean absolute SHAP value, flagging the top ``count`` and ``share``."""
    ranking = _rank_by_shap(DataFolder(spark, data_dir))
    count_cutoff = kept_count(len(ranking), count)
    share_cutoff = kept_count(len(ranking), share=share)
    rows = [
        (*entry, rank, rank <= count_cutoff, rank <= share_cutoff)
        for rank, entry in enumerate(ranking, 1)
    ]
    schema = "feature string, score double, feature_rank int, in_top_count boolean, in_top_share boolean"
    return create_local_table(spark, rows, schema)


def selected_feature_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, count: int = 20
) -> DataFrame:
    """Write the test set with only the top ``count`` features and return it in long format."""
    data = DataFolder(spark, data_dir)
    top_features = [feature for feature, _ in _rank_by_shap(data)[:count]]
    features_df = build_named_features(data.test, data.sides, top_features)
    columns = feature_columns(features_df, top_features)
    selected_df = features_df.selectExpr(KEY, *quote_identifiers(columns))
    stored_df = write_table(
        selected_df, resolve_output_folder(spark, output_dir), "selected_features"
    )
    return unpivot_features(stored_df, columns, [KEY]).selectExpr(
        KEY, "feature", "slot + 1 AS feature_rank", "text_value", "number_value"
    )


def permutation_importance(
    spark: SparkSession, data_dir: str, seed: int = SEED
) -> DataFrame:
    """Rank all features by the drop in the stored selector model's AUC when each is permuted."""
    data = DataFolder(spark, data_dir)
    train_df, side_tables = data.train, data.sides
    features, (baseline, scores) = run_concurrently(
        spark,
        lambda: get_all_feature_names(train_df, side_tables),
        lambda: _compute_permutation_importance(data, permutation.auc_metric, seed),
    )
    ranking = rank_features(features, scores, unused=None if baseline is None else 0.0)
    rows = [
        (name, name in scores, baseline, score, rank)
        for rank, (name, score) in enumerate(ranking, 1)
    ]
    schema = "feature string, used boolean, base_metric double, score double, feature_rank int"
    return create_local_table(spark, rows, schema)


def permutation_importance_custom_metric(
    spark: SparkSession,
    data_dir: str,
    metric: permutation.Metric = permutation.log_likelihood,
    seed: int = SEED,
) -> DataFrame:
    """Compute the drop in ``metric`` when each feature used by the model is permuted."""
    baseline, scores = _compute_permutation_importance(
        DataFolder(spark, data_dir), metric, seed
    )
    rows = [(feature, baseline, score) for feature, score in scores.items()]
    return create_local_table(
        spark, rows, "feature string, base_metric double, score double"
    )


def _rank_by_shap(data: DataFolder) -> Ranking:
    ensemble = load_stored_model(data, SELECTOR)
    train_df = data.train
    side_tables = data.sides
    features, scores = run_concurrently(
        data.spark,
        lambda: get_all_feature_names(train_df, side_tables),
        lambda: shapley.mean_absolute_shapley(
            build_model_features(train_df, side_tables, [ensemble]), ensemble
        ),
    )
    return rank_features(features, scores)


def _compute_permutation_importance(
    data: DataFolder, metric: permutation.Metric, seed: int
) -> permutation.Importance:
    ensemble = load_stored_model(data, SELECTOR)
    features_df = build_model_features(data.train, data.sides, [ensemble])
    return permutation.permutation_importance(
        features_df, ensemble, KEY, LABEL, seed, metric
    )
