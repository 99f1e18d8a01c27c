"""Jobs that evaluate how well external ratings, features and stored models predict defaults."""

from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.features.profile import clean_profiles
from riskloom.functions.sql import literal_array
from riskloom.models.boosting import BoostingSettings
from riskloom.models.classifier import FINAL
from riskloom.models.scoring import PROBABILITY, score_models, with_probability
from riskloom.models.selection import PRESETS
from riskloom.models.stopping import find_stopping_point, staged_auc
from riskloom.models.trees import load_models, build_trees_table
from riskloom.operators.auc import approx_roc_auc, roc_auc
from riskloom.operators.auc_series import column_auc
from riskloom.operators.bounded import create_local_table
from riskloom.operators.cells import feature_name_expr, unpivot_numeric_columns
from riskloom.plans.inputs import (
    build_labelled_features,
    build_model_features,
    load_stored_model,
)
from riskloom.plans.matrices import numeric_features
from riskloom.sources.schemas import KEY, LABEL, RATINGS
from riskloom.sources.sinks import write_table
from riskloom.sources.tables import DataFolder
from riskloom.sources.workspace import checkpoint, resolve_output_folder

_METRIC_COLUMNS = ("n_scored", "n_positive AS n_defaults", "auc")
_FOLD_KEYS = ("model_name", "fold")


def external_score_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each external rating over the labelled applications that have it."""
    data = DataFolder(spark, data_dir)
    ratings_df = data.train.join(clean_profiles(data.table("client_profile")), KEY)
    unpivoted_df = unpivot_numeric_columns(ratings_df, RATINGS, [LABEL])
    # Add an unscored placeholder row per rating so that all-null ratings still appear in the report.
    placeholder_df = create_local_table(
        spark, [(index,) for index in range(len(RATINGS))], "slot int"
    )
    auc_df = roc_auc(
        unpivoted_df.unionByName(placeholder_df, allowMissingColumns=True),
        LABEL,
        "value",
        ["slot"],
    )
    return auc_df.selectExpr(
        f"{literal_array(RATINGS)}[slot] AS score_name", *_METRIC_COLUMNS
    )


def single_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate AUC of each numeric feature.

    Values are compared at nine significant digits so that floating-point noise does not break ties.
    """
    features_df = build_labelled_features(DataFolder(spark, data_dir))
    columns = numeric_features(features_df)
    auc_df = column_auc(features_df, LABEL, columns).withColumnRenamed("series", "slot")
    return auc_df.selectExpr(
        f"{feature_name_expr(columns)} AS feature", *_METRIC_COLUMNS
    )


def model_auc(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the stored models and write the exact AUC per fold. Fold 0 is the ensemble mean."""
    auc_df = roc_auc(_back_test(spark, data_dir), LABEL, PROBABILITY, _FOLD_KEYS)
    metrics_df = auc_df.selectExpr(*_FOLD_KEYS, *_METRIC_COLUMNS)
    return write_table(metrics_df, resolve_output_folder(spark, output_dir), "metrics")


def approx_model_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ``model_auc`` to within 0.001 using score histograms."""
    auc_df = approx_roc_auc(_back_test(spark, data_dir), LABEL, PROBABILITY, _FOLD_KEYS)
    return auc_df.selectExpr(*_FOLD_KEYS, *_METRIC_COLUMNS)


def model_auc_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stored ensemble's AUC and mean prediction per region to find weak segments."""
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, FINAL)
    features_df = build_model_features(
        data.train, data.sides, [ensemble], ["cp_region_code"]
    )
    scored_df = checkpoint(
        with_probability(features_df, ensemble).selectExpr(
            "cp_region_code AS region_code", LABEL, PROBABILITY
        )
    )
    region_means_df = scored_df.groupBy(F.expr("region_code AS region")).agg(
        F.avg(PROBABILITY).alias("mean_probability")
    )
    return (
        roc_auc(scored_df, LABEL, PROBABILITY, ["region_code"])
        .join(region_means_df, F.expr("region_code <=> region"))
        .selectExpr("region_code", *_METRIC_COLUMNS[:2], "mean_probability", "auc")
    )


def score_calibration(
    spark: SparkSession, data_dir: str, bands: int = 10, model_path: str | None = None
) -> DataFrame:
    """Compare predicted and observed default rates in equal-width bands of the ensemble's scores.

    A positive ``calibration_gap`` means that risk is underestimated. Empty bands are included.
    """
    if bands < 1:
        raise ValueError("there must be at least one band")
    data = DataFolder(spark, data_dir)
    ensemble = load_stored_model(data, FINAL, model_path)
    scored_df = with_probability(
        build_model_features(data.train, data.sides, [ensemble]), ensemble
    )
    # Compare directly with the bounds so that rounding cannot put a score in the wrong band.
    lower_bounds = literal_array(band / bands for band in range(bands))
    band_expr = (
        f"size(filter({lower_bounds}, _bound -> _bound <= {PROBABILITY})) AS band"
    )
    placeholder_df = create_local_table(spark, zip(range(1, bands + 1)), "band int")
    banded_df = scored_df.selectExpr(band_expr, LABEL, PROBABILITY).unionByName(
        placeholder_df, True
    )
    return banded_df.groupBy("band").agg(
        F.expr(f"(band - 1) / {bands} AS lower_bound"),
        F.expr(f"band / {bands} AS upper_bound"),
        F.expr(f"count({PROBABILITY}) AS n_scored"),
        F.expr(f"count_if({LABEL} = 1) AS n_defaults"),
        F.expr(f"avg({PROBABILITY}) AS mean_probability"),
        F.expr(f"avg({LABEL}) AS default_rate"),
        F.expr(f"avg({LABEL}) - avg({PROBABILITY}) AS calibration_gap"),
    )


def early_stopping_curve(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each stored model's AUC per iteration and write it truncated at its best iteration."""
    data = DataFolder(spark, data_dir)
    models = load_models(data.table("model_trees"))
    fold_trees = {
        (name, fold): trees
        for name, model in models.items()
        for fold, trees in model.items()
    }
    features_df = build_model_features(data.train, data.sides, models.values())
    rows, truncated_models = [], defaultdict(dict)
    for (name, fold), curve in zip(
        fold_trees, staged_auc(features_df, LABEL, list(fold_trees.values()))
    ):
        settings = BoostingSettings() if name == FINAL else PRESETS["shap"]
        best_iteration, stop_iteration = find_stopping_point(curve, settings.patience)
        truncated_models[name][fold] = fold_trees[name, fold][:best_iteration]
        rows += [
            (
                name,
                fold,
                tree.number,
                auc,
                iteration <= stop_iteration,
                iteration == best_iteration,
            )
            for iteration, (tree, auc) in enumerate(
                zip(fold_trees[name, fold], curve), 1
            )
        ]
    write_table(
        build_trees_table(spark, truncated_models),
        resolve_output_folder(spark, output_dir),
        "stopped_model_trees",
    )
    schema = "model_name string, fold int, tree_no int, auc double, reached boolean, is_best boolean"
    return create_local_table(spark, rows, schema)


def _back_test(spark: SparkSession, data_dir: str) -> DataFrame:
    data = DataFolder(spark, data_dir)
    models = load_models(data.table("model_trees"))
    features_df = build_model_features(data.train, data.sides, models.values())
    return score_models(features_df, models, [LABEL], each_fold=True)
