"""Test jobs with no SQL equivalent against NumPy and brute force on the SQL feature table."""

import math

import numpy as np
import pytest
from pyspark.ml import PipelineModel

from riskloom.features.profile import clean_profiles
from riskloom.models.trees import load_model, get_used_features
from riskloom.operators import profiling
from riskloom.operators.columns import feature_name
from riskloom.plans import (
    audits,
    audits_sql,
    evaluation,
    evaluation_sql,
    explanation,
    features,
    matrices,
    matrices_sql,
    preparation,
    streams_sql,
)
from riskloom.session import run_concurrently
from riskloom.sources.schemas import KEY
from tests import plain_trees
from tests.support import assert_same_rows, collect_by_key, compute_pairwise_auc


@pytest.fixture(scope="module")
def numeric(duck):
    feature_types = duck.sql(
        f"{matrices_sql.FEATURE_TYPES} WHERE kind = 'numeric' ORDER BY feature_no"
    )
    return [row[0] for row in feature_types.fetchall()]


@pytest.fixture(scope="module")
def selector(spark, data_dir):
    return load_model(spark.read.parquet(f"{data_dir}/model_trees.parquet"), "selector")


def filled(rows, columns):
    return np.nan_to_num(
        np.array([[row[c] for c in columns] for row in rows], float), nan=-555555
    )


def compute_reference_pca(matrix, n_components):
    _, singular_values, components = np.linalg.svd(
        matrix - matrix.mean(axis=0), full_matrices=False
    )
    signs = np.sign(
        components[np.arange(len(components)), np.abs(components).argmax(axis=1)]
    )
    return (components * signs[:, None])[:n_components], singular_values**2 / (
        len(matrix) - 1
    )


def test_pca_components_match_svd(spark, data_dir, feature_rows, numeric):
    train = filled(feature_rows["train"].values(), numeric)
    components, variances = compute_reference_pca(train, 15)
    rows = matrices.pca_components(spark, data_dir).collect()
    assert len(rows) == 15 * len(numeric)
    for component_idx, feature, mean, loading, variance, variance_ratio in rows:
        feature_idx = numeric.index(feature)
        assert loading == pytest.approx(
            components[component_idx, feature_idx], abs=1e-8
        )
        expected = (
            train[:, feature_idx].mean(),
            variances[component_idx],
            variances[component_idx] / variances.sum(),
        )
        assert (mean, variance, variance_ratio) == pytest.approx(expected)


def test_pca_fitted_on_train_is_applied_to_test(spark, data_dir, feature_rows, numeric):
    train = filled(feature_rows["train"].values(), numeric)
    components, _ = compute_reference_pca(train, 15)
    rows = matrices.model_matrix_pca(spark, data_dir).collect()
    inputs = filled([feature_rows[dataset][key] for dataset, key, *_ in rows], numeric)
    assert len(rows) == 255
    np.testing.assert_allclose(
        [row[2:] for row in rows], (inputs - train.mean(0)) @ components.T, 1e-6
    )


def test_scaled_pca_pipeline_matches_numpy_and_reloads(
    spark, data_dir, feature_rows, tmp_path
):
    result = preparation.scaled_pca_features(spark, data_dir, str(tmp_path))
    pipeline = PipelineModel.load(str(tmp_path / "chain"))
    profiles = clean_profiles(spark.read.parquet(f"{data_dir}/client_profile.parquet"))
    assert pipeline.stages[-1].columns == profiles.columns[-16:]
    assert_same_rows(pipeline.transform(profiles).select(*result.columns), result)

    inputs = collect_by_key(profiles.select(KEY, *profiles.columns[-16:]))
    values = np.array([*inputs.values()], float)
    is_train = [key in feature_rows["train"] for key in inputs]
    centred = np.nan_to_num(values - np.nanmean(values[is_train], axis=0))
    scaled = centred / centred[is_train].std(axis=0)
    scores = collect_by_key(result)
    expected = scaled @ compute_reference_pca(scaled[is_train], 10)[0].T
    np.testing.assert_allclose([scores[key] for key in inputs], expected, atol=1e-9)


def test_written_tables_match_job_results(spark, data_dir, tmp_path):
    cells, decisions, curve = run_concurrently(
        spark,
        lambda: matrices.model_matrix_expanded(spark, data_dir, str(tmp_path)).filter(
            f"{KEY} = 3"
        ),
        lambda: matrices.drop_correlated(spark, data_dir, str(tmp_path)).collect(),
        lambda: evaluation.early_stopping_curve(
            spark, data_dir, str(tmp_path)
        ).collect(),
    )
    matrix, reduced, trees = (
        spark.read.parquet(str(tmp_path / f"{name}.parquet"))
        for name in ("model_matrix", "reduced_features", "stopped_model_trees")
    )
    row = dict(
        zip(map(feature_name, matrix.columns), matrix.filter(f"{KEY} = 3").first())
    )
    for _, feature, text_value, numeric_value, *expanded in cells.collect():
        assert row[feature] in (
            [numeric_value, str(numeric_value)] if text_value is None else [text_value]
        )
        assert [
            row.get(f"{feature}_{suffix}") for suffix in ("sqrt", "log2", "square")
        ] == expanded

    retained_features = [
        decision.feature for decision in decisions if not decision.dropped
    ]
    assert [feature_name(column) for column in reduced.columns[3:]] == retained_features
    last_trees = trees.groupBy("model_name", "fold").max("tree_no").collect()
    assert sorted(map(tuple, last_trees)) == [
        point[:3] for point in curve if point.is_best
    ]


def test_stored_model_shap_values_match_reference(
    spark, data_dir, feature_rows, selector
):
    rows = explanation.shap_values(spark, data_dir).collect()
    values = {key: {} for key in feature_rows["test"]}
    for key, feature, value, _ in rows:
        values[key][feature] = value
    assert len(rows) == len(values) * len(get_used_features([selector]))
    for key, row in feature_rows["test"].items():
        total = rows[0].base_value + sum(values[key].values())
        assert total == pytest.approx(plain_trees.margin(selector[1], row))
    key = sorted(values)[1]
    assert values[key] == pytest.approx(
        plain_trees.compute_reference_shapley_values(
            selector, feature_rows["test"][key]
        )
    )


def test_top_reasons_are_the_largest_contributions(spark, data_dir):
    positive_contributions = {}
    for key, feature, value, _ in explanation.shap_values(
        spark, data_dir, "final"
    ).collect():
        positive_contributions.setdefault(key, []).extend(
            [(-value, feature)] if value > 1e-9 else []
        )
    expected = {
        (key, rank, feature, -negated_value)
        for key, entries in positive_contributions.items()
        for rank, (negated_value, feature) in enumerate(sorted(entries)[:3], 1)
    }
    assert (
        set(map(tuple, explanation.shap_top_reasons(spark, data_dir).collect()))
        == expected
    )


def test_selected_features_follow_shap_ranking(spark, data_dir, feature_rows, selector):
    ranking = sorted(
        explanation.shap_importance(spark, data_dir).collect(), key=lambda r: r[2]
    )
    assert sorted(r.feature for r in ranking) == sorted(feature_rows["train"][1])
    assert ranking == sorted(ranking, key=lambda r: (-r.score, r.feature))
    assert sorted(r.feature for r in ranking if r.score) == get_used_features(
        [selector]
    )
    assert [r for r in ranking if r.in_top_count] == ranking[:20]
    assert [r for r in ranking if r.in_top_share] == ranking[: len(ranking) // 20]

    cells = explanation.selected_feature_matrix(spark, data_dir).collect()
    assert len(cells) == 20 * len(feature_rows["test"])
    for key, feature, rank, text_value, numeric_value in cells:
        assert ranking[rank - 1].feature == feature
        value = numeric_value if text_value is None else text_value
        assert value == pytest.approx(feature_rows["test"][key][feature])


def test_permutation_importance_jobs(spark, data_dir, duck, feature_rows, selector):
    labels_by_key = dict(
        duck.sql(f"SELECT {KEY}, target FROM train_applications").fetchall()
    )
    labels = np.array(list(labels_by_key.values()))
    train = feature_rows["train"]
    scores = np.array(
        [plain_trees.probability(selector, train[key]) for key in labels_by_key]
    )

    rows = explanation.permutation_importance(spark, data_dir).collect()
    assert len(rows) == len(feature_rows["train"][1])
    assert sorted(r.feature for r in rows if r.used) == get_used_features([selector])
    assert all(r.used or r.score == 0 for r in rows)
    assert rows[0].base_metric == pytest.approx(compute_pairwise_auc(labels, scores))

    rows = explanation.permutation_importance_custom_metric(spark, data_dir).collect()
    assert [r.feature for r in rows] == get_used_features([selector])
    assert rows[0].base_metric == pytest.approx(
        np.log(np.where(labels, scores, 1 - scores)).mean()
    )


def test_approx_medians_are_exact_for_typical_applicants(spark, data_dir, duck):
    payment_medians_sql = """
        SELECT application_number, count(amount) AS n_values, median(amount) AS amt_payment_median
        FROM (SELECT *, if(isfinite(amt_payment), amt_payment, NULL) AS amount FROM payments)
        WHERE application_number IS NOT NULL GROUP BY ALL"""
    expected = duck.sql(payment_medians_sql).to_arrow_table()
    assert_same_rows(features.approx_payment_medians(spark, data_dir), expected)

    estimates = {
        row[0]: row
        for row in features.approx_history_medians(spark, data_dir).collect()
    }
    exact = duck.sql(streams_sql.HISTORY_STATS).fetchall()
    assert len(exact) == 39 * len(estimates)
    for key, name, measure, count, *_, median, _ in exact:
        assert estimates[key][1] == count
        assert estimates[key][f"ah_{name}_{measure}_nanmedian"] == pytest.approx(median)


def test_approx_median_imputation_is_within_rank_error(
    spark, data_dir, feature_rows, numeric, tmp_path
):
    imputation_stats = collect_by_key(
        matrices.approx_impute_median(spark, data_dir, str(tmp_path))
    )
    assert list(imputation_stats) == numeric
    for feature, (n, n_missing, value) in imputation_stats.items():
        column = (row[feature] for row in feature_rows["train"].values())
        values = sorted(value for value in column if value is not None)
        low = values[max(1, math.floor(0.499 * n)) - 1]
        high = values[math.floor(0.501 * n)]
        assert (n, n_missing) == (len(values), 153 - len(values))
        assert value == pytest.approx(np.clip(value, low, high))
    imputed_df = spark.read.parquet(str(tmp_path / "filled_features.parquet"))
    assert (
        imputed_df.filter(f"{KEY} = -2").first().cp_age == imputation_stats["cp_age"][2]
    )


def test_approx_column_cardinality_is_close_to_exact(spark, data_dir, duck):
    exact = duck.sql(audits_sql.COLUMN_CARDINALITY).to_arrow_table()
    assert_same_rows(audits.approx_column_cardinality(spark, data_dir), exact)
    large_df = spark.range(500_000).selectExpr("id", "string(id % 19) AS few")
    estimates = dict(profiling.approx_column_cardinality(large_df).collect())
    assert estimates == {"id": pytest.approx(500_000, rel=0.05), "few": 19}


def test_approx_model_auc_is_close_to_exact(spark, data_dir, duck):
    estimates = {
        row[:4]: row.auc
        for row in evaluation.approx_model_auc(spark, data_dir).collect()
    }
    exact = {row[:4]: row[4] for row in duck.sql(evaluation_sql.MODEL_AUC).fetchall()}
    assert estimates == pytest.approx(exact, abs=0.001)
