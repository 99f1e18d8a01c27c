from dataclasses import replace

import numpy as np
import pytest

from riskloom.models import boosting
from riskloom.models.boosting import BoostingSettings, Trial, train_boosters
from riskloom.models.classifier import BoostedClassifier, BoostedClassifierModel
from riskloom.models.scoring import fold_margins, assigned_fold_margin, with_probability
from riskloom.models.trees import Node
from riskloom.models.validation import build_metrics_table, validate_on_holdout
from tests import plain_trees
from tests.support import assert_same_rows, collect_by_key, compute_pairwise_auc, table

FEATURES = ["slope", "gappy", "colour", "noise", "constant", "empty"]
SETTINGS = BoostingSettings(
    max_trees=12, learning_rate=0.3, depth=3, l2=5.0, feature_fraction=0.7
)
TRIAL = Trial(FEATURES, train_parts=[0, 1], valid_part=2)


@pytest.fixture(scope="module")
def rows():
    """Generate rows where risk rises with `slope`, a null `gappy` and an odd-numbered `colour`."""
    rng = np.random.default_rng(7)
    records = []
    for row_id in range(1500):
        slope = rng.normal()
        is_missing = rng.random() < 0.3
        colour = int(rng.exponential(5))
        margin = 1.2 * slope + 2 * is_missing + 2 * (colour % 2) - 2.5
        records.append(
            {
                "id": row_id,
                "label": int(rng.random() < 1 / (1 + np.exp(-margin))),
                "slope": slope,
                "gappy": None if is_missing else rng.normal(),
                "colour": f"c{colour}" if colour else None,
                "noise": rng.normal(),
                "constant": 1,
                "empty": None,
            }
        )
    return records


@pytest.fixture(scope="module")
def frame(spark, rows):
    schema = (
        "id int, label int, slope double, gappy double, colour string, noise double,"
        " constant int, empty string"
    )
    return table(
        spark, [row.values() for row in rows], schema, partitions=2
    ).checkpoint()


@pytest.fixture(scope="module")
def fit(frame):
    return train_boosters(
        frame, "label", "id % 3", [TRIAL], SETTINGS, track_train_auc=True
    )[0]


def test_learns_informative_features(fit):
    assert max(fit.valid_auc) > 0.8
    assert {"slope", "gappy", "colour"} <= {
        n.feature for tree in fit.trees for n in tree.nodes
    }
    assert len(fit.trees) == fit.valid_auc.index(max(fit.valid_auc)) + 1


def test_learning_curves_match_exported_trees(fit, rows):
    for curve, parts in ((fit.train_auc, (0, 1)), (fit.valid_auc, (2,))):
        subset = [row for row in rows if row["id"] % 3 in parts]
        for n_trees in range(1, len(fit.trees) + 1):
            margins = [
                round(plain_trees.margin(fit.trees[:n_trees], row), 12)
                for row in subset
            ]
            expected = compute_pairwise_auc([row["label"] for row in subset], margins)
            assert curve[n_trees - 1] == pytest.approx(expected)


def test_leaf_values_match_regularised_newton_step(fit, rows):
    train_rows = [row for row in rows if row["id"] % 3 < 2]
    labels = np.array([row["label"] for row in train_rows])
    prior = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5))
    margins = np.full(len(train_rows), prior)
    for tree in fit.trees:
        leaf_values = np.array([plain_trees.margin([tree], row) for row in train_rows])
        steps = leaf_values - (prior if tree.number == 1 else 0)
        p = 1 / (1 + np.exp(-margins))
        for leaf in (node for node in tree.nodes if node.is_leaf):
            in_leaf = leaf_values == leaf.leaf_value
            newton_step = (labels - p)[in_leaf].sum() / (
                (p * (1 - p))[in_leaf].sum() + SETTINGS.l2
            )
            assert leaf.cover == in_leaf.sum() > 0
            assert steps[in_leaf][0] == pytest.approx(
                SETTINGS.learning_rate * newton_step, abs=1e-5
            )
        margins += steps


@pytest.mark.parametrize("shard_rows", [800, 10])
def test_model_is_independent_of_sharding(frame, fit, shard_rows):
    other_trial = Trial(["noise", "slope"], train_parts=[0], valid_part=1)
    settings = replace(SETTINGS, shard_rows=shard_rows)
    fits = train_boosters(
        frame.repartition(11), "label", "id % 3", [other_trial, TRIAL], settings, True
    )
    assert fits[1] == fit


def test_lookahead_log_loss_is_close_to_standard_boosting(frame, rows):
    def compute_log_loss(lookahead: int) -> float:
        settings = BoostingSettings(
            max_trees=20, learning_rate=0.1, depth=3, lookahead=lookahead
        )
        (fit,) = train_boosters(
            frame, "label", "0", [Trial(FEATURES, [0], 0)], settings
        )
        margins = np.array([plain_trees.margin(fit.trees, row) for row in rows])
        return np.mean(
            np.logaddexp(0, margins) - margins * [row["label"] for row in rows]
        )

    baseline_loss = compute_log_loss(0)
    lookahead_loss = compute_log_loss(3)
    assert baseline_loss < 0.5 and lookahead_loss == pytest.approx(
        baseline_loss, rel=0.02
    )


@pytest.mark.parametrize("n_levels", [100, 300])
def test_rare_category_signal_is_learnt_and_exported_exactly(spark, n_levels):
    rng = np.random.default_rng(3)
    levels = np.r_[rng.integers(20, size=6000), rng.integers(20, n_levels, size=12_000)]
    labels = rng.random(len(levels)) < np.where(
        levels < 20, 0.5, 0.05 + 0.9 * (levels % 2)
    )
    records = [
        (n, int(label), f"l{level}")
        for n, (label, level) in enumerate(zip(labels, levels))
    ]
    df = table(spark, records, "id int, label int, kind string")
    trial = TRIAL._replace(columns=["kind"])
    (fit,) = train_boosters(
        df, "label", "id % 3", [trial], BoostingSettings(max_trees=2, depth=2)
    )
    scored = with_probability(df.where("id % 3 = 2"), {1: fit.trees}).toPandas()
    assert max(fit.valid_auc) > 0.85
    assert compute_pairwise_auc(scored.label, scored.probability) == pytest.approx(
        max(fit.valid_auc)
    )


@pytest.mark.parametrize(
    ("shares", "sizes"),
    [
        ((0.5, 0.3, 0.2), {"train": 750, "valid": 450, "test": 300}),
        ((0.9, 0.1), {"train": 1350, "valid": 150}),
    ],
)
def test_holdout_fractions_are_configurable(frame, shares, sizes):
    stump_settings = replace(SETTINGS, max_trees=1, depth=1)
    model = BoostedClassifier(
        "id", "label", stump_settings, folds=1, shares=shares
    ).fit(frame)
    assert (
        dict(model.validation.scored.groupBy("split_name").count().collect()) == sizes
    )


def test_early_stopping_respects_patience(frame):
    settings = replace(SETTINGS, max_trees=2000, patience=3)
    (fit,) = train_boosters(
        frame, "label", "id % 3", [TRIAL._replace(columns=["noise"])], settings
    )
    assert len(fit.valid_auc) == len(fit.trees) + 3


def test_constant_and_null_features_produce_single_leaf_tree(frame):
    trial = TRIAL._replace(columns=["constant", "empty"])
    (fit,) = train_boosters(
        frame, "label", "id % 3", [trial], replace(SETTINGS, max_trees=2)
    )
    assert fit.valid_auc == [0.5, 0.5]
    assert [[node.cover for node in tree.nodes] for tree in fit.trees] == [[1000]]


def test_rejects_invalid_labels_and_settings(frame):
    with pytest.raises(ValueError, match="id must be 0 or 1"):
        train_boosters(frame, "id", "0", [Trial(["slope"], [0], 0)], SETTINGS)
    with pytest.raises(ValueError, match="bins must lie between 2 and 255"):
        BoostingSettings(bins=256)


def test_no_label_leakage_from_test_split(frame):
    settings = replace(SETTINGS, max_trees=4)
    (baseline,) = validate_on_holdout(frame, "id", "label", [FEATURES], settings)
    flipped_df = frame.join(
        baseline.scored.select("id", "split_name"), "id"
    ).selectExpr("id", "IF(split_name = 'test', 1 - label, label) AS label", *FEATURES)
    (retrained,) = validate_on_holdout(
        flipped_df.checkpoint(), "id", "label", [FEATURES], settings
    )
    assert retrained.ensemble == baseline.ensemble


def test_cross_validation_produces_out_of_fold_predictions(frame, rows, tmp_path):
    model = BoostedClassifier(
        "id", "label", replace(SETTINGS, max_trees=4), folds=3
    ).fit(frame)
    scored = collect_by_key(model.validation.scored)
    assert [trees[0].nodes[0].cover for trees in model.ensemble.values()] == [1000] * 3
    for row in rows:
        _, fold, probability = scored[row["id"]]
        assert probability == pytest.approx(
            plain_trees.probability({1: model.ensemble[fold]}, row)
        )

    labels, folds, probabilities = map(np.array, zip(*scored.values()))
    expected = {
        ("fold_auc", str(n)): round(
            compute_pairwise_auc(labels[folds == n], probabilities[folds == n]), 5
        )
        for n in (1, 2, 3)
    }
    expected["oof_auc", "0"] = compute_pairwise_auc(labels, probabilities)
    metrics = build_metrics_table(model.validation.evidence, "label").collect()
    assert {(m.metric, m.step): m.value for m in metrics} == pytest.approx(
        expected, abs=1e-12
    )

    assert list(model.last_fold().ensemble) == [3]
    model.save(str(tmp_path / "model"))
    loaded = BoostedClassifierModel.load(str(tmp_path / "model"))
    assert_same_rows(loaded.transform(frame), model.transform(frame))


def test_each_row_is_scored_only_by_its_assigned_fold(frame, fit):
    ensemble = {1: fit.trees[:1], 2: fit.trees, 3: fit.trees[1:]}
    folds_df = frame.selectExpr("*", "id % 2 + 1 AS fold")
    assigned_margin = assigned_fold_margin(folds_df, ensemble, "fold")
    all_margins = fold_margins(folds_df, [ensemble])
    scored = folds_df.select("fold", assigned_margin, all_margins).collect()
    assert len(scored) == 1500
    assert all(margin == margins[fold - 1] for fold, margin, margins in scored)


def test_build_nodes_prunes_empty_branches():
    a = Node("a", 1.0, None, True)
    b = Node("b", None, ("x",), False)
    assert boosting._build_nodes(
        [a, b], [0.1, 0.2, 0.3, 0.4], [5.0, 0.0, 2.0, 1.0]
    ) == [
        a._replace(left_node=1, right_node=4, cover=8),
        b._replace(left_node=2, right_node=3, cover=3),
        Node(leaf_value=0.4, cover=1),
        Node(leaf_value=0.3, cover=2),
        Node(leaf_value=0.1, cover=5),
    ]
