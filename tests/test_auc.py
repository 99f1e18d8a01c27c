import numpy as np
import pyarrow as pa
import pytest

from riskloom.models.stopping import find_stopping_point
from riskloom.operators import auc_series
from riskloom.operators.auc import approx_roc_auc, roc_auc
from riskloom.operators.auc_series import column_auc, series_auc
from tests.support import INF, NAN, collect_by_key, compute_pairwise_auc, table

SCHEMA = "name string, label int, score double"


@pytest.fixture(scope="module")
def cases():
    rng = np.random.default_rng(2)
    labels = rng.integers(2, size=600)
    noisy_scores = rng.normal(size=600) + labels
    return labels, {
        "smooth": noisy_scores,
        "tied": noisy_scores.round(),
        "crowded": 1 + noisy_scores * 1e-13,
        "spread": np.sign(noisy_scores) * 10 ** (np.abs(noisy_scores) * 100 - 200),
        "extreme": rng.choice([-INF, -0.0, 0.0, 5e-324, 1e308, INF], size=600),
        None: -noisy_scores,
    }


@pytest.fixture(scope="module")
def scored(spark, cases):
    labels, scores = cases
    rows = [
        (name, *pair)
        for name, values in scores.items()
        for pair in zip(labels.tolist(), values)
    ]
    return table(spark, rows, SCHEMA, partitions=4)


def test_exact_auc_matches_pairwise_reference(scored, cases):
    labels, scores = cases
    actual = collect_by_key(roc_auc(scored, "label", "score", ["name"]))
    for name, values in scores.items():
        expected = (600, labels.sum(), compute_pairwise_auc(labels, values))
        assert actual[name] == pytest.approx(expected, abs=1e-12)


@pytest.mark.parametrize("name", ["smooth", "crowded"])
def test_approx_auc_is_within_error_bound_even_for_near_equal_scores(
    scored, cases, name
):
    labels, scores = cases
    estimate = approx_roc_auc(
        scored.filter(f"name = '{name}'"), "label", "score"
    ).first()
    assert estimate.n_scored == 600
    assert estimate.auc == pytest.approx(
        compute_pairwise_auc(labels, scores[name]), abs=0.001
    )


def test_auc_handles_ties_missing_scores_and_missing_classes(spark):
    rows = [
        *zip(["tie"] * 6, [0, 0, 1, 1, 1, 0], [0.1, 0.4, 0.4, 0.8, None, NAN]),
        ("one class", 1, 0.3),
        ("no score", 1, None),
    ]
    df = table(spark, rows, SCHEMA)
    assert collect_by_key(roc_auc(df, "label", "score", ["name"])) == {
        "tie": (4, 2, 0.875),
        "one class": (1, 1, None),
        "no score": (0, 0, None),
    }
    assert tuple(roc_auc(df.limit(0), "label", "score").first()) == (0, 0, None)


@pytest.mark.parametrize("max_range_rows", [1_000_000, 50])
def test_series_auc_is_independent_of_range_partitioning(
    scored, cases, max_range_rows, monkeypatch
):
    monkeypatch.setattr(auc_series, "MAX_CUTS", 24)

    def make_score_series(batch):
        labels = batch["label"].to_numpy()
        scores = batch["score"].to_numpy()
        return [
            (0, scores, labels),
            (1, scores.round(), labels),
            (2, scores * 0, labels),
        ]

    labels, scores = cases
    actual = series_auc(
        scored.filter("name = 'smooth'"), make_score_series, 3, 600, max_range_rows
    )
    assert dict(actual.select("series", "auc").collect()) == pytest.approx(
        {
            0: compute_pairwise_auc(labels, scores["smooth"]),
            1: compute_pairwise_auc(labels, scores["tied"]),
            2: 0.5,
        },
        abs=1e-12,
    )


@pytest.mark.parametrize("name", ["smooth", "tied", "crowded", "spread", "extreme"])
def test_merged_per_class_counts_give_exact_auc(cases, name):
    labels, scores = cases
    batches = zip(np.split(scores[name], 3), np.split(labels, 3))
    partial_counts = [
        counts for batch in batches for counts in auc_series._count_by_score(*batch)
    ]
    assert not any(
        counts["positives"].any() and counts["negatives"].any()
        for counts in partial_counts
    )
    serialized_counts = pa.table(
        {"tally": [counts.tobytes() for counts in partial_counts]}
    )
    (merged,) = auc_series._summarize_range(
        (pa.scalar(0), pa.scalar(0)), serialized_counts
    ).to_pylist()
    auc = merged["wins"] / (merged["positives"] * merged["negatives"])
    assert auc == pytest.approx(compute_pairwise_auc(labels, scores[name]), abs=1e-12)


def test_column_auc_compares_at_nine_significant_digits(spark):
    rows = [
        (1, 0.1 + 0.2, 123456789012.0, -9.9999999996, 1e-10, 1.00000001, None),
        (0, 0.3, 123456789000.0, -10.0, -0.0, 1.0, 1.0),
    ]
    df = table(
        spark, rows, ", ".join(["label int", *(f"{name} double" for name in "abcdef")])
    )
    actual = sorted(column_auc(df, "label", list("abcdef")).collect())
    assert [row.auc for row in actual] == [0.5, 0.5, 0.5, 0.5, 1, None]


@pytest.mark.parametrize(
    ("curve", "stop"),
    [
        ([0.5, 0.6, 0.6, 0.55, 0.9], (2, 4)),
        ([0.5, 0.4, 0.6, 0.5], (3, 4)),
        ([None, None, None, None], (1, 3)),
        ([], (0, 0)),
    ],
)
def test_early_stopping_requires_strict_auc_improvement(curve, stop):
    assert find_stopping_point(curve, patience=2) == stop
