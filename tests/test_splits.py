from collections import Counter

import numpy as np
import pytest

from riskloom.operators import splits
from riskloom.plans import sampling
from tests.support import collect_by_key, get_physical_plan


def make_labelled_df(spark, size, positives=0):
    return spark.range(size, numPartitions=3).selectExpr(
        "id", f"int(id < {positives}) AS label"
    )


def sizes(df, *columns):
    return Counter(map(tuple, df.select(*columns).collect()))


@pytest.mark.parametrize(
    ("size", "positives", "train"),
    [(100, 10, (72, 8)), (17, 3, (11, 2)), (1, 1, (0, 0))],
)
def test_stratified_sizes_are_exact(spark, size, positives, train):
    split_df = splits.stratified_split(
        make_labelled_df(spark, size, positives), "id", "label", 0.8, seed=1
    )
    counts = sizes(split_df, "split_name", "label")
    assert (counts["train", 0], counts["train", 1]) == train
    assert counts["holdout", 0] + counts["holdout", 1] == size - sum(train)


@pytest.mark.parametrize(
    ("size", "expected"),
    [
        (105, (73, 22, 10)),
        (90, (63, 18, 9)),
        (3, (2, 1, 0)),
        (0, (0, 0, 0)),
        (50_001, (35_000, 10_001, 5_000)),
    ],
)
def test_holdout_sizes_are_exact(spark, size, expected):
    counts = sizes(
        splits.holdout_split(make_labelled_df(spark, size), "id", seed=1), "split_name"
    )
    assert tuple(counts[(name,)] for name in ("train", "valid", "test")) == expected


def test_holdout_without_test_split(spark):
    split_df = splits.holdout_split(
        make_labelled_df(spark, 10), "id", seed=1, test_share=0
    )
    assert sizes(split_df, "split_name") == {("train",): 7, ("valid",): 3}


@pytest.mark.parametrize(
    ("size", "expected"), [(12, [3, 3, 2, 2, 2]), (2, [1, 1, 0, 0, 0])]
)
def test_remainder_rows_are_assigned_to_first_folds(spark, size, expected):
    counts = sizes(
        splits.assign_folds(make_labelled_df(spark, size), "id", 5, seed=1), "fold"
    )
    assert [counts[(fold,)] for fold in range(1, 6)] == expected


def test_fold_assignment_depends_only_on_keys_and_seed(spark):
    def get_fold_assignments(df, seed):
        keyed_df = df.selectExpr("string(id) AS key", "id", "label")
        return collect_by_key(
            splits.assign_folds(keyed_df, "key", 5, seed).select("id", "fold")
        )

    baseline = get_fold_assignments(make_labelled_df(spark, 2000), seed=1)
    assert (
        get_fold_assignments(make_labelled_df(spark, 2000, 700).repartition(7), seed=1)
        == baseline
    )
    assert get_fold_assignments(make_labelled_df(spark, 2000), seed=2) != baseline
    assert (
        abs(np.corrcoef(list(baseline), [fold for (fold,) in baseline.values()])[0, 1])
        < 0.1
    )


def test_stratified_split_does_not_shuffle_input(spark):
    split_df = splits.stratified_split(
        make_labelled_df(spark, 100, 10), "id", "label", 0.8, seed=1
    )
    assert "Exchange" not in get_physical_plan(split_df)


def test_donors_are_a_uniform_permutation(spark):
    def get_donor_mapping(df):
        return dict(
            splits.with_permuted_columns(df, "id", ["id"], 1)
            .select("id", "donor.id")
            .collect()
        )

    mapping = get_donor_mapping(spark.range(3000, numPartitions=6))
    assert sorted(mapping) == sorted(mapping.values()) == list(range(3000))
    assert abs(np.corrcoef(list(mapping), list(mapping.values()))[0, 1]) < 0.1
    assert sum(row_id == donor_id for row_id, donor_id in mapping.items()) < 10
    assert get_donor_mapping(spark.range(3000).repartition(2)) == mapping


def test_sampling_jobs(spark, data_dir, duck):
    labels = dict(
        duck.sql("SELECT application_number, target FROM train_applications").fetchall()
    )
    assert len(labels) == 153
    expected = {
        sampling.stratified_split: {"train": 122, "holdout": 31},
        sampling.holdout_split: {"train": 107, "valid": 31, "test": 15},
        sampling.kfold_assign: {1: 31, 2: 31, 3: 31, 4: 30, 5: 30},
    }
    for job, split_sizes in expected.items():
        rows = collect_by_key(job(spark, data_dir))
        assert {key: label for key, (label, _) in rows.items()} == labels
        assert Counter(split for _, split in rows.values()) == split_sizes


def test_permuted_values_match_donor_rows(spark, data_dir, duck):
    rows = collect_by_key(sampling.permute_column(spark, data_dir))
    query = "SELECT application_number, total_salary, external_scoring_rating_2 FROM client_profile"
    profiles = {key: values for key, *values in duck.sql(query).fetchall()}
    assert sorted(row[2] for row in rows.values()) == sorted(profiles) == sorted(rows)
    for key, (salary, rating, donor_key, permuted_rating) in rows.items():
        assert str([salary, rating, permuted_rating]) == str(
            [*profiles[key], profiles[donor_key][1]]
        )
