import statistics
from collections import defaultdict
from itertools import permutations

import numpy as np
import pytest

from riskloom.operators import bounded
from riskloom.operators.group_stats import (
    Stat,
    approx_group_stats,
    group_stats,
    packed_group_stats,
)
from riskloom.operators.medians import exact_medians
from riskloom.operators.ranking import running_total
from tests.support import collect_by_key, get_physical_plan, table

STATS = [
    *(Stat(f"x_{f}", f, "x") for f in ("count", "min", "max", "mean", "median", "var")),
    Stat("y_mean", "mean", "y"),
    Stat("y_var", "var", "y"),
    Stat("high_median", "median", "IF(x > 5, x, NULL)"),
]


def compute_reference_stats(rows):
    groups = defaultdict(list)
    for key, *values in rows:
        groups[key].append(values)
    groups.pop(None)

    def aggregate_or_none(function, values, min_count=1):
        return function(values) if len(values) >= min_count else None

    expected = {}
    for key, group_rows in groups.items():
        xs, ys = ([v for v in column if v is not None] for column in zip(*group_rows))
        expected[key] = (
            len(xs),
            *(
                aggregate_or_none(f, xs)
                for f in (min, max, statistics.fmean, statistics.median)
            ),
            aggregate_or_none(statistics.variance, xs, 2),
            aggregate_or_none(statistics.fmean, ys),
            aggregate_or_none(statistics.variance, ys, 2),
            aggregate_or_none(statistics.median, [x for x in xs if x > 5]),
        )
    return expected


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    return [
        *((0, x, x / 2) for x in rng.lognormal(size=30_000).tolist()),
        *((1, x, None) for x in rng.integers(3, size=1_001).astype(float).tolist()),
        *[(2, 0.1, 0.1)] * 500,
        *[(3, None, 1.0)] * 500,
        *[(4, -1.0, 0.0), (4, 7.0, 0.0)] * 300,
        *[(None, 1.0, 1.0)] * 500,
        *(
            (10 + n % 40, x, -x)
            for n, x in enumerate(rng.normal(5, 2, size=130).tolist())
        ),
        (5, 1.0, None),
        (6, None, None),
    ]


@pytest.fixture(scope="module")
def frame(spark, rows):
    return table(spark, rows, "key int, x double, y double", partitions=5).checkpoint()


def assert_stats_match(result_df, expected):
    actual = collect_by_key(result_df)
    assert actual.keys() == expected.keys()
    for key, values in expected.items():
        assert list(actual[key]) == [
            v and pytest.approx(v, rel=1e-10, abs=0) for v in values
        ]


@pytest.mark.parametrize("max_group_rows", [100_000, 100, 0])
def test_stats_are_independent_of_hot_key_threshold(frame, rows, max_group_rows):
    result_df = group_stats(frame, ["key"], STATS, max_group_rows=max_group_rows)
    assert_stats_match(result_df, compute_reference_stats(rows))


def test_too_many_hot_keys_to_broadcast(frame, rows, monkeypatch):
    monkeypatch.setattr(bounded, "MAX_BROADCAST_BYTES", 0)
    assert_stats_match(
        group_stats(frame, ["key"], STATS, max_group_rows=100),
        compute_reference_stats(rows),
    )


@pytest.mark.parametrize("wanted", [(1, 5), (5, 12)])
def test_aggregates_only_requested_keys(spark, frame, rows, wanted):
    keys_df = table(spark, [(key,) for key in (*wanted, *wanted, 999)], "key int")
    result_df = packed_group_stats(
        frame, ["key"], STATS, only=keys_df, max_group_rows=100
    ).unpack(["key"])
    assert_stats_match(
        result_df, {key: compute_reference_stats(rows)[key] for key in wanted}
    )


def test_hot_keys_add_two_scans_and_preserve_output_partitioning(spark):
    rows_scanned = spark.sparkContext.accumulator(0)

    def count_scanned_rows(batches):
        for batch in batches:
            rows_scanned.add(len(batch))
            yield batch

    df = spark.range(1000).selectExpr(
        "greatest(id, 500) AS key", "double(id) AS x", "1D AS y"
    )
    result_df = group_stats(
        df.mapInArrow(count_scanned_rows, df.schema), ["key"], STATS, max_group_rows=100
    )
    regrouped_df = result_df.groupBy("key").max("x_median")
    assert get_physical_plan(regrouped_df).count("Exchange hashpartitioning") == 1
    assert collect_by_key(regrouped_df)[500] == (250,)
    assert rows_scanned.value == 3000


def test_mean_of_cancelling_values_is_zero_in_any_order(spark):
    orderings = permutations([-1.0, 0.6405278563332857, 0.35947214366671437])
    rows = [
        (key, value, value)
        for key, ordering in enumerate(orderings)
        for value in ordering
    ]
    df = table(
        spark, [*rows, (9, 1e-20, 1e-20), (9, 0.0, 0.0)], "key int, x double, y double"
    )
    means = collect_by_key(
        group_stats(df, ["key"], STATS).select("key", "x_mean", "y_mean")
    )
    assert means == {**dict.fromkeys(range(6), (0, 0)), 9: (5e-21, 5e-21)}


def test_approx_median_is_within_rank_error(frame, rows):
    stats = [Stat("median", "median", "x")]
    result_df = approx_group_stats(frame, ["key"], stats)
    plan = get_physical_plan(result_df)
    medians = collect_by_key(result_df)
    assert (plan.count("Scan"), plan.count("Exchange"), "collect_list" in plan) == (
        1,
        1,
        False,
    )
    values = sorted(x for key, x, _ in rows if key == 0)
    assert values[14_990] <= medians[0][0] <= values[15_010]
    assert (medians[2], medians[3], medians[5]) == ((0.1,), (None,), (1.0,))


def test_exact_median_of_millions_of_distinct_values(spark):
    size = 2_000_000
    df = spark.range(size, numPartitions=16).selectExpr(
        "0 AS key", f"double(id * 7919 % {size}) AS value"
    )
    assert collect_by_key(exact_medians(df, ["key"])) == {0: ((size - 1) / 2,)}


def test_running_total_accumulates_across_buckets(spark):
    df = spark.range(1000, numPartitions=4).selectExpr("id", "id % 2 AS side")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        totals = collect_by_key(
            running_total(df, ["side"], ["id"], "id", "total").select("id", "total")
        )
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert totals == {n: (sum(range(n % 2, n + 1, 2)),) for n in range(1000)}
